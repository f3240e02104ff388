"""Mine hard negatives: rows of another label that score nearly as high as a
positive.

Candidates are stored in the order of a Hilbert curve through their components,
so that the rows of a block are alike.  Each block has a zone map, the least and
the greatest value of each component.  From these, interval arithmetic bounds
the scores that an anchor can have in the block, and only blocks whose bounds
meet what the anchor looks for are read for it: scores as high as the positives
already found near it, then scores in the windows below its positives.

Rows and anchors meet in shards of consecutive blocks.  Each row moves there
once, and anchors pass by in small groups, so a task holds one shard at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.common import products, stored
from registrar.llm.top_scores import whole_numbers
from registrar.session import checkpoint_root

POSITIVES = NEGATIVES = 5
#: Scores of negatives in percent of the positive's.
WINDOW = (80, 100)
SCALE = 256
#: Rows in a block, blocks in a shard, and anchors scored together.
BLOCK, SHARD, ANCHORS = 512, 32, 128
#: Cells along each component that the curve tells apart, as a power of two.
CELL_BITS = 4

_LOW, _HIGH = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max
_ROWS = "shard long, step int, block long, id long, label long, vector array<long>, wanted array<long>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of cells on the Hilbert curve, as big-endian bytes."""
    axes = cells.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):
        below = np.uint32((1 << level) - 1)
        for axis in axes:
            far = (axis >> np.uint32(level) & 1).astype(bool)
            swap = np.where(far, 0, (axes[0] ^ axis) & below).astype(np.uint32)
            axes[0] ^= np.where(far, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(cells.shape[0], np.uint32)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> np.uint32(level) & 1, (1 << level) - 1, 0).astype(np.uint32)
    axes ^= turn
    levels = np.arange(bits - 1, -1, -1, dtype=np.uint32)
    return np.packbits((axes.T[:, None, :] >> levels[:, None] & 1).astype(np.uint8).reshape(len(cells), -1), axis=1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.array(list(rows), pa.list_(pa.int64()))


def _in_curve_order(rows: DataFrame, width: int) -> DataFrame:
    """Rows sorted along the curve and dealt to blocks and shards."""
    most = rows.agg(F.max(F.array_max("vector")).alias("high"), F.min(F.array_min("vector")).alias("low")).first()
    low, span = most["low"] or 0, max((most["high"] or 0) - (most["low"] or 0), 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_matrix(batch.column("vector"), width) - low) * ((1 << CELL_BITS) - 1) // span
            keys = [k.tobytes() for k in hilbert_keys(cells, CELL_BITS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "curve"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = TaskContext.get().partitionId() << 40
        for batch in batches:
            number = seen + np.arange(batch.num_rows)
            seen += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(number // (BLOCK * SHARD)), pa.array(number // BLOCK), *batch.columns],
                                             ["shard", "block", *batch.schema.names])

    columns = "id long, label long, is_anchor boolean, vector array<long>"
    placed = stored(rows.mapInArrow(place, f"{columns}, curve binary"), "curve-places")
    ordered = placed.repartitionByRange("curve", "id").sortWithinPartitions("curve", "id").drop("curve")
    return stored(ordered.mapInArrow(deal, f"shard long, block long, {columns}"), "curve-blocks")


def _zones(rows: DataFrame, width: int) -> DataFrame:
    """Zone maps: the least, then the greatest values of a block's components."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column("block").to_numpy()
            begin = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
            vectors = _matrix(batch.column("vector"), width)
            zone = np.hstack([np.minimum.reduceat(vectors, begin), np.maximum.reduceat(vectors, begin)])
            yield pa.RecordBatch.from_arrays([batch.column("shard").take(pa.array(begin)), pa.array(block[begin]), _lists(zone)],
                                             ["shard", "block", "vector"])

    return rows.select("shard", "block", "vector").mapInArrow(measure, "shard long, block long, vector array<long>")


def _meet(rows: DataFrame, anchors: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``work`` on the rows of each shard with its anchors, some at a time."""
    spark = rows.sparkSession
    empty = {"block": F.lit(None).cast("long"), "label": F.lit(None).cast("long"), "id": F.lit(None).cast("long"),
             "wanted": F.lit(None).cast("array<long>")}

    def side(df: DataFrame, step: int) -> DataFrame:
        return df.select("shard", F.lit(step).alias("step"), *[
            F.col(c) if c in df.columns else empty[c].alias(c) for c in ("block", "id", "label", "vector", "wanted")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, ready = None, [], None
        for batch in batches:
            where, step = batch.column("shard").to_numpy(), batch.column("step").to_numpy()
            edges = np.flatnonzero((where[1:] != where[:-1]) | (step[1:] != step[:-1])) + 1
            for a, b in zip([0, *edges], [*edges, batch.num_rows]):
                if where[a] != shard:
                    shard, held, ready = where[a], [], None
                if step[a] == 0:
                    held.append(batch.slice(a, b - a))
                    continue
                if held and ready is None:
                    ready = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                for at in range(a, b, ANCHORS) if held else ():
                    yield from work(ready, batch.slice(at, min(ANCHORS, b - at)))

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    both = side(rows, 0).unionAll(side(anchors, 1))
    return both.repartition(parts, "shard").sortWithinPartitions("shard", "step").mapInArrow(run, schema)


def _chosen(zones: DataFrame, anchors: DataFrame, width: int) -> DataFrame:
    """For each anchor and shard the blocks that can hold a score in the range
    from ``wanted[0]`` to ``wanted[1]``."""

    def choose(zone: pa.RecordBatch, some: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bounds, vectors = _matrix(zone.column("vector"), 2 * width), _matrix(some.column("vector"), width)
        low, high = bounds[:, :width], bounds[:, width:]
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        wanted = _matrix(some.column("wanted"), 2)
        most, least = products(up, high) + products(down, low), products(up, low) + products(down, high)
        anchor, place = np.nonzero((most >= wanted[:, :1]) & (least <= wanted[:, 1:]))
        yield pa.RecordBatch.from_arrays([some.column("id").take(pa.array(anchor)), zone.column("block").take(pa.array(place))],
                                         ["id", "block"])

    # Zone maps are dealt to groups of their own, each of which all anchors pass.
    groups = max(1, -(-zones.count() // (BLOCK * SHARD)))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    found = _meet(zones.withColumn("shard", F.pmod(F.xxhash64("block"), F.lit(groups))), anchors.withColumn("shard", every),
                  choose, "id long, block long")
    return found.groupBy("id", F.floor(F.col("block") / SHARD).alias("shard")).agg(F.collect_set("block").alias("blocks"))


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "other"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def _best(rows: pa.RecordBatch, some: pa.RecordBatch, width: int, same: bool, windows: np.ndarray,
          count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The highest scores in each of an anchor's ``windows`` (least, most),
    with rows of the same or of another label: (anchor, window, row, score)."""
    ids, label = rows.column("id").to_numpy(), rows.column("label").to_numpy()
    scores = products(_matrix(some.column("vector"), width), _matrix(rows.column("vector"), width))
    mine = some.column("label").to_numpy()[:, None] == label[None, :]
    fits = mine & (some.column("id").to_numpy()[:, None] != ids[None, :]) if same else ~mine
    scores = np.where(fits, scores, _LOW)
    by_id = np.argsort(ids, kind="stable")
    order = by_id[np.argsort(-scores[:, by_id], axis=1, kind="stable")]
    ranked = np.take_along_axis(scores, order, 1)
    found = []
    for w in range(windows.shape[1]):
        above = (ranked > windows[:, w, 1:]).sum(axis=1)
        place = np.minimum(above[:, None] + np.arange(count), len(ids))
        score = np.take_along_axis(np.pad(ranked, ((0, 0), (0, 1)), constant_values=_LOW), place, 1)
        anchor, at = np.nonzero((score >= windows[:, w, :1]) & (score > _LOW))
        found.append((anchor, np.full(len(anchor), w), ids[order[anchor, place[anchor, at]]], score[anchor, at]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _scored(rows: DataFrame, anchors: DataFrame, zones: DataFrame, width: int, same: bool, count: int) -> DataFrame:
    """The ``count`` highest scores in each of the anchors' windows, which
    ``wanted`` lists after their common range: (id, window, other, score)."""

    def score(held: pa.RecordBatch, some: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lists = [np.array(w, np.int64) for w in some.column("wanted").to_pylist()]
        block = held.column("block").to_numpy()
        for now in np.unique(block):
            # The chosen blocks follow the windows.
            chosen = np.flatnonzero([now in w[1 + 2 * w[0] :] for w in lists])
            if not len(chosen):
                continue
            own = [lists[i] for i in chosen]
            windows = np.full((len(own), max(w[0] for w in own), 2), (_HIGH, _LOW))
            for i, w in enumerate(own):
                windows[i, : w[0]] = w[1 : 1 + 2 * w[0]].reshape(-1, 2)
            part = some.take(pa.array(chosen))
            anchor, window, other, value = _best(held.filter(pa.array(block == now)), part, width, same, windows, count)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(anchor)), pa.array(window), pa.array(other), pa.array(value)],
                ["id", "window", "other", "score"])

    span = F.array(F.array_min(F.transform("windows", lambda w: w[0])), F.array_max(F.transform("windows", lambda w: w[1])))
    chosen = stored(_chosen(zones, anchors.select("id", "vector", span.alias("wanted")), width), "chosen-blocks")
    wanted = F.concat(F.array(F.size("windows").cast("long")), F.flatten("windows"), "blocks")
    visits = anchors.join(chosen, "id").select("id", "label", "vector", "shard", wanted.alias("wanted"))
    read = chosen.select("shard", F.explode("blocks").alias("block")).distinct()
    found = _meet(rows.join(read, ["shard", "block"], "left_semi"), visits, score, "id long, window long, other long, score long")
    return stored(_first(found, ["id", "window"], count), "scores")


def _nearby(rows: DataFrame, width: int, count: int) -> DataFrame:
    """Anchors with a score that ``count`` rows of their label reach, as seen
    among the rows next to them on the curve."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                near = batch.slice(at, BLOCK)
                some = near.filter(near.column("is_anchor"))
                if not some.num_rows:
                    continue
                anchor, _, _, score = _best(near, some, width, True, np.full((some.num_rows, 1, 2), (_LOW, _HIGH)), count)
                least = np.full(some.num_rows, _HIGH)
                np.minimum.at(least, anchor, score)
                least[np.bincount(anchor, minlength=some.num_rows) < count] = _LOW
                yield pa.RecordBatch.from_arrays([*(some.column(c) for c in ("id", "label", "vector")), pa.array(least)],
                                                 ["id", "label", "vector", "least"])

    return rows.select("id", "label", "is_anchor", "vector").mapInArrow(
        look, "id long, label long, vector array<long>, least long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, vector: str = "embedding", key: str = "vec_id",
                   label: str = "label") -> DataFrame:
    """For each anchor and each of its best positives the hardest negatives.

    The score of two rows is the inner product of their components, counted as
    floor(256 * x); ties go to the smaller id.  An anchor's positives are its
    ``positives`` highest other rows of the same label.  The negatives of a
    positive are the ``negatives`` highest rows of another label within
    ``window`` percent of the positive's score: none if that is negative.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id or label, or a vector that is null or holds null or
    non-finite components, take no part.  Shorter vectors count as ended by
    zeros.  Rows that repeat in full count once; ids should be unique.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), whole_numbers(F.col(vector), SCALE).alias("vector"))
    rows = stored(rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").distinct(), "labelled-vectors")
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 1, 1)
    rows = rows.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width))
    rows = _in_curve_order(rows, width)
    zones = stored(_zones(rows, width), "zone-maps")
    anchors = stored(_nearby(rows, width, positives), "anchors")
    whole = F.array(F.array("least", F.lit(_HIGH)))
    best = _scored(rows, anchors.select("id", "label", "vector", whole.alias("windows")), zones, width, True, positives)
    # A negative's score s fits a positive's p if low * p <= 100 * s <= high * p.
    bounds = F.array(F.ceil(F.col("score") * window[0] / 100), F.floor(F.col("score") * window[1] / 100))
    listed = best.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", bounds.alias("bounds")))).alias("windows"))
    seeking = anchors.join(listed, "id").select("id", "label", "vector", F.col("windows.bounds").alias("windows"))
    found = _scored(rows, seeking, zones, width, False, negatives)
    paired = best.select("id", (F.col("rank") - 1).alias("window"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(paired, ["id", "window"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
