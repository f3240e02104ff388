"""Group near-copies of texts with ProbMinHash, banding and verification.

A text is the set of its runs of five words, and those that it repeats count
twice.  Every run sends out arrivals of a Poisson process with its weight as
rate, and each arrival lands in a random register, which keeps the earliest.
Two texts agree in a register with the probability Jaccard similarity of
their weighted runs.  A text is done once all registers hold an arrival that
no later one can beat, so long texts need few arrivals per run.

Texts that agree in a band of registers are candidates, and each link is
verified on the full sets of runs.  Where many texts share bands, they are not
compared in pairs: all are compared with the text at their centre, and then only
those that differ from it in the same runs are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.common import chunks, find_words, mixed, read_table, stored, word_hashes
from registrar.session import checkpoint_root

WORDS, SIMILARITY = 5, 0.8
#: At the least similarity a pair shares no band with probability
#: (1 - 0.8**6)**32 = 0.00006.
BANDS, ROWS = 32, 6
#: Tasks that the texts around one centre are spread over, at most.
PARTS = 256
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[str | None], words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of words as (text, hash, times), in order of both.

    A text of fewer words is one run of all its words; one without words has
    none.
    """
    found = find_words(texts)
    hashes, n = word_hashes(found), np.diff(found.first)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text_of = np.repeat(np.arange(len(texts)), n)
    left = found.first[1:][text_of] - np.arange(len(hashes))  # words from here to the end
    padded, run = np.append(hashes, np.zeros(words, np.uint64)), np.zeros(len(hashes), np.uint64)
    for k in range(words):
        run = mixed(run * _ODD + np.where(left > k, padded[k : k + len(hashes)], np.uint64(k + 1)))
    starts = (left >= words) | ((n[text_of] < words) & (left == n[text_of]))
    text_of, run = text_of[starts], run[starts]
    order = np.lexsort((run, text_of))
    text_of, run = text_of[order], run[order]
    new = np.flatnonzero(np.append(True, (text_of[1:] != text_of[:-1]) | (run[1:] != run[:-1])))
    return text_of[new], run[new], np.diff(np.append(new, len(run)))


def registers(text_of: np.ndarray, runs: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """ProbMinHash signatures: the run with the earliest arrival in each of
    ``size`` registers of each text."""
    first, holder = np.full(texts * size, np.inf), np.zeros(texts * size, np.uint64)
    time, seed, batch = np.zeros(len(runs)), runs.copy(), 1
    while len(runs):
        step = seed[:, None] + np.arange(1, batch + 1, dtype=np.uint64) * _ODD
        draw = mixed(step)
        wait = -np.log((draw >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54)
        times = time[:, None] + np.cumsum(wait, axis=1) / weights[:, None]
        place = (text_of * size)[:, None] + (mixed(draw ^ _ODD) % np.uint64(size)).astype(np.int64)
        better = times < first[place]
        at, when, who = place[better], times[better], np.broadcast_to(runs[:, None], times.shape)[better]
        late_first = np.argsort(-when, kind="stable")  # of equal places the last is kept
        first[at[late_first]], holder[at[late_first]] = when[late_first], who[late_first]
        latest = first.reshape(texts, size).max(axis=1)
        go = times[:, -1] < latest[text_of]
        text_of, runs, weights, time, seed = text_of[go], runs[go], weights[go], times[go, -1], step[go, -1]
        batch = min(2 * batch, 64)
    return holder.reshape(texts, size)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for a, b in chunks(texts):
            text_of, runs, times = shingles(texts[a:b])
            again = times > 1
            signature = registers(text_of, runs, 1.0 + again, b - a, BANDS * ROWS)
            # The second count of a run is an element of its own, so the sets
            # that are compared have the weights that the registers saw.
            text_of, runs = np.append(text_of, text_of[again]), np.append(runs, mixed(runs[again] + np.uint64(1)))
            size = np.bincount(text_of, minlength=b - a)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (b - a, BANDS)).copy()
            for k in range(ROWS):
                band = mixed(band * _ODD + signature[:, k::ROWS])
            content = np.zeros(b - a, np.uint64)
            np.add.at(content, text_of, mixed(runs ^ _ODD))
            offsets = np.append(0, np.cumsum(size))
            data = np.sort(text_of.astype(np.uint64) << np.uint64(32) | runs >> np.uint64(32)).astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array(content.view(np.int64), mask=size == 0), pa.array(size),
                 pa.array(list(band.view(np.int64)), pa.list_(pa.int64())),
                 pa.array([data[4 * i : 4 * j] for i, j in zip(offsets, offsets[1:])], pa.binary())],
                ["doc_id", "content", "size", "bands", "runs"])


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keep = []
        for a, b in zip(batch["runs_a"], batch["runs_b"]):
            a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
            place = np.minimum(np.searchsorted(a, b), len(a) - 1)
            both = int((a[place] == b).sum())
            keep.append(both >= SIMILARITY * (len(a) + len(b) - both) - 1e-9)
        yield batch.loc[np.array(keep, bool), ["a", "b"]]


def components(links: DataFrame) -> DataFrame:
    """Connected groups of links (a, b): each node with its group's least node.

    Every round, nodes take the least label of their neighbours and then the
    label of that label, until none changes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select(
        "node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, labels["node"] == near["a"]).select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("far"))
        new = step.join(jump, step["next"] == jump["via"], "left").select(
            "node", F.least("next", F.coalesce("far", "next")).alias("label"), "label").toDF("node", "label", "old").checkpoint()
        labels = new.select("node", "label")
        if new.where("label <> old").isEmpty():
            return labels


def _grouped(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    if groups is None:
        return rows.withColumn("label", F.col("node"))
    return rows.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))


def _near_in_size(a: str, b: str) -> Column:
    """Sets of too different sizes can't be similar."""
    return F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def _differences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How texts differ from their centre, and if they are linked with it.

    Two texts are similar if they have at least half the sum of their
    ``excess`` of these differences in common.  ``telling`` counts the first
    ones, of which any similar text that isn't linked with the centre must have
    one.  Runs that the centre lacks come first, as they are the rare ones.
    """
    cost = (1 - SIMILARITY) / (1 + SIMILARITY)
    for batch in batches:
        linked, differ, excess, telling = [], [], [], []
        for a, b in zip(batch["runs_a"], batch["runs_b"]):
            a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
            common = np.isin(a, b)
            both = int(common.sum())
            linked.append(both >= SIMILARITY * (len(a) + len(b) - both) - 1e-9)
            differ.append(np.concatenate([a[~common], b[~np.isin(b, a)]]).astype(np.int64))
            excess.append(len(differ[-1]) - cost * len(a))
            telling.append(len(differ[-1]) - int((excess[-1] + cost * len(b)) / 2 + 1e-9))
        yield batch[["node", "centre"]].assign(linked=linked, excess=excess, telling=telling, differ=differ)


def _families(rows: DataFrame) -> DataFrame:
    """Each text with a centre: the text with most shared bands among those it
    shares a band with and those that they share one with."""
    best = rows.select("band", "node", F.struct((-F.col("common")).alias("order"), F.col("node").alias("centre")).alias("best"))
    for _ in range(2):
        by_band = best.groupBy("band").agg(F.min("best").alias("best"))
        by_node = rows.select("band", "node").join(by_band, "band").groupBy("node").agg(F.min("best").alias("best"))
        best = rows.select("band", "node").join(by_node, "node")
    return by_node.select("node", "best.centre").checkpoint()


def _family_links(families: DataFrame, runs: DataFrame) -> DataFrame:
    """All links between texts with the same centre, without comparing all.

    Two texts differ from each other where just one of them differs from the
    centre.  So if two similar texts are not both linked with the centre, they
    have some differences in common, and only texts that do are compared.
    """
    part = F.pmod(F.hash("node"), F.lit(PARTS)).alias("part")  # one centre may have most texts
    members = families.where("node <> centre").select("node", "centre", part)
    centres = members.select("centre", "part").distinct().join(runs.toDF("centre", "runs_b"), "centre")
    both = members.join(runs.toDF("node", "runs_a"), "node").join(centres, ["centre", "part"])
    found = stored(both.select("node", "centre", "runs_a", "runs_b").mapInPandas(
        _differences, "node long, centre long, linked boolean, excess double, telling int, differ array<long>"), "differences")
    each = found.select("centre", "node", "linked", "excess", "telling", F.size("differ").alias("all"), F.posexplode("differ").alias("at", "run"))
    each = each.withColumn("left", F.col("all") - F.col("at"))
    a, b = each.where("NOT linked").alias("a"), each.where("at < telling").alias("b")
    # From the first difference in common on, both need enough of them.
    pairs = a.join(b, (F.col("a.centre") == F.col("b.centre")) & (F.col("a.run") == F.col("b.run"))
                   & (F.col("b.linked") | (F.col("a.node") < F.col("b.node")))
                   & (F.least("a.left", "b.left") >= (F.col("a.excess") + F.col("b.excess")) / 2 - 1e-9))
    pairs = pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    return found.where("linked").select(F.col("node").alias("a"), F.col("centre").alias("b")).union(_verified(pairs, runs))


def _verified(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    both = pairs.distinct().join(runs.toDF("a", "runs_a"), "a").join(runs.toDF("b", "runs_b"), "b")
    return both.mapInPandas(_verify, "a long, b long")


def _links(sketches: DataFrame) -> DataFrame | None:
    """Groups of distinct texts, from their bands."""
    distinct = sketches.where("content IS NOT NULL").groupBy(F.col("content").alias("node")).agg(
        F.min(F.struct("doc_id", "row_id")).alias("first"), F.first("size").alias("size"))
    chosen = distinct.select("node", F.col("first.row_id").alias("row_id"), "size").checkpoint()
    rows = sketches.select("row_id", "bands").join(chosen, "row_id").select("node", "size", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").count().where("count > 1")
    rows = stored(rows.join(shared, "band").select("band", "node", "size", "count"), "bands")
    # The text from which others were copied shares more bands than they do.
    common = rows.groupBy("node").agg(F.sum("count").alias("common"))
    rows = stored(rows.drop("count").join(common, "node"), "common-bands")
    # Only texts that share a band are ever compared.
    compared = chosen.join(rows.select("node").distinct(), "node", "left_semi").select("row_id", "node")
    runs = stored(sketches.select("row_id", "runs").join(compared, "row_id").select("node", "runs"), "runs")
    families = _families(rows)
    links = _family_links(families, runs).checkpoint()
    labelled = _grouped(rows, components(links)).join(families, "node")
    # What is left: texts that share a band, but neither centre nor group.
    several = labelled.groupBy("band").agg(F.min("centre").alias("least"), F.max("centre").alias("most")).where("least < most")
    labelled = labelled.join(several.select("band"), "band", "left_semi")
    a, b = labelled.alias("a"), labelled.alias("b")
    found = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.node") < F.col("b.node"))
                   & (F.col("a.label") != F.col("b.label")) & (F.col("a.centre") != F.col("b.centre"))
                   & _near_in_size("a.size", "b.size"))
    more = _verified(found.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")), runs)
    return components(links.union(more).checkpoint())


def near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document's group of near-copies.

    Returns ``doc_id``, ``group_id`` (the least document id of the group),
    ``group_size`` and ``kept``, true for one row of each group.  Texts are
    linked if their five-word runs have a weighted Jaccard similarity of at
    least 0.8, where a run that a text repeats counts twice, however often.  A
    group is all that links connect.  A text of fewer words
    is one run; texts that are null or have no words are alone.  Null ids
    come last, and rows that repeat in full are copies.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    sketches = rows.mapInArrow(_sketch, f"doc_id {kind}, content long, size long, bands array<long>, runs binary")
    sketches = stored(sketches.withColumn("row_id", F.monotonically_increasing_id()), "sketches")
    members = sketches.select("doc_id", "row_id", F.col("content").alias("node"))
    alone, members = members.where("node IS NULL"), _grouped(members.where("node IS NOT NULL"), _links(sketches))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("first")
    groups = members.groupBy("label").agg(first, F.count("*").alias("group_size"))
    found = members.join(groups, "label").select(
        "doc_id", F.col("first.doc_id").alias("group_id"), "group_size", (F.col("row_id") == F.col("first.row_id")).alias("kept"))
    return found.union(alone.select("doc_id", "doc_id", F.lit(1).cast("long"), F.lit(True)))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-copies in the documents table."""
    return near_copies(read_table(spark, root, "documents"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: keep one document of each group of near-copies.

    Rows are told apart by their place in the table, and the first of a group
    stays, so repeated ids or rows without one make no difference.  ``docs`` is
    read twice and must have its rows in the same places, as a stored table has.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("place"), F.struct("*").alias("row"))
    found = near_copies(rows.select("place", F.col("row.text").alias("text")), key="place")
    gone = found.where("NOT kept").select(F.col("doc_id").alias("place"))
    return rows.join(gone, "place", "left_anti").select("row.*")
