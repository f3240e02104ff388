"""Divide documents into shards of nearly equal bytes by histogram sort.

Each document has a 64-bit key: equal texts have keys side by side, and the
document id orders the copies.  Shards are ranges of keys.  To find their
borders, each round counts the exact bytes below some candidate keys in all
partitions and then narrows the range that holds each border, until every
border is as near to its target as asked or no key lies between.  Rows move
once, after the borders are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.common import read_table
from registrar.session import checkpoint_root

SHARDS = 16
#: Candidate keys in the range of each border and round.
PROBES = 64
#: How far a border may be off, as a share of a shard.
TOLERANCE = 0.0005
_LOW, _HIGH = -(1 << 63), (1 << 63) - 1


def sort_key(text: Column, key: Column) -> Column:
    """40 bits of the text's hash, then 24 bits of the id's."""
    high = F.shiftleft(F.shiftright(F.xxhash64(F.coalesce(text, F.lit(""))), 24), 24)
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(key), 40))


def _bytes_below(rows: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact bytes of the rows with a key below each of the sorted probes."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            np.add.at(total, np.searchsorted(probes, batch["sort_key"].to_numpy(), "right"), batch["size"].to_numpy())
        used = np.flatnonzero(total)
        yield pd.DataFrame({"place": used, "bytes": total[used]})

    found = rows.mapInPandas(count, "place long, bytes long").groupBy("place").agg(F.sum("bytes").alias("bytes"))
    total = np.zeros(len(probes) + 1, np.int64)
    for place, size in found.collect():  # at most one row per probe
        total[place] = size
    return np.cumsum(total)[:-1]


def find_borders(rows: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[int]:
    """First keys of the shards after the first, for rows (sort_key, size)."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    goal = total * np.arange(1, shards) / shards
    near = total / shards * tolerance
    low, below_low = [_LOW] * (shards - 1), np.zeros(shards - 1)
    high, below_high = [_HIGH] * (shards - 1), np.full(shards - 1, float(total))
    while True:
        off = np.minimum(goal - below_low, below_high - goal)
        rough = [i for i in range(shards - 1) if off[i] > near and high[i] - low[i] > 1]
        if not rough:
            return [int(low[i] if goal[i] - below_low[i] <= below_high[i] - goal[i] else high[i])
                    for i in range(shards - 1)]
        probes = sorted({low[i] + (high[i] - low[i]) * k // (PROBES + 1) for i in rough for k in range(1, PROBES + 1)}
                        - {_LOW})
        below = _bytes_below(rows, np.array(probes, np.int64))
        for i in rough:
            for probe, size in zip(probes, below):
                if low[i] < probe < high[i]:
                    if size <= goal[i]:
                        low[i], below_low[i] = probe, size
                    else:
                        high[i], below_high[i] = probe, size
                        break


def assign_shards(docs: DataFrame, text: str = "text", key: str = "doc_id", shards: int = SHARDS,
                  tolerance: float = TOLERANCE, carry: Column | None = None) -> DataFrame:
    """Each document as (row, size, shard, slot).

    ``row`` is a struct of all columns, or ``carry`` where only some values
    have to move.  ``size`` is the text's UTF-8 bytes and
    one, and ``slot`` numbers the rows of a shard from 0 without gaps.  A null
    text has no bytes.  Copies of a text stay together unless a border falls
    among them.  A shard is off by the tolerance or about one document.
    """
    checkpoint_root(docs.sparkSession)
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    order = sort_key(F.col(text), F.col(key))
    light = docs.select(order.alias("sort_key"), size.alias("size")).checkpoint()
    borders = find_borders(light, shards, tolerance)
    shard = sum(((F.col("sort_key") >= b).cast("int") for b in borders), F.lit(0))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows are numbered in parts of a shard, dealt by id and size alone, and
    # then moved up by the rows of earlier parts.
    part = F.pmod(F.xxhash64("sort_key", "size"), F.lit(parts)).cast("int")
    counts = light.select(shard.alias("shard"), part.alias("part")).groupBy("shard", "part").count()
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin"))
    rows = docs.select((F.struct("*") if carry is None else carry).alias("row"), order.alias("sort_key"), size.alias("size"))
    rows = rows.select("row", "sort_key", "size", shard.alias("shard"), part.alias("part"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("sort_key", "size"))
    return rows.withColumn("place", place).join(begins, ["shard", "part"]).select(
        "row", "size", "shard", (F.col("begin") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The documents table in 16 shards of nearly equal bytes."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    moved = assign_shards(read_table(spark, root, "documents"), carry=F.struct("doc_id", crc.alias("text_crc32")))
    return moved.select(
        "row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
