"""Helpers that several corpus operators share: tables, scratch storage and
vectorised word hashing.

Words are maximal runs of characters other than space and U+0009 to U+000D.
Hashing works on the UTF-8 bytes of many texts at once, so no step runs
per word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text hashed at once; bounds a task's memory, not what it reads.
CHUNK_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back.

    Later steps then start from files that survive lost executors, and read
    only the columns they need.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A key is common if it holds more than this share of the rows, so there are
#: at most 1 / COMMON_SHARE common keys.
COMMON_SHARE = 0.001


def join_found(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``found``, which has one row for each key.

    The few common keys are broadcast, so that the rows of one key never have
    to meet in one task.  ``rows`` is read several times.
    """
    least = int(rows.count() * COMMON_SHARE)
    common = rows.groupBy(key).count().where(F.col("count") > least).select(key)
    common = found.join(F.broadcast(common), key).withColumn("__common", F.lit(True))
    near = rows.join(F.broadcast(common), key, "left")
    rest = near.where("__common IS NULL").select(*rows.columns).join(found, key, "left")
    columns = [*rows.columns, *[c for c in found.columns if c != key]]
    return near.where("__common").select(*columns).unionAll(rest.select(*columns))


class Words(NamedTuple):
    """Lower-cased (A-Z) bytes of texts with the places of their words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray  # of each text its first word, and one past the last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: list[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Split a batch into ranges of about ``limit`` characters each."""
    begin = total = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if i > begin and total + size > limit:
            yield begin, i
            begin, total = i, 0
        total += size
    if begin < len(texts):
        yield begin, len(texts)


def find_words(texts: list[str | None]) -> Words:
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = _LOWER[np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)]
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begins = np.cumsum([1] + [len(p) + 1 for p in parts])
    return Words(data, edges[::2], edges[1::2] - edges[::2], np.searchsorted(edges[::2], begins))


def word_hashes(words: Words) -> np.ndarray:
    """One 64-bit hash for each word, equal for equal bytes."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    power = np.full(int(words.lengths.max()), 0x100000001B3, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    ends = np.cumsum(words.lengths)
    place = np.arange(ends[-1]) - np.repeat(ends - words.lengths, words.lengths)
    byte = words.data[~_SPACE[words.data]]
    value = BYTE_HASH[byte]
    return mixed(np.add.reduceat(value * power[place], ends - words.lengths) + words.lengths.astype(np.uint64))


#: A random number for each byte.
BYTE_HASH = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number arrays; floats
    are used where they are exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T
