"""Pack tokenised documents into sequences of fixed length (best two fit).

Every text is tokenised in full and ends with one separator token.  Only
documents longer than a sequence are cut.  Packing is done in large groups of
pieces, each by one task: a sequence is filled with the longest pieces that
fit, then its smallest piece is replaced by two unpacked pieces if they fill
the gap that it leaves more tightly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.common import read_table, stored
from registrar.llm.tokens import TokenEncoder, default_tokenizer

CAPACITY = 2048
SEPARATOR = 0
#: Pieces that one task packs.  A group wastes at most about one sequence.
GROUP_PIECES = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """Cut each document's token ids into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start`` (ids before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit).  The first piece is the short
    one.  A null or empty text has only the separator.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TokenEncoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                doc, piece, start, length, ids = [], [], [], [], []
                for i, found in enumerate(encode(part.column(1).to_pylist())):
                    found = np.append(found, SEPARATOR).astype("<u4")
                    n = len(found)
                    begins = [0, *range(n % capacity or capacity, n, capacity)]
                    for k, (a, b) in enumerate(zip(begins, [*begins[1:], n])):
                        doc.append(i), piece.append(k), start.append(a), length.append(b - a)
                        ids.append(found[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


class _Free:
    """Unpacked pieces by length, with the longest that fits any gap."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        order = np.argsort(lengths, kind="stable")
        cuts = np.searchsorted(lengths[order], np.arange(capacity + 2))
        self.rows = [order[a:b].tolist() for a, b in zip(cuts, cuts[1:])]
        self.there = np.array([bool(r) for r in self.rows])
        self.refresh()

    def refresh(self) -> None:
        self.fit = np.maximum.accumulate(np.where(self.there, np.arange(len(self.rows)), 0))

    def take(self, length: int) -> int:
        row = self.rows[length].pop()
        if not self.rows[length]:
            self.there[length] = False
            self.refresh()
        return row

    def give(self, length: int, row: int) -> None:
        self.rows[length].append(row)
        if not self.there[length]:
            self.there[length] = True
            self.refresh()

    def two(self, gap: int) -> tuple[int, int]:
        """The two lengths that fill ``gap`` best; zeros if there are none."""
        a = np.arange(1, gap // 2 + 1)
        a = a[self.there[a]]
        b = self.fit[gap - a]
        ok = (b > a) | ((b == a) & np.array([len(self.rows[x]) > 1 for x in a], bool))
        if not ok.any():
            return 0, 0
        best = int(np.argmax(np.where(ok, a + b, 0)))
        return int(a[best]), int(b[best])


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place there."""
    free, left = _Free(lengths, capacity), len(lengths)
    sequence, offset = np.zeros(left, np.int64), np.zeros(left, np.int64)
    number = 0
    while left:
        gap, rows = capacity, []
        while gap and (length := int(free.fit[gap])):
            rows.append((length, free.take(length)))
            gap -= length
        if gap and len(rows) > 1:
            least, row = rows[-1]
            a, b = free.two(gap + least)
            if a + b > least:
                rows[-1:] = [(b, free.take(b)), (a, free.take(a))]
                free.give(least, row)
        place = 0
        for length, row in rows:
            sequence[row], offset[row] = number, place
            place += length
        left -= len(rows)
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces.

    ``pieces`` must give the same rows whenever it is read.  Only lengths and
    keys move to the tasks that pack; pieces of full length stay alone.
    """
    groups = max(1, -(-pieces.where(F.col("length") < capacity).count() // GROUP_PIECES))
    group = F.pmod(F.xxhash64("doc_id", "piece", "row_id"), F.lit(groups)).alias("part")

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row_id", ignore_index=True)
        sequence, offset = best_two_fit(rows["length"].to_numpy(), capacity)
        return pd.DataFrame({"row_id": rows["row_id"], "sequence_id": -1 - (rows["part"] + sequence * groups), "offset": offset})

    short = pieces.where(F.col("length") < capacity).select("row_id", "length", group)
    placed = short.groupBy("part").applyInPandas(fill, "row_id long, sequence_id long, offset long")
    return pieces.join(placed, "row_id", "left").withColumns(
        {"sequence_id": F.coalesce("sequence_id", "row_id"), "offset": F.coalesce("offset", F.lit(0).cast("long"))})


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens, with a checksum
    of each piece's ids."""
    pieces = token_pieces(read_table(spark, root, "documents"), default_tokenizer())
    light = pieces.select("*", F.crc32("ids").alias("ids_crc32"), F.monotonically_increasing_id().alias("row_id")).drop("ids")
    return pack(stored(light, "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: the pieces of all sequences with their token ids."""
    pieces = token_pieces(docs, default_tokenizer()).withColumn("row_id", F.monotonically_increasing_id())
    return pack(stored(pieces, "pieces")).select("sequence_id", "offset", "doc_id", "piece", "start", "length", "ids")
