"""Delete passages that repeat an earlier passage, found by winnowing.

A text is cut into pieces: its words, the long ones in parts.  A passage is
any run of pieces of at least ``min_chars`` characters, wherever it begins
and ends.  Every window of as many pieces as the shortest passage can have
names one fingerprint: its run of half that many pieces with the smallest
hash.  Two texts that share a passage choose the same runs in it.

Each place of a fingerprint is joined with its first place, by document id and
position.  Places at the same distance from each other belong to one match,
which is then extended both ways, piece by piece, as far as the texts agree.
What is long enough is deleted from the later text.  Where the first place is
itself an altered or shorter copy, the few pieces at the ends that only other
earlier texts share can stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.common import chunks, mixed, read_table, stored
from registrar.session import checkpoint_root

#: About twenty words; shorter repeats are too common to call copied.  Each
#: blank or cut between two pieces counts as one character.
MIN_CHARS = 120
#: Longer words are cut, so that every passage has several pieces.
PIECE_CHARS = 8

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.iinfo(np.int64).min  # stands for a null id
_MATCH = "id long, tie int, other long, other_tie int, shift int"


class Pieces(NamedTuple):
    """Pieces of several texts: place in the text and length in characters,
    hash, and of each text the first piece, and one past the last."""

    start: np.ndarray
    length: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def of(self, text: int) -> Pieces:
        own = slice(self.first[text], self.first[text + 1])
        return Pieces(self.start[own], self.length[own], self.hash[own], self.first[text : text + 2] - self.first[text])


def find_pieces(texts: list[str | None]) -> Pieces:
    joined = " " + " ".join(t or "" for t in texts) + " "
    data = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    parts = -(-(end - begin) // PIECE_CHARS)
    word = np.repeat(np.arange(len(begin)), parts)
    start = begin[word] + PIECE_CHARS * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    length = np.minimum(end[word] - start, PIECE_CHARS)
    value = np.zeros(len(start), np.uint64)
    for k in range(PIECE_CHARS):
        inside = length > k
        value[inside] = mixed(value[inside] * _ODD + data[start[inside] + k] + np.uint64(1))
    texts_begin = np.cumsum([1] + [len(t or "") + 1 for t in texts])
    first = np.searchsorted(start, texts_begin)
    return Pieces(start - np.repeat(texts_begin[:-1], np.diff(first)), length, value, first)


def window_pieces(min_chars: int) -> int:
    """The least number of pieces that a passage can have."""
    return -(-(min_chars + 1) // (PIECE_CHARS + 1))


def fingerprints(found: Pieces, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen runs of pieces as (text, hash, place in the text)."""
    window = window_pieces(min_chars)
    span = (window + 1) // 2
    choices = window - span + 1
    if len(found.hash) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    run = np.zeros(len(found.hash) - span + 1, np.uint64)
    for k in range(span):
        run = mixed(run * _ODD + found.hash[k : k + len(run)])
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    best = np.lib.stride_tricks.sliding_window_view(run, choices).argmin(axis=1) + np.arange(len(run) - choices + 1)
    whole = text[: len(best)] == text[window - 1 :]  # windows within one text
    chosen = np.unique(best[whole])
    return text[chosen], run[chosen], chosen - found.first[text[chosen]]


def _mark(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for a, b in chunks(texts):
            text, mark, at = fingerprints(find_pieces(texts[a:b]), min_chars)
            rows = pa.array(text + a)
            yield pa.RecordBatch.from_arrays(
                [pa.array(mark.view(np.int64)), batch.column("id").take(rows), batch.column("tie").take(rows), pa.array(at.astype(np.int32))],
                ["mark", "id", "tie", "at"])


def _pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each place with the first one of its fingerprint, or with the one
    before if that is in the same text.  Places come sorted by fingerprint, and
    only the first and the last one are kept from batch to batch."""
    kept = np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack([kept, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])])
        mark, document, at = rows[0], rows[1:3], rows[3]
        place = np.arange(len(mark))
        first = np.maximum.accumulate(np.where(np.append(True, mark[1:] != mark[:-1]), place, 0))
        same = np.append(False, (mark[1:] == mark[:-1]) & (document[:, 1:] == document[:, :-1]).all(axis=0))
        partner = np.where(same, place - 1, first)
        later = np.flatnonzero((place >= kept.shape[1]) & (first < place) & ~(same & (at == at[partner])))
        other = partner[later]
        columns = [document[0, later], document[1, later].astype(np.int32), document[0, other], document[1, other].astype(np.int32),
                   (at[later] - at[other]).astype(np.int32), at[later].astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "tie", "other", "other_tie", "shift", "at"])
        kept = rows[:, np.unique([first[-1], len(mark) - 1])] if len(mark) else kept


def _cut_parts(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """The part of the earlier text that a match can extend to."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for a, b in chunks(texts):
            # The matches of one text follow each other.
            new = [i == a or texts[i] != texts[i - 1] for i in range(a, b)]
            found = find_pieces([t for t, n in zip(texts[a:b], new) if n])
            some, begins, parts = batch.slice(a, b - a), [], []
            shifts, low, high = (some.column(c).to_pylist() for c in ("shift", "low", "high"))
            for k, number in enumerate(np.cumsum(new) - 1):
                first, end = found.first[number], found.first[number + 1]
                from_piece = max(low[k] - shifts[k] - reach, 0)
                to_piece = min(first + high[k] - shifts[k] + reach, end - 1)
                begins.append(from_piece + shifts[k])
                parts.append(texts[a + k][found.start[first + from_piece] : found.start[to_piece] + found.length[to_piece]])
            yield pa.RecordBatch.from_arrays(
                [*(some.column(c) for c in ("id", "tie", "shift")), pa.array(begins, pa.int32()), pa.array(parts, pa.string())],
                ["id", "tie", "shift", "begin", "part"])


def agreeing_runs(own: np.ndarray, part: np.ndarray, begin: int) -> np.ndarray:
    """Runs (first, last) of pieces in which a text agrees with ``part``, whose
    first piece lies beside piece ``begin``."""
    a, b = max(begin, 0), min(begin + len(part), len(own))
    if a >= b:
        return np.zeros((0, 2), np.int64)
    equal = np.concatenate([[False], own[a:b] == part[a - begin : b - begin], [False]])
    edges = np.flatnonzero(equal[1:] != equal[:-1])
    return np.stack([edges[::2], edges[1::2] - 1], axis=1) + a


def repeated_ranges(found: Pieces, matches: list[tuple[int, int, np.ndarray | None]], min_chars: int) -> list[tuple[int, int]]:
    """First and last pieces of the parts of a text that repeat earlier ones.

    A match has its shift, and the hashes of the earlier part and the piece that
    they begin beside, or None for the text itself.
    """
    size = len(found.start)
    ends = np.append(0, np.cumsum(found.length + 1))  # characters before each piece
    ranges = []
    for shift, begin, part in matches:
        if part is not None:
            runs = agreeing_runs(found.hash, part, begin)
        else:
            # A text beside itself: the first passage stays, so a short period
            # counts as often as it takes to get past it.
            runs = agreeing_runs(found.hash, found.hash[: size - shift], shift)
            origin = runs[:, 0] - shift
            passage = np.searchsorted(ends, ends[origin] + min_chars + 1) - origin
            runs[:, 0] = origin + shift * -(-passage // shift)
            runs = runs[runs[:, 0] <= runs[:, 1]]
        ranges += runs[ends[runs[:, 1] + 1] - ends[runs[:, 0]] > min_chars].tolist()
    merged: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def without_ranges(text: str, found: Pieces, ranges: list[tuple[int, int]]) -> str:
    """A piece takes the blanks after it along, the first also those before."""
    start = np.append(found.start, len(text))
    start[0] = 0
    borders = [0, *[place for first, last in ranges for place in (start[first], start[last + 1])], len(text)]
    return "".join(text[a:b] for a, b in zip(borders[::2], borders[1::2]))


def _delete(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    for batch in batches:
        texts, every = batch.column("text").to_pylist(), batch.column("matches").to_pylist()
        repeats: list[list[dict] | None] = [None] * len(texts)
        for a, b in chunks(texts):
            some = [i for i in range(a, b) if every[i]]
            found = find_pieces([texts[i] for i in some])
            parts = find_pieces([m["part"] for i in some for m in every[i]])
            number = 0
            for k, i in enumerate(some):
                matches = []
                for m in every[i]:
                    part = None if m["part"] is None else parts.hash[parts.first[number] : parts.first[number + 1]]
                    matches.append((m["shift"], m["begin"], part))
                    number += 1
                own = found.of(k)
                if ranges := repeated_ranges(own, matches, min_chars):
                    texts[i] = without_ranges(texts[i], own, ranges)
                    repeats[i] = [{"first": first, "last": last} for first, last in ranges]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(repeats, kind)], ["row", "text", "repeats"])


def _matches(docs: DataFrame, min_chars: int) -> DataFrame:
    """What each later text (id, tie) may repeat: parts of earlier texts, or
    null for its own, at their distance."""
    spark = docs.sparkSession
    marks = docs.mapInArrow(lambda batches: _mark(batches, min_chars), "mark long, id long, tie int, at int")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    places = marks.repartition(parts, "mark").sortWithinPartitions("mark", "id", "tie", "at").mapInArrow(_pair, f"{_MATCH}, at int")
    pairs = places.groupBy("id", "tie", "other", "other_tie", "shift").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    pairs = stored(pairs, "matches")
    own = (F.col("id") == F.col("other")) & (F.col("tie") == F.col("other_tie"))
    # A text that is repeated in full is one document, and one copy is enough.
    earlier = docs.toDF("other", "other_tie", "text").join(pairs.where(~own), ["other", "other_tie"])
    reach = 2 * window_pieces(min_chars)
    cut = earlier.select("id", "tie", "shift", "low", "high", "text").mapInArrow(
        lambda batches: _cut_parts(batches, reach), "id long, tie int, shift int, begin int, part string")
    alone = pairs.where(own).select("id", "tie", "shift", F.lit(0).alias("begin"), F.lit(None).cast("string").alias("part"))
    return cut.unionAll(alone)


def _document(docs: DataFrame, text: str, key: str) -> tuple[Column, Column]:
    """Id and tie that tell a document from others: the tie is a hash of the
    text, and only needed where ids repeat."""
    unique = docs.groupBy(key).count().where("count > 1").isEmpty()
    tie = F.lit(0) if unique else F.coalesce(F.hash(text), F.lit(0))
    return F.coalesce(F.col(key).cast("long"), F.lit(_FIRST)).alias("id"), tie.cast("int").alias("tie")


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id",
                    min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with later repeats deleted from ``text``, as (row, repeats).

    ``row`` is a struct of all columns, so their names can't clash;
    ``repeats`` has the first and last numbers of the deleted pieces, and is
    null where the text is unchanged.  Null and blank texts stay as they are.
    Ids are whole numbers.  Rows that repeat in full count as one document and
    get the same edits; null ids come first.
    """
    checkpoint_root(docs.sparkSession)
    identity = _document(docs, text, key)
    found = _matches(docs.select(*identity, F.col(text).alias("text")).where("text IS NOT NULL"), min_chars)
    listed = found.groupBy("id", "tie").agg(F.collect_list(F.struct("shift", "begin", "part")).alias("matches"))
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), *identity)
    joined = rows.join(stored(listed, "matches-of-texts"), ["id", "tie"], "left").select("row", "text", "matches")
    kind = joined.schema["row"].dataType.simpleString()
    edited = joined.mapInArrow(lambda batches: _delete(batches, min_chars),
                               f"row {kind}, text string, repeats array<struct<first: int, last: int>>")
    columns = [F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    return edited.select(F.struct(*columns).alias("row"), "repeats")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """The documents without repeated passages: ``doc_id``, ``text`` and the
    deleted ``repeats`` as first and last piece numbers."""
    return without_repeats(read_table(spark, root, "documents")).select("row.doc_id", "row.text", "repeats")


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: delete repeated passages, and the documents of which
    nothing else was left.  ``n_chars`` follows the new text."""
    out = without_repeats(docs).where("repeats IS NULL OR btrim(row.text, ' \t\r\n') <> ''").select("row.*")
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in out.columns else out
