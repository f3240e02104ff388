"""Score texts by the summed probability of all their segmentations.

An existing subword vocabulary gives the pieces, each with a unigram
probability that is learned from the corpus.  The probability of a word is
the sum over all ways to put it together from pieces, found by a forward
recursion in log space; that of a text is the product over its words and its
end.  Pieces that begin a word carry a leading blank.  Every word of the
training texts is one more piece, so common words need not be spelled out;
how much weight these pieces have in all is the share of words that are not
new, estimated from those seen once.

The piece probabilities are fitted by expectation maximisation on all distinct
training words, with Spark adding up the expected counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.common import BYTE_HASH as _BYTE, chunks, find_words, read_table, stored, word_hashes
from registrar.llm.tokens import default_tokenizer

ROUNDS = 3
#: Added to each piece's expected count, so that none is impossible.
ADDED = 0.01
#: Words whose counts each task looks up; those of rarer words are joined.
COMMON_WORDS = 1 << 18
#: Words whose lattices are computed together, and results kept by a task.
TOGETHER, KEPT = 1 << 16, 1 << 20
_POWER = np.uint64(0x100000001B3)
_SLOT_BITS = 19


def read_pieces(path: str) -> list[bytes]:
    """Bytes of the pieces of a byte-level BPE file, lower-case ones only."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    with open(path, encoding="utf-8") as file:
        words = json.load(file)["model"]["vocab"]
    found = {bytes(byte[c] for c in w) for w in words if all(c in byte for c in w)}
    return sorted(p for p in found if p.lower() == p and b" " not in p[1:])


class Edges(NamedTuple):
    """Pieces found in words, ordered by the cell they lead to."""

    to: np.ndarray
    back: np.ndarray  # the cell before the piece
    piece: np.ndarray
    word: np.ndarray
    columns: np.ndarray  # of each number of bytes the first edge, and one past the last
    cells: int
    ends: np.ndarray  # the last cell of each word


class Lattice:
    """All segmentations of many words at once.

    ``log_p`` has the natural log probability of each piece and, last, of the
    end of a text.
    """

    def __init__(self, pieces: list[bytes], log_p: np.ndarray | None = None) -> None:
        self.count, self.longest = len(pieces), max(map(len, pieces))
        self.log_p = np.full(self.count + 1, -np.log(self.count + 1)) if log_p is None else log_p
        self._hash = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._entry = np.full(1 << _SLOT_BITS, self.count, np.int32)
        self._probes = 1
        with np.errstate(over="ignore"):
            for number, piece in enumerate(pieces):
                value = np.uint64(0)
                for b in reversed(piece):
                    value = value * _POWER + _BYTE[b]
                slot = int(self._slots(value))
                probes = 1
                while self._entry[slot] != self.count:
                    slot, probes = (slot + 1) % len(self._entry), probes + 1
                self._hash[slot], self._entry[slot] = value, number
                self._probes = max(self._probes, probes)

    @staticmethod
    def _slots(value):
        return (value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)

    def _find(self, value: np.ndarray) -> np.ndarray:
        slot = self._slots(value).astype(np.int64)
        found = np.where(self._hash[slot] == value, self._entry[slot], self.count)
        left = np.flatnonzero((found == self.count) & (self._entry[slot] != self.count))
        for _ in range(self._probes - 1):
            slot[left] = (slot[left] + 1) % len(self._entry)
            hit = self._hash[slot[left]] == value[left]
            found[left[hit]] = self._entry[slot[left[hit]]]
            left = left[~hit]
        return found

    def _edges(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Edges:
        """The pieces found in words, which come longest first.

        A cell stands for the first bytes of a word; cells are laid out by
        number of bytes, from none to all, and then by word.
        """
        size = lengths + 1  # with the blank before the word
        rows = np.searchsorted(-size, -np.arange(int(size.max()) + 1), "right")
        first = np.cumsum(rows) - rows
        bytes_before = np.repeat(np.arange(len(rows)), rows)
        word = np.arange(len(bytes_before)) - first[bytes_before]
        text = data[np.maximum(starts[word] + bytes_before - 2, 0)]
        text[bytes_before == 1] = 32
        value, hashed = np.zeros(len(text), np.uint64), _BYTE[text]
        to, back, piece = [], [], []
        at = np.arange(rows[0], len(text))
        for n in range(self.longest):
            at = at[bytes_before[at] > n]
            if not len(at):
                break
            value[at] = value[at] * _POWER + hashed[first[bytes_before[at] - n] + word[at]]
            found = self._find(value[at])
            hit = found < self.count
            used = at[hit]
            to.append(used)
            back.append(first[bytes_before[used] - n - 1] + word[used])
            piece.append(found[hit])
        to = np.concatenate(to)
        order = np.argsort(to, kind="stable")
        to = to[order]
        return Edges(to, np.concatenate(back)[order], np.concatenate(piece)[order], word[to],
                     np.searchsorted(to, np.append(first, len(text))), len(text), first[size] + np.arange(len(size)))

    def _forward(self, edges: Edges, log_p: np.ndarray) -> np.ndarray:
        alpha = np.full(edges.cells, -np.inf)
        alpha[: len(edges.ends)] = 0
        new = np.flatnonzero(np.diff(edges.to, prepend=-1))
        groups = np.searchsorted(new, edges.columns)
        for i in range(1, len(edges.columns) - 1):
            a, b = edges.columns[i : i + 2]
            if a < b:
                begin = new[groups[i] : groups[i + 1]]
                alpha[edges.to[begin]] = np.logaddexp.reduceat(alpha[edges.back[a:b]] + log_p[a:b], begin - a)
        return alpha

    def word_log_p(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probability of each word, summed over its segmentations."""
        out = np.zeros(len(starts))
        order = np.argsort(-lengths, kind="stable")
        for at in range(0, len(order), TOGETHER):
            rows = order[at : at + TOGETHER]
            edges = self._edges(data, starts[rows], lengths[rows])
            out[rows] = self._forward(edges, self.log_p[edges.piece])[edges.ends]
        return out

    def expected(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur so often."""
        total = np.zeros(self.count + 1)
        order = np.argsort(-lengths, kind="stable")
        for at in range(0, len(order), TOGETHER):
            rows = order[at : at + TOGETHER]
            edges = self._edges(data, starts[rows], lengths[rows])
            log_p = self.log_p[edges.piece]
            alpha = self._forward(edges, log_p)
            beta = np.full(edges.cells, -np.inf)
            beta[edges.ends] = 0
            for i in range(len(edges.columns) - 2, 0, -1):
                a, b = edges.columns[i : i + 2]
                back = edges.back[a:b]  # no two alike: a word's pieces differ in length
                beta[back] = np.logaddexp(beta[back], beta[edges.to[a:b]] + log_p[a:b])
            share = np.exp(alpha[edges.back] + log_p + beta[edges.to] - alpha[edges.ends][edges.word])
            total += np.bincount(edges.piece, share * times[rows][edges.word], self.count + 1)
        return total


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for a, b in chunks(texts):
            words = find_words(texts[a:b])
            hashes, at, count = np.unique(word_hashes(words), return_index=True, return_counts=True)
            starts, lengths = words.starts[at], words.lengths[at]
            ends = np.cumsum(lengths)
            data = words.data[np.arange(lengths.sum()) + np.repeat(starts - ends + lengths, lengths)]
            offsets = np.append(0, ends).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)),
                 pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
                 pa.array(count.astype(np.int64))], ["hash", "word", "count"])


def count_words(texts: DataFrame) -> DataFrame:
    """All distinct lower-cased words of a column of texts: (hash, word, count)."""
    found = texts.mapInArrow(_count_words, "hash long, word binary, count long")
    return found.groupBy("hash", "word").agg(F.sum("count").alias("count"))


def learn_pieces(words: DataFrame, pieces: list[bytes], rounds: int = ROUNDS) -> np.ndarray:
    """Fit the piece probabilities to all distinct words and one end.

    Each word counts once however frequent it is, as the pieces have to
    spell new words, which are more like rare ones.
    """
    log_p = None
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], log_p=log_p) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(pieces, log_p), np.zeros(len(pieces) + 1)
            for batch in batches:
                found = find_words([b.decode("utf-8", "replace") for b in batch.column(0).to_pylist()])
                total += lattice.expected(found.data, found.starts, found.lengths, np.ones(len(found.starts)))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "times"])

        times = np.full(len(pieces) + 1, ADDED)
        times[-1] = 1
        rows = words.select("word").mapInArrow(expect, "piece long, times double")
        found = rows.groupBy("piece").agg(F.sum("times").alias("times")).toArrow()  # one row per piece
        times[found["piece"].to_numpy()] += found["times"].to_numpy()
        log_p = np.log(times / times.sum())
    return log_p


def score_texts(docs: DataFrame, held_out: Column, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score all texts with a model learned from those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.  Tokens are the words
    with A-Z lower-cased and one end per text.  ``base_score`` is the log10
    probability by word counts with one added, ``score`` that by the lattice
    with the training words among its pieces.
    A null text is empty and has only its end; rows are scored one by one, so
    repeated rows get equal scores.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).alias("text"))
    training = rows.where("NOT held_out")
    words = stored(count_words(training.select("text")), "words")
    texts = training.count()
    distinct, total, once = words.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0)),
                                      F.count_if(F.col("count") == 1)).first()
    total, distinct = total + texts, distinct + (texts > 0)
    pieces = read_pieces(vocabulary)
    log_p = learn_pieces(words, pieces)
    new = min(max(once / max(total, 1), 1e-6), 1 - 1e-6)
    whole = np.log((1 - new) / max(total, 1))  # of a word seen once

    # Words at least this frequent are few enough for every task to hold.
    level = F.floor(F.log2("count") * 8)
    least, reached = 1 << 62, 0
    for _, first, n in sorted(words.groupBy(level).agg(F.min("count"), F.count("*")).collect(), reverse=True):
        reached += n
        if reached > COMMON_WORDS:
            break
        least = first
    else:
        least = 1
    common = words.where(F.col("count") >= least).select("hash", "count").toArrow().sort_by("hash")
    known, counts = common["hash"].to_numpy(), common["count"].to_numpy()

    end = float(np.logaddexp(whole + np.log(texts), np.log(new) + log_p[-1])) if texts else float(log_p[-1])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, kept = Lattice(pieces, log_p), {}
        for batch in batches:
            texts_here = batch.column(2).to_pylist()
            for a, b in chunks(texts_here):
                found = find_words(texts_here[a:b])
                hashes, at, word = np.unique(word_hashes(found).view(np.int64), return_index=True, return_inverse=True)
                keys = hashes.tolist()
                if len(kept) > KEPT:
                    kept.clear()
                lacking = np.array([k not in kept for k in keys], bool)
                kept.update(zip(hashes[lacking].tolist(), lattice.word_log_p(
                    found.data, found.starts[at[lacking]], found.lengths[at[lacking]]).tolist()))
                spelled = np.array([kept[k] for k in keys]) + np.log(new)
                place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                count = np.where(known[place] == hashes, counts[place], 0) if len(known) else np.zeros(len(hashes), int)
                with np.errstate(divide="ignore"):
                    value = np.logaddexp(whole + np.log(count), spelled)
                n = np.diff(found.first)
                text_of = np.repeat(np.arange(b - a), n)
                add = lambda x: np.bincount(text_of, x[word], b - a).astype(float)
                rare = (count == 0)[word]
                offsets = np.append(0, np.cumsum(np.bincount(text_of[rare], minlength=b - a))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(n.astype(np.int64)),
                     pa.array(add((count > 0).astype(float)).astype(np.int64)), pa.array(add(np.log10(count + 1.0))),
                     pa.array((add(value) + end) / np.log(10)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[word][rare])),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(spelled[word][rare].astype(np.float32)))],
                    ["doc_id", "held_out", "words", "known", "log_counts", "score", "rare", "spelled"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, words long, known long, log_counts double, "
                                    "score double, rare array<long>, spelled array<float>")
    scored = stored(scored.withColumn("row_id", F.monotonically_increasing_id()), "scores")
    rest = words.where(F.col("count") < least).select("hash", "count")
    joined = scored.select("row_id", F.explode(F.arrays_zip("rare", "spelled")).alias("w")).select(
        "row_id", F.col("w.rare").alias("hash"), F.col("w.spelled").alias("spelled")).join(rest, "hash")
    # What the whole word adds to the probability of its spellings.
    gain = F.log1p(F.col("count") * F.exp(F.lit(float(whole)) - F.col("spelled"))) / float(np.log(10))
    joined = joined.groupBy("row_id").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more_counts"),
        F.sum(gain).alias("more_score"))
    none = F.lit(0)
    tokens = F.col("words") + 1
    counted = F.col("log_counts") + F.coalesce("more_counts", none) + F.lit(float(np.log10(texts + 1)))
    return scored.join(joined, "row_id", "left").select(
        "doc_id", "held_out", tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("more_known", none) + F.lit(int(texts > 0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (counted - tokens * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", none)).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the documents table; a seventh of it is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, root, "documents"), held_out, default_tokenizer())
