import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from registrar.llm import lattice_scores as module
from registrar.llm.common import find_words
from registrar.llm.lattice_scores import Lattice, document_scores, read_pieces, score_texts
from registrar.llm.tokens import default_tokenizer
from tests.llm.samples import ODD, documents


def spelled(word, p):
    """Probability of a word by listing all segmentations."""
    return 1.0 if not word else sum(p[word[:n]] * spelled(word[n:], p) for n in range(1, len(word) + 1) if word[:n] in p)


def test_lattice_sums_all_segmentations():
    pieces = sorted([b" ", b"a", b"b", b"ab", b" a", b"ba", b"aba", b" ab", b"ba" * 9])
    chance = np.arange(1, 11) / 55
    p, lattice = dict(zip(pieces, chance)), Lattice(pieces, np.log(chance))
    words = ["a", "b", "abab", "ababbaba", "baba" * 5, "c"]
    found = find_words([" ".join(words)])
    got = np.exp(lattice.word_log_p(found.data, found.starts, found.lengths))
    assert got == pytest.approx([spelled(b" " + w.encode(), p) for w in words])
    times = np.array([1.0, 2, 3, 4, 5, 0])
    expected = lattice.expected(found.data[:-2], found.starts[:5], found.lengths[:5], times[:5])
    # Every byte of every word, and its blank, is in one piece.
    assert (expected[:-1] * [len(x) for x in pieces]).sum() == pytest.approx(((found.lengths[:5] + 1) * times[:5]).sum())


@pytest.mark.parametrize("common", [1 << 20, 500])
def test_base_scores_and_held_out_texts(spark, data_root, monkeypatch, common):
    monkeypatch.setattr(module, "COMMON_WORDS", common)
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    tokens = {d: [w for w in lower(t).replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w] + [None] for d, t in docs}
    count = Counter(w for d, t in tokens.items() if not held(d) for w in t)
    total, kinds = sum(count.values()), len(count)
    rows = document_scores(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(docs)
    for r in rows:
        t = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(t), sum(count[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in t))
        assert r.score < 0
    if common == 500:  # joined and held counts give the same scores
        monkeypatch.setattr(module, "COMMON_WORDS", 1 << 20)
        other = {r.doc_id: r.score for r in document_scores(spark, f"{data_root}/sf0.01").collect()}
        assert all(r.score == pytest.approx(other[r.doc_id], rel=1e-5) for r in rows)


def test_long_pieces_and_words():
    pieces = read_pieces(default_tokenizer())
    assert max(map(len, pieces)) > 12
    lattice = Lattice(pieces)
    found = find_words(["-" * 64 + " " + "x-" * 32, "ab" * 25_000])
    line, other, long = lattice.word_log_p(found.data, found.starts, found.lengths)
    assert line > other > long > -np.inf  # one piece spells a line of dashes


def test_odd_rows(spark):
    docs = documents(spark, ODD, ids=[None, 1, 1, *range(3, 10)])
    rows = score_texts(docs, F.col("doc_id") == 3, default_tokenizer()).collect()
    assert len(rows) == 10 and all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (None, 1)} == {1}
    assert score_texts(docs.limit(0), F.lit(False), default_tokenizer()).count() == 0
    assert score_texts(docs, F.lit(True), default_tokenizer()).count() == 10  # nothing to learn from
    assert b" " in read_pieces(default_tokenizer())
