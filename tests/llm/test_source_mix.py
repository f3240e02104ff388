from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from registrar.llm.source_mix import apportion, document_mix, mix_documents, mix_sources, targets
from tests.llm.samples import ODD, documents, words


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8), st.integers(0, 60))
def test_quotas_follow_the_highest_quotients(weights, seats):
    quota = [0] * len(weights)
    for _ in range(seats):
        quota[max(range(len(weights)), key=lambda i: (Fraction(weights[i], 2 * quota[i] + 1), -i))] += 1
    got = apportion(np.array(weights), seats)
    assert got.sum() == seats
    # Equal quotients may go to either, so compare the quotients that won.
    won = lambda q: sorted(Fraction(w, 2 * k + 1) for w, n in zip(weights, q) for k in range(n))
    assert won(quota) == won(got.tolist())


def test_targets_stop_at_twice_the_size():
    got = targets([100, 100, 100], [5, 2, 1])
    assert got[0] == 200 and got[1] == pytest.approx(500 / 3) and got[2] == pytest.approx(250 / 3)
    assert sum(targets([10, 0, 3], [5, 2, 1])) == pytest.approx(19.5)


def test_each_source_comes_near_its_target(spark, data_root):
    rows = document_mix(spark, f"{data_root}/sf0.01").collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[docs[r.doc_id].source] += r.taken
        target[docs[r.doc_id].source] = r.target
    assert len(rows) == len(docs)
    assert all(abs(taken[s] - target[s]) <= 64 for s in target)
    assert sorted(rows) == sorted(document_mix(spark, f"{data_root}/sf0.01").collect())


def test_mixed_texts_hold_the_words_taken(spark):
    texts = [" " * (i % 3) + "\n ".join(words(i, 40 + i)) + " " for i in range(60)]
    docs = documents(spark, texts, sources=["a", "b", None] * 20)
    plan = {r.row.doc_id: r for r in mix_sources(docs).collect()}
    got = Counter()
    for r in mix_documents(spark, docs, "").collect():
        got[r.doc_id] += len(r.text.split())
        assert r.text.strip() in texts[r.doc_id] and r.n_chars == len(r.text)
    assert {i: r.taken for i, r in plan.items() if r.taken} == dict(got)


def test_odd_rows(spark):
    docs = documents(spark, ODD, ids=[None, 1, 1, *range(3, 10)], sources=[None, "", "b", "é", "b", None, "a", "a", "z", "z"])
    rows = mix_sources(docs).collect()
    assert len(rows) == 10 and all(r.taken <= 2 * r.size for r in rows)
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_documents(spark, docs, "").columns == docs.columns
