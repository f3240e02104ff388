"""Sketches and models: error bounds, brute force and exact solutions."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pytest

from registrar.functions.minhash import band_keys_of
from registrar.operators.similarity import similar_members, similar_set_pairs
from registrar.plans import courses
from registrar.sources.tables import Gradebook
from tests.conftest import duck_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def small(spark, data_root):
    return Gradebook.read(spark, f"{data_root}/sf0.01"), f"{data_root}/sf0.01"


def test_distinct_students_sketch_within_bound(small):
    gb, root = small
    exact = dict(duck_rows(
        "SELECT course_id, COUNT(DISTINCT student_id) FROM course_grades "
        "WHERE course_id IS NOT NULL GROUP BY 1", root))
    got = dict(rows(courses.distinct_students_per_course_approx(gb)))
    assert got.keys() == exact.keys()
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_quartiles_within_rank_bound(small):
    gb, root = small
    values = {c: sorted(v) for c, v in duck_rows(
        "SELECT course_id, list(grade) FROM course_grades WHERE grade IS NOT NULL "
        "AND course_id IN (SELECT id FROM courses) GROUP BY 1", root)}
    got = rows(courses.course_grade_percentiles_approx(gb))
    assert {r[0] for r in got} == values.keys()
    for course_id, p25, p50, p75, n in got:
        vs = values[course_id]
        assert n == len(vs)
        for q, v in ((0.25, p25), (0.5, p50), (0.75, p75)):
            ranks = [k for k in range(1, n + 1) if vs[k - 1] == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_similar_members_on_made_up_sets(spark):
    # Made-up sets for the test: many identical sets, near copies and noise.
    data = [(i, [1, 2, 3, 4, 5]) for i in range(1, 41)]
    data += [(100 + i, [1, 2, 3, 4, 5, 6 + i]) for i in range(10)]
    data += [(200 + i, [10 * i + 7, 10 * i + 8, 10 * i + 9]) for i in range(10)]
    df = spark.createDataFrame(data, "id long, s array<long>")
    got = {(a, b): j for a, b, j in rows(similar_members(df, "id", "s", 0.7))}
    expected = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(data), 2):
        j = len(set(sa) & set(sb)) / len(set(sa) | set(sb))
        if j >= 0.7:
            expected[(a, b)] = j
    assert got.keys() <= expected.keys()
    assert sum(p in got for p, j in expected.items() if j >= 0.8) >= 0.95 * sum(
        1 for j in expected.values() if j >= 0.8)


def test_common_element_does_not_gather_sets(spark):
    # Made-up sets for the test: every set holds course 1 plus two rare courses.
    data = [(i, [1, 100000 + 2 * i, 100001 + 2 * i]) for i in range(20000)]
    buckets = Counter(
        (b, k) for keys in band_keys_of([s for _, s in data]) for b, k in enumerate(keys)
        if k is not None
    )
    assert max(buckets.values()) <= 3
    df = spark.createDataFrame(data, "id long, s array<long>")
    assert rows(similar_members(df, "id", "s", 0.7)) == []


def test_band_keys_follow_jaccard():
    base = list(range(1, 41))
    near = base[:-4] + [101, 102, 103, 104]          # J = 36/44
    far = base[:10] + list(range(201, 231))          # J = 10/70
    keys = band_keys_of([base, near, far, base[::-1]])
    assert keys[0] == keys[3]                        # order does not matter
    assert any(a == b for a, b in zip(keys[0], keys[1]))
    assert not any(a == b for a, b in zip(keys[0], keys[2]))


def test_sets_are_never_sent_whole_to_every_task(spark):
    # Small files of sets grow a lot when hashed, so their size can't tell.
    sets = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [1, 2, 3, 4, 5])], "set_id long, s array<long>")
    pairs = similar_set_pairs(sets, "s", 0.7)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert rows(pairs) == [(1, 2, 0.8)]
