"""Names one edit apart and exam slots, compared with plain loops."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from registrar import jobs
from registrar.operators.colouring import greedy_colours
from registrar.operators.names import similar_names
from registrar.sources.tables import Gradebook, read_table


def edits(a, b):
    """0 or 1 edit by the definition, else 2."""
    if a == b:
        return 0
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else 2
    return 1 if any(long[:i] + long[i + 1:] == short for i in range(len(long))) else 2


def test_similar_names_equal_comparing_all(spark):
    draw = random.Random(2)
    names = lambda n: {"".join(draw.choice("abé𝄞") for _ in range(draw.randint(0, 5))) for _ in range(n)}
    left, right = names(120), names(120)
    frame = lambda side: spark.createDataFrame([(n,) for n in [*side, *side, None]], "name string")
    got = sorted(tuple(r) for r in similar_names(frame(left), frame(right)).collect())
    assert got == sorted((a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= 1)


def assert_right_slots(slots, clashes):
    near = {c: set() for c in slots}
    for a, b in clashes:
        near[a].add(slots[b])
        near[b].add(slots[a])
    for course, slot in slots.items():
        assert slot not in near[course] and set(range(1, slot)) <= near[course]


@pytest.mark.parametrize("share, block", [(0.04, 7), (0.5, 16), (1.0, 9), (0.0, 9)])
def test_colours_keep_both_laws(spark, share, block):
    draw = random.Random(block)
    edges = [e for e in combinations(range(60), 2) if draw.random() < share]
    nodes = spark.range(60).selectExpr("id", "hash(id) AS place")
    got = greedy_colours(nodes, spark.createDataFrame(edges, "a long, b long"), ["place", "id"], block)
    slots = {r.id: r.colour for r in got.collect()}
    assert len(slots) == 60
    assert_right_slots(slots, edges)


def test_colouring_reads_each_edge_in_one_turn_only(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("registrar.operators.colouring.scratch_path", lambda spark, label: f"{tmp_path}/{label}")
    edges = [(a, b) for a, b in combinations(range(40), 2) if (a * b) % 3 == 1]
    greedy_colours(spark.range(40), spark.createDataFrame(edges, "a long, b long"), ["id"], 8)
    stored = spark.read.parquet(f"{tmp_path}/colours/edges").collect()
    assert sorted((r.earlier, r.node, r.block) for r in stored) == sorted((a, b, b // 8) for a, b in edges)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_timetable_keeps_both_laws(spark, data_root, scale):
    gb = Gradebook.read(spark, f"{data_root}/{scale}")
    exams = {r.id for r in gb.courses.collect() if r.is_exam}
    taken = {}
    for r in gb.students.collect():
        taken.setdefault(r.id, set()).update(exams.intersection(r.courses_ids or []))
    got = jobs.exam_timetable(spark, f"{data_root}/{scale}").collect()
    assert sorted(r.course_id for r in got) == sorted(exams)
    assert_right_slots({r.course_id: r.slot for r in got}, {e for s in taken.values() for e in combinations(s, 2)})
    assert all(r.n_students == sum(r.course_id in s for s in taken.values()) for r in got)


def test_entries_of_names_are_never_sent_whole_to_every_task(spark):
    # Made-up names for the test.
    people = spark.createDataFrame([("ana lim",), ("ana lin",)], "name string")
    found = similar_names(people, people.where("name = 'ana lin'"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in found.collect()) == [("ana lim", "ana lin", 1), ("ana lin", "ana lin", 0)]
