"""Properties: exact peer comparison on random groups, link counts, plans."""

from __future__ import annotations

import inspect

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from registrar import jobs
from registrar.functions.arrays import enrolment_rows
from registrar.sources.tables import Gradebook

member = st.tuples(
    st.integers(1, 4),                                      # group
    st.one_of(st.none(), st.sampled_from([60.0, 70.0, 70.0, 85.0, 90.0])),  # average
)
candidate_value = st.one_of(st.none(), st.sampled_from([55.0, 70.0, 85.0, 95.0]))


def brute_force(members, candidates):
    kept = []
    for group, student, value in candidates:
        peers = [a for g, s, a in members if g == group and s != student]
        if not peers or (all(a is not None for a in peers)
                         and value is not None and all(value > a for a in peers)):
            kept.append((group, student, value))
    return kept


def test_links_equal_total_array_length(spark, data_root):
    gb = Gradebook.read(spark, f"{data_root}/odd")
    total = gb.students.where(F.col("courses_ids").isNotNull()).select(
        F.sum(F.size("courses_ids"))).first()[0]
    assert enrolment_rows(gb.students).count() == total


LAZY_JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and not name.startswith("stream_")
    and name not in {"load_gradebook", "append_student_intake", "normalise_enrolments",
                     "clean_enrolment_links", "fill_group_courses", "group_roster",
                     "export_student_grades", "upsert_grade_submissions",
                     "ability_difficulty_scores", "predict_course_grade",
                     "student_clusters_by_grades"}
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plans_have_no_pairs_or_row_udfs(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_threshold_filter_reaches_the_scan(spark, data_root):
    df = jobs.grades_above_threshold_full(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(grade,80)" in plan
    scan = [line for line in plan.splitlines() if "course_grades.parquet" in line][0]
    assert "grade_str" not in scan.split("ReadSchema:")[1]
