"""Skew-safe operators against brute force, with one key holding most rows."""

from __future__ import annotations

import datetime as dt
import random
import re

import pandas as pd
from pyspark.sql import functions as F

from registrar.functions import arrays
from registrar.operators.ranking import percent_rank_within, top_k
from registrar.operators.sessions import joined_sessions, sessions
from registrar.plans import checks
from registrar.sources.tables import Gradebook, values_source
from registrar.plans.batches import _by_value
from registrar.session import tasks_for


def _events(spark, seed=5):
    rng = random.Random(seed)
    base = dt.datetime(2026, 9, 1)
    rows = []
    sid = 0
    # Key 1 holds most rows; ties in time and gaps around the 30-minute limit.
    for key, n in ((1, 3000), (2, 40), (3, 1), (4, 200)):
        t = base
        for _ in range(n):
            t = t + dt.timedelta(seconds=rng.choice([0, 60, 1799, 1800, 1801, 7200]))
            sid += 1
            rows.append((key, t, sid, rng.choice(["set", "void"]), rng.randint(0, 100)))
    rng.shuffle(rows)
    schema = "k long, ts timestamp, sid long, action string, grade int"
    return spark.createDataFrame(rows, schema).repartition(16), pd.DataFrame(
        rows, columns=["k", "ts", "sid", "action", "grade"])


def test_sessions_match_brute_force(spark):
    df, pdf = _events(spark)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    got = sessions(df, "k", "ts", 1800, "sid").toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    want = []
    for k, g in pdf.sort_values(["k", "ts", "sid"]).groupby("k"):
        start = prev = None
        n = 0
        for t in g["ts"]:
            if prev is not None and (t - prev).total_seconds() > 1800:
                want.append((k, start, prev, n))
                start, n = None, 0
            start = start or t
            prev, n = t, n + 1
        want.append((k, start, prev, n))
    got_rows = sorted((r.k, r.session_start, r.session_end, r.n_entries) for r in got.itertuples())
    assert got_rows == sorted(want)


def test_rank_ops_match_pandas(spark):
    rng = random.Random(3)
    rows = [(1 if rng.random() < 0.7 else rng.randint(2, 9), rng.randint(0, 20), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "c long, g int, s long")
    pdf = pd.DataFrame(rows, columns=["c", "g", "s"])
    top = top_k(df, "c", "g", 3).toPandas()
    pdf["rank"] = pdf.groupby("c")["g"].rank(method="min", ascending=False).astype(int)
    want = pdf[pdf["rank"] <= 3]
    assert sorted(zip(top.s, top["rank"])) == sorted(zip(want.s, want["rank"]))
    pct = percent_rank_within(df, "c", "g").toPandas()
    n = pdf.groupby("c")["g"].transform("count")
    lower = pdf.groupby("c")["g"].rank(method="min") - 1
    pdf["pct"] = (lower / (n - 1)).where(n > 1, 0.0)
    merged = pct.merge(pdf, on="s", suffixes=("", "_want"))
    assert ((merged.pct - merged.pct_want).abs() < 1e-12).all() and len(merged) == len(pdf)


def test_joined_sessions_of_parts_equal_those_of_all_events(spark):
    # Every third minute in one part and single far events in others: a long
    # session of the first part covers events that lie far apart.
    start = dt.datetime(2024, 1, 1)
    minutes = [(m, 0) for m in range(0, 900, 3)] + [(m, 1) for m in (10, 400, 931, 2000)] + [(m, 2) for m in (910, 2029, 2060)]
    events = spark.createDataFrame(
        [("k", start + dt.timedelta(minutes=m), i, part) for i, (m, part) in enumerate(minutes)],
        "k string, ts timestamp, sid long, part int")
    parts = [sessions(events.where(f"part = {p}"), "k", "ts", 1800, "sid") for p in range(3)]
    got = joined_sessions(parts[0].unionAll(parts[1]).unionAll(parts[2]), "k", 1800).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in sessions(events, "k", "ts", 1800, "sid").collect())
    assert sorted(r["n_entries"] for r in got) == [1, 2, 304]


def _tasks_by_student(df):
    """Tasks that the plan lays rows out for by student."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return int(re.search(r"hashpartitioning\(student_id\S*, (\d+)\), REPARTITION_BY_NUM", plan)[1])


def test_enrolments_are_made_distinct_in_tasks_of_bounded_size(spark, monkeypatch):
    students = spark.range(100).selectExpr("id", "array(1L, 2L, 1L, 9L) AS courses_ids")
    known = spark.createDataFrame([(1,), (2,)], "id long")
    monkeypatch.setattr(arrays, "TASK_STUDENTS", 2)
    found = arrays.valid_enrolments(students, known)
    assert sorted(map(tuple, found.collect())) == [(c, s, c) for c in (1, 2) for s in range(100)]
    assert _tasks_by_student(found) == 50


def test_group_members_are_compared_in_tasks_of_bounded_size(spark, monkeypatch):
    groups = [(1, "one", "1", [*range(99), 500]), (2, "two", "2", None)]
    gb = Gradebook(
        values_source(spark, "courses", []), values_source(spark, "study_groups", groups),
        values_source(spark, "students", [(s, "A", "A", 1 if s else 3, None) for s in range(100)]),
        values_source(spark, "course_grades", []))
    monkeypatch.setattr(checks, "TASK_STUDENTS", 2)
    found = checks.group_membership_mismatches(gb)
    assert sorted(map(tuple, found.collect())) == [(0, 1, "listed_wrongly"), (99, 1, "not_listed"), (500, 1, "listed_wrongly")]
    assert _tasks_by_student(found) == 50


def test_values_of_many_rows_are_compared_in_tasks_of_bounded_size(spark):
    rows = spark.range(5000).selectExpr("id AS student_id", "IF(id < 4900, 1, NULL) AS course_id")
    placed = _by_value(rows, ("student_id", "course_id"), tasks_for(rows, 100))
    tasks = [r[0] for r in placed.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(tasks) == 4900 and max(tasks) < 300
