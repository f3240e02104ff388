"""Repairing and appending: what is stored, and what a stop or a re-run leaves."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from registrar.operators.claims import refused_claims
from registrar.plans.batches import append_gradebook_batches, stored_rows
from registrar.sources.releases import latest, publish, releases
from registrar.sources.schemas import SCHEMAS
from registrar.sources.tables import  values_source
from tests.seed import COURSES, GROUPS, STUDENTS


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_stop_leaves_the_earlier_release_whole(spark, out_dir):
    first = publish(spark, out_dir, {"courses": values_source(spark, "courses", COURSES)})
    broken = values_source(spark, "courses", COURSES).selectExpr("raise_error('stopped') AS id")
    with pytest.raises(Exception, match="stopped"):
        publish(spark, out_dir, {"students": values_source(spark, "students", STUDENTS), "courses": broken})
    assert releases(spark, out_dir) == [first] and latest(spark, out_dir) == first
    third = publish(spark, out_dir, {"courses": values_source(spark, "courses", COURSES[:1])})
    assert latest(spark, out_dir) == third and latest(spark, f"{out_dir}/none") == f"{out_dir}/none"


def test_claims_equal_going_through_batches_one_by_one(spark):
    draw = random.Random(4)
    claims = {(draw.randrange(80), draw.randrange(60)) for _ in range(200)} | {(b, 99) for b in range(40, 80)}
    taken, want = set(), set()
    for batch in range(80):
        own = {v for b, v in claims if b == batch}
        if own & taken:
            want |= {batch}
        else:
            taken |= own
    got = refused_claims(spark.createDataFrame(sorted(claims), "batch long, value long"))
    assert {r.batch for r in got.collect()} == want


def test_batches_follow_earlier_ones_and_are_appended_once(spark, out_dir):
    def table(name, rows):
        schema = StructType([StructField("batch_id", LongType()), *SCHEMAS[name].fields])
        return spark.createDataFrame(rows, schema)

    students = values_source(spark, "students", STUDENTS)
    batches = {
        "courses": table("courses", [
            (1, 1, "Math", True, 0, 9), (2, 2, "Math", True, 0, 9), (2, 3, "Art", True, 0, 9), (3, 4, "Art", True, 0, 9),
            (4, 5, "Law", True, 0, 9), (4, 6, None, True, 0, 9), (5, 7, "Law", None, 0, 9)]),
        "study_groups": table("study_groups", [(1, *GROUPS[0]), (2, *GROUPS[1]), (2, 9, "x" * 101, "x", [])]),
        "course_grades": table("course_grades", [(1, 1, 1, 5, "A"), (2, 2, 2, 5, "A"), (3, 3, 4, 5, "A"), (3, 3, 4, 5, "A"), (4, 8, 1, 5, "A")]),
    }
    want = [
        ("course_grades", 1, 1, True, []), ("course_grades", 2, 1, False, ["foreign_key"]),
        ("course_grades", 3, 2, False, ["primary_key"]), ("course_grades", 4, 1, False, ["foreign_key"]),
        ("courses", 1, 1, True, []), ("courses", 2, 2, False, ["unique_course_name"]), ("courses", 3, 1, True, []),
        ("courses", 4, 2, False, ["not_null"]), ("courses", 5, 1, False, ["not_null"]),
        ("study_groups", 1, 1, True, []), ("study_groups", 2, 2, False, ["max_length"])]
    for _ in range(2):  # the second run changes nothing
        assert rows(append_gradebook_batches(students, batches, out_dir)) == want
        assert rows(stored_rows(spark, out_dir, "courses").select("id")) == [(1,), (4,)]
        assert len(releases(spark, out_dir)) == 1
    batches["courses"] = table("courses", [(6, 8, "Art", True, 0, 9), (7, 9, "Law", True, 0, 9)])
    got = rows(append_gradebook_batches(students, batches, out_dir))
    assert ("courses", 6, 1, False, ["unique_course_name"]) in got and ("courses", 7, 1, True, []) in got
