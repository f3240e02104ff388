"""The seven reports: a small seed gradebook, edge cases and DuckDB."""

from __future__ import annotations

import pytest
from registrar.plans import reports
from registrar.sources.tables import Gradebook
from tests.conftest import as_bag, assert_same_bag, duck_rows
from tests.seed import GRADES, GROUPS, STUDENTS, replace_grade, seed_gradebook


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_seed_reports(spark):
    gb = seed_gradebook(spark)
    assert_same_bag(
        rows(reports.student_grades(gb)),
        [("John", "Doe", "Math", 85), ("John", "Doe", "Science", 70),
         ("Jane", "Smith", "Science", 90), ("Alice", "Johnson", "Math", 60),
         ("Alice", "Johnson", "History", 80)],
    )
    assert_same_bag(
        rows(reports.grades_above_threshold(gb)),
        [("John", "Doe", "Math", 85), ("Jane", "Smith", "Science", 90)],
    )
    assert_same_bag(
        rows(reports.group_average_grade(gb)),
        [("Computer Science 101", 245 / 3), ("Mathematics 201", 70.0)],
    )
    assert_same_bag(
        rows(reports.course_max_grade(gb)), [("Math", 85), ("Science", 90), ("History", 80)]
    )
    assert_same_bag(
        rows(reports.course_enrolment_count(gb)), [("Math", 2), ("Science", 2), ("History", 2)]
    )
    assert_same_bag(
        rows(reports.course_average_grade(gb)),
        [("Math", 72.5), ("Science", 80.0), ("History", 80.0)],
    )
    got = rows(reports.grades_above_all_peers(gb))
    assert sorted(got[:2]) == [("Alice", "Johnson", "History"), ("Alice", "Johnson", "Math")]
    assert got[2:] == [("Jane", "Smith", "Science")]


@pytest.mark.parametrize(
    "change, expected",
    [
        # A tie loses: John's 85 does not beat Jane's 85.
        (dict(grades=replace_grade(GRADES, 2, 2, 85)),
         {("Alice", "Johnson", "History"), ("Alice", "Johnson", "Math"), ("Jane", "Smith", "Science")}),
        # Single grades are compared, not the student's mean.
        (dict(grades=replace_grade(GRADES, 2, 2, 80)),
         {("Alice", "Johnson", "History"), ("Alice", "Johnson", "Math"),
          ("Jane", "Smith", "Science"), ("John", "Doe", "Math")}),
        # A peer whose grades are all NULL blocks everyone else in the group.
        (dict(grades=replace_grade(GRADES, 2, 2, None)),
         {("Alice", "Johnson", "History"), ("Alice", "Johnson", "Math")}),
        # A student without peers is kept even with NULL grades.
        (dict(grades=replace_grade(replace_grade(GRADES, 3, 1, None), 3, 3, None)),
         {("Alice", "Johnson", "History"), ("Alice", "Johnson", "Math"), ("Jane", "Smith", "Science")}),
        # A peer without grade rows is ignored.
        (dict(students=STUDENTS + [(4, "Bob", "Lee", 2, [1])]),
         {("Alice", "Johnson", "History"), ("Alice", "Johnson", "Math"), ("Jane", "Smith", "Science")}),
        # Students without a group never appear, and stop being peers.
        (dict(students=[(2, "Jane", "Smith", None, [2, 3]) if s[0] == 2 else s for s in STUDENTS]),
         {("Alice", "Johnson", "History"), ("Alice", "Johnson", "Math"),
          ("John", "Doe", "Math"), ("John", "Doe", "Science")}),
        # A grade without enrolment counts for the peer average only.
        (dict(grades=replace_grade(GRADES, 2, 2, 80) + [(1, 3, 100, "A")]),
         {("Alice", "Johnson", "History"), ("Alice", "Johnson", "Math"), ("John", "Doe", "Math")}),
        # Alice without courses.
        (dict(students=[(3, "Alice", "Johnson", 2, None) if s[0] == 3 else s for s in STUDENTS]),
         {("Jane", "Smith", "Science")}),
    ],
)
def test_peer_edge_cases(spark, change, expected):
    gb = seed_gradebook(spark, **change)
    got = rows(reports.grades_above_all_peers(gb))
    assert set(got) == expected and len(got) == len(expected)


def test_null_and_shared_names(spark):
    nulls = seed_gradebook(spark, grades=replace_grade(
        replace_grade(GRADES, 3, 1, None), 3, 3, None))
    assert dict(rows(reports.group_average_grade(nulls)))["Mathematics 201"] is None
    assert dict(rows(reports.course_max_grade(nulls)))["History"] is None
    shared = seed_gradebook(spark, groups=[(g, "Same", s, a) for g, _, s, a in GROUPS])
    assert rows(reports.group_average_grade(shared)) == [("Same", 77.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_duckdb(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    gb = Gradebook.read(spark, root)
    cases = [
        (reports.grades_above_threshold(gb, limit=None), reports.GRADES_ABOVE_THRESHOLD_FULL_SQL),
        (reports.group_average_grade(gb, limit=None), reports.GROUP_AVERAGE_GRADE_FULL_SQL),
        (reports.group_average_grade(gb), reports.GROUP_AVERAGE_GRADE_FIRST_TEN_SQL),
        (reports.course_max_grade(gb, limit=None), reports.COURSE_MAX_GRADE_FULL_SQL),
        (reports.course_max_grade(gb), reports.COURSE_MAX_GRADE_FIRST_TEN_SQL),
        (reports.course_average_grade(gb), reports.COURSE_AVERAGE_GRADE_SQL),
        (reports.course_enrolment_count(gb), reports.COURSE_ENROLMENT_COUNT_SQL),
    ]
    for df, sql in cases:
        assert_same_bag(rows(df), duck_rows(sql, root))


def test_limited_listings_are_sub_multisets(spark, data_root):
    gb = Gradebook.read(spark, f"{data_root}/sf0.01")
    full = as_bag(duck_rows(reports.GRADE_LISTING_SQL, f"{data_root}/sf0.01"))
    for df in (reports.student_grades(gb), reports.grades_above_threshold(gb)):
        got = as_bag(rows(df))
        assert sum(got.values()) == 10
        assert not got - full


def test_peer_order_is_by_name_nulls_last(spark, data_root):
    gb = Gradebook.read(spark, f"{data_root}/odd")
    got = rows(reports.grades_above_all_peers(gb))
    keys = [(r[0] is None, r[0] or "", r[1] is None, r[1] or "") for r in got]
    assert keys == sorted(keys)
