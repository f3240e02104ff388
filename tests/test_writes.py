"""Jobs that store tables: every rule before any write, ids, clustering."""

from __future__ import annotations

import os
import re
import unicodedata

import pytest
from pyspark.sql import functions as F
from registrar.plans import checks, loading, normalise, reports
from registrar.sources import writers
from registrar.sources.tables import Gradebook, values_source
from tests.conftest import assert_same_bag, duck_rows
from tests.seed import COURSES, GRADES, STUDENTS, seed_gradebook


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_normalise_seed_writes_link_tables(spark, out_dir):
    gb = seed_gradebook(spark)
    outcome = normalise.normalise_enrolments(gb, out_dir)
    assert outcome.written and outcome.passed
    assert sorted(rows(outcome.links)) == [
        (1, 1, 1), (2, 1, 2), (3, 2, 2), (4, 2, 3), (5, 3, 1), (6, 3, 3)]
    assert spark.read.parquet(f"{out_dir}/group_courses.parquet").count() == 0
    assert "courses_ids" not in spark.read.parquet(f"{out_dir}/students.parquet").columns
    assert "students_ids" not in spark.read.parquet(f"{out_dir}/study_groups.parquet").columns
    # The reports read the normalised tables and give the same answers.
    after = Gradebook.read(spark, out_dir)
    for report in (reports.student_grades, reports.group_average_grade, reports.course_max_grade,
                   reports.course_enrolment_count, reports.grades_above_all_peers):
        expected = sorted(rows(report(gb)))
        assert expected and sorted(rows(report(after))) == expected


def test_normalise_rejects_without_writing(spark, out_dir):
    cases = {
        "repeat": dict(students=[(3, "Alice", "Johnson", 2, [1, 1]) if s[0] == 3 else s for s in STUDENTS]),
        "unknown": dict(students=[(3, "Alice", "Johnson", 2, [99]) if s[0] == 3 else s for s in STUDENTS]),
        "name": dict(courses=COURSES + [(4, "Math", True, 0, 100)]),
    }
    for label, change in cases.items():
        target = os.path.join(out_dir, label)
        outcome = normalise.normalise_enrolments(seed_gradebook(spark, **change), target)
        assert not outcome.written
        assert not os.path.exists(os.path.join(target, "student_courses.parquet"))
        assert os.path.exists(os.path.join(target, "rejected"))
    nulls = seed_gradebook(spark, students=[
        (3, "Alice", "Johnson", 2, [1, None, None]) if s[0] == 3 else s for s in STUDENTS])
    outcome = normalise.normalise_enrolments(nulls, os.path.join(out_dir, "nulls"))
    assert outcome.written and outcome.links.count() == 7


def test_load_writes_only_clean_tables(spark, out_dir, data_root):
    # A grade_str of 10 letters plus trailing spaces passes and is cut.
    grades = GRADES + [(2, 3, 75, "ABCDEFGHIJ   ")]
    outcome = loading.load_gradebook(seed_gradebook(spark, grades=grades), out_dir)
    assert outcome.rejected == [] and set(outcome.written) == {
        "courses", "study_groups", "students", "course_grades"}
    stored = spark.read.parquet(f"{out_dir}/course_grades.parquet")
    assert stored.where(F.col("grade_str") == "ABCDEFGHIJ").count() == 1
    bad = seed_gradebook(spark, grades=GRADES + [(1, 1, 50, "C")],
                         students=[(1, None, "Doe", 1, [1, 2])] + STUDENTS[1:])
    outcome = loading.load_gradebook(bad, os.path.join(out_dir, "bad"))
    assert set(outcome.rejected) == {"course_grades", "students"}
    assert not os.path.exists(os.path.join(out_dir, "bad", "students.parquet"))
    assert os.path.exists(os.path.join(out_dir, "bad", "courses.parquet"))
    counts = {(t, r, c): v for t, r, c, v in rows(outcome.violations)}
    assert counts[("course_grades", "primary_key", "student_id,course_id")] == 2
    assert counts[("students", "not_null", "first_name")] == 1
    # On the real tables every rule is counted as DuckDB counts it.
    root = f"{data_root}/odd"
    assert_same_bag(
        rows(checks.rule_violation_counts(Gradebook.read(spark, root))),
        duck_rows(checks.RULE_VIOLATION_COUNTS_SQL, root),
    )


def test_intake_rejects_whole_batches_and_numbers_from_max_id(spark, out_dir):
    gb = seed_gradebook(spark)
    lines = [
        (1, 10, "Ann", "Lee", 1, [1]),
        (2, 10, "Bo", "Ray" + " " * 60, None, None),
        (3, 20, None, "Kim", 1, [2]),
        (4, 20, "Cy", "Orr", 2, [3]),
        (5, 30, "Di", "Ng", 99, [1]),
        (6, 40, "Ed", "X" * 51, 2, [1]),
        (7, 50, "Fay", "Poe", 2, [1, 1, None]),
    ]
    intake = values_source(spark, "student_intake", lines)
    outcome = loading.append_student_intake(intake, gb, out_dir)
    got = sorted(rows(outcome.accepted.select("intake_id", "id", "last_name")))
    assert got == [(1, 4, "Lee"), (2, 5, "Ray" + " " * 47), (7, 6, "Poe")]
    rejected = {(b, r) for b, r, _ in rows(outcome.rejected_batches)}
    assert rejected == {(20, "first_name_missing"), (30, "unknown_group"), (40, "last_name_too_long")}
    stored = spark.read.parquet(f"{out_dir}/students.parquet")
    assert sorted(r[0] for r in rows(stored.select("id"))) == [1, 2, 3, 4, 5, 6]
    # The same lines again change nothing; new ones follow the stored ids.
    again = loading.append_student_intake(intake, gb, out_dir).accepted
    assert sorted(rows(again.select("intake_id", "id"))) == [(1, 4), (2, 5), (7, 6)]
    more = values_source(spark, "student_intake", [(8, 60, "Gus", "Roe", 1, [2])])
    assert rows(loading.append_student_intake(more, gb, out_dir).accepted.select("intake_id", "id")) == [(8, 7)]
    stored = spark.read.parquet(f"{out_dir}/students.parquet")
    assert sorted(r[0] for r in rows(stored.select("id"))) == [1, 2, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("recorded", [False, True])
def test_intake_stopped_around_its_record_keeps_ids(spark, out_dir, monkeypatch, recorded):
    # Made-up intake lines for the test.
    gb = seed_gradebook(spark)
    first = values_source(spark, "student_intake", [(1, 10, "Ann", "Lee", 1, [1])])
    second = values_source(spark, "student_intake", [(k, 20, "Bo", f"Ray{k}", 1, [1]) for k in (2, 3)])
    loading.append_student_intake(first, gb, out_dir)
    publish = loading.releases.publish

    def stopping(*args):
        if recorded:
            publish(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(loading.releases, "publish", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        loading.append_student_intake(second, gb, out_dir)
    monkeypatch.undo()
    for lines, ids in ((second, [(2, 5), (3, 6)]), (first, [(1, 4)])):
        accepted = loading.append_student_intake(lines, gb, out_dir).accepted
        assert sorted(rows(accepted.select("intake_id", "id"))) == ids
    stored = spark.read.parquet(f"{out_dir}/students.parquet")
    assert sorted(r[0] for r in rows(stored.select("id"))) == [1, 2, 3, 4, 5, 6]


def test_group_roster_reads_one_bucket(spark, data_root, out_dir):
    gb = Gradebook.read(spark, f"{data_root}/sf0.01")
    path = writers.write_clustered_by_group(gb.students, f"{out_dir}/students")
    roster = normalise.group_roster(spark, path, 1)
    plan = roster._jdf.queryExecution().executedPlan().toString()
    # The bucket of group 1 is folded to a literal partition filter.
    assert re.search(r"PartitionFilters: \[.*\(group_bucket#\d+ = \d+\)\]", plan)
    roster.collect()
    scan = roster._jdf.queryExecution().executedPlan().collectLeaves().head()
    files_read = scan.metrics().apply("numFiles").value()
    all_files = len(spark.read.parquet(path).inputFiles())
    assert 0 < files_read < all_files / 8
    assert_same_bag(rows(roster), duck_rows(normalise.GROUP_ROSTER_SQL, f"{data_root}/sf0.01"))


def test_export_replaces_earlier_output(spark, data_root, out_dir):
    gb = Gradebook.read(spark, f"{data_root}/sf0.001")
    path = f"{out_dir}/export"
    writers.write_export(reports.grade_listing(gb).limit(5), path)
    writers.write_export(reports.grade_listing(gb), path)
    assert_same_bag(rows(spark.read.parquet(path)),
                    duck_rows(reports.GRADE_LISTING_SQL, f"{data_root}/sf0.001"))
    # A folder the export did not make is never replaced, nor is any table.
    foreign = f"{out_dir}/foreign"
    writers.write_table(gb.courses, foreign)
    with pytest.raises(FileExistsError):
        writers.write_export(reports.grade_listing(gb), foreign)
    with pytest.raises(Exception):
        writers.write_table(gb.courses, foreign)
    assert spark.read.parquet(foreign).count() == gb.courses.count()


def test_course_name_clusters(spark, data_root):
    gb = Gradebook.read(spark, f"{data_root}/odd")
    got = {n: (ids, k) for n, ids, k in rows(checks.course_name_clusters(gb))}
    groups = {}
    for cid, name in rows(gb.courses.select("id", "name")):
        if name is not None:
            key = " ".join(unicodedata.normalize("NFC", name).split()).lower()
            groups.setdefault(key, []).append(cid)
    expected = {k: (sorted(v), len(v)) for k, v in groups.items() if len(v) > 1}
    assert got == expected
    # Case and blank changes do not change the clusters.
    shouted = gb.courses.withColumn("name", F.upper(F.concat(F.lit("  "), "name")))
    again = {n for n, _, _ in rows(checks.course_name_clusters(
        Gradebook(shouted, gb.study_groups, gb.students, gb.course_grades)))}
    assert again == set(expected)


def test_stored_links_are_numbered_without_gaps(spark, data_root, out_dir):
    gb = Gradebook.read(spark, f"{data_root}/odd")
    for build, store, key in (
        (normalise.clean_enrolment_links, normalise.store_clean_links, ["student_id", "course_id"]),
        (normalise.group_course_links, normalise.store_group_courses, ["group_id", "course_id"]),
    ):
        path = f"{out_dir}/{store.__name__}"
        returned = store(build(gb), path)
        stored = rows(spark.read.parquet(path).select("id", *key))
        assert sorted(r[0] for r in stored) == list(range(1, len(stored) + 1))
        assert_same_bag(stored, rows(returned.select("id", *key)))
        assert len({r[1:] for r in stored}) == len(stored) > 0


def test_rule_edge_cases_on_the_seed(spark, out_dir):
    # A NULL course in a grade key and an 11-letter grade_str are violations;
    # 10 letters followed by spaces are not.
    grades = GRADES + [(2, None, 70, "B"), (3, 2, 75, "ABCDEFGHIJK"), (2, 1, 75, "ABCDEFGHIJ  ")]
    counts = {(t, r, c): v for t, r, c, v in rows(
        checks.rule_violation_counts(seed_gradebook(spark, grades=grades)))}
    assert counts[("course_grades", "primary_key", "student_id,course_id")] == 1
    assert counts[("course_grades", "max_length", "grade_str")] == 1
    assert sum(counts.values()) == 2
    orphan = seed_gradebook(spark, students=STUDENTS + [(4, "Bo", "Li", 7, [1])])
    counts = {(t, r, c): v for t, r, c, v in rows(checks.rule_violation_counts(orphan))}
    assert counts[("students", "foreign_key", "group_id")] == 1


def test_normalise_on_odd_tables_numbers_every_element(spark, data_root, out_dir):
    gb = Gradebook.read(spark, f"{data_root}/odd")
    outcome = normalise.normalise_enrolments(gb, out_dir)
    ids = sorted(r[0] for r in rows(outcome.links.select("id")))
    total = gb.students.where(F.col("courses_ids").isNotNull()).select(
        F.sum(F.size("courses_ids"))).first()[0]
    assert ids == list(range(1, total + 1))
    assert not outcome.passed and not outcome.written
    assert sorted(os.listdir(out_dir)) == ["rejected"]
    assert outcome.repeated_pairs > 0 and outcome.unknown_courses > 0 and outcome.repeated_names > 0


def test_dropping_an_unknown_column_is_an_error(spark):
    from registrar.sources.tables import drop_columns

    students = seed_gradebook(spark).students
    assert "courses_ids" not in drop_columns(students, "courses_ids").columns
    with pytest.raises(ValueError):
        drop_columns(students, "course_ids")


def test_roster_by_name_prunes_to_the_chosen_groups(spark, data_root, out_dir):
    root = f"{data_root}/sf0.01"
    gb = Gradebook.read(spark, root)
    path = writers.write_clustered_by_group(gb.students, f"{out_dir}/students")
    name = gb.study_groups.where("id = 1").select("full_name").first()[0]
    roster = normalise.group_roster_by_name(spark, path, gb.study_groups, name)
    assert_same_bag(rows(roster), duck_rows(normalise.GROUP_ROSTER_BY_NAME_SQL, root))
    roster.collect()
    plan = roster._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruningexpression" in plan.lower()
