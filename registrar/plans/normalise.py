"""Normalising the course arrays into link tables.

The raw schema keeps each student's courses in an array and each
group's members in another.  Normalisation turns the course arrays into a
``student_courses`` link table, checks it and the course-name rule, then
stores the gradebook without the arrays and with students clustered by
group.  Every rule is evaluated before the first write; when one fails
nothing is stored except the list of violations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.arrays import enrolment_rows, valid_enrolments
from registrar.operators import integrity
from registrar.operators.keys import dense_ids
from registrar.sources import schemas, writers
from registrar.sources.tables import Gradebook, drop_columns, table_path


def enrolment_links(gb: Gradebook) -> DataFrame:
    """One link row per element of every course array, numbered 1..N.

    Null and repeated elements stay (a null element gives a null course);
    ids follow student id and array position.
    """
    rows = enrolment_rows(gb.students)
    numbered = dense_ids(rows, ["student_id", "position"])
    return numbered.select("id", "student_id", "course_id")


@dataclass
class NormaliseOutcome:
    """The link rows, the size of each rule's violations, and whether the
    normalised gradebook was stored."""

    links: DataFrame
    repeated_pairs: int
    unknown_courses: int
    repeated_names: int
    written: bool

    @property
    def passed(self) -> bool:
        return not (self.repeated_pairs or self.unknown_courses or self.repeated_names)


def normalise_enrolments(gb: Gradebook, out_dir: str) -> NormaliseOutcome:
    """Build, check and (if clean) store the normalised gradebook.

    On success ``out_dir`` receives student_courses, an empty
    group_courses, students without courses_ids clustered by group,
    study_groups without students_ids, and the unchanged courses and
    course_grades.  On failure it receives only ``rejected/`` with the
    repeated pairs, unknown course ids and repeated names.
    """
    links = enrolment_links(gb)
    repeated = integrity.unique_violations(links, ["student_id", "course_id"])
    unknown = integrity.foreign_key_violations(links, "course_id", gb.courses, "id")
    names = integrity.unique_rule_violations(gb.courses, schemas.UNIQUE_COURSE_NAME, ["name"])
    counts = (
        repeated.agg(F.count(F.lit(1)).alias("n")).select(F.lit("pairs").alias("rule"), "n")
        .unionByName(unknown.agg(F.count(F.lit(1)).alias("n")).select(F.lit("courses").alias("rule"), "n"))
        .unionByName(names.agg(F.count(F.lit(1)).alias("n")).select(F.lit("names").alias("rule"), "n"))
    )
    found = {row["rule"]: row["n"] for row in counts.collect()}
    outcome = NormaliseOutcome(links, found["pairs"], found["courses"], found["names"], False)
    if not outcome.passed:
        writers.write_table(repeated, f"{out_dir}/rejected/repeated_pairs")
        writers.write_table(
            unknown.select("id", "student_id", "course_id"), f"{out_dir}/rejected/unknown_courses"
        )
        writers.write_table(names, f"{out_dir}/rejected/repeated_names")
        return outcome
    spark = gb.courses.sparkSession
    writers.write_table(links, table_path(out_dir, "student_courses"))
    writers.write_empty(spark, "group_courses", table_path(out_dir, "group_courses"))
    writers.write_clustered_by_group(drop_columns(gb.students, "courses_ids"), table_path(out_dir, "students"))
    writers.write_table(drop_columns(gb.study_groups, "students_ids"), table_path(out_dir, "study_groups"))
    writers.write_table(gb.courses, table_path(out_dir, "courses"))
    writers.write_table(gb.course_grades, table_path(out_dir, "course_grades"))
    outcome.written = True
    return outcome


def clean_enrolment_links(gb: Gradebook) -> DataFrame:
    """Links normalisation can accept: distinct valid (student, course)
    pairs from the arrays, with the first array position of each."""
    return valid_enrolments(gb.students, gb.courses).select(
        "student_id", "course_id", F.col("position").cast("int").alias("position")
    )


def store_clean_links(links: DataFrame, path: str) -> DataFrame:
    """Write clean links as student_courses with ids 1..N; return them with
    their positions."""
    numbered = dense_ids(links, ["student_id", "position"])
    writers.write_table(numbered.select("id", "student_id", "course_id"), path)
    return numbered


def group_course_links(gb: Gradebook) -> DataFrame:
    """Courses taken by members of each existing group, with member counts.

    Enrolments are first made distinct per (student, course), so the final
    count is a plain count per (group, course).
    """
    members = gb.students.join(
        gb.study_groups.select(F.col("id").alias("group_id")), "group_id", "left_semi"
    ).select(F.col("id").alias("student_id"), "group_id")
    enrolled = valid_enrolments(gb.students, gb.courses).select("student_id", "course_id")
    return (
        enrolled.join(members, "student_id")
        .groupBy("group_id", "course_id")
        .agg(F.count(F.lit(1)).alias("n_students"))
    )


def store_group_courses(pairs: DataFrame, path: str) -> DataFrame:
    """Write the group-course pairs as group_courses with ids 1..N; return
    them with their member counts."""
    numbered = dense_ids(pairs, ["group_id", "course_id"])
    writers.write_table(numbered.select("id", "group_id", "course_id"), path)
    return numbered


GROUP_ROSTER_ID = 1


def group_roster(spark, students_path: str, group_id: int = GROUP_ROSTER_ID) -> DataFrame:
    """Students of one group read from group-clustered storage."""
    return writers.read_group(spark, students_path, group_id).select("id", "first_name", "last_name")


ENROLMENT_ROWS_SQL = """
SELECT s.id AS student_id, generate_subscripts(s.courses_ids, 1)::BIGINT AS position,
       UNNEST(s.courses_ids) AS course_id
FROM students s
"""

STUDENTS_WITHOUT_ARRAYS_SQL = """
SELECT id, first_name, last_name, group_id FROM students
"""

def group_roster_by_name(spark, students_path: str, groups, full_name) -> DataFrame:
    """Students of every group whose full name equals ``full_name`` (a
    string or a one-value column), read from group-clustered storage.

    Full names are not unique, so the name selects a set of groups.  The
    groups are joined to the stored students on the bucket column as well
    as the group id, which lets Spark prune the students' bucket folders at
    run time to those of the selected groups (dynamic partition pruning).
    """
    name = F.lit(full_name) if isinstance(full_name, str) else full_name
    chosen = groups.where(F.col("full_name") == name).select(
        F.col("id").alias("group_id"), writers.group_bucket("id").alias("group_bucket")
    )
    stored = spark.read.parquet(students_path)
    return stored.join(chosen, ["group_bucket", "group_id"]).select(
        "id", "first_name", "last_name", "group_id"
    )


GROUP_ROSTER_BY_NAME_SQL = """
SELECT s.id, s.first_name, s.last_name, s.group_id
FROM students s JOIN study_groups g ON g.id = s.group_id
WHERE g.full_name = (SELECT full_name FROM study_groups WHERE id = 1)
"""

CLEAN_ENROLMENT_LINKS_SQL = """
WITH e AS (
    SELECT s.id AS student_id, UNNEST(s.courses_ids) AS course_id,
           generate_subscripts(s.courses_ids, 1) AS position
    FROM students s
)
SELECT e.student_id, e.course_id, MIN(e.position)::INTEGER AS position
FROM e JOIN courses c ON c.id = e.course_id
GROUP BY e.student_id, e.course_id
"""

FILL_GROUP_COURSES_SQL = """
WITH e AS (
    SELECT DISTINCT s.id AS student_id, s.group_id, x.course_id
    FROM students s, UNNEST(s.courses_ids) AS x(course_id)
    WHERE s.group_id IN (SELECT id FROM study_groups)
      AND x.course_id IN (SELECT id FROM courses)
)
SELECT group_id, course_id, COUNT(*) AS n_students FROM e GROUP BY group_id, course_id
"""

GROUP_ROSTER_SQL = """
SELECT id, first_name, last_name FROM students WHERE group_id = 1
"""
