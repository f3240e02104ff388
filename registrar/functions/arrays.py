"""Turning array columns into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.session import tasks_for

#: Students whose enrolments are made distinct in one task.
TASK_STUDENTS = 50_000


def enrolment_rows(students: DataFrame) -> DataFrame:
    """One row per element of ``students.courses_ids``.

    Null or empty arrays give no rows; null and repeated elements stay, as
    an SQL ``unnest`` in a select list gives them.  ``position`` is the
    1-based index of the element, kept so that ids can follow array order.
    Exploding is a narrow step: no shuffle.
    """
    return students.select(
        F.col("id").alias("student_id"),
        F.posexplode("courses_ids").alias("pos0", "course_id"),
    ).select("student_id", (F.col("pos0") + 1).alias("position"), "course_id")


def distinct_enrolment_rows(students: DataFrame) -> DataFrame:
    """One row per distinct non-null element of each ``students.courses_ids``.

    Where student ids are unique, these are the distinct pairs, found within
    the row; ``valid_enrolments`` also takes repeated ids.
    """
    known = F.array_distinct(F.filter("courses_ids", lambda c: c.isNotNull()))
    return enrolment_rows(students.select("id", known.alias("courses_ids")))


def member_rows(study_groups: DataFrame) -> DataFrame:
    """One row per element of ``study_groups.students_ids``."""
    return study_groups.select(
        F.col("id").alias("group_id"), F.explode("students_ids").alias("student_id")
    )


def valid_enrolments(students: DataFrame, courses: DataFrame) -> DataFrame:
    """Distinct (student_id, course_id) of non-null elements naming a course,
    with the first array position of each pair.

    Pairs are made distinct before courses are looked up: an aggregate on top
    of that join would keep a very common course in one task.  Hardly any pair
    repeats, so combining rows before the shuffle would only fill memory.
    """
    rows = enrolment_rows(students).where(F.col("course_id").isNotNull()).repartition(
        tasks_for(students, TASK_STUDENTS), "student_id")
    pairs = rows.groupBy("student_id", "course_id").agg(F.min("position").alias("position"))
    return pairs.join(courses.select(F.col("id").alias("course_id")), "course_id", "left_semi")
