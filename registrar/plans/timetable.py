"""An exam timetable without clashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.arrays import valid_enrolments
from registrar.operators.colouring import greedy_colours
from registrar.plans.courses import co_enrolment_counts
from registrar.sources.tables import Gradebook


def exam_timetable(gb: Gradebook) -> DataFrame:
    """A slot for every exam course, so that no student has two exams at once.

    Two courses clash if a student takes both.  Large courses choose first, and
    each takes the earliest slot that no clashing course has, so no single
    course could move to an earlier one.  ``n_students`` is how many to seat.
    """
    exams = gb.courses.where("is_exam").select("id").distinct()
    enrolled = valid_enrolments(gb.students, exams).select("student_id", "course_id").checkpoint()
    sizes = enrolled.groupBy("course_id").agg(F.count_distinct("student_id").alias("n"))
    courses = exams.join(sizes, F.col("id") == F.col("course_id"), "left").select(
        "id", F.coalesce("n", F.lit(0)).alias("n_students"), (-F.coalesce("n", F.lit(0))).alias("smaller"))
    clashes = co_enrolment_counts(enrolled).select(F.col("course_a").alias("a"), F.col("course_b").alias("b"))
    return greedy_colours(courses, clashes, ["smaller", "id"]).select(
        F.col("id").alias("course_id"), F.col("colour").cast("int").alias("slot"), "n_students")
