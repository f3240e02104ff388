"""Checking student intake against the students who already exist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.text import normal_name
from registrar.operators.blocks import pairs_within
from registrar.operators.names import similar_names


def _named(people: DataFrame, key: str, group: str) -> DataFrame:
    """People with a full name: both parts in normal form, one space between."""
    whole = people.where("first_name IS NOT NULL AND last_name IS NOT NULL")
    return whole.select(F.col("group_id").alias(group), F.col(key if key == "intake_id" else "id").alias(key), F.concat(
        normal_name(F.col("first_name")), F.lit(" "), normal_name(F.col("last_name"))).alias("name"))


def intake_known_students(intake: DataFrame, students: DataFrame) -> DataFrame:
    """Intake lines that may ask for a student who already exists.

    One row for each line and student whose full names are equal or one edit
    apart.  Names are compared once however many people have them, and the
    people behind a very common name are paired in several tasks.
    """
    lines = _named(intake, "intake_id", "wanted_group").checkpoint()
    known = _named(students, "student_id", "own_group").checkpoint()
    names = similar_names(lines, known)
    asked = lines.join(names.hint("merge"), F.col("name") == F.col("a")).select(F.col("b").alias("name"), "intake_id", "wanted_group", "edits")
    found = pairs_within(asked, known, "name", "intake_id", "student_id")
    return found.select("intake_id", "student_id", "edits",
                        F.coalesce(F.col("wanted_group") == F.col("own_group"), F.lit(False)).alias("same_group"))

