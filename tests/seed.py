"""A small three-course gradebook, built in memory, and
helpers to vary it for edge cases."""

from __future__ import annotations

from pyspark.sql import SparkSession

from registrar.sources.tables import Gradebook, values_source

COURSES = [
    (1, "Math", True, 40, 100),
    (2, "Science", False, 50, 100),
    (3, "History", True, 35, 90),
]
GROUPS = [
    (1, "Computer Science 101", "CS101", [1, 2]),
    (2, "Mathematics 201", "MATH201", [3]),
]
STUDENTS = [
    (1, "John", "Doe", 1, [1, 2]),
    (2, "Jane", "Smith", 1, [2, 3]),
    (3, "Alice", "Johnson", 2, [1, 3]),
]
GRADES = [
    (1, 1, 85, "A"),
    (1, 2, 70, "B"),
    (2, 2, 90, "A"),
    (3, 1, 60, "C"),
    (3, 3, 80, "B"),
]


def seed_gradebook(
    spark: SparkSession,
    courses=COURSES,
    groups=GROUPS,
    students=STUDENTS,
    grades=GRADES,
) -> Gradebook:
    return Gradebook(
        values_source(spark, "courses", list(courses)),
        values_source(spark, "study_groups", list(groups)),
        values_source(spark, "students", list(students)),
        values_source(spark, "course_grades", list(grades)),
    )


def replace_grade(grades, student_id, course_id, grade):
    return [
        (s, c, grade if (s, c) == (student_id, course_id) else g, gs) for s, c, g, gs in grades
    ]
