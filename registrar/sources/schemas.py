"""Declared schemas of the gradebook tables and the rules they carry.

The rules are plain data so that the integrity jobs, the loader and the
documentation read from one place.  Spark enforces none of them on
Parquet, so every rule is checked by a whole-table job before a write.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampType()
LONG_ARRAY = T.ArrayType(T.LongType(), containsNull=True)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COURSES = _schema(
    ("id", LONG), ("name", STR), ("is_exam", BOOL), ("min_grade", INT), ("max_grade", INT)
)
STUDY_GROUPS = _schema(
    ("id", LONG), ("full_name", STR), ("short_name", STR), ("students_ids", LONG_ARRAY)
)
STUDENTS = _schema(
    ("id", LONG), ("first_name", STR), ("last_name", STR), ("group_id", LONG),
    ("courses_ids", LONG_ARRAY),
)
COURSE_GRADES = _schema(
    ("student_id", LONG), ("course_id", LONG), ("grade", INT), ("grade_str", STR)
)
GRADE_SUBMISSIONS = _schema(
    ("submission_id", LONG), ("student_id", LONG), ("course_id", LONG), ("grade", INT),
    ("grade_str", STR), ("action", STR), ("channel", STR), ("submitted_at", TS),
    ("received_at", TS), ("comment", STR),
)
STUDENT_INTAKE = _schema(
    ("intake_id", LONG), ("batch_id", LONG), ("first_name", STR), ("last_name", STR),
    ("group_id", LONG), ("courses_ids", LONG_ARRAY),
)
# Link tables made by normalisation.
STUDENT_COURSES = _schema(("id", LONG), ("student_id", LONG), ("course_id", LONG))
GROUP_COURSES = _schema(("id", LONG), ("group_id", LONG), ("course_id", LONG))

SCHEMAS: dict[str, T.StructType] = {
    "courses": COURSES,
    "study_groups": STUDY_GROUPS,
    "students": STUDENTS,
    "course_grades": COURSE_GRADES,
    "grade_submissions": GRADE_SUBMISSIONS,
    "student_intake": STUDENT_INTAKE,
    "student_courses": STUDENT_COURSES,
    "group_courses": GROUP_COURSES,
}

# The four tables of the gradebook proper, parents first.
GRADEBOOK_TABLES = ("courses", "study_groups", "students", "course_grades")

# Primary keys: a row offends if a key part is null or the key repeats.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "courses": ("id",),
    "study_groups": ("id",),
    "students": ("id",),
    "course_grades": ("student_id", "course_id"),
}

# Columns declared NOT NULL besides the keys.
REQUIRED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("courses", "name"),
    ("courses", "is_exam"),
    ("study_groups", "full_name"),
    ("study_groups", "short_name"),
    ("students", "first_name"),
    ("students", "last_name"),
)

# Declared VARCHAR limits, in characters.
MAX_LENGTHS: tuple[tuple[str, str, int], ...] = (
    ("courses", "name", 100),
    ("study_groups", "full_name", 100),
    ("study_groups", "short_name", 50),
    ("students", "first_name", 50),
    ("students", "last_name", 50),
    ("course_grades", "grade_str", 10),
)

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("students", "group_id", "study_groups", "id"),
    ("course_grades", "student_id", "students", "id"),
    ("course_grades", "course_id", "courses", "id"),
)

# Column that identifies a row in violation reports.
ROW_ID_COLUMN: dict[str, str] = {
    "courses": "id",
    "study_groups": "id",
    "students": "id",
    "course_grades": "student_id",
}

# Name of the unique rule normalisation adds to course names.
UNIQUE_COURSE_NAME = "unique_course_name"
