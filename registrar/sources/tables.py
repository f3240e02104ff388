"""Reading the gradebook tables under their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from registrar.functions.arrays import enrolment_rows
from registrar.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; nothing is inferred.

    Column pruning and filter pushdown reach the Parquet scan because the
    read stays a plain file source.  A declared column that a stored table no
    longer has is null; columns that only serve its storage are left out.
    """
    schema = schemas.SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.names)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


@dataclass(frozen=True)
class Gradebook:
    """The four gradebook tables as lazily read DataFrames, and the enrolment
    links of a normalised gradebook."""

    courses: DataFrame
    study_groups: DataFrame
    students: DataFrame
    course_grades: DataFrame
    student_courses: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Gradebook":
        links = None
        if path_exists(spark, table_path(root, "student_courses")):
            links = read_table(spark, root, "student_courses")
        return cls(*(read_table(spark, root, name) for name in schemas.GRADEBOOK_TABLES), links)

    def enrolments(self) -> DataFrame:
        """(student_id, course_id) of every enrolment, from the links if the
        gradebook is normalised, else from the students' arrays."""
        links = enrolment_rows(self.students) if self.student_courses is None else self.student_courses
        return links.select("student_id", "course_id")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def values_source(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """A table of literal rows under the declared schema of ``name``."""
    return spark.createDataFrame(rows, schemas.SCHEMAS[name])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the declared columns of ``name``."""
    return spark.createDataFrame([], schemas.SCHEMAS[name])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns that must exist; an unknown name is an error.

    ``DataFrame.drop`` silently ignores unknown names, which would hide a
    misspelt column in a schema change.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*names)
