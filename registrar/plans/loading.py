"""Validated loading: whole tables and batches of new students.

Spark stores Parquet without enforcing keys, NOT NULL or VARCHAR limits,
so loading evaluates every declared rule as an aggregate over the input,
then writes only what passes.  Nothing is written before all rules of the
table (or batch) are known.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.text import cut_to_limit, trimmed_length
from registrar.operators.keys import dense_ids
from registrar.plans.checks import rule_violation_counts
from registrar.session import checkpoint_root
from registrar.sources import releases, schemas, writers
from registrar.sources.tables import Gradebook, path_exists, table_path


@dataclass
class LoadOutcome:
    """Violation counts per rule, the tables written and those rejected."""

    violations: DataFrame
    written: dict[str, str]
    rejected: list[str]


def _cut_passing_values(df: DataFrame, table: str) -> DataFrame:
    """Values over their limit only by trailing spaces are stored cut."""
    for t, column, limit in schemas.MAX_LENGTHS:
        if t == table:
            df = df.withColumn(column, cut_to_limit(column, limit))
    return df


def load_gradebook(gb: Gradebook, out_dir: str) -> LoadOutcome:
    """Count each rule's violations, then store every table whose rules all
    show zero.  The counts are one small frame (a fixed list of rules), so
    it is materialised once and reused for the decision and the report."""
    counts = rule_violation_counts(gb).cache()
    failing = {
        row["table_name"]
        for row in counts.where(F.col("violations") > 0).select("table_name").distinct().collect()
    }
    written, rejected = {}, []
    for table in schemas.GRADEBOOK_TABLES:
        if table in failing:
            rejected.append(table)
            continue
        path = table_path(out_dir, table)
        writers.write_table(_cut_passing_values(gb.table(table), table), path)
        written[table] = path
    return LoadOutcome(counts, written, rejected)


# Rules a line of student intake must pass, in the order they are reported.
NAME_LIMIT = 50


def _line_failures(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per (line, failed rule)."""
    group_ids = groups.select(F.col("id").alias("__gid")).where(F.col("__gid").isNotNull())
    with_group = lines.join(group_ids, F.col("group_id") == F.col("__gid"), "left")
    rules = [
        ("first_name_missing", F.col("first_name").isNull()),
        ("first_name_too_long", trimmed_length("first_name") > NAME_LIMIT),
        ("last_name_missing", F.col("last_name").isNull()),
        ("last_name_too_long", trimmed_length("last_name") > NAME_LIMIT),
        ("unknown_group", F.col("group_id").isNotNull() & F.col("__gid").isNull()),
    ]
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return with_group.select("intake_id", "batch_id", F.explode(failed).alias("rule"))


@dataclass
class IntakeOutcome:
    """Accepted lines with their new ids, and rejected batches with rules."""

    accepted: DataFrame
    rejected_batches: DataFrame


def accept_intake(intake: DataFrame, students: DataFrame, groups: DataFrame) -> IntakeOutcome:
    """Accept whole batches of intake lines as new students.

    A batch with any bad line is rejected entirely.  Accepted lines are
    numbered in intake_id order from max(students.id) + 1 without gaps, so
    a re-run on the same input assigns the same ids.
    """
    failures = _line_failures(intake, groups)
    rejected = failures.groupBy("batch_id", "rule").agg(F.count(F.lit(1)).alias("n_lines"))
    bad_batches = failures.select("batch_id").distinct()
    accepted_lines = intake.join(bad_batches, "batch_id", "left_anti")
    # One scalar aggregate; the rows themselves never reach the driver.
    top = students.agg(F.max("id")).first()[0]
    start = (top or 0) + 1
    numbered = dense_ids(accepted_lines, ["intake_id"], id_col="id", start=start)
    accepted = numbered.select(
        "intake_id", "batch_id", "id",
        cut_to_limit("first_name", NAME_LIMIT).alias("first_name"),
        cut_to_limit("last_name", NAME_LIMIT).alias("last_name"),
        "group_id", "courses_ids",
    )
    return IntakeOutcome(accepted, rejected)


def accepted_lines(intake: DataFrame, groups: DataFrame) -> DataFrame:
    """Intake lines of batches in which every line passes its checks."""
    bad_batches = _line_failures(intake, groups).select("batch_id").distinct()
    return intake.join(bad_batches, "batch_id", "left_anti")


def intake_unknown_courses(intake: DataFrame, gb: Gradebook) -> DataFrame:
    """Requested course ids of accepted intake lines that name no course.

    Intake checks names and groups but not course arrays, so these ids
    would enter the students' arrays and later fail normalisation.  One
    row per (line, position) of a non-null unknown id.
    """
    elements = accepted_lines(intake, gb.study_groups).select(
        "intake_id", "batch_id", F.posexplode("courses_ids").alias("pos0", "course_id")
    ).where(F.col("course_id").isNotNull())
    known = gb.courses.select(F.col("id").alias("course_id"))
    return elements.join(known, "course_id", "left_anti").select(
        "intake_id", "batch_id", (F.col("pos0") + 1).cast("int").alias("position"), "course_id"
    )


def append_student_intake(intake: DataFrame, gb: Gradebook, out_dir: str) -> IntakeOutcome:
    """Check every batch, then append accepted lines to the students in ``out_dir``.

    The first run starts that table with the gradebook's students.  Accepted
    lines are recorded with their ids before they are appended, so a later run
    gives them the same ids, appends only what is missing, and so also finishes
    a run that was stopped.  Each run adds a release to the record and replaces
    none, so no stop can lose ids.  ``rejected_batches`` there has the rules
    failed by the batches of the last run.
    """
    spark = intake.sparkSession
    checkpoint_root(spark)
    store, record = table_path(out_dir, "students"), f"{out_dir.rstrip('/')}/accepted_lines"
    columns = schemas.STUDENTS.names
    if not path_exists(spark, store):
        writers.write_export(gb.students, store)

    def recorded() -> DataFrame | None:
        found = releases.releases(spark, record)
        return spark.read.parquet(*[table_path(folder, "lines") for folder in found]) if found else None

    def append_missing() -> None:
        stored = spark.read.schema(schemas.STUDENTS).parquet(store)
        missing = recorded().select(*columns).join(stored.select("id"), "id", "left_anti")
        missing.select(*columns).checkpoint(eager=True).write.mode("append").parquet(store)

    fresh, earlier = intake, recorded()
    if earlier is not None:
        append_missing()
        fresh = intake.join(earlier.select("intake_id"), "intake_id", "left_anti")
    students = spark.read.schema(schemas.STUDENTS).parquet(store)
    outcome = accept_intake(fresh, students, gb.study_groups)
    accepted = outcome.accepted.checkpoint(eager=True)
    writers.write_export(outcome.rejected_batches, f"{out_dir}/rejected_batches")
    if earlier is None or not accepted.isEmpty():
        releases.publish(spark, record, {"lines": accepted})
        append_missing()
    known = recorded().join(intake.select("intake_id"), "intake_id", "left_semi")
    return IntakeOutcome(known.select(*accepted.columns), spark.read.parquet(f"{out_dir}/rejected_batches"))


INTAKE_UNKNOWN_COURSES_SQL = """
WITH bad AS (
    SELECT DISTINCT i.batch_id FROM student_intake i
    WHERE i.first_name IS NULL OR i.last_name IS NULL
       OR length(rtrim(i.first_name, ' ')) > 50 OR length(rtrim(i.last_name, ' ')) > 50
       OR (i.group_id IS NOT NULL AND i.group_id NOT IN (SELECT id FROM study_groups WHERE id IS NOT NULL))
), e AS (
    SELECT intake_id, batch_id, UNNEST(courses_ids) AS course_id,
           generate_subscripts(courses_ids, 1) AS position
    FROM student_intake WHERE batch_id NOT IN (SELECT batch_id FROM bad)
)
SELECT intake_id, batch_id, position::INTEGER AS position, course_id
FROM e
WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM courses WHERE id IS NOT NULL)
"""

APPEND_STUDENT_INTAKE_SQL = """
WITH bad AS (
    SELECT DISTINCT i.batch_id FROM student_intake i
    WHERE i.first_name IS NULL OR i.last_name IS NULL
       OR length(rtrim(i.first_name, ' ')) > 50 OR length(rtrim(i.last_name, ' ')) > 50
       OR (i.group_id IS NOT NULL AND i.group_id NOT IN (SELECT id FROM study_groups WHERE id IS NOT NULL))
), ok AS (
    SELECT * FROM student_intake WHERE batch_id NOT IN (SELECT batch_id FROM bad)
)
SELECT intake_id, batch_id,
       (SELECT MAX(id) FROM students) + ROW_NUMBER() OVER (ORDER BY intake_id) AS id,
       CASE WHEN length(first_name) > 50 THEN substr(first_name, 1, 50) ELSE first_name END AS first_name,
       CASE WHEN length(last_name) > 50 THEN substr(last_name, 1, 50) ELSE last_name END AS last_name,
       group_id, courses_ids
FROM ok
"""
