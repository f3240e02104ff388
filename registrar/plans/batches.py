"""Appending checked batches of rows to a stored gradebook.

A batch of new courses, study groups or grades is accepted whole or not at all.
It is checked against the declared rules, what is stored, and the batches that
come before it.  Each run publishes its accepted rows and all its decisions as
one release, so a stop leaves nothing half done, and a batch that was decided in
an earlier run keeps its decision and adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.functions.text import cut_to_limit, trimmed_length
from registrar.operators.claims import refused_claims
from registrar.session import checkpoint_root, tasks_for
from registrar.sources import schemas
from registrar.sources.releases import publish, releases
from registrar.sources.tables import table_path

DECISIONS = "table_name string, batch_id long, n_rows long, accepted boolean, rules array<string>"

#: Rows whose values one task compares.  Keys compress so well that tasks cut by
#: the size of what they read would hold far more.
TASK_ROWS = 200_000

#: Values that may occur only once in a table, besides its primary key.
UNIQUE = {"courses": {schemas.UNIQUE_COURSE_NAME: ("name",)}}


def stored_rows(spark: SparkSession, store: str, table: str) -> DataFrame:
    """All rows of ``table`` that the runs so far have appended to ``store``."""
    schema = DECISIONS if table == "decisions" else schemas.SCHEMAS[table]
    folders = [table_path(folder, table) for folder in releases(spark, store)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _by_value(rows: DataFrame, columns: tuple[str, ...], tasks: int) -> DataFrame:
    """The rows with all of ``columns``, equal values in the same task."""
    return rows.dropna(subset=list(columns)).repartition(tasks, *columns)


def _broken_rules(rows: DataFrame, table: str, stored: DataFrame, parents: dict[str, DataFrame], tasks: int) -> DataFrame:
    """(batch_id, rule) of all rules that each batch breaks by itself or
    against the stored rows."""
    key = schemas.PRIMARY_KEYS[table]
    some = lambda conditions: reduce(Column.__or__, conditions, F.lit(False))
    rules = {
        "primary_key": some([F.col(c).isNull() for c in key]),
        "not_null": some([F.col(c).isNull() for t, c in schemas.REQUIRED_COLUMNS if t == table]),
        "max_length": some([F.coalesce(trimmed_length(c) > limit, F.lit(False)) for t, c, limit in schemas.MAX_LENGTHS if t == table]),
    }
    failed = F.filter(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in rules.items()]), lambda r: r.isNotNull())
    found = [rows.select("batch_id", F.explode(failed).alias("rule"))]
    for column, parent in parents.items():
        orphans = rows.where(F.col(column).isNotNull()).join(parent.select(F.col("id").alias(column)), column, "left_anti")
        found.append(orphans.select("batch_id", F.lit("foreign_key").alias("rule")))
    for rule, columns in {"primary_key": key, **UNIQUE.get(table, {})}.items():
        whole = _by_value(rows, columns, tasks)
        repeated = whole.groupBy("batch_id", *columns).count().where("count > 1")
        taken = whole.join(stored.select(*columns), list(columns), "left_semi")
        found += [df.select("batch_id", F.lit(rule).alias("rule")) for df in (repeated, taken)]
    return reduce(DataFrame.unionAll, found).distinct()


def _contested(rows: DataFrame, table: str, tasks: int) -> DataFrame:
    """What batches ask for that others ask for too: (batch, value)."""
    found = []
    for rule, columns in {"primary_key": schemas.PRIMARY_KEYS[table], **UNIQUE.get(table, {})}.items():
        whole = _by_value(rows, columns, tasks)
        several = whole.groupBy(*columns).agg(F.min("batch_id").alias("a"), F.max("batch_id").alias("b")).where("a < b")
        claims = whole.join(several.select(*columns), list(columns), "left_semi")
        found.append(claims.select(F.col("batch_id").alias("batch"), F.struct(
            F.lit(rule).alias("rule"), F.to_json(F.struct(*columns)).alias("key")).alias("value")))
    return reduce(DataFrame.unionAll, found)


def decided_batches(rows: DataFrame, table: str, stored: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """One row for each batch of ``rows`` with the rules it breaks.

    Batches follow each other by ascending ``batch_id``; what rejected ones hold
    doesn't stand in the way of later ones.
    """
    tasks = tasks_for(rows, TASK_ROWS)
    broken = _broken_rules(rows, table, stored, parents, tasks).checkpoint()
    sound = rows.join(broken.select("batch_id").distinct(), "batch_id", "left_anti")
    refused = refused_claims(_contested(sound, table, tasks)).select(F.col("batch").alias("batch_id"), F.col("value.rule").alias("rule"))
    rules = broken.unionAll(refused).groupBy("batch_id").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    sizes = rows.groupBy("batch_id").agg(F.count("*").alias("n_rows"))
    return sizes.join(rules, "batch_id", "left").select(
        F.lit(table).alias("table_name"), "batch_id", "n_rows", F.col("rules").isNull().alias("accepted"),
        F.coalesce("rules", F.array().cast("array<string>")).alias("rules")).checkpoint()


def append_gradebook_batches(students: DataFrame, batches: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Append batches of new rows to the gradebook in ``out_dir``.

    ``batches`` has rows of ``courses``, ``study_groups`` and ``course_grades``
    with a ``batch_id`` each.  Courses come first, so grades may name a course
    that is accepted in the same run; their students are those of ``students``.
    Returns the decision for each batch, with the rules that rejected ones
    break.
    """
    spark = students.sparkSession
    checkpoint_root(spark)
    earlier = stored_rows(spark, out_dir, "decisions").checkpoint()
    limits = {(t, c): limit for t, c, limit in schemas.MAX_LENGTHS}
    added, decisions, courses = {}, [], stored_rows(spark, out_dir, "courses").select("id")
    for table in ("courses", "study_groups", "course_grades"):
        known = earlier.where(F.col("table_name") == table).select("batch_id")
        fresh = batches[table].join(known, "batch_id", "left_anti")
        parents = {"student_id": students, "course_id": courses} if table == "course_grades" else {}
        decided = decided_batches(fresh, table, stored_rows(spark, out_dir, table), parents)
        rows = fresh.join(decided.where("accepted").select("batch_id"), "batch_id", "left_semi")
        if table == "courses":
            courses = courses.unionAll(rows.select("id"))
        added[table] = rows.select(*[
            cut_to_limit(c, limits[table, c]).alias(c) if (table, c) in limits else F.col(c) for c in schemas.SCHEMAS[table].names])
        decisions.append(decided)
    new = reduce(DataFrame.unionAll, decisions)
    if not new.isEmpty():
        publish(spark, out_dir, added | {"decisions": new})
    asked = reduce(DataFrame.unionAll, [df.select(F.lit(table).alias("table_name"), "batch_id") for table, df in batches.items()])
    return stored_rows(spark, out_dir, "decisions").join(asked.distinct(), ["table_name", "batch_id"], "left_semi")
