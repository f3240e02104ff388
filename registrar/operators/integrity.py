"""Integrity rules as whole-table jobs.

Parquet tables in Spark enforce no keys, and a ``NOT NULL`` declaration is
accepted but not enforced, so each rule here returns a DataFrame of its
violations.  Writers store a table only when every such frame is empty.
All checks are aggregations or anti-joins that Spark partitions by key;
none gathers a table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions.text import trimmed_length


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def key_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values that repeat or hold a null part, with their row count ``n``.

    Grouping treats nulls as equal, so all rows with the same null pattern
    form one key.  The count runs as a partial then final aggregate, so a
    key held by many rows costs no more than any other.
    """
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return counted.where((F.col("n") > 1) | _any_null(cols))


def unique_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Repeated combinations of ``cols``; a row with a null part never conflicts."""
    present = df.where(~_any_null(cols))
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def unique_rule_violations(df: DataFrame, rule_name: str, cols: Sequence[str]) -> DataFrame:
    """A named unique rule tested against existing rows, labelled with its name."""
    found = unique_violations(df, cols)
    return found.select(F.lit(rule_name).alias("constraint_name"), *cols, "n")


def foreign_key_violations(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Child rows whose non-null ``column`` has no parent row; nulls pass.

    A left anti join: Spark broadcasts the parent keys when their measured
    size is under the broadcast threshold and sort-merges otherwise.
    """
    keys = parent.select(F.col(parent_column).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull()
    )
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows missing a required value; empty or blank strings are not null."""
    return df.where(F.col(column).isNull())


def length_violations(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Rows whose text is longer than ``limit`` code points once trailing
    spaces are dropped; nulls pass.  Adds ``value_length``."""
    return df.withColumn("value_length", trimmed_length(column)).where(
        F.col("value_length") > limit
    )
