"""Ranks and percentiles of grades within a course, safe under skew.

A window partitioned by course sends every grade of a course to one task;
one course may hold a large share of all grades.  Grades are integers
with few distinct values per course, so these operators first count rows
per (course, grade) with map-side combining, rank the distinct grades on
that small table, and join the ranks back on (course, grade).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(rows: DataFrame, part: str, value: str, parts: DataFrame | None = None) -> DataFrame:
    """Rows per (part, value), with the part's total; only of the parts in
    ``parts``, if given."""
    counts = rows.groupBy(part, value).agg(F.count(F.lit(1)).alias("__n"))
    if parts is not None:
        counts = counts.join(parts, part, "left_semi")
    whole = Window.partitionBy(part)
    return counts.withColumn("__total", F.sum("__n").over(whole))


def rank_descending(rows: DataFrame, part: str, value: str, rank_col: str = "rank") -> DataFrame:
    """Attach 1 + the number of rows of the same part with a strictly higher value."""
    counts = value_counts(rows, part, value)
    higher = Window.partitionBy(part).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        part, value, (F.coalesce(F.sum("__n").over(higher), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return rows.join(ranks, [part, value])


def top_k(rows: DataFrame, part: str, value: str, k: int, rank_col: str = "rank",
          parts: DataFrame | None = None) -> DataFrame:
    """Rows whose descending rank within the part is at most k; ties at the
    boundary all stay.  Only the kept (part, value) pairs are joined back."""
    counts = value_counts(rows, part, value, parts)
    higher = Window.partitionBy(part).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        part, value, (F.coalesce(F.sum("__n").over(higher), F.lit(0)) + 1).cast("int").alias(rank_col)
    ).where(F.col(rank_col) <= k)
    return rows.join(ranks, [part, value])


def percent_rank_within(rows: DataFrame, part: str, value: str, pct_col: str = "pct",
                        parts: DataFrame | None = None) -> DataFrame:
    """(rows with a strictly lower value) / (n - 1), or 0 when n = 1."""
    counts = value_counts(rows, part, value, parts)
    lower = Window.partitionBy(part).orderBy(F.col(value).asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    below = F.coalesce(F.sum("__n").over(lower), F.lit(0))
    pct = F.when(F.col("__total") <= 1, F.lit(0.0)).otherwise(below / (F.col("__total") - 1))
    return rows.join(counts.select(part, value, pct.cast("double").alias(pct_col)), [part, value])
