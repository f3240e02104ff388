"""Sessions: maximal runs of events with small gaps, per key.

A window over all events of a key puts a key's whole history in one task.
Here events are range-partitioned on (key, time) so that a key holding many
events spans several partitions (``operators.ordered``).  Small summaries with
one row per (key, partition) run tell each run how far the earlier runs reach
and how many sessions they open; everything else happens within a run.

Events may last for some time.  So sessions found in parts of the events can
be joined to those of all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.operators.ordered import pin_ranges

_MICROS = 1_000_000


def sessions(
    events: DataFrame, key: str, ts: str, max_gap_seconds: int, tiebreak: str
) -> DataFrame:
    """One row per session: key, session_start, session_end, n_entries.

    An event continues the session of the event before it (in time order,
    per key) when it is at most ``max_gap_seconds`` later.  ``tiebreak``
    makes the order total, so the split of tied events is repeatable.
    """
    at = F.unix_micros(F.col(ts))
    return _joined(events.select(
        key, at.alias("__start"), F.col(tiebreak).alias("__tie"), at.alias("__end"), F.lit(1).alias("__n"),
    ), key, max_gap_seconds)


def joined_sessions(parts: DataFrame, key: str, max_gap_seconds: int) -> DataFrame:
    """The sessions of all events, from ``sessions`` of disjoint parts of them."""
    end = F.unix_micros("session_end")
    return _joined(parts.select(
        key, F.unix_micros("session_start").alias("__start"), end.alias("__tie"), end.alias("__end"),
        F.col("n_entries").alias("__n"),
    ), key, max_gap_seconds)


def _joined(spans: DataFrame, key: str, max_gap_seconds: int) -> DataFrame:
    ranged = pin_ranges(spans, [key], ["__start", "__tie"])
    earlier = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    reach = ranged.groupBy(key, "__pid").agg(F.max("__end").alias("__last")).select(
        key, "__pid", F.max("__last").over(earlier).alias("__before"))
    run = Window.partitionBy(key, "__pid").orderBy("__start", "__tie")
    inside = F.max("__end").over(run.rowsBetween(Window.unboundedPreceding, -1))
    continues = F.col("__start") - F.greatest("__before", inside) <= F.lit(max_gap_seconds * _MICROS)
    marked = ranged.join(reach, [key, "__pid"]).withColumn("__opens", F.when(continues, 0).otherwise(1))
    # A run's first piece has number 0 if it continues an earlier run's session.
    pieces = marked.withColumn(
        "__seen", F.sum("__opens").over(run.rowsBetween(Window.unboundedPreceding, 0))
    ).groupBy(key, "__pid", "__seen").agg(
        F.min("__start").alias("__start"), F.max("__end").alias("__end"), F.sum("__n").alias("__n"))
    opened = pieces.groupBy(key, "__pid").agg(F.max("__seen").alias("__total")).select(
        key, "__pid", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    return pieces.join(opened, [key, "__pid"]).groupBy(key, (F.col("__offset") + F.col("__seen")).alias("__session")).agg(
        F.timestamp_micros(F.min("__start")).alias("session_start"),
        F.timestamp_micros(F.max("__end")).alias("session_end"),
        F.sum("__n").alias("n_entries"),
    ).drop("__session")
