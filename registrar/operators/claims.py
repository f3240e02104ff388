"""Deciding which batches may have a value that several ask for.

Batches come one after the other.  One is turned away if it asks for a value
that an earlier, accepted batch has; what a batch that was turned away asked for
stays free.  Instead of going through the batches one by one, each round accepts
all that are first in line for everything they ask for, and turns away those
behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.session import checkpoint_root


def refused_claims(claims: DataFrame) -> DataFrame:
    """The claims (batch, value) that an earlier accepted batch has taken.

    Batches are accepted in ascending order.  No pairs of batches are formed,
    so many may ask for the same value.
    """
    checkpoint_root(claims.sparkSession)
    line = lambda df: df.groupBy("value").agg(F.min("batch").alias("first"), F.max("batch").alias("last"))
    claims = claims.distinct().checkpoint()
    # Only batches with a contested value wait for a decision; all they ask for counts.
    contested = claims.join(line(claims).where("first < last"), "value").select("batch").distinct()
    waiting = claims.join(contested, "batch", "left_semi").checkpoint()
    refused = claims.limit(0)
    while not waiting.isEmpty():
        placed = waiting.join(line(waiting).select("value", "first"), "value")
        accepted = placed.groupBy("batch").agg(F.min(F.col("batch") == F.col("first")).alias("leads")).where("leads").select("batch")
        accepted = accepted.checkpoint()
        taken = waiting.join(accepted, "batch", "left_semi").select("value").distinct()
        lost = waiting.join(accepted, "batch", "left_anti").join(taken, "value", "left_semi").select("batch", "value").checkpoint()
        refused = refused.unionByName(lost)
        decided = accepted.unionAll(lost.select("batch")).distinct()
        waiting = waiting.join(decided, "batch", "left_anti").checkpoint()
    return refused
