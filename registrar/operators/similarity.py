"""Near-duplicate sets by MinHash with banded locality-sensitive hashing.

Comparing every pair of students is quadratic.  Each distinct set gets
``bands * rows`` MinHash values (the element with the minimum seeded
64-bit hash; ``functions.minhash``).  Two sets become candidates when
all ``rows`` values of some band agree, which happens with probability
1 - (1 - J^rows)^bands for Jaccard similarity J; candidates are then
checked exactly.  Identical sets are collapsed before hashing, so a set
shared by many students is hashed and bucketed once, and students are
attached to the pairs of sets at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.minhash import band_keys
from registrar.operators.blocks import pairs_within
from registrar.session import checkpoint_root


def jaccard(a: str, b: str) -> F.Column:
    """|A and B| / |A or B| of two array columns of distinct values."""
    return (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).cast("double")


def similar_set_pairs(sets: DataFrame, set_col: str, threshold: float) -> DataFrame:
    """Pairs (id_a, id_b) of different sets with Jaccard >= threshold.

    ``sets`` has one row per distinct set with its ``set_id``.  Buckets and
    candidates hold ids only, and sets are looked up for the exact check.
    Small files grow a lot when their sets are hashed, so these joins always
    shuffle: no task or driver ever holds a whole side.
    """
    checkpoint_root(sets.sparkSession)
    # Read by both sides of the bucket join, so written once.  A key already
    # differs between bands.
    keyed = (
        sets.select("set_id", F.explode(band_keys(F.col(set_col))).alias("key"))
        .where(F.col("key").isNotNull())
        .checkpoint(eager=True)
    )
    left = keyed.select("key", F.col("set_id").alias("id_a"))
    right = keyed.select("key", F.col("set_id").alias("id_b"))
    candidates = left.join(right.hint("merge"), "key").where("id_a < id_b").select("id_a", "id_b").distinct()
    set_a = sets.select(F.col("set_id").alias("id_a"), F.col(set_col).alias("set_a"))
    set_b = sets.select(F.col("set_id").alias("id_b"), F.col(set_col).alias("set_b"))
    return (
        candidates.join(set_a.hint("merge"), "id_a").join(set_b.hint("merge"), "id_b")
        .select("id_a", "id_b", jaccard("set_a", "set_b").alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )


def similar_members(
    members: DataFrame, id_col: str, set_col: str, threshold: float
) -> DataFrame:
    """Pairs (a < b) of members whose sets have Jaccard >= threshold.

    ``members`` has one row per member with its set as a sorted array of
    distinct values.  Members sharing an identical set are all similar
    (J = 1) and are paired block by block; the rest come from the candidate
    pairs of distinct sets.
    """
    spark = members.sparkSession
    checkpoint_root(spark)
    # Hashing is the CPU-heavy step: spread the distinct sets over at least
    # as many tasks as there are cores.  Storing them pins their ids.
    width = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                spark.sparkContext.defaultParallelism)
    sets = members.groupBy(set_col).agg(F.count(F.lit(1)).alias("n")).repartition(width).withColumn(
        "set_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    owners = members.join(sets.hint("merge"), set_col).select(id_col, "set_id", "n").checkpoint(eager=True)
    a = owners.select(F.col(id_col).alias("m_a"), F.col("set_id").alias("id_a"))
    b = owners.select(F.col(id_col).alias("m_b"), F.col("set_id").alias("id_b"))
    across = (
        similar_set_pairs(sets, set_col, threshold)
        .join(a.hint("merge"), "id_a").join(b.hint("merge"), "id_b")
        .select(F.least("m_a", "m_b").alias("a"), F.greatest("m_a", "m_b").alias("b"), "jaccard")
    )
    shared = owners.where("n > 1")
    same = (
        pairs_within(shared.select("set_id", F.col(id_col).alias("m_a")),
                     shared.select("set_id", F.col(id_col).alias("m_b")), "set_id", "m_a", "m_b")
        .where(F.col("m_a") < F.col("m_b"))
        .select(F.col("m_a").alias("a"), F.col("m_b").alias("b"), F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(same)
