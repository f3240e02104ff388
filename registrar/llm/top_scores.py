"""Exact highest inner products by pruning blocks of vectors.

Vectors are put in order of the pivot they are most alike and cut into
blocks.  A block keeps the largest and the smallest value of each component,
which bound its score for any query.  A query visits the blocks from the
highest bound on and stops when the bound falls below its k-th score so far.
Blocks are stored in shards; each task scores one shard for one set of
queries, so neither side has to fit in memory, and the shards' best are
merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.common import read_table, stored

PIVOTS = 64
BLOCK = 128
#: Vectors in a shard, and queries scored together.
SHARD, QUERIES = 1 << 15, 1 << 9
SCALE = 1024
#: Stands for no score; can be negated.
_NONE = np.iinfo(np.int64).min + 1


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component; null if any is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _grouped(rows: DataFrame, size: int, label: str) -> DataFrame:
    """Rows (id, vector) in groups of at most about ``size``: (group, ids, values)."""
    groups = max(1, -(-rows.count() // size))
    return rows.groupBy(F.pmod(F.xxhash64("id", F.lit(label)), F.lit(groups)).alias("part")).agg(
        F.collect_list("id").alias("ids"), F.flatten(F.collect_list("vector")).alias("values"))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of rows; floats are used where they are exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


def best_in_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                   k: int, block: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each query's k best of ``vectors`` as (query, id, score)."""
    pivots = vectors[np.linspace(0, len(vectors) - 1, min(PIVOTS, len(vectors))).astype(int)]
    length = np.maximum(np.sqrt((pivots.astype(float) ** 2).sum(1)), 1e-9)
    order = np.lexsort((ids, np.argmax((vectors.astype(float) @ pivots.T) / length, axis=1)))
    ids, vectors = ids[order], vectors[order]
    begins = np.arange(0, len(ids), block)
    highest, lowest = np.maximum.reduceat(vectors, begins), np.minimum.reduceat(vectors, begins)
    bounds = _products(np.maximum(queries, 0), highest) + _products(np.minimum(queries, 0), lowest)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), _NONE)
    active = np.arange(len(queries))
    for turn in range(len(begins)):
        active = active[bounds[active, visits[active, turn]] >= best[active, -1]]
        if not len(active):
            break
        # Queries that visit the same block now are scored together.
        now = visits[active, turn]
        for b in np.unique(now):
            rows, at = active[now == b], slice(b * block, (b + 1) * block)
            score = _products(queries[rows], vectors[at])
            score = np.where(query_ids[rows, None] == ids[None, at], _NONE, score)
            score = np.concatenate([best[rows], score], axis=1)
            who = np.concatenate([best_ids[rows], np.broadcast_to(ids[at], (len(rows), len(ids[at])))], axis=1)
            first = np.lexsort((who, -score), axis=1)[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(score, first, 1), np.take_along_axis(who, first, 1)
    there = best > _NONE
    row, place = np.nonzero(there)
    yield query_ids[row], best_ids[row, place], best[row, place]


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding",
               key: str = "vec_id") -> DataFrame:
    """Each query's ``k`` highest scores among all other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go
    to the smaller id.  A query is a row for which ``is_query`` holds.
    Vectors that are null or hold null or non-finite components, and rows
    without an id, take no part.  Shorter vectors count as ended by zeros.
    Rows that repeat an id and vector in full count once; products must fit
    64 bits.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), whole_numbers(F.col(vector)).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = stored(rows.where("id IS NOT NULL AND vector IS NOT NULL").distinct(), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = rows.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width))
    shards = _grouped(rows, SHARD, "shard")
    sets = _grouped(rows.where("is_query"), QUERIES, "queries").select(
        F.col("ids").alias("query_ids"), F.col("values").alias("queries"))
    count = shards.agg(F.max("part")).first()[0]
    sets = sets.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count or 0).cast("long"))))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, r in batch.iterrows():
                shape = lambda x: np.asarray(x, np.int64).reshape(-1, width)
                for query, who, value in best_in_blocks(
                        np.asarray(r["query_ids"]), shape(r["queries"]), np.asarray(r["ids"]), shape(r["values"]), k):
                    yield pd.DataFrame({"query_id": query, "vec_id": who, "score": value})

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = sets.join(shards, "part").repartition(parts, "part", F.col("query_ids")[0])
    found = pairs.mapInPandas(score, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Ten best matches of every hundredth embedding among all others."""
    return top_scores(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
