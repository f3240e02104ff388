"""Mix sources of documents to target weights in blocks of equal size.

Each source's target is apportioned in whole blocks of words by the
Sainte-Lague method: every next block goes to the source with the highest
quotient target / (2 * blocks + 1).  A source's blocks are divided among its
shards in the same way.  In a shard, documents lie in a seeded order; all its
blocks are taken as often as the quota allows, and the rest of the quota is a
run of blocks from a seeded start.  So at most two documents of a shard are
cut, and all others are taken whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.common import WORD, read_table

WEIGHTS = (5.0, 2.0, 1.0)
#: Of all words, and of one source at most.
SHARE, REPEATS = 1.5, 2
BLOCK_WORDS = 8
#: Words of a shard, in which documents are put in order by one task.
SHARD_WORDS = 1 << 25
SEED = 17


def apportion(weights: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Lague quotas: whole numbers that sum to ``seats``; ties go to
    the first."""
    weights = np.asarray(weights, float)
    if not len(weights) or weights.sum() <= 0:
        return np.zeros(len(weights), np.int64)
    # Rounding gives quotas that the method reaches at some count of seats;
    # the few that lack or exceed are settled one by one.
    quota = np.floor(weights * (seats / weights.sum()) + 0.5).astype(np.int64)
    more = int(seats - quota.sum())
    step = 1 if more > 0 else -1
    rank = lambda i: (-weights[i] / (2 * quota[i] + 1), i) if more > 0 else (
        weights[i] / (2 * quota[i] - 1) if quota[i] else np.inf, -i)
    heap = [rank(i) for i in range(len(weights))]
    heapq.heapify(heap)
    for _ in range(abs(more)):
        i = abs(heap[0][1])
        quota[i] += step
        heapq.heapreplace(heap, rank(i))
    return quota


def targets(sizes: Sequence[int], weights: Sequence[float], share: float = SHARE, most: float = REPEATS) -> list[float]:
    """Divide ``share`` of all words by weight, none above ``most`` times its
    size; what exceeds that goes to the others by weight."""
    left, found = share * sum(sizes), [0.0] * len(sizes)
    rest = [i for i in range(len(sizes)) if sizes[i]]
    while rest:
        by = left / sum(weights[i] for i in rest)
        full = [i for i in rest if weights[i] * by > most * sizes[i]]
        for i in full or rest:
            found[i] = float(most * sizes[i]) if full else weights[i] * by
            left -= found[i]
        rest = [i for i in rest if i not in set(full)] if full else []
    return found


def _shard_quotas(shards: pd.DataFrame) -> pd.DataFrame:
    """Divide one source's quota among its shards."""
    shards = shards.sort_values("shard")
    return shards.assign(shard_quota=apportion(shards["shard_size"].to_numpy(), int(shards["quota"].iloc[0])))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, text: str = "text",
                source: str = "source", key: str = "doc_id", seed: int = SEED, carry: Column | None = None) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``row`` (a struct of all columns, or ``carry``), ``size``,
    ``source_size``, ``target``, ``taken``, ``whole`` (times that the whole
    text is taken) and ``spans``, further word ranges as (begin, end).
    Sources in code-point order, null last, have the given weights in turn.
    Null and blank texts have no words and are never taken.  One row per
    source comes to the driver.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    totals = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share)
    quota = apportion(np.array(goal), round(sum(goal) / BLOCK_WORDS))
    plan = docs.sparkSession.createDataFrame(
        [(i, r["source"], r["size"], goal[i], int(quota[i]), -(-r["size"] // SHARD_WORDS) or 1)
         for i, r in enumerate(totals)],
        "place int, name string, source_size long, target double, quota long, shards long")

    rows = docs.select((F.struct("*") if carry is None else carry).alias("row"), F.col(source).alias("source"),
                       size.alias("size"), F.xxhash64(F.lit(seed), F.col(key)).alias("order"))
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "shard", F.pmod(F.xxhash64("order"), "shards"))
    shards = rows.groupBy("place", "shard").agg(F.sum("size").alias("shard_size"), F.first("quota").alias("quota"))
    quotas = shards.groupBy("place").applyInPandas(
        _shard_quotas, "place int, shard long, shard_size long, quota long, shard_quota long").drop("quota")

    order = Window.partitionBy("place", "shard").orderBy("order", "size")
    rows = rows.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.join(quotas, ["place", "shard"]).withColumns({
        "begin": F.col("end") - F.col("size"),
        "blocks": F.expr(f"greatest((shard_size + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}, 1)"),
    }).withColumns({
        "whole": F.expr(f"least(shard_quota div blocks, {REPEATS})"),
        "first": F.pmod(F.xxhash64(F.lit(seed), "place", "shard"), "blocks"),
    }).withColumn("last", F.expr(f"first + if(whole = {REPEATS}, 0, shard_quota % blocks)"))
    # The run of blocks goes on at the shard's first where it passes the last.
    span = lambda a, b: F.struct(
        (F.greatest("begin", a * BLOCK_WORDS) - F.col("begin")).alias("begin"),
        (F.least("end", b * BLOCK_WORDS) - F.col("begin")).alias("end"))
    spans = F.array(span(F.lit(0), F.col("last") - F.col("blocks")), span(F.col("first"), F.col("last")))
    rows = rows.withColumn("spans", F.filter(spans, lambda s: s["begin"] < s["end"]))
    more = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return rows.select("row", "size", "source_size", "target",
                       (F.col("whole") * F.col("size") + more).alias("taken"), "whole", "spans")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 150% of the documents table takes of each one."""
    return mix_sources(read_table(spark, root, "documents"), carry=F.struct("doc_id")).select(
        "row.doc_id", "size", "source_size", "target", "taken", "whole", "spans")


def mix_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: the documents as often as the mix takes them.

    A document taken twice gives two rows, and one that is cut gives its
    range of words with the blanks between them.
    """
    mixed = mix_sources(docs)
    text = F.col("row.text")
    words = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    parts = F.transform("spans", lambda s: F.when(s["end"] - s["begin"] == F.col("size"), text).otherwise(
        F.array_join(F.slice(words, (s["begin"] + 1).cast("int"), (s["end"] - s["begin"]).cast("int")), "")))
    out = mixed.withColumn("taken_text", F.explode(F.concat(F.array_repeat(text, F.col("whole").cast("int")), parts)))
    new = {"text": F.col("taken_text"), "n_chars": F.length("taken_text").cast("long")}
    return out.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
