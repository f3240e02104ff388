"""Greedy graph colouring, block by block.

Nodes are numbered in the order in which a greedy pass would colour them, and
each takes the least colour that no earlier neighbour has.  That gives every
node a neighbour in each lower colour.  Blocks of consecutive nodes take their
turns.  Edges are stored by the block of their later node, so each is read once,
in the turn that needs it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.operators.keys import dense_ids
from registrar.session import scratch_path

#: Nodes in a block.  A block's own edges, at most half its square, meet in one task.
BLOCK = 4096
#: Tasks that store the edges of a block.
BLOCK_TASKS = 4


def _colour_block(nodes: pd.DataFrame) -> pd.DataFrame:
    """Colour all nodes of a block in order.

    ``free`` has the least colours that no neighbour of an earlier block has: one
    more than there are neighbours in this block, so one always remains.
    """
    colours: dict[int, int] = {}
    for node, free, inside in zip(nodes["node"], nodes["free"], nodes["inside"]):
        taken = {colours[n] for n in inside}
        colours[node] = next(c for c in free if c not in taken)
    return pd.DataFrame({"node": list(colours), "colour": list(colours.values())}, dtype="int64")


def greedy_colours(nodes: DataFrame, edges: DataFrame, order: list[str], block: int = BLOCK) -> DataFrame:
    """``nodes`` with a ``colour`` from 1 that differs from all neighbours'.

    ``nodes`` has a unique ``id`` and the columns of ``order``, the total order
    in which nodes take their colours.  ``edges`` names two different nodes in
    ``a`` and ``b``, each pair once.
    """
    spark = nodes.sparkSession
    path = scratch_path(spark, "colours")
    nodes = dense_ids(nodes, order, id_col="node", start=0).checkpoint()
    blocks = -(-nodes.count() // block)
    number = nodes.select("id", "node")
    both = edges.join(number.toDF("a", "node_a"), "a").join(number.toDF("b", "node_b"), "b")
    earlier = both.select(F.greatest("node_a", "node_b").alias("node"), F.least("node_a", "node_b").alias("earlier"))
    earlier.withColumn("block", F.floor(F.col("node") / block)).repartition(
        max(1, blocks) * BLOCK_TASKS, "block", F.col("node") % BLOCK_TASKS).write.partitionBy("block").parquet(f"{path}/edges")
    stored = spark.read.schema("node long, earlier long, block long").parquet(f"{path}/edges")
    nodes.select("node", F.col("node").alias("colour")).limit(0).write.parquet(f"{path}/colours")
    none = F.array().cast("array<bigint>")
    for turn in range(blocks):
        coloured = spark.read.schema("node long, colour long").parquet(f"{path}/colours")
        near = stored.where(F.col("block") == turn).join(coloured.toDF("earlier", "colour"), "earlier", "left")
        near = near.groupBy("node").agg(
            F.collect_set("colour").alias("taken"),
            F.collect_list(F.when(F.col("colour").isNull(), F.col("earlier"))).alias("inside"))
        own = nodes.select("node").where(F.col("node").between(turn * block, (turn + 1) * block - 1)).join(near, "node", "left").select(
            "node", F.coalesce("taken", none).alias("taken"), F.coalesce("inside", none).alias("inside"))
        enough = F.size("inside") + 1
        colours = F.sequence(F.lit(1).cast("bigint"), (F.size("taken") + enough).cast("bigint"))
        own.select("node", "inside", F.slice(F.array_except(colours, "taken"), 1, enough).alias("free")).groupBy(
            F.floor(F.col("node") / block)).applyInPandas(lambda rows: _colour_block(rows.sort_values("node")), "node long, colour long").write.mode(
            "append").parquet(f"{path}/colours")
    return nodes.join(spark.read.schema("node long, colour long").parquet(f"{path}/colours"), "node").drop("node")
