"""Compress vectors to a few bytes: one codebook entry for each part.

The codebooks are fitted with Lloyd's rounds over all vectors.  Tasks keep the
parts of their vectors in cover trees: the points below a node lie within its
radius, and children have at most half of it.  If a node's centre is so much
nearer to one entry than to any other that no point below can differ, the whole
subtree takes that entry, and its sum is the difference of two cumulative sums.
Only the other nodes are followed down, to single points in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.common import join_found, products, read_table, stored
from registrar.llm.top_scores import whole_numbers
from registrar.session import checkpoint_root

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Points in one tree; its building compares all of them.
TREE = 2048


class CoverTree(NamedTuple):
    """Points in an order that keeps each node's points together, and for each
    node its place, radius and children.  The first point is the centre."""

    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    last_child: np.ndarray


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two whole-number arrays."""
    return (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * products(a, b)


def cover_tree(points: np.ndarray) -> CoverTree:
    apart = np.sqrt(squares(points, points))
    order, nodes, at = np.arange(len(points)), [(0, len(points))], 0
    radius, children = [], []
    while at < len(nodes):
        begin, end = nodes[at]
        rest, placed = order[begin:end], []
        radius.append(apart[rest[0], rest].max())
        first = len(nodes)
        while radius[-1] and len(rest):
            near = apart[rest[0], rest] <= radius[-1] / 2
            placed.append(rest[near])
            nodes.append((begin, begin + len(placed[-1])))
            begin, rest = nodes[-1][1], rest[~near]
        if placed:
            order[nodes[at][0] : end] = np.concatenate(placed)
        children.append((first, len(nodes)))
        at += 1
    return CoverTree(order, *np.array(nodes).T, np.array(radius), *np.array(children).T)


def nearest(tree: CoverTree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of the tree's order whose points all have the same nearest entry,
    the lower one of equals: (begin, end, entry)."""
    found, nodes = [], np.array([0])
    chosen = np.sort(np.unique(entries, axis=0, return_index=True)[1])  # later copies are never taken
    while len(nodes):
        away = squares(points[tree.order[tree.begin[nodes]]], entries[chosen])
        best = away.argmin(axis=1)
        least = np.sqrt(away[np.arange(len(nodes)), best])
        away[np.arange(len(nodes)), best] = np.iinfo(np.int64).max
        # The margin is far above what rounding a square root can change.
        whole = np.sqrt(away.min(axis=1)) > (least + 2 * tree.radius[nodes]) * (1 + 1e-9)
        whole |= tree.radius[nodes] == 0
        found.append((tree.begin[nodes[whole]], tree.end[nodes[whole]], chosen[best[whole]]))
        below = [np.arange(tree.first_child[n], tree.last_child[n]) for n in nodes[~whole]]
        nodes = np.concatenate(below) if below else nodes[:0]
    return tuple(np.concatenate(column) for column in zip(*found))


def _trees(batches: Iterator[pd.DataFrame], parts: int, width: int) -> Iterator[pd.DataFrame]:
    """Vectors in groups of one tree for each part."""
    for batch in batches:
        for at in range(0, len(batch), TREE):
            rows = batch.iloc[at : at + TREE]
            points = np.stack(rows["vector"].to_numpy()).reshape(len(rows), parts, width)
            trees = [cover_tree(points[:, p]) for p in range(parts)]
            yield pd.DataFrame({
                "rows": [rows["row"].to_numpy()], "points": [points.astype("<i8").tobytes()],
                "nodes": [[np.stack([t.begin, t.end, t.first_child, t.last_child]).astype("<i8").tobytes() for t in trees]],
                "order": [[t.order.astype("<i8").tobytes() for t in trees]],
                "radius": [[t.radius.astype("<f8").tobytes() for t in trees]]})


def _read(row: pd.Series, parts: int, width: int) -> tuple[np.ndarray, list[CoverTree]]:
    trees = []
    for nodes, order, radius in zip(row["nodes"], row["order"], row["radius"]):
        begin, end, first, last = np.frombuffer(nodes, "<i8").reshape(4, -1)
        trees.append(CoverTree(np.frombuffer(order, "<i8"), begin, end, np.frombuffer(radius, "<f8"), first, last))
    return np.frombuffer(row["points"], "<i8").reshape(-1, parts, width), trees


def _sums(trees: DataFrame, codebooks: np.ndarray) -> dict[tuple[int, int], tuple[int, list[int]]]:
    """Number and sum of the vector parts nearest to each entry in use."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, row in batch.iterrows():
                points, grown = _read(row, parts, width)
                for p, tree in enumerate(grown):
                    begin, end, entry = nearest(tree, points[:, p], codebooks[p])
                    sums = np.vstack([np.zeros((1, width), np.int64), np.cumsum(points[tree.order, p], axis=0)])
                    np.add.at(total[p], entry, np.column_stack([end - begin, sums[end] - sums[begin]]))
        part, entry = np.nonzero(total[:, :, 0])
        if len(part):
            yield pd.DataFrame({"part": part, "entry": entry, "sums": list(total[part, entry])})

    found = trees.mapInPandas(add, "part int, entry int, sums array<long>")
    found = found.groupBy("part", "entry").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width + 1)]).alias("sums"))
    return {(r["part"], r["entry"]): (r["sums"][0], r["sums"][1:]) for r in found.collect()}  # one row an entry


def compressed_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                       vector: str = "embedding", key: str = "vec_id", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as (part, entry, position).

    The codes have ``vec_id``, ``code`` (two hexadecimal digits for each part),
    ``error`` (squared distance from the decoded vector) and ``label_error``
    (its sum over the rows of the label; null is a label).  Components count as
    floor(1024 * x).  Codebooks begin as the vectors of least id.  Vectors that
    are null or hold null or non-finite components, and rows without an id, are
    left out.  Shorter vectors count as ended by zeros, and so do all if their
    length can't be divided by ``parts``.  Repeated rows stay.
    """
    if not 1 <= entries <= 256:
        raise ValueError("an entry's number must fit two hexadecimal digits")
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(label).alias("label"), whole_numbers(F.col(vector)).alias("vector"))
    rows = rows.where("vec_id IS NOT NULL AND vector IS NOT NULL").withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "vectors")
    width = -(-max(rows.agg(F.max(F.size("vector"))).first()[0] or 1, 1) // parts)
    full = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), parts * width)), 1, parts * width)
    first = rows.select("vec_id", full.alias("vector")).orderBy("vec_id", "vector").limit(entries).collect()
    codebooks = np.array([r["vector"] for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2).copy()
    trees = stored(rows.select("row", full.alias("vector")).mapInPandas(
        lambda batches: _trees(batches, parts, width),
        "rows array<long>, points binary, nodes array<binary>, order array<binary>, radius array<binary>"), "cover-trees")
    for _ in range(rounds):
        for (part, entry), (count, sums) in _sums(trees, codebooks).items():
            codebooks[part, entry] = [s // count for s in sums]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                points, grown = _read(row, parts, width)
                codes = np.zeros((len(points), parts), np.uint8)
                for p, tree in enumerate(grown):
                    begin, end, entry = nearest(tree, points[:, p], codebooks[p])
                    by_place = np.argsort(begin)
                    codes[tree.order, p] = np.repeat(entry[by_place], (end - begin)[by_place])
                error = ((points - codebooks[np.arange(parts), codes]) ** 2).sum(axis=(1, 2))
                yield pd.DataFrame({"row": row["rows"], "code": [c.tobytes().hex() for c in codes], "error": error})

    codes = trees.mapInPandas(encode, "row long, code string, error long")
    coded = rows.select("row", "vec_id", F.struct("label").alias("same")).join(codes, "row")
    coded = stored(coded.select("vec_id", "same", "code", "error"), "codes")
    by_label = coded.groupBy("same").agg(F.sum("error").alias("label_error"))
    return join_found(coded, by_label, "same").select("vec_id", "code", "error", "label_error"), codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the embeddings table, with a digest of their codebooks."""
    codes, codebooks = compressed_vectors(read_table(spark, root, "embeddings"))
    return codes.withColumn("codebooks_sha256", F.lit(digest(codebooks)))
