"""Group near-copies of texts whose SimHash fingerprints differ in few bits.

The fingerprint of a text has a bit set if most of its runs of words have that
bit set in their hash.  Linked fingerprints are found with a tree.  Fingerprints
that differ in three bits agree in two of five parts, so for each two parts
those that agree in them share a root.  Below a root, the other bits are sorted
by Gray rank, where neighbours differ in few bits, and intervals of ranks form
the nodes.  A node keeps the bits that all below it share.  Pairs of nodes are
followed down from the root: their shared bits say if they differ in too many
bits, and are dropped whole, or can't differ in too many, and are linked whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.common import join_found, read_table, stored
from registrar.llm.near_copies import components
from registrar.session import checkpoint_root

WORDS, BITS = 3, 3
SEED = 42
#: Lowest bit and width of the parts of a fingerprint.
PARTS = ((51, 13), (38, 13), (25, 13), (12, 13), (0, 12))
#: Bits of the Gray rank that one level of the tree tells apart.
LEVEL = 13
#: Runs of words hashed at once; bounds a task's memory, not what it reads.
CHUNK = 1 << 16

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """SimHash of the runs of ``words`` words, A-Z lower-cased, repeats
    included.  A text of fewer words is one run; without words it is 0."""
    found = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not found:
        return 0
    ends = np.cumsum([len(w) + 1 for w in found])
    joined, runs = b" ".join(found), max(len(found) - words + 1, 1)
    begin, end = np.append(0, ends)[:runs].tolist(), (ends[-runs:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, runs, CHUNK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begin[at : at + CHUNK], end[at : at + CHUNK])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > runs).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_py()) for t in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def _joined(parts: tuple[tuple[int, int], ...]) -> Column:
    """The given parts of a fingerprint as one number."""
    value = F.lit(0).cast("long")
    for low, width in parts:
        part = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))
        value = F.shiftleft(value, width).bitwiseOR(part)
    return value


def _gray_rank(code: Column) -> Column:
    for step in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftright(code, step))
    return code


def _leaves(fingerprints: DataFrame) -> DataFrame:
    """Each fingerprint below each of its roots: (root, rank, bits)."""
    roots = F.array(*[
        F.struct((_joined(same) + F.lit(number << 32)).alias("root"),
                 _joined(tuple(p for p in PARTS if p not in same)).alias("bits"))
        for number, same in enumerate(combinations(PARTS, len(PARTS) - BITS))])
    rows = fingerprints.select("fingerprint", F.explode(roots).alias("at")).select("fingerprint", "at.*")
    several = rows.groupBy("root").count().where("count > 1").select("root")
    return rows.join(several, "root").select("root", "fingerprint", "bits", _gray_rank(F.col("bits")).alias("rank"))


def _nodes(leaves: DataFrame, below: int) -> DataFrame:
    """Nodes with ``below`` levels under them: the bits that are set in all,
    and in any, of the fingerprints of an interval of Gray ranks."""
    node = F.shiftright("rank", LEVEL * below)
    return leaves.groupBy("root", node.alias("node")).agg(
        F.bit_and("bits").alias("all"), F.bit_or("bits").alias("any"), F.min("fingerprint").alias("least"))


def _pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of child nodes that can hold a link; ``most`` is the number of
    bits in which any two fingerprints of such a pair can differ."""
    above = F.shiftright("node", LEVEL)
    side = lambda s: nodes.select("root", above.alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("node", "all", "any", "least")])
    # Bits that are set on one side and on the other never.
    differ = F.col("all_a").bitwiseAND(F.bitwise_not("any_b")).bitwiseOR(F.col("all_b").bitwiseAND(F.bitwise_not("any_a")))
    most = F.col("any_a").bitwiseOR(F.col("any_b")).bitwiseXOR(F.col("all_a").bitwiseAND(F.col("all_b")))
    both = pairs.join(side("a"), ["root", "a"]).join(side("b"), ["root", "b"])
    both = both.where(((F.col("a") < F.col("b")) | (F.col("node_a") <= F.col("node_b"))) & (F.bit_count(differ) <= BITS))
    return both.select("root", F.col("node_a").alias("a"), F.col("node_b").alias("b"), "least_a", "least_b",
                       F.bit_count(most).alias("most"))


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within three bits.

    Where all fingerprints of two nodes are that near, only the least ones are
    linked, and each of the others with the least of its node.
    """
    leaves = stored(_leaves(fingerprints), "gray-leaves")
    pairs = leaves.select("root", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).distinct()
    links = []
    for below in (2, 1, 0):
        nodes = stored(_nodes(leaves, below), "gray-nodes")
        found = stored(_pairs(pairs, nodes), "gray-pairs")
        links.append(found.where((F.col("most") <= BITS) & (F.col("least_a") != F.col("least_b"))).select("least_a", "least_b"))
        pairs = found.where(F.col("most") > BITS).select("root", "a", "b")
        if below:
            near = nodes.where(F.bit_count(F.col("any").bitwiseXOR(F.col("all"))).between(1, BITS)).select("root", "node", "least")
            members = leaves.select("root", F.shiftright("rank", LEVEL * below).alias("node"), "fingerprint")
            links.append(members.join(near, ["root", "node"]).where("fingerprint <> least").select("fingerprint", "least"))
    every = links[0]
    for more in links[1:]:
        every = every.union(more)
    return every.toDF("a", "b").distinct()


def fingerprint_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document with its fingerprint and group.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the least document id that links of at most three
    differing bits reach.  Null and blank texts have fingerprint 0 and are
    linked like others.  Every row is kept, also repeated ones; null ids don't
    count as least, so a group that has no other has a null component.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows = stored(rows.mapInArrow(_fingerprints, f"doc_id {kind}, fingerprint long"), "fingerprints")
    least = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    groups = components(linked_fingerprints(least.select("fingerprint")))
    labelled = least.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("label", "fingerprint").alias("label"))
    first = labelled.groupBy("label").agg(F.min("least").alias("component_id"))
    found = stored(join_found(labelled.select("fingerprint", "label"), first, "label").select("fingerprint", "component_id"), "groups")
    return join_found(rows, found, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints and groups of the documents table."""
    return fingerprint_groups(read_table(spark, root, "documents"))
