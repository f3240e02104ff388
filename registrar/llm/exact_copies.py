"""Find documents with the same text by sorting contents.

Texts count as equal when they match after all blanks are removed.  Rows are
range-partitioned between sampled splitters and sorted, which puts equal
texts side by side; a window then compares each text with its neighbour in
full and numbers the copies.  Splitters are made of the first characters, a
digest and a salt, so they stay short for any text, and a text that a large
share of all rows repeat is spread over several tasks.  The runs of such a
text are joined up from one summary row per run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.common import read_table
from registrar.session import checkpoint_root

_BLANKS = " \t\n\x0b\x0c\r"
#: Parts over which the copies of one text are spread.
SALTS = 32


def without_blanks(text: Column) -> Column:
    return reduce(lambda c, blank: F.replace(c, F.lit(blank), F.lit("")), _BLANKS, F.coalesce(text, F.lit("")))


def exact_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without blanks).  The longest original text
    stays, then the smallest id; a null id comes last.  A null text counts as
    empty, and all empty texts are equal.  Of rows that repeat in full, one
    is kept.  Other columns of ``docs`` are not read.
    """
    checkpoint_root(docs.sparkSession)
    plain = without_blanks(F.col(text))
    rows = docs.select(
        F.col(key).alias("doc_id"),
        (-F.length(F.coalesce(F.col(text), F.lit("")))).alias("shorter"),
        plain.alias("plain"),
        F.left(plain, F.lit(16)).alias("lead"),
        F.sha2(plain.cast("binary"), 256).alias("text_sha256"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(SALTS)).alias("salt"),
    )
    order = ["shorter", F.col("doc_id").asc_nulls_last()]
    run = Window.partitionBy("lead", "text_sha256", "salt", "plain").orderBy(*order)
    sorted_rows = (
        rows.repartitionByRange("lead", "text_sha256", "salt")
        .withColumn("place", F.row_number().over(run))
        .drop("plain", "lead")
        .checkpoint()
    )
    first = F.struct("shorter", F.col("doc_id").isNull().alias("no_id"), "doc_id")
    runs = sorted_rows.groupBy("text_sha256", "salt").agg(F.min(first).alias("first"), F.max("place").alias("size"))
    groups = runs.groupBy("text_sha256").agg(F.min("first").alias("first"), F.sum("size").alias("group_size"))
    # Joined by run, as all copies of a common text would meet in one task.
    found = runs.select("text_sha256", "salt").join(groups, "text_sha256")
    return sorted_rows.join(found, ["text_sha256", "salt"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("group_size").cast("long").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
         & (F.col("shorter") == F.col("first.shorter"))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts in the documents table."""
    return exact_copies(read_table(spark, root, "documents"))


#: The same result from one window over whole groups.
DOCUMENT_COPIES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents
), g AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM d
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM g
"""
