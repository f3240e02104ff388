"""Storing tables as Parquet folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.sources.schemas import SCHEMAS

# Number of hash buckets a group-clustered table is split into.  Each
# bucket is a folder, so a lookup of one group reads 1/GROUP_BUCKETS of
# the table; inside a bucket, files are sorted by group so Parquet
# min/max statistics skip row groups of other groups.
GROUP_BUCKETS = 64


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Store ``df`` as Parquet at ``path``; an existing path is an error, so a
    job never replaces data it did not make."""
    df.write.mode(mode).parquet(path)
    return path


EXPORT_MARKER = "_registrar_export"


def write_export(df: DataFrame, path: str) -> str:
    """Store an export at ``path``, in place of an earlier export there.

    The new export is written beside the old one and takes its name only
    when it is complete, so a failed write changes nothing.  The old one is
    moved to ``path`` with a suffix and never deleted.  A folder that no
    export created (it lacks the marker file) is an error.
    """
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{EXPORT_MARKER}")
    if fs.exists(folder) and not fs.exists(marker):
        raise FileExistsError(f"{path} exists and holds no earlier export")
    token = uuid.uuid4().hex
    new, old = (spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}-{k}-{token}") for k in ("new", "old"))
    df.write.parquet(new.toString())
    fs.create(spark._jvm.org.apache.hadoop.fs.Path(new, EXPORT_MARKER), True).close()
    if fs.exists(folder) and not fs.rename(folder, old):
        raise OSError(f"{path} can't be moved aside")
    if not fs.rename(new, folder):
        raise OSError(f"{new} can't be moved to {path}")
    return path


def write_empty(spark: SparkSession, name: str, path: str) -> str:
    """Store an empty table with the declared columns of ``name``."""
    return write_table(spark.createDataFrame([], SCHEMAS[name]), path)


def group_bucket(col: str = "group_id", buckets: int = GROUP_BUCKETS) -> F.Column:
    """Bucket of a group id; null groups get their own bucket, -1."""
    return F.when(F.col(col).isNull(), F.lit(-1)).otherwise(
        F.pmod(F.xxhash64(F.col(col)), F.lit(buckets))
    ).cast("int")


def write_clustered_by_group(
    df: DataFrame, path: str, col: str = "group_id", buckets: int = GROUP_BUCKETS,
    tiebreak: tuple[str, ...] = ("id",),
) -> str:
    """Store rows partitioned by a hash bucket of ``col`` and sorted by it.

    This stands in for an index on ``col``: a filter on one value prunes to
    one folder and, within it, to the row groups holding the value.  The
    bucket count is fixed, so the folder count does not grow with the
    number of groups.  Rows are range-partitioned on (bucket, group,
    ``tiebreak``), so a group holding a large share of rows is written by
    several tasks rather than one.
    """
    (
        df.withColumn("group_bucket", group_bucket(col, buckets))
        .repartitionByRange("group_bucket", col, *tiebreak)
        .sortWithinPartitions("group_bucket", col)
        .write.mode("errorifexists")
        .partitionBy("group_bucket")
        .parquet(path)
    )
    return path


def read_group(
    spark: SparkSession, path: str, group_id: int, col: str = "group_id",
    buckets: int = GROUP_BUCKETS,
) -> DataFrame:
    """Rows of one group from a table written by ``write_clustered_by_group``.

    The bucket predicate is a partition filter, so only that folder is
    listed and read.
    """
    # A constant expression: the optimizer folds it into a literal, so the
    # scan prunes to one partition folder.
    bucket = F.pmod(F.xxhash64(F.lit(group_id).cast("bigint")), F.lit(buckets)).cast("int")
    table = spark.read.parquet(path)
    return table.where((F.col("group_bucket") == bucket) & (F.col(col) == F.lit(group_id).cast("bigint"))).drop(
        "group_bucket"
    )
