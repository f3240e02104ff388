"""Spark session settings and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job here is written for: adaptive execution (runtime
# coalescing, broadcast conversion and skew splitting), UTC timestamps and
# Arrow transfer for the few vectorised Python helpers.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "registrar",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it, so
    that the files survive the loss of any executor.  The setting belongs
    to the cluster; this function only reads it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that checkpoint"
        )
    # Dataset.checkpoint() reads the context's directory, so keep both aligned.
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/registrar-{label}-{uuid.uuid4().hex}"


#: So many rows of ids, of some 30 bytes each, are sent to every task.
SENT_ROWS = 2_000_000


def sent_if_few(df: DataFrame) -> DataFrame:
    """Mark ``df`` to be sent to every task of a join, so that the other side
    stays where it is, unless it has too many rows for that."""
    return F.broadcast(df) if df.count() <= SENT_ROWS else df


def tasks_for(df: DataFrame, rows: int) -> int:
    """Partitions that hold some ``rows`` rows of ``df`` each, so that a task
    doesn't grow with the table; never fewer than the session asks for."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism, df.count() // rows)
