"""Reading the submission feed as a stream, and idempotent batch outputs.

Each micro-batch's effect is written so that running the same batch twice
(as Spark does after a failure between the sink write and the commit of
progress) leaves the same result: per-batch outputs overwrite their own
``batch_id=N`` folder, and merges are maxima, which do not change when
applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.sources.schemas import GRADE_SUBMISSIONS


#: Size of the files that one micro-batch reads.
BATCH_BYTES = 1 << 30


def feed_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """The feed as a streaming DataFrame over the Parquet files of ``folder``,
    which may also be a single file.

    The schema is declared, and each trigger takes new files of about
    ``BATCH_BYTES`` in all, so a backlog is worked off in bounded micro-batches
    however many files it is cut into.  ``files_per_trigger`` bounds their
    number instead.
    """
    # Streams read a plain path only if it is a folder, but a pattern that
    # matches one name reads both.
    folder = folder.rstrip("/")
    folder = f"{folder[:-1]}[{folder[-1]}]"
    bound = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (
        spark.readStream.schema(GRADE_SUBMISSIONS)
        .option(*bound)
        .option("pathGlobFilter", pattern)
        .parquet(folder)
    )


def write_batch_output(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite this batch's own folder under ``path``."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batch_outputs(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every batch's output under ``path`` (empty if none was written)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # no batch has written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def course_bucket(buckets: int) -> F.Column:
    """Bucket of a course id; null courses get -1."""
    return F.when(F.col("course_id").isNull(), F.lit(-1)).otherwise(
        F.pmod(F.xxhash64(F.col("course_id")), F.lit(buckets))
    ).cast("int")
