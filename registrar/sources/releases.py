"""Tables that are stored together and appear together.

A release is a new folder below the store's own.  Its marker is written last,
and readers only see releases that have one, so a run that stops midway leaves
the earlier release whole and the next run starts a new folder.  Nothing is
ever replaced or removed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from registrar.sources.tables import table_path

_MARKER = "_complete"
_NAME = re.compile(r"release-(\d+)-\w+")


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _folders(spark: SparkSession, store: str) -> list[tuple[int, str, bool]]:
    """Number, name and completeness of all releases, oldest first."""
    folder = _path(spark, store)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(_path(spark, f"{store}/release-*")) or []
    names = [status.getPath().getName() for status in found]
    return sorted((int(_NAME.fullmatch(n)[1]), n, fs.exists(_path(spark, f"{store}/{n}/{_MARKER}")))
                  for n in names if _NAME.fullmatch(n))


def releases(spark: SparkSession, store: str) -> list[str]:
    """Folders of the complete releases in ``store``, oldest first."""
    store = store.rstrip("/")
    return [f"{store}/{name}" for _, name, complete in _folders(spark, store) if complete]


def latest(spark: SparkSession, store: str) -> str:
    """The folder to read tables from: the latest release, or ``store`` itself
    if its tables are stored without releases."""
    found = releases(spark, store)
    return found[-1] if found else store


def publish(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> str:
    """Store ``tables`` as a new release and return its folder."""
    store = store.rstrip("/")
    before = _folders(spark, store)
    folder = f"{store}/release-{(before[-1][0] if before else 0) + 1:06d}-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(table_path(folder, name))
    marker = _path(spark, f"{folder}/{_MARKER}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, False).close()
    return folder
