"""Shared fixtures: one local Spark session and DuckDB comparisons."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from registrar.session import build_session
from registrar.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="registrar-tests-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        app_name="registrar-tests",
        extra_conf={
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def out_dir() -> str:
    return tempfile.mkdtemp(prefix="registrar-out-")


def duck_rows(sql: str, root: str, tables=tuple(SCHEMAS)) -> list[tuple]:
    """Run ``sql`` in DuckDB with each table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_bag(spark_rows, expected_rows):
    got, want = as_bag(spark_rows), as_bag(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {len(missing)} e.g. {list(missing)[:3]}; extra {len(extra)} e.g. {list(extra)[:3]}"
    )
