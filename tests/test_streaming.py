"""Streaming jobs: cut the feed into files, stop and restart, replay a
batch, and compare with the batch results and DuckDB."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from registrar.sources.tables import read_table
from registrar.plans.submissions import UPSERT_GRADE_SUBMISSIONS_SQL
from tests.conftest import as_bag

PARTS = 5


@pytest.fixture(scope="module")
def feed_parts(data_root):
    """The sf0.01 feed cut into files in arrival order, in a fresh folder."""
    table = pq.read_table(f"{data_root}/sf0.01/grade_submissions.parquet")
    table = table.take(pc.sort_indices(table, [("received_at", "ascending")]))
    folder = tempfile.mkdtemp(prefix="registrar-feed-")
    step = -(-table.num_rows // PARTS)
    files = []
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def _stage(files, count):
    """A feed folder holding the first ``count`` files."""
    folder = tempfile.mkdtemp(prefix="registrar-stage-")
    for path in files[:count]:
        shutil.copy(path, folder)
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def read_schema():
    from registrar.sources.schemas import GRADE_SUBMISSIONS

    return GRADE_SUBMISSIONS


def test_feed_in_one_file_and_in_many(spark, data_root, out_dir):
    """The jobs read the feed alike however many files hold it."""
    from pathlib import Path

    from registrar import jobs

    given = Path(data_root, "sf0.001")
    for table in given.glob("*.parquet"):
        if table.name != "grade_submissions.parquet":
            Path(out_dir, table.name).symlink_to(table)
    feed = spark.read.parquet(f"{given}/grade_submissions.parquet")
    feed.repartition(3).write.parquet(f"{out_dir}/grade_submissions.parquet")
    for job in (jobs.stream_daily_submission_counts, jobs.stream_grade_submissions,
                jobs.stream_course_averages, jobs.stream_course_grading_sessions):
        one, many = (as_bag(job(spark, str(root)).collect()) for root in (given, out_dir))
        assert one == many and one
