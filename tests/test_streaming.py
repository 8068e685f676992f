"""Incremental loads and the live comparison: batch boundaries, restarts, replays."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from adlift.operators import comparison as cmp
from adlift.plans import ingest_jobs
from adlift.schemas import REPORT_TABLES
from adlift.sources.tables import read_facts
from adlift.streaming import live_comparison
from tests.helpers import assert_same_rows


def split_table(src: str, folder: str, pieces: int, reverse: bool = False) -> list[str]:
    """Writes a table as several Parquet files, optionally in reverse row order."""
    table = pq.read_table(src)
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    os.makedirs(folder, exist_ok=True)
    step = max(1, -(-table.num_rows // pieces))
    paths = []
    for i in range(pieces):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def facts_without_time(df):
    return df.drop("ingest_timestamp").collect()


@pytest.fixture(scope="module")
def backfilled(spark, sf001):
    return facts_without_time(ingest_jobs.backfill_mailbox_reports(spark, sf001))


def test_live_comparison_equals_batch(spark, odd, tmp_path):
    paths = {}
    for name, _ in REPORT_TABLES:
        split_table(f"{odd}/{name}.parquet", f"{tmp_path}/{name}", 4, reverse=True)
        paths[name] = f"{tmp_path}/{name}"
    q = live_comparison.start_live_comparison(spark, paths, f"{tmp_path}/out", f"{tmp_path}/cp",
                                              max_files_per_trigger=1)
    q.awaitTermination()
    batches = spark.read.parquet(f"{tmp_path}/out/comparison").select("batch_id").distinct().count()
    assert batches >= 4
    got = live_comparison.read_live_comparison(spark, f"{tmp_path}/out").collect()
    assert_same_rows(got, cmp.active_ab_tests(read_facts(spark, odd)).collect())
