"""Jobs that run the incremental loads and the live comparison over a folder's
tables read as streams, to completion, and return their final results.

Each call uses a fresh output and checkpoint folder below the session's
checkpoint folder, so it loads everything once; calling a stream's start
function again with the same folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlift.schemas import REPORT_TABLES
from adlift.session import fresh_dir
from adlift.sources.store import ReportStore, new_store
from adlift.streaming import incremental, live_comparison


def table_glob(base: str, name: str) -> str:
    """A file-source path matching exactly the table's Parquet file(s)."""
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def _streamed_mail(spark: SparkSession, base: str) -> ReportStore:
    store = new_store(spark, "incremental-mail")
    query = incremental.start_mail_stream(store, table_glob(base, "mail_messages"), table_glob(base, "mail_attachments"),
                                          f"{store.folder}/_checkpoint")
    query.awaitTermination()
    return store


def incremental_ingest(spark: SparkSession, base: str) -> DataFrame:
    return _streamed_mail(spark, base).facts()


def streaming_run_summaries(spark: SparkSession, base: str) -> DataFrame:
    """One row per loaded file over all batches' run summaries."""
    return _streamed_mail(spark, base).stats()


def incremental_ingest_landed(spark: SparkSession, base: str) -> DataFrame:
    store = new_store(spark, "incremental-landed")
    query = incremental.start_landed_stream(store, table_glob(base, "landed_reports"), f"{store.folder}/_checkpoint")
    query.awaitTermination()
    return store.facts()


def streaming_active_ab_tests(spark: SparkSession, base: str) -> DataFrame:
    folder = fresh_dir(spark, "live-comparison")
    paths = {name: table_glob(base, name) for name, _ in REPORT_TABLES}
    query = live_comparison.start_live_comparison(spark, paths, folder, f"{folder}/_checkpoint")
    query.awaitTermination()
    return live_comparison.read_live_comparison(spark, folder)
