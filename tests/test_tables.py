"""Writing the report tables and expiring old report dates."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from adlift.operators import audits
from adlift.plans import ingest_jobs
from adlift.schemas import FACT_COLUMNS
from adlift.sources.tables import read_facts, read_report_tables
from tests.helpers import assert_same_rows


def test_write_routes_by_type(spark, odd):
    got = ingest_jobs.write_report_tables(spark, odd)
    stored = [t.select(*FACT_COLUMNS) for t in read_report_tables(spark, odd)]
    all_rows = stored[0].unionByName(stored[1]).unionByName(stored[2])
    assert_same_rows(got.drop("table_name").collect(), all_rows.collect())
    tags = {"media_report": "Media", "video_report": "Video", "content_report": "Content"}
    for row in got.groupBy("table_name", "report_type").count().collect():
        assert tags[row.table_name] == row.report_type


def test_expire_plus_preview_is_everything(spark, odd):
    kept = ingest_jobs.expire_report_partitions(spark, odd).count()
    removed = audits.retention_preview(read_facts(spark, odd), "2027-01-10").agg(F.sum("rows")).first()[0] or 0
    assert kept + removed == read_facts(spark, odd).count()
