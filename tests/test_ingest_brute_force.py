"""Mailbox ingestion jobs against a plain-Python reading of the same export."""

from __future__ import annotations

import json

import pytest

from adlift.plans import ingest_jobs
from tests import mail_brute_force as mbf
from tests.helpers import assert_same_rows


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_backfill(spark, base):
    got = ingest_jobs.backfill_mailbox_reports(spark, base).drop("ingest_timestamp").collect()
    assert_same_rows(got, mbf.backfill(base))


def test_ingest_reports(spark, base):
    expected, _ = mbf.first_reports(base)
    files = [(c["report_type"], csv) for c, status, error, csv in expected.values() if error is None]
    got = ingest_jobs.ingest_reports(spark, base).drop("ingest_timestamp").collect()
    assert_same_rows(got, mbf.stored_rows(files))


def test_run_summary(spark, base):
    expected, ranked = mbf.first_reports(base)
    ok = [tid for tid in ranked if tid in expected and expected[tid][2] is None]
    rows = ingest_jobs.emit_run_summary(spark, base).collect()
    if not ok:
        assert rows == []
        return
    assert len(rows) == 1 and rows[0].result_count == len(ok)
    payload = json.loads(rows[0].payload)
    assert payload["timestamp"] == "2026-07-01T08:00:00.000Z"
    assert [r["messageId"] for r in payload["results"]] == [expected[t][0]["message_id"] for t in ok]
    for r in payload["results"]:
        assert r["totalRows"] == r["insertedRows"] + r["skippedRows"]
