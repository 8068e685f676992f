"""Runs that append to lasting tables, and report dates far apart."""

from __future__ import annotations

import datetime as dt

from adlift.operators import breakdowns
from adlift.schemas import FACT_SCHEMA


def test_a_far_date_is_one_more_report_date(spark):
    row = {f.name: None for f in FACT_SCHEMA.fields} | {
        "ingest_timestamp": dt.datetime(2026, 1, 4), "report_type": "Media", "imps": 20_000}
    days = (dt.date(2026, 1, 1), dt.date(2026, 1, 3), dt.date(9999, 12, 31))
    rows = [row | {"date": day, "debug": f"t / {label}"} for day in days for label in ("default", "active")]
    facts = spark.createDataFrame([tuple(r[f.name] for f in FACT_SCHEMA.fields) for r in rows], FACT_SCHEMA)
    got = breakdowns.cumulative_stats(facts).collect()
    assert sorted((r.as_of_date, r.sum_imps) for r in got) == sorted((d, 20_000 * (i + 1)) for i, d in enumerate(days) for _ in "ab")
