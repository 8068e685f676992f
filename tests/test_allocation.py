"""The sample ratio check on made-up rows and on the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest

from adlift.operators import allocation
from adlift.plans import audit_jobs
from adlift.schemas import FACT_SCHEMA


def row(debug, imps, rtype="Media"):
    return (dt.datetime(2024, 2, 1), rtype, dt.date(2024, 1, 1), debug, "s", None, None, imps, 0, 0.0, 0.0, 0.0, 0.0)


def test_weights_set_the_expected_split(spark):
    rows = [row("ABT / t / 10 / active", 1000), row("ABT / t / 90 / default", 9000),
            row("ABT / u / 50 / active", 7000), row("ABT / u / 50 / default", 3000),
            row("ABT / solo", 5), row("ABT / v / x / active", 5), row("ABT / w / 50 / active", 5), row(None, 5)]
    got = {(r.test_name, r.variant_label): r for r in
           allocation.sample_ratio_check(spark.createDataFrame(rows, FACT_SCHEMA)).collect()}
    assert set(got) == {("ABT / t", "active"), ("ABT / t", "default"), ("ABT / u", "active"), ("ABT / u", "default")}
    t = got[("ABT / t", "active")]
    assert t.expected_share == pytest.approx(0.1) and t.share == pytest.approx(0.1)
    assert t.chi_square == pytest.approx(0.0) and t.mismatch is False
    u = got[("ABT / u", "active")]
    # Expected 5000 each: (2000^2 / 5000) * 2 = 1600.
    assert u.chi_square == pytest.approx(1600.0) and u.mismatch is True and u.arms == 2


def test_runs_on_stored_tables(spark, odd):
    rows = audit_jobs.sample_ratio_check(spark, odd).collect()
    assert rows
    by_test = {}
    for r in rows:
        by_test.setdefault((r.report_type, r.test_name), []).append(r)
    for arms in by_test.values():
        assert sum(a.share for a in arms) == pytest.approx(1.0)
        assert sum(a.expected_share for a in arms) == pytest.approx(1.0)
        assert len({a.chi_square for a in arms}) == 1
