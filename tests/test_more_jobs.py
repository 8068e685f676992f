"""Jobs without reference SQL: approximate estimates against exact values, and
the parsing audits against the plain-Python reading of every report file."""

from __future__ import annotations

import math
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adlift.plans import audit_jobs, comparison_sql, parsing_jobs
from tests import brute_force as bf
from tests.helpers import assert_same_rows, sql_rows

_VARIANT_ROWS = f"""
WITH p AS (SELECT * FROM ({comparison_sql.PARSED_FACTS_SQL}) x
           WHERE test_key IS NOT NULL AND variant_label IS NOT NULL),
q AS (SELECT report_type, test_key, variant_label FROM p GROUP BY 1, 2, 3 HAVING MAX(imps) > 10000)
SELECT p.* FROM p JOIN q USING (report_type, test_key, variant_label)
"""


def test_site_reach_within_five_percent(spark, sf001):
    exact = {(r[0], r[1], r[2]): (r[3], r[4]) for r in sql_rows(sf001, f"""
        SELECT report_type, test_key, variant_label, COUNT(DISTINCT site), COUNT(*)
        FROM ({_VARIANT_ROWS}) v GROUP BY 1, 2, 3""")}
    got = audit_jobs.approx_variant_site_reach(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        sites, rows = exact[(r.report_type, r.test_key, r.variant_label)]
        assert r.rows == rows
        assert abs(r.sites_estimate - sites) <= 0.05 * sites


def test_percentiles_within_rank_tolerance(spark, sf001):
    imps = {}
    for r in sql_rows(sf001, f"SELECT report_type, test_key, variant_label, imps FROM ({_VARIANT_ROWS}) v"):
        imps.setdefault(r[:3], []).append(r[3])
    got = audit_jobs.approx_imps_percentiles(spark, sf001).collect()
    assert len(got) == len(imps)
    for r in got:
        values = sorted(v for v in imps[(r.report_type, r.test_key, r.variant_label)] if v is not None)
        n = len(values)
        assert r.rows == len(imps[(r.report_type, r.test_key, r.variant_label)])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.fixture(scope="module", params=["sf001", "odd"])
def reports(request):
    base = request.getfixturevalue(request.param)
    return base, {fid: bf.read_report(data) for fid, data in bf.report_files(base).items()}


def _kind(raw: str, value: float) -> str:
    text = "".join(c for c in raw if c not in bf.NUMBER_NOISE)
    m = bf.NUMBER.match(text)
    if not m:
        return "zero_from_text"
    if math.isinf(value):
        return "non_finite"
    return "partial" if len(m.group(0)) < len(text) else "clean"


def test_number_cleaning_audit(spark, reports):
    base, parsed = reports
    cells, files = {}, {}
    for fid, r in parsed.items():
        for _, record in r["records"]:
            for field in ("imps", "clicks", "ctr", "rpm", "cpm", "revenue"):
                idx = r["bindings"][field][0]
                if idx is None:
                    continue
                raw = record[idx] if idx < len(record) else ""
                if raw == "":
                    continue
                key = (field, _kind(raw, bf.clean_number(raw)))
                cells[key] = cells.get(key, 0) + 1
                files.setdefault(key, set()).add(fid)
    expected = [(f, k, n, len(files[(f, k)])) for (f, k), n in cells.items()]
    assert_same_rows(parsing_jobs.number_cleaning_audit(spark, base).collect(), expected)


def test_rejection_summary(spark, reports):
    base, parsed = reports
    groups = {}
    for fid, r in parsed.items():
        for row in r["rows"]:
            if row["reject_reason"]:
                n, first = groups.get((fid, row["reject_reason"]), (0, row["line_no"]))
                groups[(fid, row["reject_reason"])] = (n + 1, min(first, row["line_no"]))
    expected = [(fid, reason, n, first) for (fid, reason), (n, first) in groups.items()]
    assert_same_rows(parsing_jobs.rejection_summary(spark, base).collect(), expected)


def test_skipped_report_files(spark, reports):
    base, parsed = reports
    expected = []
    for fid, r in parsed.items():
        if r["inserted"] - r["rejected"] != 0:
            continue
        b = r["bindings"]
        reason = ("failed" if r["csv_error"] else "no_records" if r["total"] == 0
                  else "debug_unbound" if b["debug"][0] is None else "imps_unbound" if b["imps"][0] is None
                  else "no_qualified_variant" if not r["qualified"] else "all_rejected")
        expected.append((fid, reason, r["total"]))
    assert_same_rows(parsing_jobs.skipped_report_files(spark, base).collect(), expected)


def test_header_layout_census(spark, reports):
    base, parsed = reports
    groups = {}
    for r in parsed.values():
        header = r["header"][1:] if r["header"] and r["header"].startswith("\ufeff") else r["header"]
        fields = [f for f in bf.FIELDS if r["bindings"][f][0] is not None]
        key = (header, r["found"], tuple(fields))
        groups[key] = groups.get(key, 0) + 1
    expected = [(h, found, n, list(bound), "imps" in bound) for (h, found, bound), n in groups.items()]
    assert_same_rows(parsing_jobs.header_layout_census(spark, base).collect(), expected)
