"""Parsing and ingestion jobs against the plain-Python reading of every report file."""

from __future__ import annotations

import pytest

from adlift.plans import parsing_jobs
from tests import brute_force as bf
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    base = request.getfixturevalue(request.param)
    files = bf.report_files(base)
    return base, {fid: bf.read_report(data) for fid, data in files.items()}


def test_split_report_lines(spark, case):
    base, reports = case
    expected = [(fid, i, line) for fid, r in reports.items() for i, line in enumerate(r["lines"])]
    assert_same_rows(parsing_jobs.split_report_lines(spark, base).collect(), expected)


def test_locate_header(spark, case):
    base, reports = case
    expected = [(fid, r["found"], r["header_line_no"], r["header"]) for fid, r in reports.items()]
    assert_same_rows(parsing_jobs.locate_header(spark, base).collect(), expected)


def test_bind_columns(spark, case):
    base, reports = case
    expected = [(fid, f, r["bindings"][f][0], r["bindings"][f][1]) for fid, r in reports.items() for f in bf.FIELDS]
    assert_same_rows(parsing_jobs.bind_columns(spark, base).collect(), expected)


def test_parse_report_records(spark, case):
    base, reports = case
    expected = [(fid, n, cells) for fid, r in reports.items() for n, cells in r["records"]]
    assert_same_rows(parsing_jobs.parse_report_records(spark, base).collect(), expected)


def test_normalize_rows(spark, case):
    base, reports = case
    cols = ("date", "debug", "site", "size", "format", "imps", "clicks", "ctr", "rpm", "cpm", "revenue")
    expected = [(fid, row["line_no"], *[row[c] for c in cols]) for fid, r in reports.items() for row in r["rows"]]
    assert_same_rows(parsing_jobs.normalize_rows(spark, base).collect(), expected)


def test_split_invalid_rows(spark, case):
    base, reports = case
    expected = [(fid, row["line_no"], row["reject_reason"]) for fid, r in reports.items() for row in r["rows"]
                if row["submitted"]]
    assert_same_rows(parsing_jobs.split_invalid_rows(spark, base).collect(), expected)


def test_ingest_stats(spark, case):
    base, reports = case
    expected = [(fid, r["total"], r["inserted"], r["total"] - r["inserted"], r["rejected"], r["qualified"])
                for fid, r in reports.items()]
    got = parsing_jobs.ingest_stats(spark, base).collect()
    assert_same_rows(got, expected)
    for row in got:
        assert row.total_rows == row.inserted_rows + row.skipped_rows
        assert row.rejected_rows <= row.inserted_rows


def test_qualify_file_variants(spark, case):
    base, reports = case
    expected = [(fid, d, n) for fid, r in reports.items() for d, n in r.get("qualified_first", {}).items()]
    assert_same_rows(parsing_jobs.qualify_file_variants(spark, base).collect(), expected)
