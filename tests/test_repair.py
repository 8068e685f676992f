"""Repeated loads, unloaded reports and missing rows against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adlift.operators import repair
from adlift.plans import ingest_jobs, repair_jobs
from adlift.schemas import FACT_COLUMNS, FACT_SCHEMA, REPORT_TABLES
from adlift.sources.tables import read_report_tables
from tests.helpers import assert_same_rows


def without_repeats(rows):
    """The rows of a table but for loads that equal an earlier load of their date."""
    loads = defaultdict(list)
    for r in rows:
        loads[r.date, r.ingest_timestamp].append(r)
    # Text writes NaN alike; adding 0.0 turns -0.0 into 0.0.
    values = lambda r: repr(tuple(v + 0.0 if isinstance(v, float) else v for v in r[1:]))
    kept, seen = [], set()
    for (date, _), load in sorted(loads.items(), key=lambda x: (str(x[0][0]), x[0][1])):
        bag = (date, frozenset(Counter(map(values, load)).items()))
        if date is None or bag not in seen:
            kept += load
            seen.add(bag)
    return kept


def test_repeated_loads_of_stored_tables(spark, odd):
    got = repair_jobs.remove_repeated_loads(spark, odd)
    expected = [(name, *r) for (name, _), t in zip(REPORT_TABLES, read_report_tables(spark, odd))
                for r in without_repeats(t.select(*FACT_COLUMNS).collect())]
    assert_same_rows(got.collect(), expected)


@pytest.fixture(scope="module")
def received(spark, sf001):
    return repair_jobs._received(spark, sf001, "reports@adstats.example", 10_000)


def test_nothing_is_unloaded_after_loading(spark, sf001, received):
    files, file_rows, _ = received
    loaded = ingest_jobs.backfill_mailbox_reports(spark, sf001).unionByName(ingest_jobs.ingest_landed_reports(spark, sf001))
    assert loaded.count() == file_rows.count()
    assert repair.unloaded_files(repair.rows_found(file_rows, loaded)).isEmpty()
    assert files.count() == files.select("file_id").distinct().count() and files.filter(F.col("received_at").isNull()).isEmpty()


def made_up_loads(spark, sites):
    """Made-up rows, each a load of its own."""
    rows = [(dt.datetime(2026, 2, 1, i), "Media", dt.date(2026, 1, 1), "x", site, None, None, 1, 1, 0.1 * i, -0.0, float("nan"), None)
            for i, site in enumerate(sites)]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_loads_unlike_any_other_are_not_written(spark, monkeypatch):
    written = []
    monkeypatch.setattr(repair, "materialize", lambda df: written.append(df.count()) or df)
    assert repair.repeated_loads(made_up_loads(spark, "abcdef")).isEmpty()
    assert written == [0]


def test_table_rows_are_sent_once_to_be_looked_up(spark):
    table = made_up_loads(spark, "abc")
    files = table.filter("site != 'c'").withColumn("file_id", F.lit("f"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repair.rows_found(files, table)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(report_type") == 2  # the table's rows and the files'
        assert [(r.in_file, r.in_table) for r in found.collect()] == [(1, 1)] * 2
        missing = repair.missing_rows(repair.rows_found(files, table.filter("site = 'a'"))).collect()
        assert [(r.site, r.ctr, r.rpm, repr(r.cpm), r.revenue) for r in missing] == [("b", 0.1, 0.0, "nan", None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_table_rows_are_looked_up_by_digest(spark, capsys):
    table = made_up_loads(spark, ["a", None, "1:a", "-"])
    files = table.withColumn("file_id", F.lit("f"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repair.rows_found(files, table).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    sent = [re.sub(r"#\d+L?", "", x) for x in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)]
    assert "report_type, digest, count" in sent
    assert sum("row" in x or "_groupingexpression" in x for x in sent) == 2  # the files' rows, to be counted and to be joined

    # The same texts in other columns, or text that looks like a null, make another row.
    moved = table.withColumns({"size": F.col("site"), "site": F.lit(None).cast("string")})
    assert {r.in_table for r in repair.rows_found(files.filter("site is not null"), moved).collect()} == {0}
    assert {r.in_table for r in repair.rows_found(files, table.unionByName(table)).collect()} == {2}
