"""Decisions under repeated looks and adjusted changes against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlift.operators import adjustment, sequential
from adlift.operators import comparison as cmp
from adlift.schemas import FACT_COLUMNS, FACT_SCHEMA
from adlift.sources.tables import read_facts
from tests.comparison_brute_force import variants_of

MEASURES = ("ctr", "rpm", "cpm")


def values_of(rows):
    """{(type, key, measure): [(row, value, arm)]} of the compared tests, finite values only."""
    variants = {v: [r for rs in tags.values() for r in rs] for v, tags in variants_of(rows).items()}
    qualified = {v: rs for v, rs in variants.items() if any((r.imps or 0) > 10_000 for r in rs)}
    tests = {v[:2] for v in qualified if sum(o[:2] == v[:2] for o in qualified) > 1}
    return {
        (*test, m): [(r, getattr(r, m), arm) for arm, label in enumerate(("default", "active"))
                     for r in qualified.get((*test, label), []) if getattr(r, m) is not None and math.isfinite(getattr(r, m))]
        for test in tests for m in MEASURES
    }


def made_up_rows():
    """Made-up tests: a real change, none, constant arms, one arm only, odd values, arms that share no traffic."""
    draw = random.Random(5)

    def row(tag, day, site, size, ctr, kind="banner"):
        date = day and dt.date(2026, 1, day)
        return (dt.datetime(2026, 2, 1), "Media", date, tag, site, size, kind, 20_000, 1, ctr, 1e6 + draw.random(), 0.0, 0.0)

    rows = []
    for label, bump in (("default", 0.0), ("active", 1.0)):
        for i in range(400):
            day, site = draw.choice([None, *range(1, 25)]), draw.choice(["a", "b", None, "", "c" if bump else "d"])
            size = draw.choice([None, "", "1x1", "2x2"])
            shift = (day or 0) / 9 + len(site or "xyz") + 2 * len(size or "")
            rows.append(row(f"moved / {label}", day, site, size, shift + bump + draw.random(), draw.choice(["native", None])))
            rows.append(row(f"still / {label}", day, site, size, 5 + draw.random()))
        rows += [row(f"constant / {label}", d, "a", None, 0.1) for d in range(1, 20) for _ in range(7)]
        rows += [row(f"apart / {label}", d, label, None, d + bump + draw.random()) for d in range(1, 20) for _ in range(7)]
        rows += [row(f"odd / {label}", 3, "a", None, v) for v in (math.nan, math.inf, None, 1.0)]
        rows += [row(f"empty / {label}", 3, "a", None, None)]
    return rows + [row("lone / default", 1, "a", None, 1.0), row("lone / other", 1, "a", None, 2.0)]


def facts_of(spark, rows):
    return cmp.union_reports(*[spark.createDataFrame(r, FACT_SCHEMA).select(FACT_COLUMNS).repartition(7) for r in (rows, [], [])])


@pytest.fixture(scope="module", params=["odd", "made up"])
def facts(request, spark, odd):
    return read_facts(spark, odd) if request.param == "odd" else facts_of(spark, made_up_rows())


def decision(values):
    """(looks, p-value, date) by going through the dates anew for each look."""
    looks, least, decided = 0, 1.0, None
    dated = sorted((v for v in values if v[0].date), key=lambda v: v[0].date)
    arms = ([], [])
    for day, of_day in itertools.groupby(dated, key=lambda v: v[0].date):
        for _, value, arm in of_day:
            arms[arm].append(value)
        d, a = ((len(x), np.mean(x), float(len(set(x)) > 1 and np.var(x, ddof=1))) if len(x) > 1 else (len(x), 0, 0) for x in arms)
        if min(d[0], a[0]) < 30 or not (error := d[2] / d[0] + a[2] / a[0]):
            continue
        expected = (0.1 * d[1]) ** 2
        p = math.sqrt((error + expected) / error) * math.exp(-((a[1] - d[1]) ** 2) * expected / (2 * error * (error + expected)))
        looks, least = looks + 1, min(least, p)
        decided = decided or (day if p <= 0.05 else None)
    return looks, least, decided


def test_decisions(facts):
    expected = {test: decision(values) for test, values in values_of(facts.collect()).items()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in sequential.earliest_valid_decisions(facts).collect()}
    assert set(got) == set(expected)
    for test, (looks, p, day) in expected.items():
        assert got[test][0] == looks and got[test][2] == day, test
        assert math.isclose(got[test][1], p, rel_tol=1e-6, abs_tol=1e-12), test


def test_later_rows_change_no_decision(spark):
    rows = made_up_rows()
    decided = {tuple(r[:3]): r.decided_on for r in sequential.earliest_valid_decisions(facts_of(spark, rows)).collect()}
    day = decided["Media", "moved", "ctr"]
    assert day and decided["Media", "still", "ctr"] is None
    later = facts_of(spark, rows).withColumn("date", F.date_add("date", 60)).withColumn("ctr", -F.col("ctr"))
    again = sequential.earliest_valid_decisions(facts_of(spark, rows).unionByName(later)).collect()
    assert {r.decided_on for r in again if (r.test_key, r.measure) == ("moved", "ctr")} == {day}


def adjusted(values):
    """(support, effect) by a dense least-squares fit with one column for each level."""
    arm, y = np.array([v[2] for v in values], float), np.array([v[1] for v in values])
    columns = []
    for dimension in ("date", "site", "size", "format"):
        levels = [getattr(r, dimension) for r, _, _ in values]
        columns += [[float(x == level) for x in levels] for level in set(levels)]
    rest = np.array(columns).T
    left = arm - rest @ np.linalg.lstsq(rest, arm, rcond=None)[0]
    support = left @ left
    return support, left @ (y - y.mean()) / support if support >= 0.1 else None


def test_adjusted_changes(facts):
    got = {(r.report_type, r.test_key, r.measure): r for r in adjustment.adjusted_test_effects(facts).collect()}
    plain = {(r.report_type, r.test_key): r for r in cmp.active_ab_tests(facts, merge_spellings=True).collect()}
    expected = values_of(facts.collect())
    assert set(got) == set(expected)
    for test, values in expected.items():
        row = got[test]
        change = plain[test[:2]][f"{test[2]}_delta_pct"]
        assert row.rows == len(values)
        assert row.change_pct == change or math.isclose(row.change_pct, change, rel_tol=1e-9, abs_tol=1e-9)
        if len(values) > 1500:
            continue  # too many levels for a dense fit
        support, effect = adjusted(values) if values else (0.0, None)
        default = [v for _, v, arm in values if arm == 0]
        assert abs(row.support - support) < 1e-3, test
        if effect is None or not default or not sum(default):
            assert row.adjusted_change_pct is None, test
        else:
            pct = effect / (sum(default) / len(default)) * 100
            assert abs(row.adjusted_change_pct - pct) <= max(0.01, 1e-3 * abs(pct)), test


def test_a_constant_on_one_site_changes_no_effect(spark):
    facts = facts_of(spark, made_up_rows())
    moved = facts.withColumn("ctr", F.when(F.col("site") == "a", F.col("ctr") + 50).otherwise(F.col("ctr")))
    effects = []
    for table in (facts, moved):
        row = adjustment.adjusted_test_effects(table).filter("test_key = 'moved' AND measure = 'ctr'").first()
        mean = cmp.active_ab_tests(table).filter("test_key = 'moved'").first().default_ctr
        effects.append(row.adjusted_change_pct * mean / 100)
    assert math.isclose(*effects, rel_tol=1e-9) and abs(effects[0] - 1) < 0.1


def test_only_large_tests_are_added_up_from_parts(spark, monkeypatch):
    facts = facts_of(spark, made_up_rows())
    whole = sorted(adjustment.adjusted_test_effects(facts).collect())
    stats = cmp.spelling_stats(cmp.parse_variant_tag(facts))
    variants = adjustment.eligible_variants(stats)

    def sent():
        cells = adjustment.traffic_cells(adjustment.finite_measures(cmp.parse_variant_tag(facts)), variants, stats)
        parts = cells.groupBy(*cmp.TEST, "part").applyInPandas(adjustment.fit_part, adjustment.PARTS)
        return {r.test_key for r in parts.filter("products IS NOT NULL").collect()}

    assert sent() == set()
    monkeypatch.setattr(adjustment, "ROWS_IN_PART", 300)
    assert sent() == {"moved", "still"}
    for a, b in zip(whole, sorted(adjustment.adjusted_test_effects(facts).collect()), strict=True):
        assert a[:4] == b[:4]
        assert math.isclose(a.support, b.support, abs_tol=1e-6)
        assert (a.adjusted_change_pct is None) == (b.adjusted_change_pct is None)
        assert a.adjusted_change_pct is None or math.isclose(a.adjusted_change_pct, b.adjusted_change_pct, rel_tol=1e-6, abs_tol=1e-6)
