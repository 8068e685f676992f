"""The comparison on small made-up report rows, one case per rule."""

from __future__ import annotations

import datetime as dt

import pytest

from adlift.operators import comparison as cmp
from adlift.schemas import FACT_SCHEMA

TS = dt.datetime(2024, 2, 1)
DAY = dt.date(2024, 1, 5)


def fact(debug, imps, ctr, rpm, cpm, day=DAY, rtype="Media", revenue=1.0):
    return (TS, rtype, day, debug, "a.example", "300x250", "banner", imps, 1, float(ctr), float(rpm), float(cpm),
            float(revenue))


ROWS = [
    fact("t1/default", 10001, 1, 2, 4), fact("t1/default", 99, 3, 2, 4), fact("t1/active", 20000, 2, 2, 5),
    fact("t2/default", 20000, 1, 1, 1), fact("t2/active", 10000, 1, 1, 9), fact("t2/active", 10000, 1, 1, 9),
    fact("t3/default", 20000, 1, 1, 10), fact("t3/active", 20000, 1, 1, 11),
    fact("t4/default", 20000, 0, 1, 1), fact("t4/active", 20000, 1, 1, 1),
    fact("t5/default", 20000, 1, 1, 1), fact("t5/Active", 20000, 1, 1, 9),
    fact("t6/default", 20000, 1, 1, 2), fact("t6 / default", 30000, 1, 1, 1), fact("t6/active", 20000, 1, 1, 1),
    fact("t7/10/default", 20000, 1, 1, 1), fact("t7/90/active", 20000, 1, 1, 9),
    fact("t8/default", 20000, 1, 1, 1), fact("t8/active", 20000, 1, 1, 1.1),
    fact("plain", 20000, 1, 1, 1), fact(None, 20000, 1, 1, 1),
]


@pytest.fixture(scope="module")
def tests_by_key(spark):
    facts = spark.createDataFrame(ROWS, FACT_SCHEMA)
    return {r.test_key: r for r in cmp.active_ab_tests(facts).collect()}, facts


def test_expected_tests_only(tests_by_key):
    got, _ = tests_by_key
    assert set(got) == {"t1", "t3", "t4", "t5", "t6", "t8"}


def test_small_rows_count_once_qualified(tests_by_key):
    t1 = tests_by_key[0]["t1"]
    assert t1.default_imps == 10100 and t1.cpm_delta_pct == 25.0 and t1.has_significant_delta is True


def test_ten_percent_is_not_significant(tests_by_key):
    t3 = tests_by_key[0]["t3"]
    assert t3.cpm_delta_pct == 10.0 and t3.has_significant_delta is False


def test_zero_default_gives_null(tests_by_key):
    t4 = tests_by_key[0]["t4"]
    assert t4.ctr_delta_pct is None and t4.cpm_delta_pct == 0.0 and t4.has_significant_delta is None


def test_labels_are_case_sensitive(tests_by_key):
    t5 = tests_by_key[0]["t5"]
    assert t5.variant_count == 2 and t5.active_cpm is None and t5.has_significant_delta is None


def test_spellings_multiply_rows(tests_by_key):
    t6 = tests_by_key[0]["t6"]
    assert t6.default_imps == 60000 and t6.cpm_delta_pct == -50.0 and t6.has_significant_delta is True


def test_floating_point_edge(tests_by_key):
    t8 = tests_by_key[0]["t8"]
    assert t8.cpm_delta_pct == 10.000000000000009 and t8.has_significant_delta is True


def test_rank_and_significant_order(spark, tests_by_key):
    _, facts = tests_by_key
    tests = cmp.active_ab_tests(facts)
    ranked = sorted(cmp.rank_tests(tests).collect(), key=lambda r: r["rank"])
    assert [r.test_key for r in ranked] == ["t6", "t1", "t8", "t3", "t4", "t5"]
    significant = sorted(cmp.significant_tests(tests).collect(), key=lambda r: r["rank"])
    assert [r.test_key for r in significant] == ["t6", "t1", "t8"]


def test_merged_spellings_count_rows_once(spark, tests_by_key):
    _, facts = tests_by_key
    t6 = {r.test_key: r for r in cmp.active_ab_tests(facts, merge_spellings=True).collect()}["t6"]
    assert t6.default_imps == 50000 and t6.default_cpm == 1.5


def test_merged_equals_plain_with_one_spelling(spark, tests_by_key):
    _, facts = tests_by_key
    single = facts.filter("debug <> 't6 / default'")
    plain = sorted(map(tuple, cmp.active_ab_tests(single).collect()))
    merged = sorted(map(tuple, cmp.active_ab_tests(single, merge_spellings=True).collect()))
    assert plain == merged


def test_reloading_doubles_sums_not_deltas(spark, tests_by_key):
    _, facts = tests_by_key
    once = {r.test_key: r for r in cmp.active_ab_tests(facts).collect()}
    twice = {r.test_key: r for r in cmp.active_ab_tests(facts.unionByName(facts)).collect()}
    for key, row in once.items():
        assert twice[key].default_imps == 2 * row.default_imps
        assert twice[key].cpm_delta_pct == row.cpm_delta_pct


def test_row_order_does_not_matter(spark, tests_by_key):
    _, facts = tests_by_key
    shuffled = facts.repartition(5).orderBy("imps")
    assert sorted(map(tuple, cmp.active_ab_tests(shuffled).collect())) == sorted(
        map(tuple, cmp.active_ab_tests(facts).collect()))


def test_old_rows_still_listed(spark):
    rows = [fact("t1/default", 20000, 1, 1, 1, day=DAY - dt.timedelta(days=300)), fact("t1/active", 20000, 1, 1, 2)]
    got = cmp.active_ab_tests(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    assert len(got) == 1 and got[0].first_seen == DAY - dt.timedelta(days=300)
