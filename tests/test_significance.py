"""Power, false discoveries and site effects against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from adlift.operators import comparison as cmp
from adlift.operators import significance
from adlift.operators.moments import arm_moments, finite_measures, paired_arms, paired_arms_by, spelling_moments
from adlift.schemas import FACT_COLUMNS, FACT_SCHEMA
from adlift.sources.tables import read_facts
from tests.comparison_brute_force import variants_of
from tests.helpers import assert_same_rows
from tests.test_valid_decisions import facts_of, made_up_rows

MEASURES = ("ctr", "rpm", "cpm")


def arms_of(rows):
    """{(type, key, measure): {label: {site: values}}} of the qualified variants of tests with two labels."""
    variants = {v: [r for rs in tags.values() for r in rs] for v, tags in variants_of(rows).items()}
    qualified = {v: rs for v, rs in variants.items() if any((r.imps or 0) > 10_000 for r in rs)}
    labels = defaultdict(set)
    for kind, key, label in qualified:
        labels[kind, key].add(label)
    tests = {}
    for test, names in labels.items():
        for m in MEASURES if len(names) > 1 else ():
            arms = tests[*test, m] = {"default": defaultdict(list), "active": defaultdict(list)}
            for label in arms:
                for r in qualified.get((*test, label), []):
                    if getattr(r, m) is not None:
                        arms[label][r.site].append(getattr(r, m))
    return tests


def moments(sites):
    values = [v for vs in sites.values() for v in vs]
    variance = None if len(values) < 2 else 0.0 if len(set(values)) == 1 else statistics.variance(values)
    return len(values), statistics.fmean(values) if values else None, variance


def error(d, a):
    return None if d[2] is None or a[2] is None else math.sqrt(d[2] / d[0] + a[2] / a[0])


@pytest.fixture(scope="module", params=["odd", "made up"])
def facts(request, spark, odd):
    if request.param == "odd":
        return read_facts(spark, odd)
    # Made-up tests: constant arms (0.1 has no exact sum), one arm only, one value, nulls, shared and unshared sites.
    def row(tag, site, i, ctr):
        return (dt.datetime(2026, 1, 2), "Media", dt.date(2026, 1, 1), tag, site, None, None, 20_000, 1, ctr, 0.1, None if i % 3 else float(i), 0.0)

    rows = [row(f"constant / {label}", "s", i, 0.1) for label in ("default", "active") for i in range(57)]
    rows += [row(f"sites / {label}", site, i, float(i % 7) + bump) for label, bump, sites in (("default", 0, "ab"), ("active", 1, "bcd"))
             for site in (*sites, None) for i in range(9)]
    rows += [row("lone / default", "a", 1, 1.0), row("lone / other", "a", 1, 2.0), row("one / default", "a", 1, 1.0), row("one / active", "a", 1, 2.0)]
    rows += [row(f"large / {label}", "a", i, 1e6 + i % 2 + bump) for label, bump in (("default", 0), ("active", 0.5)) for i in range(100)]
    return cmp.union_reports(*[spark.createDataFrame(r, FACT_SCHEMA).select(FACT_COLUMNS).repartition(7) for r in (rows, [], [])])


def test_power(facts):
    flags = {(r.report_type, r.test_key): r.has_significant_delta for r in cmp.active_ab_tests(facts).collect()}
    expected = []
    for (kind, key, m), arms in arms_of(facts.collect()).items():
        d, a = moments(arms["default"]), moments(arms["active"])
        se = error(d, a)
        least = None if se is None else 2.801585218 * se
        pct = None if least is None or not d[1] else least / abs(d[1]) * 100
        expected.append((kind, key, m, d[0], a[0], d[1], a[1], least, pct, None if pct is None else pct > 10, flags[kind, key]))
    got = significance.test_power_summary(facts).collect()
    assert_same_rows(got, expected)
    assert all(r.min_detectable == 0 for r in got if r.test_key == "constant" and r.measure == "ctr")


def test_false_discoveries(facts):
    scores = {}
    for test, arms in arms_of(facts.collect()).items():
        d, a = moments(arms["default"]), moments(arms["active"])
        if error(d, a):
            scores[test] = (a[1] - d[1]) / error(d, a)
    p = {t: math.erfc(abs(z) / math.sqrt(2)) for t, z in scores.items()}
    share = {t: p[t] * len(p) / sum(x <= p[t] for x in p.values()) for t in p}
    got = {(r.report_type, r.test_key, r.measure): r for r in significance.false_discovery_control(facts).collect()}
    assert set(got) == set(scores) and scores
    for t, r in got.items():
        q = min(1.0, *(share[o] for o in p if p[o] >= p[t]))
        assert math.isclose(r.z_score, scores[t], rel_tol=1e-9)
        assert abs(r.p_value - p[t]) < 1e-6 and abs(r.q_value - q) < 1e-6 and r.credible == (r.q_value <= 0.05)


def test_site_mix(facts):
    expected = []
    for test, arms in arms_of(facts.collect()).items():
        (nd, md, _), (na, ma, _) = moments(arms["default"]), moments(arms["active"])
        mix = within = total = None
        if nd and na:
            mix = within = 0.0
            for site in arms["default"].keys() | arms["active"].keys():
                d, a = arms["default"].get(site), arms["active"].get(site)
                wd, wa = len(d or ()) / nd, len(a or ()) / na
                sd, sa = statistics.fmean(d or a), statistics.fmean(a or d)
                mix += (wa - wd) * (sa + sd) / 2
                within += (sa - sd) * (wa + wd) / 2
            total = ma - md
        expected.append((*test, total, mix, within))
    got = {tuple(r[:3]): r[3:] for r in significance.site_mix_effect(facts).collect()}
    assert set(got) == {e[:3] for e in expected}
    for *test, total, mix, within in expected:
        values = got[tuple(test)]
        assert (total is None) == (values[0] is None)
        if total is not None:
            assert all(math.isclose(g, e, rel_tol=1e-9, abs_tol=1e-6 if test[1] == "large" else 1e-9) for g, e in zip(values, (total, mix, within)))


def test_site_rollout(facts):
    expected = {}
    for test, arms in arms_of(facts.collect()).items():
        sites = {}
        for site in arms["default"].keys() & arms["active"].keys():
            d, a = (moments({0: arms[label][site]}) for label in ("default", "active"))
            if error(d, a):
                sites[site] = (d[0], a[0], a[1] - d[1], error(d, a) ** 2)
        w = {s: 1 / v[3] for s, v in sites.items()}
        if sites:
            centre = sum(w[s] * v[2] for s, v in sites.items()) / sum(w.values())
            q = sum(w[s] * (v[2] - centre) ** 2 for s, v in sites.items())
            spare = sum(w.values()) - sum(x * x for x in w.values()) / sum(w.values())
            t = 0 if len(sites) == 1 else max(0, (q - len(sites) + 1) / spare)
            overall = sum(v[2] / (v[3] + t) for v in sites.values()) / sum(1 / (v[3] + t) for v in sites.values())
            for s, (nd, na, change, u) in sites.items():
                expected[*test, s] = (nd, na, change, overall, (t * change + u * overall) / (t + u))
    got = {tuple(r[:4]): r[4:] for r in significance.site_rollout_effects(facts).collect()}
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert all(math.isclose(g, e, rel_tol=1e-7, abs_tol=1e-9) for g, e in zip(got[key], values)), key


def test_arms_by_site_straight_from_the_facts(spark):
    rows = finite_measures(facts_of(spark, made_up_rows()))
    by_site = spelling_moments(rows, ("site",))
    stats = cmp.merge_stats(by_site, cmp.SPELLING)
    merged = paired_arms(arm_moments(by_site, stats, ("site",)), ("site",))
    direct = paired_arms_by(rows, stats, ("site",))
    keys = ["report_type", "test_key", "measure", "site"]
    values = [f"{arm}_{part}" for arm in ("default", "active") for part in ("n", "mean", "variance")]
    expected, got = ({tuple(r[k] for k in keys): [r[v] for v in values] for r in df.collect()} for df in (merged, direct))
    assert expected and set(got) == set(expected)
    for key, of_key in expected.items():
        for a, b, value in zip(of_key, got[key], values, strict=True):
            if a is None:
                assert b == (0 if value.endswith("_n") else None), key
            else:
                assert b == pytest.approx(a, rel=1e-9, abs=1e-12), key
