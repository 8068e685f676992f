"""The A/B comparison in plain Python, one variant at a time, over collected fact rows."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import fmean

WHITE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace()) + "﻿"
MEANS = ("ctr", "rpm", "cpm")


def split_tag(tag: str) -> tuple[str | None, str | None]:
    key, slash, label = tag.rpartition("/")
    if not label:
        return None, None
    return key.strip(WHITE) if slash else None, label.strip(WHITE)


def variants_of(rows) -> dict:
    """{(type, key, label): {tag: rows}} of the rows with both key and label."""
    variants = defaultdict(lambda: defaultdict(list))
    for r in rows:
        key, label = split_tag(r.debug) if r.debug is not None else (None, None)
        if key is not None and label is not None:
            variants[r.report_type, key, label][r.debug].append(r)
    return variants


def measured(rows, times: int) -> dict:
    """The measures of a variant whose rows count ``times`` times."""
    known = lambda c: [getattr(r, c) for r in rows if getattr(r, c) is not None]
    total = lambda c: times * (math.fsum(known(c)) if c == "revenue" else sum(known(c))) if known(c) else None
    dates = known("date")
    return {
        "row_count": times * len(rows), "peak_imps": max(known("imps"), default=None), "total_imps": total("imps"),
        "total_clicks": total("clicks"), **{f"avg_{m}": fmean(known(m)) if known(m) else None for m in MEANS},
        "total_revenue": total("revenue"), "first_seen": min(dates, default=None), "last_seen": max(dates, default=None),
    }


def metrics_of(rows, merged: bool = False, min_imps: int = 10_000) -> list[tuple[tuple, dict]]:
    """((type, key, label, tag), measures) of qualified variants: a row counts once for each tag of
    its variant that qualifies, or once in all if tags are merged."""
    found = []
    for variant, tags in variants_of(rows).items():
        qualified = sum(any((r.imps or 0) > min_imps for r in rs) for rs in tags.values())
        if qualified and merged:
            found.append(((*variant, None), measured([r for rs in tags.values() for r in rs], 1)))
        elif qualified:
            found += [((*variant, tag), measured(rs, qualified)) for tag, rs in tags.items()]
    return found


def ratio(new, old):
    return (new - old) / old if new is not None and old and math.isfinite(new - old) else None


def any_above(values, limit: float):
    """Whether a value exceeds the limit; None if that depends on missing ones."""
    if any(v is not None and abs(v) > limit for v in values):
        return True
    return None if None in values else False


def tests_of(metrics) -> dict:
    """{(type, key): everything known of the test by column name}."""
    groups = defaultdict(list)
    for (kind, key, label, _), m in metrics:
        groups[kind, key].append((label, m))
    tests = {}
    for test, arms in groups.items():
        largest = lambda arm, c: max((m[c] for label, m in arms if label == arm and m[c] is not None), default=None)
        row = dict(zip(("report_type", "test_key"), test), variant_count=len({label for label, _ in arms}))
        row["first_seen"] = min((m["first_seen"] for _, m in arms if m["first_seen"]), default=None)
        row["last_seen"] = max((m["last_seen"] for _, m in arms if m["last_seen"]), default=None)
        for c, source in (("imps", "total_imps"), ("peak_imps", "peak_imps"), ("revenue", "total_revenue"), *((m, f"avg_{m}") for m in MEANS)):
            row |= {f"{arm}_{c}": largest(arm, source) for arm in ("default", "active")}
        changes = {m: ratio(row[f"active_{m}"], row[f"default_{m}"]) for m in (*MEANS, "revenue")}
        row |= {f"{m}_delta_pct": None if v is None else v * 100 for m, v in changes.items()}
        row["has_significant_delta"] = any_above([changes[m] for m in MEANS], 0.10)
        tests[test] = row
    return tests


def ranked(tests: list[dict], order) -> list[dict]:
    return [dict(t, rank=i) for i, t in enumerate(sorted(tests, key=lambda t: (*order(t), t["report_type"], t["test_key"])), 1)]
