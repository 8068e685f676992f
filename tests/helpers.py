"""Comparison helpers for tests: rows as multisets, doubles with a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

REPORT_VIEWS = ("media_report", "video_report", "content_report")
MAIL_VIEWS = ("mail_messages", "mail_attachments", "landed_reports")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple(round(x, 4) if isinstance(x, float) and math.isfinite(x) else x for x in row)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_same_rows(got, expected, limit: int = 5):
    """Multiset equality of row tuples, doubles compared with a relative tolerance."""
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=lambda r: repr(_key(r)))
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=lambda r: repr(_key(r)))
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if all(close(x, y) for x, y in zip(g, e)):
        return
    missing = Counter(map(repr, e)) - Counter(map(repr, g))
    extra = Counter(map(repr, g)) - Counter(map(repr, e))
    raise AssertionError(f"rows differ; missing {list(missing)[:limit]}; extra {list(extra)[:limit]}")


def duck(base: str, views=REPORT_VIEWS):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in views:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def sql_rows(base: str, sql: str, views=REPORT_VIEWS):
    return duck(base, views).execute(sql).fetchall()
