"""Ratios between the active and default sides of a test."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def change_ratio(active: Column, default: Column) -> Column:
    """(active - default) / default; NULL when a side is NULL, default is 0 or
    the quotient is not finite."""
    q = F.try_divide(active - default, default)
    return F.when(~F.isnan(q) & (F.abs(q) != F.lit(float("inf"))), q)


def delta_pct(active: Column, default: Column) -> Column:
    """Percentage change, computed as the ratio times 100."""
    pct = change_ratio(active, default) * F.lit(100.0)
    return F.when(F.abs(pct) != F.lit(float("inf")), pct)


def any_exceeds(ratios, threshold: float) -> Column:
    """|r| > threshold for any ratio, with SQL three-valued OR."""
    cond = None
    for r in ratios:
        term = F.abs(r) > F.lit(threshold)
        cond = term if cond is None else (cond | term)
    return cond
