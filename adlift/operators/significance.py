"""How sure the changes of compared tests are: intervals, power, and control over many tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlift.operators import comparison as cmp
from adlift.operators.moments import (
    MEASURES,
    arm_moments,
    finite,
    finite_measures,
    paired_arms,
    paired_arms_by,
    spelling_moments,
    squared_error,
)
from adlift.operators.ranking import in_ranges, minimum_from_end, rank_in_ranges
from adlift.schemas import MIN_IMPS
from adlift.session import materialize

ROUNDING = 1e-12  # relative error of a sum of doubles that counts as equality
Z_95 = 1.959963984540054  # two-sided 95% normal quantile
Z_POWER = 2.801585218  # the same plus the 80% quantile
UNDERPOWERED_PCT = 10.0  # the change that the comparison flags

# Chebyshev fit of the complementary error function with a relative error below 1.2e-7:
# erfc(x) = t exp(-x^2 + c0 + c1 t + ... + c9 t^9) with t = 1 / (1 + x / 2), for x >= 0.
ERFC_COEFFICIENTS = (-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
                     0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277)


def normal_tails(z: Column) -> Column:
    """Two-sided tail probability of the standard normal distribution."""
    x = F.abs(z) / 2**0.5
    t = 1 / (1 + x / 2)
    series = F.lit(0.0)
    for c in reversed(ERFC_COEFFICIENTS):
        series = series * t + c
    return F.least(t * F.exp(series - x * x), F.lit(1.0))


def delta_confidence_intervals(facts: DataFrame, z: float = Z_95, min_imps: int = MIN_IMPS) -> DataFrame:
    """One row per compared test and measure: arm sizes and means, the change in
    percent of the default mean and its confidence interval, and whether the
    interval excludes zero."""
    moments = spelling_moments(facts)
    paired = paired_arms(arm_moments(moments, moments, min_imps=min_imps))
    error = F.lit(z) * F.sqrt(squared_error())
    diff = F.col("active_mean") - F.col("default_mean")

    def pct(x):
        return F.try_divide(x, F.col("default_mean")) * F.lit(100.0)

    low, high = diff - error, diff + error
    real = F.abs(diff) > F.lit(ROUNDING) * F.abs(F.col("default_mean"))
    return paired.select(
        *cmp.TEST, F.col("measure").alias("metric"), F.col("default_n").alias("default_rows"),
        F.col("active_n").alias("active_rows"), "default_mean", "active_mean", pct(diff).alias("delta_pct"),
        F.when(F.col("default_mean") < 0, pct(high)).otherwise(pct(low)).alias("ci_low_pct"),
        F.when(F.col("default_mean") < 0, pct(low)).otherwise(pct(high)).alias("ci_high_pct"),
        (real & ((low > 0) | (high < 0))).alias("excludes_zero"),
    )


def test_power_summary(facts: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    """Per compared test and measure: the smallest change detectable at 80% power.

    The level is 5%, two-sided. A test that isn't flagged may only be too small for a change
    of 10% to show, which ``underpowered`` tells. Arms without values have no rows and no mean.
    """
    moments = spelling_moments(facts)
    tests = cmp.comparison_of_stats(moments, min_imps).select(*cmp.TEST, "has_significant_delta")
    every = tests.withColumn("measure", F.explode(F.array(*map(F.lit, MEASURES))))
    paired = every.join(paired_arms(arm_moments(moments, moments, min_imps=min_imps)), [*cmp.TEST, "measure"], "left")
    smallest = finite(Z_POWER * F.sqrt(squared_error()))
    pct = finite(F.try_divide(smallest, F.abs("default_mean")) * 100)
    return paired.select(
        *cmp.TEST, "measure",
        *[F.coalesce(f"{arm}_n", F.lit(0).cast("long")).alias(f"{arm}_rows") for arm in ("default", "active")],
        "default_mean", "active_mean", smallest.alias("min_detectable"), pct.alias("min_detectable_pct"),
        (pct > UNDERPOWERED_PCT).alias("underpowered"), "has_significant_delta",
    )


def false_discovery_control(facts: DataFrame, level: float = 0.05, min_imps: int = MIN_IMPS) -> DataFrame:
    """Per compared test and measure with a defined z-score: its p-value, and the q-value by
    Benjamini and Hochberg over all rows.

    The q-value is the smallest share of false discoveries among the changes that are called
    ``credible`` with this one. Rows are ranked in ranges, so no task holds all of them.
    """
    moments = spelling_moments(facts)
    paired = paired_arms(arm_moments(moments, moments, min_imps=min_imps))
    score = finite(F.try_divide(F.col("active_mean") - F.col("default_mean"), F.sqrt(squared_error())))
    scored = paired.select(*cmp.TEST, "measure", score.alias("z_score")).filter("z_score IS NOT NULL")
    order = [F.col(c).asc() for c in ("p_value", *cmp.TEST, "measure")]
    ranges = in_ranges(scored.withColumn("p_value", normal_tails(F.col("z_score"))), order)
    tried = ranges.count()
    # Of equal p-values the last has the largest rank, and the minimum from the end passes it on.
    share = F.least(F.lit(1.0), F.col("p_value") * tried / F.col("_rank"))
    judged = minimum_from_end(rank_in_ranges(ranges, order, "_rank"), order, share, "q_value")
    return judged.select(*cmp.TEST, "measure", "z_score", "p_value", "q_value", (F.col("q_value") <= level).alias("credible"))


def site_mix_effect(facts: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    """Per compared test and measure: the change of the mean, split into the part that comes from
    the arms running on different sites and the part within the same sites.

    Both arms are paired over the union of their sites; where an arm has no row, the other arm's
    mean stands in. All three changes are null when an arm has no value at all.
    """
    tests_of = materialize(cmp.spelling_stats(cmp.parse_variant_tag(facts)))
    pairs = paired_arms_by(facts, tests_of, ("site",), min_imps)
    default, active = (F.coalesce(f"{a}_mean", f"{b}_mean") for a, b in (("default", "active"), ("active", "default")))
    rows = {arm: F.col(f"{arm}_n") for arm in ("default", "active")}

    def weighted(arm: str, value: Column) -> Column:
        """The sum over sites of the arm's share of rows there times a value."""
        return F.try_divide(F.sum(rows[arm] * value), F.sum(rows[arm]))

    level, change = (active + default) / 2, active - default
    summed = pairs.groupBy(*cmp.TEST, "measure").agg(
        (weighted("active", active) - weighted("default", default)).alias("total_change"),
        (weighted("active", level) - weighted("default", level)).alias("mix_change"),
        ((weighted("active", change) + weighted("default", change)) / 2).alias("within_change"),
    )
    tests = cmp.comparison_of_stats(tests_of, min_imps).select(*cmp.TEST)
    every = tests.withColumn("measure", F.explode(F.array(*map(F.lit, MEASURES))))
    return every.join(summed, [*cmp.TEST, "measure"], "left")


def site_rollout_effects(facts: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    """Per compared test, measure and site with both arms: the site's change, and the same drawn
    towards the test's overall change as far as the site has few rows.

    Sites' true changes are taken to vary around one overall change. That variance is estimated
    from how much more the sites differ than their own errors explain.
    """
    finite_facts = finite_measures(facts)
    tests_of = materialize(cmp.spelling_stats(cmp.parse_variant_tag(finite_facts)))
    keys = [*cmp.TEST, "measure"]
    sites = materialize(paired_arms_by(finite_facts, tests_of, ("site",), min_imps).select(
        *keys, "site", F.col("default_n").alias("default_rows"), F.col("active_n").alias("active_rows"),
        (F.col("active_mean") - F.col("default_mean")).alias("site_change"), squared_error().alias("_u"),
    ).filter("_u > 0"))
    weight, change = 1 / F.col("_u"), F.col("site_change")
    centre = sites.groupBy(*keys).agg((F.sum(weight * change) / F.sum(weight)).alias("_centre"))
    sites = sites.join(centre, keys)
    off = change - F.col("_centre")
    spare = F.sum(weight) - F.sum(weight * weight) / F.sum(weight)
    spread = F.greatest(F.lit(0.0), F.try_divide(F.sum(weight * off * off) - F.count("*") + 1, spare))
    sites = sites.join(
        sites.groupBy(*keys).agg(F.when(F.count("*") == 1, 0.0).otherwise(F.coalesce(spread, F.lit(0.0))).alias("_t")), keys)
    u, t = F.col("_u"), F.col("_t")
    overall = sites.groupBy(*keys).agg((F.sum(change / (u + t)) / F.sum(1 / (u + t))).alias("overall_change"))
    return sites.join(overall, keys).select(
        *keys, "site", "default_rows", "active_rows", "site_change", "overall_change",
        ((t * change + u * F.col("overall_change")) / (t + u)).alias("steadied_change"),
    )
