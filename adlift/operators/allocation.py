"""Traffic allocation of A/B tests: did each arm get the share its weight promises?

A tag ``prefix / test / weight / label`` names the arm's weight. The weight
is left out of the test here, so arms of one test with different weights
(say 10 and 90) are compared with each other. Before a delta between arms is
trusted, their impressions should split like their weights; a sample ratio
mismatch points at broken allocation or lost traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlift.functions.text import unicode_trim

NORMAL_999 = 3.090232306167813  # one-sided 99.9% normal quantile


def chi_square_999(freedom: Column) -> Column:
    """The 0.999 chi-square quantile for any degrees of freedom, by Wilson and Hilferty's cube.

    It is at most 3% too high, for one degree, and closer for more.
    """
    spread = F.lit(2.0) / (F.lit(9.0) * freedom)
    return freedom * F.pow(1 - spread + NORMAL_999 * F.sqrt(spread), F.lit(3.0))


def _segments(debug: Column) -> Column:
    return F.transform(F.split(debug, "/", -1), unicode_trim)


def tag_arms(facts: DataFrame) -> DataFrame:
    """Per report type, test name, label and weight: impressions and rows of
    the tags written as four '/'-separated parts with a positive numeric weight."""
    seg = _segments(F.col("debug"))
    weight = F.get(seg, 2).try_cast("double")
    tagged = facts.filter(F.col("debug").isNotNull()).select(
        "report_type",
        F.when(F.size(seg) == 4, F.concat_ws(" / ", F.get(seg, 0), F.get(seg, 1))).alias("test_name"),
        F.get(seg, 3).alias("variant_label"),
        weight.alias("weight"),
        "imps",
    )
    return (
        tagged.filter(F.col("test_name").isNotNull() & (F.col("weight") > 0) & ~F.isnan("weight")
                      & (F.abs(F.col("weight")) != F.lit(float("inf"))))
        .groupBy("report_type", "test_name", "variant_label", "weight")
        .agg(F.sum("imps").alias("imps"), F.count(F.lit(1)).alias("rows"))
    )


def sample_ratio_check(facts: DataFrame, min_gap: float = 0.01) -> DataFrame:
    """One row per arm of each test with two or more arms: observed and expected
    impression shares, the test's chi-square statistic and whether it exceeds
    the 0.999 quantile for (arms - 1) degrees of freedom.

    Chi-square grows with the impressions. So a ``mismatch`` also needs an arm whose
    share is at least ``min_gap`` away from the expected one."""
    arms = tag_arms(facts).withColumn("imps", F.coalesce(F.col("imps"), F.lit(0)))
    test = Window.partitionBy("report_type", "test_name")
    total = F.sum("imps").over(test)
    expected = total * F.col("weight") / F.sum("weight").over(test)
    scored = (
        arms.withColumn("arms", F.count(F.lit(1)).over(test))
        .withColumn("share", F.try_divide(F.col("imps"), total))
        .withColumn("expected_share", F.col("weight") / F.sum("weight").over(test))
        .withColumn("_term", F.try_divide((F.col("imps") - expected) ** 2, expected))
        .withColumn("chi_square", F.sum("_term").over(test))
        .withColumn("_gap", F.max(F.abs(F.col("share") - F.col("expected_share"))).over(test))
    )
    return scored.filter(F.col("arms") >= 2).select(
        "report_type", "test_name", "variant_label", "weight", "imps", "rows", "share", "expected_share",
        "chi_square", "arms",
        ((F.col("chi_square") > chi_square_999(F.col("arms") - 1)) & (F.col("_gap") >= min_gap)).alias("mismatch"),
    )
