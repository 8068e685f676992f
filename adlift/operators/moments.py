"""Counts, means and variances of the arms of compared tests, for judging their changes.

The comparison flags a test when a mean moved by more than 10%, which is an effect size and
no statistical test. The jobs here ask how sure such a change is. They all read one small
table with the centred moments (count, mean, squared distance from the mean) of each tag
spelling, so the facts are scanned once. Moments of several spellings merge without
subtracting large sums from each other, and an arm of equal values has a variance of exactly 0.
Every row of a qualified variant counts once, whatever its spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlift.operators import comparison as cmp
from adlift.operators.breakdowns import eligible_variants
from adlift.schemas import MIN_IMPS
from adlift.session import materialize

MEASURES = ("ctr", "rpm", "cpm")


def spelling_moments(facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per spelling (and ``by`` group): the comparison's partial measures and, for each measure,
    a struct of the moments of its non-null values."""
    moments = [
        F.struct(F.count(m).alias("n"), F.avg(m).alias("mean"), (F.var_pop(m) * F.count(m)).alias("squares"),
                 F.min(m).alias("low"), F.max(m).alias("high")).alias(f"of_{m}")
        for m in MEASURES
    ]
    return materialize(cmp.parse_variant_tag(facts).groupBy(*by, *cmp.SPELLING).agg(*cmp.partial_measures(), *moments))


def arm_moments(moments: DataFrame, tests_of: DataFrame, by: tuple[str, ...] = (), min_imps: int = MIN_IMPS) -> DataFrame:
    """Per compared test, label ``default`` or ``active``, measure (and ``by`` group): n, mean and variance.

    ``tests_of`` is the per-spelling table over all groups, which decides what is compared.
    The variance has the divisor n - 1 and is null for fewer than two values. ``low`` and
    ``high`` are the smallest and largest value.
    """
    keys = [*cmp.TEST, "variant_label", "measure", *by]
    named = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"of_{m}").alias("of")) for m in MEASURES]))
    each = moments.join(eligible_variants(tests_of, min_imps), cmp.VARIANT, "left_semi").select(
        *cmp.VARIANT, *by, named.alias("m")).select(*cmp.VARIANT, *by, "m.measure", "m.of.*")
    group = Window.partitionBy(*keys)
    mean = F.try_divide(F.sum(F.col("mean") * F.col("n")).over(group), F.sum("n").over(group))
    apart = each.withColumn("_mean", mean)
    distance = F.col("mean") - F.col("_mean")
    merged = apart.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.max("_mean").alias("mean"),
        F.sum(F.col("squares") + F.col("n") * distance * distance).alias("_squares"),
        F.min("low").alias("_low"), F.max("high").alias("_high"),
    )
    equal = F.coalesce(F.col("_low") == F.col("_high"), F.lit(False))
    variance = F.when(F.col("n") > 1, F.when(equal, 0.0).otherwise(F.try_divide("_squares", F.col("n") - 1)))
    return merged.select(*keys, "n", F.when(equal, F.col("_low")).otherwise(F.col("mean")).alias("mean"), variance.alias("variance"),
                         F.col("_low").alias("low"), F.col("_high").alias("high"))


def paired_arms(arms: DataFrame, by: tuple[str, ...] = (), parts: tuple[str, ...] = ("n", "mean", "variance")) -> DataFrame:
    """One row per test, measure (and ``by`` group): default_n, default_mean, default_variance and the same for active."""
    label = F.col("variant_label")
    sides = [
        F.max(F.when(label == side, F.col(c))).alias(f"{side}_{c}")
        for side in (cmp.CONTROL, cmp.TREATMENT) for c in parts
    ]
    return arms.groupBy(*cmp.TEST, "measure", *by).agg(*sides)


def paired_arms_by(facts: DataFrame, tests_of: DataFrame, by: tuple[str, ...], min_imps: int = MIN_IMPS) -> DataFrame:
    """The columns of ``paired_arms`` per test, measure and ``by`` group, straight from the facts.

    For groups that are nearly as many as the rows, such as sites. Each group is one row with both
    arms and all measures until the end, so no task sorts or holds a row for each measure and arm.
    """
    label = F.col("variant_label")

    def moments(arm: str, measure: str) -> list[Column]:
        value = F.when(label == arm, F.col(measure))
        equal = F.coalesce(F.min(value) == F.max(value), F.lit(False))
        return [F.count(value).alias(f"{arm}_n"), F.when(equal, F.min(value)).otherwise(F.avg(value)).alias(f"{arm}_mean"),
                F.when(F.count(value) > 1, F.when(equal, 0.0).otherwise(F.var_samp(value))).alias(f"{arm}_variance")]

    rows = cmp.parse_variant_tag(facts).join(eligible_variants(tests_of, min_imps), cmp.VARIANT, "left_semi")
    wide = rows.groupBy(*cmp.TEST, *by).agg(
        *[F.struct(F.lit(m).alias("measure"), *moments(cmp.CONTROL, m), *moments(cmp.TREATMENT, m)).alias(f"of_{m}") for m in MEASURES])
    return wide.select(*cmp.TEST, *by, F.inline(F.array(*[f"of_{m}" for m in MEASURES])))


def squared_error() -> Column:
    """Squared standard error of the difference of both arms' means; null if an arm has no variance."""
    return (F.try_divide(F.col("default_variance"), F.col("default_n"))
            + F.try_divide(F.col("active_variance"), F.col("active_n")))


def finite(value: Column) -> Column:
    """The value, or null if it is infinite or not a number."""
    return F.when(F.abs(value) < float("inf"), value)


def finite_measures(facts: DataFrame) -> DataFrame:
    """The facts with null for every measure that is infinite or not a number."""
    return facts.select(*[finite(F.col(c)).alias(c) if c in MEASURES else F.col(c) for c in facts.columns])
