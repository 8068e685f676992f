"""When a test could be decided although it is judged anew after every load.

An ordinary p-value holds for one look at the data. Looking every day and stopping at the first
small one turns chance into winners. The p-value here stays valid however often one looks: it
is the inverse of a likelihood ratio that averages over possible changes, and the chance that
this ratio ever gets large without a real change is bounded over all dates together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlift.operators import comparison as cmp
from adlift.operators.moments import MEASURES, arm_moments, finite_measures, paired_arms, spelling_moments, squared_error
from adlift.schemas import MIN_IMPS, SIGNIFICANCE_THRESHOLD

MIN_VALUES = 30  # values that each arm needs before its mean is near enough to normal
ARMS = (cmp.CONTROL, cmp.TREATMENT)


def running_arms(daily: DataFrame) -> DataFrame:
    """n, mean and variance of both arms over all dates up to each date.

    ``daily`` holds one row per test, measure and date, so a window holds no more rows than
    the calendar has days. The squared distances grow by what each day adds to those of the
    days before, a sum without negative terms. So no precision is lost, and later days never
    change the values of earlier ones.
    """
    dates = Window.partitionBy(*cmp.TEST, "measure").orderBy("date")
    so_far = dates.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for arm in ARMS:
        n, mean = F.coalesce(F.col(f"{arm}_n"), F.lit(0)), F.col(f"{arm}_mean")
        total = F.sum(n).over(so_far)
        daily = daily.withColumn(f"_{arm}_n", total).withColumn(
            f"_{arm}_mean", F.try_divide(F.sum(n * mean).over(so_far), total))
        before = F.col(f"_{arm}_n") - n
        apart = mean - F.lag(f"_{arm}_mean").over(dates)
        within = F.coalesce(F.col(f"{arm}_variance") * (n - 1), F.lit(0.0))
        between = F.coalesce(F.try_divide(n * before, F.col(f"_{arm}_n")) * apart * apart, F.lit(0.0))
        equal = F.min(f"{arm}_low").over(so_far) == F.max(f"{arm}_high").over(so_far)
        squares = F.sum(within + between).over(so_far)
        daily = daily.withColumn(
            f"_{arm}_variance",
            F.when(F.col(f"_{arm}_n") > 1, F.when(equal, 0.0).otherwise(F.try_divide(squares, F.col(f"_{arm}_n") - 1))))
    return daily.select(
        *cmp.TEST, "measure", "date", *[F.col(f"_{arm}_{c}").alias(f"{arm}_{c}") for arm in ARMS for c in ("n", "mean", "variance")])


def always_valid_p(change: Column, error: Column, expected: Column) -> Column:
    """The p-value of a change with squared error ``error``, valid at every look.

    ``expected`` is the variance of the changes over which the likelihood ratio averages.
    """
    growth = (F.log(error + expected) - F.log(error)) / 2
    return F.when(expected == 0, 1.0).otherwise(F.exp(growth - change * change / (2 * error) * (expected / (error + expected))))


def earliest_valid_decisions(facts: DataFrame, level: float = 0.05, effect: float = SIGNIFICANCE_THRESHOLD,
                             min_imps: int = MIN_IMPS) -> DataFrame:
    """Per compared test and measure: the first report date on which its change was certain enough.

    A date counts as a look once both arms have 30 values and vary. ``p_value`` is the smallest
    over all looks, and 1 without any. Rows without a date, and values that are infinite or not a
    number, take no part. Rows of later dates never change an earlier decision.
    """
    by_date = spelling_moments(finite_measures(facts), ("date",))
    tests_of = cmp.merge_stats(by_date, cmp.SPELLING)
    arms = arm_moments(by_date.filter(F.col("date").isNotNull()), tests_of, ("date",), min_imps).filter("n > 0")
    running = running_arms(paired_arms(arms, ("date",), ("n", "mean", "variance", "low", "high")))
    least = F.least(*[F.col(f"{arm}_n") for arm in ARMS])
    looks = running.withColumn("_error", squared_error()).filter((least >= MIN_VALUES) & (F.col("_error") > 0))
    expected = F.lit(effect) * F.col("default_mean")
    p = always_valid_p(F.col("active_mean") - F.col("default_mean"), F.col("_error"), expected * expected)
    decided = looks.withColumn("_p", p).groupBy(*cmp.TEST, "measure").agg(
        F.count("*").alias("looks"), F.min("_p").alias("_p"), F.min(F.when(F.col("_p") <= level, F.col("date"))).alias("decided_on"))
    tests = cmp.comparison_of_stats(tests_of, min_imps).select(*cmp.TEST)
    every = tests.withColumn("measure", F.explode(F.array(*map(F.lit, MEASURES))))
    return every.join(decided, [*cmp.TEST, "measure"], "left").select(
        *cmp.TEST, "measure", F.coalesce("looks", F.lit(0).cast("long")).alias("looks"),
        F.least(F.coalesce("_p", F.lit(1.0)), F.lit(1.0)).alias("p_value"), "decided_on")
