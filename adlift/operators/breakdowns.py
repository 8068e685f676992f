"""Breakdowns of the compared tests: by date, site, size and format, top
sites, and how each comparison evolved over report dates.

Qualified variants and compared tests come from the small per-spelling table,
so the facts are read once to build it and once more, semi-joined to the
eligible variants, for the breakdown itself. The eligible-variant table holds
one row per variant; adaptive execution broadcasts it after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlift.functions.ratios import delta_pct
from adlift.operators import comparison as cmp
from adlift.schemas import MIN_IMPS
from adlift.session import materialize

SIDES = (cmp.CONTROL, cmp.TREATMENT)


def eligible_variants(stats: DataFrame, min_imps: int = MIN_IMPS, labels=SIDES) -> DataFrame:
    """Qualified variants (spellings merged) of the tests the comparison lists."""
    tests = cmp.comparison_of_stats(stats, min_imps).select(*cmp.TEST)
    variants = cmp.merged_variant_metrics(stats, min_imps).select(*cmp.VARIANT)
    if labels is not None:
        variants = variants.filter(F.col("variant_label").isin(*labels))
    return variants.join(tests, cmp.TEST, "left_semi")


def _grouped_stats(facts: DataFrame, dims: list[str]) -> DataFrame:
    """Partial measures per spelling and dimension values: the only pass over the facts.

    The table is written once (it is far smaller than the facts) and read
    twice: merged into the per-spelling table that decides which variants and
    tests take part, and for the breakdown itself. Without the write, each use
    would be planned, pruned and scanned separately.
    """
    return materialize(cmp.spelling_stats(cmp.parse_variant_tag(facts), by=dims))


def side_by_side(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: default and active sums and unweighted means, then deltas."""
    label = F.col("variant_label")
    aggs = []
    for side, name in zip(SIDES, ("default", "active")):
        on = label == side
        aggs += [
            F.sum(F.when(on, F.col("sum_imps"))).alias(f"{name}_imps"),
            F.sum(F.when(on, F.col("sum_revenue"))).alias(f"{name}_revenue"),
        ]
        for m in ("ctr", "rpm", "cpm"):
            aggs += [F.sum(F.when(on, F.col(f"sum_{m}"))).alias(f"_{name}_sum_{m}"),
                     F.sum(F.when(on, F.col(f"n_{m}"))).alias(f"_{name}_n_{m}")]
    grouped = groups.groupBy(*keys).agg(*aggs)
    means = {f"{name}_{m}": F.try_divide(F.col(f"_{name}_sum_{m}"), F.col(f"_{name}_n_{m}"))
             for name in ("default", "active") for m in ("ctr", "rpm", "cpm")}
    order = ["default_imps", "active_imps", "default_ctr", "active_ctr", "default_rpm", "active_rpm",
             "default_cpm", "active_cpm", "default_revenue", "active_revenue"]
    cols = [means[c].alias(c) if c in means else F.col(c) for c in order]
    deltas = [delta_pct(F.col(f"active_{m}"), F.col(f"default_{m}")).alias(f"{m}_delta_pct") for m in cmp.METRICS]
    return grouped.select(*keys, *cols).select(*keys, *order, *deltas)


def test_comparison_by(facts: DataFrame, dims: list[str], min_imps: int = MIN_IMPS) -> DataFrame:
    """Default against active per compared test and the given dimensions."""
    groups = _grouped_stats(facts, dims)
    variants = eligible_variants(cmp.merge_stats(groups, cmp.SPELLING), min_imps)
    rows = groups.join(variants, cmp.VARIANT, "left_semi")
    return side_by_side(rows, [*cmp.TEST, *dims])


def test_daily_comparison(facts: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    """Per test and report date; qualification still looks at every row, any date."""
    groups = _grouped_stats(facts, ["date"])
    variants = eligible_variants(cmp.merge_stats(groups, cmp.SPELLING), min_imps)
    rows = groups.filter(F.col("date").isNotNull()).join(variants, cmp.VARIANT, "left_semi")
    return side_by_side(rows, [*cmp.TEST, "date"])


def test_site_comparison(facts: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    return test_comparison_by(facts, ["site"], min_imps)


def test_size_format_comparison(facts: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    return test_comparison_by(facts, ["size", "format"], min_imps)


def top_sites_per_test(facts: DataFrame, k: int = 10, min_imps: int = MIN_IMPS) -> DataFrame:
    """The ``k`` sites with the most impressions of each compared test, any label.

    The rank filter lets Spark keep only the top ``k`` per test in each task
    before the shuffle (a partial window group limit), so a test with very many
    sites never sends them all to one task.
    """
    groups = _grouped_stats(facts, ["site"])
    variants = eligible_variants(cmp.merge_stats(groups, cmp.SPELLING), min_imps, labels=None)
    per_site = (
        groups.join(variants, cmp.VARIANT, "left_semi")
        .groupBy(*cmp.TEST, "site")
        .agg(F.sum("sum_imps").alias("imps"))
    )
    w = Window.partitionBy(*cmp.TEST).orderBy(F.col("imps").desc(), F.col("site").asc_nulls_last())
    return per_site.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def cumulative_stats(facts: DataFrame) -> DataFrame:
    """Per spelling and report date D: its partial measures over rows dated <= D.

    Rows are first reduced to one row per spelling and day, running totals are
    taken over each spelling's days, and each total is carried forward to every
    report date up to the spelling's next day with rows. Days without any row
    are never made, so one far-off date costs one more report date.
    """
    dated = facts.filter(F.col("date").isNotNull())
    # Numbered in one task: one row per report date cannot outgrow the calendar.
    dates = materialize(
        dated.select("date").distinct().withColumn("_day", F.row_number().over(Window.orderBy("date")))
    )
    daily = cmp.spelling_stats(cmp.parse_variant_tag(dated), by=["date"]).join(dates, "date")
    spelling = Window.partitionBy(*cmp.SPELLING).orderBy("date")
    running = spelling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = ["n", "sum_imps", "sum_clicks", "sum_revenue", "sum_ctr", "n_ctr", "sum_rpm", "n_rpm", "sum_cpm", "n_cpm"]
    cum = daily.select(
        *cmp.SPELLING,
        "_day",
        *[F.sum(c).over(running).alias(c) for c in sums],
        F.max("peak_imps").over(running).alias("peak_imps"),
        F.min("first_seen").over(running).alias("first_seen"),
        F.max("last_seen").over(running).alias("last_seen"),
        F.lead("_day").over(spelling).alias("_next"),
    )
    until = F.coalesce(F.col("_next") - 1, dates.select(F.max("_day")).scalar())
    carried = cum.withColumn("_on", F.explode(F.sequence(F.col("_day"), until))).drop("_day", "_next")
    return carried.join(dates.select(F.col("_day").alias("_on"), F.col("date").alias("as_of_date")), "_on").drop("_on")


def cumulative_test_deltas(facts: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    """The comparison over rows dated up to each report date."""
    by = ["as_of_date"]
    tests = cmp.comparison_of_stats(cumulative_stats(facts), min_imps, by=by)
    return tests.select(
        "report_type", "test_key", "as_of_date", "variant_count",
        "ctr_delta_pct", "rpm_delta_pct", "cpm_delta_pct", "revenue_delta_pct", "has_significant_delta",
    )


def flag_onset_dates(cumulative: DataFrame) -> DataFrame:
    """Per test ever flagged: first flagged date, days observed and flagged, flag at the end."""
    flag = F.col("has_significant_delta")
    return (
        cumulative.groupBy(*cmp.TEST)
        .agg(
            F.min(F.when(flag, F.col("as_of_date"))).alias("first_flagged"),
            F.count(F.lit(1)).alias("days_observed"),
            F.count_if(flag).alias("flagged_days"),
            F.max(F.struct("as_of_date", "has_significant_delta")).alias("_last"),
        )
        .filter(F.col("first_flagged").isNotNull())
        .select(*cmp.TEST, "first_flagged", "days_observed", "flagged_days",
                F.col("_last.has_significant_delta").alias("flagged_at_end"))
    )


def variant_daily_trend(facts: DataFrame, days: int = 7, min_imps: int = MIN_IMPS) -> DataFrame:
    """Per qualified variant (spellings merged) and report date: rows, impressions and
    unweighted mean CTR, RPM and CPM, and the same means over the trailing ``days``
    report days, to tell a lasting change from a one-day spike.

    Rows are reduced to one row per spelling and day first, so the trailing
    window runs over at most one row per variant and day.
    """
    groups = _grouped_stats(facts, ["date"])
    variants = cmp.merged_variant_metrics(cmp.merge_stats(groups, cmp.SPELLING), min_imps).select(*cmp.VARIANT)
    daily = cmp.merge_stats(
        groups.filter(F.col("date").isNotNull()).join(variants, cmp.VARIANT, "left_semi"), [*cmp.VARIANT, "date"]
    )
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy(*cmp.VARIANT).orderBy(day_no).rangeBetween(-(days - 1), 0)
    cols = [*cmp.VARIANT, "date", F.col("n").alias("rows"), F.col("sum_imps").alias("imps")]
    for m in ("ctr", "rpm", "cpm"):
        cols.append(F.try_divide(F.col(f"sum_{m}"), F.col(f"n_{m}")).alias(f"avg_{m}"))
    for m in ("ctr", "rpm", "cpm"):
        cols.append(F.try_divide(F.sum(f"sum_{m}").over(trailing), F.sum(f"n_{m}").over(trailing))
                    .alias(f"trailing_{m}"))
    cols.append(F.count(F.lit(1)).over(trailing).alias("trailing_days"))
    return daily.select(*cols)
