"""The A/B comparison of report facts.

Facts of the three report tables are tagged with their table's report type
and their ``debug`` tag is split into ``test_key`` and ``variant_label``. A
tag spelling (report type, key, label, debug text) qualifies when one of its
rows has more than ``min_imps`` impressions. Per test, the ``default`` and
``active`` variants are compared on CTR, RPM, CPM and revenue.

The comparison keeps the tag semantics of the original view: a row of a
variant counts once per qualified spelling of that variant, so a variant
written two ways that both qualify has its counts and sums doubled, while its
means, peaks and dates do not change. Rather than joining rows to spellings
(which multiplies rows), the rows are aggregated once per spelling and the
copies are applied to the small per-spelling table. Every function takes an
optional ``by`` list of extra grouping columns (a date window, an as-of day)
so the same logic serves cumulative and windowed comparisons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlift.functions.ratios import any_exceeds, change_ratio, delta_pct
from adlift.functions.tags import test_key, variant_label
from adlift.operators.ranking import global_rank
from adlift.schemas import FACT_COLUMNS, MIN_IMPS, REPORT_TABLES, SIGNIFICANCE_THRESHOLD

VARIANT = ["report_type", "test_key", "variant_label"]
SPELLING = VARIANT + ["debug"]
TEST = ["report_type", "test_key"]
METRICS = ("ctr", "rpm", "cpm", "revenue")
CONTROL, TREATMENT = "default", "active"

COMPARISON_COLUMNS = [
    "report_type", "test_key", "first_seen", "last_seen", "variant_count",
    "default_imps", "active_imps", "default_peak_imps", "active_peak_imps",
    "default_ctr", "active_ctr", "ctr_delta_pct",
    "default_rpm", "active_rpm", "rpm_delta_pct",
    "default_cpm", "active_cpm", "cpm_delta_pct",
    "default_revenue", "active_revenue", "revenue_delta_pct",
    "has_significant_delta",
]
PIVOT_COLUMNS = [
    "report_type", "test_key",
    "default_imps", "active_imps", "default_peak_imps", "active_peak_imps",
    "default_ctr", "active_ctr", "default_rpm", "active_rpm",
    "default_cpm", "active_cpm", "default_revenue", "active_revenue",
    "variant_count", "first_seen", "last_seen",
]


def union_reports(media: DataFrame, video: DataFrame, content: DataFrame) -> DataFrame:
    """Bag union of the three tables; ``report_type`` becomes the table's tag."""
    tagged = []
    for df, (_, tag) in zip((media, video, content), REPORT_TABLES):
        cols = [F.lit(tag).alias(c) if c == "report_type" else F.col(c) for c in FACT_COLUMNS]
        tagged.append(df.select(*cols))
    return reduce(DataFrame.unionByName, tagged)


def parse_variant_tag(facts: DataFrame) -> DataFrame:
    """Rows with a ``debug`` tag, with its test key and variant label."""
    return (
        facts.filter(F.col("debug").isNotNull())
        .withColumn("test_key", test_key(F.col("debug")))
        .withColumn("variant_label", variant_label(F.col("debug")))
    )


def qualified_variants(parsed: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    """Distinct spellings having a row above ``min_imps`` (strict, never a sum)."""
    return parsed.filter(F.col("imps") > min_imps).select(*SPELLING).distinct()


def join_qualified_variants(parsed: DataFrame, qualified: DataFrame) -> DataFrame:
    """Each parsed row once per qualified spelling of its variant (NULL keys match nothing)."""
    keys = qualified.select(*VARIANT)
    return parsed.join(keys, VARIANT, "inner").select(*parsed.columns)


def spelling_stats(parsed: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """One row per spelling (and ``by`` group) with mergeable partial measures.

    This is the only step that reads fact rows; its hash aggregation combines
    rows map-side, so a tag holding a large share of the rows is reduced to
    one row per task before the shuffle.
    """
    return parsed.groupBy(*by, *SPELLING).agg(*partial_measures())


def partial_measures() -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.max("imps").alias("peak_imps"),
        F.sum("imps").alias("sum_imps"),
        F.sum("clicks").alias("sum_clicks"),
        F.sum("revenue").alias("sum_revenue"),
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
    ]
    for m in ("ctr", "rpm", "cpm"):
        aggs += [F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}")]
    return aggs


def merge_stats(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Combines partial measures of several groups into one row per ``keys``."""
    aggs = [
        F.sum("n").alias("n"),
        F.max("peak_imps").alias("peak_imps"),
        F.sum("sum_imps").alias("sum_imps"),
        F.sum("sum_clicks").alias("sum_clicks"),
        F.sum("sum_revenue").alias("sum_revenue"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    for m in ("ctr", "rpm", "cpm"):
        aggs += [F.sum(f"sum_{m}").alias(f"sum_{m}"), F.sum(f"n_{m}").alias(f"n_{m}")]
    return stats.groupBy(*keys).agg(*aggs)


def qualified_spellings(stats: DataFrame, min_imps: int = MIN_IMPS, by=()) -> DataFrame:
    """Spellings with a row above ``min_imps``, NULL key or label groups included."""
    return stats.filter(F.col("peak_imps") > min_imps).select(*by, *SPELLING)


def variant_metrics(stats: DataFrame, min_imps: int = MIN_IMPS, by=()) -> DataFrame:
    """Per spelling of a qualified variant: the measures over its rows counted
    once per qualified spelling of the variant.

    The number of qualified spellings comes from a window over the spellings of
    each variant, so the per-spelling table is computed (and the facts read) once.
    """
    qualifies = F.col("peak_imps") > min_imps
    copies = F.count(F.when(qualifies, F.lit(1))).over(Window.partitionBy(*by, *VARIANT))
    k = F.col("copies")
    return (
        stats.filter(F.col("test_key").isNotNull() & F.col("variant_label").isNotNull())
        .withColumn("copies", copies)
        .filter(k > 0)
        .select(
            *by, *SPELLING,
            (F.col("n") * k).alias("row_count"),
            F.col("peak_imps"),
            (F.col("sum_imps") * k).alias("total_imps"),
            (F.col("sum_clicks") * k).alias("total_clicks"),
            *[F.try_divide(F.col(f"sum_{m}"), F.col(f"n_{m}")).alias(f"avg_{m}") for m in ("ctr", "rpm", "cpm")],
            (F.col("sum_revenue") * k).alias("total_revenue"),
            "first_seen",
            "last_seen",
        )
    )


def merged_variant_metrics(stats: DataFrame, min_imps: int = MIN_IMPS, by=()) -> DataFrame:
    """Per qualified variant, all its spellings merged: each row counts once."""
    merged = merge_stats(stats.filter(F.col("test_key").isNotNull() & F.col("variant_label").isNotNull()),
                         [*by, *VARIANT])
    return merged.filter(F.col("peak_imps") > min_imps).select(
        *by, *VARIANT,
        F.col("n").alias("row_count"),
        "peak_imps",
        F.col("sum_imps").alias("total_imps"),
        F.col("sum_clicks").alias("total_clicks"),
        *[F.try_divide(F.col(f"sum_{m}"), F.col(f"n_{m}")).alias(f"avg_{m}") for m in ("ctr", "rpm", "cpm")],
        F.col("sum_revenue").alias("total_revenue"),
        "first_seen",
        "last_seen",
    )


def pivot_variants(metrics: DataFrame, by=(), control: str = CONTROL, treatment: str = TREATMENT) -> DataFrame:
    """Per test: each measure's largest value for the control and treatment labels,
    the number of distinct labels, and the date span over all labels."""
    label = F.col("variant_label")

    def side(name: str, source: str, alias: str) -> Column:
        return F.max(F.when(label == name, F.col(source))).alias(alias)

    aggs = []
    for measure, source in (("imps", "total_imps"), ("peak_imps", "peak_imps"), ("ctr", "avg_ctr"),
                            ("rpm", "avg_rpm"), ("cpm", "avg_cpm"), ("revenue", "total_revenue")):
        aggs += [side(control, source, f"default_{measure}"), side(treatment, source, f"active_{measure}")]
    aggs += [
        F.countDistinct(label).alias("variant_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    return metrics.groupBy(*by, *TEST).agg(*aggs).select(*by, *PIVOT_COLUMNS)


def _ratio(m: str) -> Column:
    return change_ratio(F.col(f"active_{m}"), F.col(f"default_{m}"))


def metric_deltas(pivoted: DataFrame, by=()) -> DataFrame:
    return pivoted.select(
        *by, *TEST, *[delta_pct(F.col(f"active_{m}"), F.col(f"default_{m}")).alias(f"{m}_delta_pct") for m in METRICS]
    )


def significance(threshold: float = SIGNIFICANCE_THRESHOLD) -> Column:
    """True when CTR, RPM or CPM moved by more than ``threshold``; revenue is ignored."""
    return any_exceeds([_ratio("ctr"), _ratio("rpm"), _ratio("cpm")], threshold)


def flag_significant(pivoted: DataFrame, threshold: float = SIGNIFICANCE_THRESHOLD, by=()) -> DataFrame:
    return pivoted.select(*by, *TEST, significance(threshold).alias("has_significant_delta"))


def filter_multi_variant(pivoted: DataFrame, min_variants: int = 2) -> DataFrame:
    return pivoted.filter(F.col("variant_count") >= min_variants)


def compare_tests(pivoted: DataFrame, threshold: float = SIGNIFICANCE_THRESHOLD,
                  min_variants: int = 2, by=()) -> DataFrame:
    """The comparison rows: tests with enough labels, with deltas and the flag."""
    kept = filter_multi_variant(pivoted, min_variants)
    deltas = {f"{m}_delta_pct": delta_pct(F.col(f"active_{m}"), F.col(f"default_{m}")) for m in METRICS}
    cols = []
    for c in COMPARISON_COLUMNS:
        if c in deltas:
            cols.append(deltas[c].alias(c))
        elif c == "has_significant_delta":
            cols.append(significance(threshold).alias(c))
        else:
            cols.append(F.col(c))
    return kept.select(*by, *cols)


def active_ab_tests(facts: DataFrame, min_imps: int = MIN_IMPS, threshold: float = SIGNIFICANCE_THRESHOLD,
                    merge_spellings: bool = False, by=()) -> DataFrame:
    """The comparison over tagged facts (the output of ``union_reports``)."""
    stats = spelling_stats(parse_variant_tag(facts), by)
    return comparison_of_stats(stats, min_imps, threshold, merge_spellings, by)


def comparison_of_stats(stats: DataFrame, min_imps: int = MIN_IMPS, threshold: float = SIGNIFICANCE_THRESHOLD,
                        merge_spellings: bool = False, by=()) -> DataFrame:
    metrics = (merged_variant_metrics if merge_spellings else variant_metrics)(stats, min_imps, by)
    return compare_tests(pivot_variants(metrics, by), threshold, by=by)


def rank_tests(tests: DataFrame) -> DataFrame:
    """Flagged first (true, false, NULL), then by |CPM change| with NULL as 0,
    then type and key."""
    flag = F.col("has_significant_delta")
    order = [
        F.when(flag, 0).when(~flag, 1).otherwise(2).asc(),
        F.abs(F.coalesce(F.col("cpm_delta_pct"), F.lit(0.0))).desc(),
        F.col("report_type").asc(),
        F.col("test_key").asc(),
    ]
    return global_rank(tests, order).select(*tests.columns, "rank")


def significant_tests(tests: DataFrame) -> DataFrame:
    """Flagged tests only, largest |CPM change| first, NULL changes last."""
    flagged = tests.filter(F.col("has_significant_delta")).select(
        "report_type", "test_key", "ctr_delta_pct", "rpm_delta_pct", "cpm_delta_pct", "has_significant_delta"
    )
    order = [F.abs(F.col("cpm_delta_pct")).desc_nulls_last(), F.col("report_type").asc(), F.col("test_key").asc()]
    return global_rank(flagged, order)
