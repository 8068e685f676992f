"""Audits of the loaded report facts: coverage, reloads, lateness, tag quality.

All of them are single aggregations over the tagged facts (``union_reports``)
with map-side partial aggregation, so a hot date or tag never lands whole in
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlift.functions.text import utc_day
from adlift.operators.comparison import VARIANT, parse_variant_tag
from adlift.schemas import MIN_IMPS, REPORT_TABLES


def report_date_coverage(facts: DataFrame) -> DataFrame:
    """Per type and date (NULL included): rows, distinct loads, load span, sums."""
    return facts.groupBy("report_type", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("ingest_timestamp").alias("loads"),
        F.min("ingest_timestamp").alias("first_load"),
        F.max("ingest_timestamp").alias("last_load"),
        F.sum("imps").alias("imps"),
        F.sum("revenue").alias("revenue"),
    )


def repeated_load_audit(facts: DataFrame) -> DataFrame:
    """Each load of a report date that was loaded by two or more runs."""
    per_load = (
        facts.filter(F.col("date").isNotNull())
        .groupBy("report_type", "date", "ingest_timestamp")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("imps").alias("imps"))
    )
    day = Window.partitionBy("report_type", "date")
    return (
        per_load.withColumn("load_no", F.row_number().over(day.orderBy("ingest_timestamp")))
        .withColumn("loads", F.count(F.lit(1)).over(day))
        .filter(F.col("loads") >= 2)
        .select("report_type", "date", "ingest_timestamp", "load_no", "loads", "rows", "imps")
    )


def late_arriving_rows(facts: DataFrame, lookback_days: int = 2) -> DataFrame:
    """Per type and UTC load day: rows loaded more than ``lookback_days`` after their date."""
    load_day = utc_day(F.col("ingest_timestamp"))
    delay = F.datediff(load_day, F.col("date"))
    return (
        facts.select("report_type", load_day.alias("load_day"), "date", delay.alias("delay_days"))
        .groupBy("report_type", "load_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("date").alias("dated_rows"),
            F.count_if(F.col("delay_days") > lookback_days).alias("late_rows"),
            F.max("delay_days").alias("max_delay_days"),
        )
    )


def untagged_rows_summary(facts: DataFrame) -> DataFrame:
    """Per type, rows the comparison cannot use, by class, with their impressions."""
    from adlift.functions.tags import test_key, variant_label

    debug = F.col("debug")
    key, label = test_key(debug), variant_label(debug)
    null_debug = debug.isNull()
    no_key = debug.isNotNull() & key.isNull()
    empty_key = key == ""
    no_label = debug.isNotNull() & label.isNull()
    unusable = null_debug | no_key | F.coalesce(empty_key, F.lit(False)) | no_label
    return facts.groupBy("report_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(null_debug).alias("null_debug"),
        F.count_if(no_key).alias("no_key"),
        F.count_if(empty_key).alias("empty_key"),
        F.count_if(no_label).alias("no_label"),
        F.sum(F.when(unusable, F.col("imps"))).alias("unusable_imps"),
    )


def tag_spelling_variants(facts: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    """Variants written with two or more distinct ``debug`` spellings."""
    parsed = parse_variant_tag(facts).filter(F.col("test_key").isNotNull() & F.col("variant_label").isNotNull())
    spellings = parsed.groupBy(*VARIANT, "debug").agg(
        F.count(F.lit(1)).alias("n"), F.max("imps").alias("peak")
    )
    return (
        spellings.groupBy(*VARIANT)
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.count_if(F.col("peak") > min_imps).alias("qualified_spellings"),
            F.array_sort(F.collect_list("debug")).alias("debugs"),
            F.sum("n").alias("rows"),
        )
        .filter(F.col("spellings") >= 2)
    )


def report_type_conflicts(media: DataFrame, video: DataFrame, content: DataFrame) -> DataFrame:
    """Rows whose stored report type differs from their table's tag."""
    parts = []
    for df, (name, tag) in zip((media, video, content), REPORT_TABLES):
        parts.append(
            df.filter(~F.col("report_type").eqNullSafe(F.lit(tag)))
            .groupBy(F.lit(name).alias("table_name"), F.col("report_type").alias("stored_type"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.min("ingest_timestamp").alias("first_load"),
                F.max("ingest_timestamp").alias("last_load"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def retention_cutoff(as_of: str, days: int) -> dt.date:
    """Dates on or before this day are past the retention period."""
    return dt.date.fromisoformat(as_of) - dt.timedelta(days=days)


def retention_preview(facts: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """Report dates the retention would remove, with their rows and impressions."""
    cutoff = retention_cutoff(as_of, days)
    return (
        facts.filter(F.col("date") <= F.lit(cutoff))
        .groupBy("report_type", "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("imps").alias("imps"))
    )


def _qualified_variant_groups(facts: DataFrame, min_imps: int, *aggs) -> DataFrame:
    parsed = parse_variant_tag(facts).filter(F.col("test_key").isNotNull() & F.col("variant_label").isNotNull())
    return (
        parsed.groupBy(*VARIANT)
        .agg(F.max("imps").alias("_peak"), *aggs)
        .filter(F.col("_peak") > min_imps)
        .drop("_peak")
    )


def approx_variant_site_reach(facts: DataFrame, min_imps: int = MIN_IMPS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct sites per qualified variant (spellings merged)."""
    return _qualified_variant_groups(
        facts, min_imps,
        F.approx_count_distinct("site", rsd).cast("double").alias("sites_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_imps_percentiles(facts: DataFrame, min_imps: int = MIN_IMPS, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of row impressions per qualified variant."""
    pct = F.percentile_approx("imps", [0.5, 0.9, 0.99], accuracy)
    return _qualified_variant_groups(facts, min_imps, pct.alias("_p"), F.count(F.lit(1)).alias("rows")).select(
        *VARIANT,
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"),
        "rows",
    )
