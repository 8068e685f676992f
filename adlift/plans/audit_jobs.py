"""Jobs auditing and breaking down the report tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlift.operators import adjustment, allocation, audits, breakdowns, sequential, significance
from adlift.sources.tables import read_facts, read_report_tables


def report_date_coverage(spark: SparkSession, base: str) -> DataFrame:
    return audits.report_date_coverage(read_facts(spark, base))


def repeated_load_audit(spark: SparkSession, base: str) -> DataFrame:
    return audits.repeated_load_audit(read_facts(spark, base))


def late_arriving_rows(spark: SparkSession, base: str, lookback_days: int = 2) -> DataFrame:
    return audits.late_arriving_rows(read_facts(spark, base), lookback_days)


def untagged_rows_summary(spark: SparkSession, base: str) -> DataFrame:
    return audits.untagged_rows_summary(read_facts(spark, base))


def tag_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    return audits.tag_spelling_variants(read_facts(spark, base))


def report_type_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return audits.report_type_conflicts(*read_report_tables(spark, base))


def retention_preview(spark: SparkSession, base: str, as_of: str = "2027-01-10", days: int = 365) -> DataFrame:
    return audits.retention_preview(read_facts(spark, base), as_of, days)


def approx_variant_site_reach(spark: SparkSession, base: str) -> DataFrame:
    return audits.approx_variant_site_reach(read_facts(spark, base))


def approx_imps_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return audits.approx_imps_percentiles(read_facts(spark, base))


def test_daily_comparison(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.test_daily_comparison(read_facts(spark, base))


def test_site_comparison(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.test_site_comparison(read_facts(spark, base))


def test_size_format_comparison(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.test_size_format_comparison(read_facts(spark, base))


def top_sites_per_test(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.top_sites_per_test(read_facts(spark, base))


def cumulative_test_deltas(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.cumulative_test_deltas(read_facts(spark, base))


def flag_onset_dates(spark: SparkSession, base: str) -> DataFrame:
    return breakdowns.flag_onset_dates(breakdowns.cumulative_test_deltas(read_facts(spark, base)))


def sample_ratio_check(spark: SparkSession, base: str) -> DataFrame:
    """Per test arm: impression share against the share its tag weight promises."""
    return allocation.sample_ratio_check(read_facts(spark, base))


def variant_daily_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per qualified variant and date: daily means and 7-day trailing means."""
    return breakdowns.variant_daily_trend(read_facts(spark, base))


def delta_confidence_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Per compared test and measure: the change of the mean with a 95% interval."""
    return significance.delta_confidence_intervals(read_facts(spark, base))


def test_power_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per compared test and measure: the smallest change that its rows could show."""
    return significance.test_power_summary(read_facts(spark, base))


def false_discovery_control(spark: SparkSession, base: str) -> DataFrame:
    """Which changes stay credible when all tests are judged together."""
    return significance.false_discovery_control(read_facts(spark, base))


def site_mix_effect(spark: SparkSession, base: str) -> DataFrame:
    """Each test's change split into the part of its mix of sites and the part within sites."""
    return significance.site_mix_effect(read_facts(spark, base))


def site_rollout_effects(spark: SparkSession, base: str) -> DataFrame:
    """Each test's change per site, steadied by the test's other sites."""
    return significance.site_rollout_effects(read_facts(spark, base))


def earliest_valid_decisions(spark: SparkSession, base: str) -> DataFrame:
    """The first report date on which each test could be decided although every load is looked at."""
    return sequential.earliest_valid_decisions(read_facts(spark, base))


def adjusted_test_effects(spark: SparkSession, base: str) -> DataFrame:
    """Each test's change with date, site, size and format held equal."""
    return adjustment.adjusted_test_effects(read_facts(spark, base))
