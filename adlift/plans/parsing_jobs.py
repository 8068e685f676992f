"""Jobs over every report CSV of a folder: the mail export's report parts that
decode and unpack, plus the landing folder's .csv and .zip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.operators import ingest, parsing, rows
from adlift.schemas import REPORT_FIELDS
from adlift.sources.tables import read_attachment_payloads, read_landed, read_messages


def all_report_csvs(spark: SparkSession, base: str) -> DataFrame:
    mail = ingest.mail_report_csvs(read_messages(spark, base), read_attachment_payloads(spark, base))
    return mail.unionByName(ingest.landed_report_csvs(read_landed(spark, base)))


def _parsed(spark: SparkSession, base: str) -> ingest.ParsedReports:
    return ingest.parse_reports(all_report_csvs(spark, base))


def split_report_lines(spark: SparkSession, base: str) -> DataFrame:
    return parsing.split_report_lines(all_report_csvs(spark, base)).drop("block_no")


def locate_header(spark: SparkSession, base: str) -> DataFrame:
    return parsing.locate_header(parsing.header_info(split_report_lines(spark, base)))


def bind_columns(spark: SparkSession, base: str, fold_case: bool = False) -> DataFrame:
    return parsing.bind_columns(_parsed(spark, base).layout, fold_case)


def parse_report_records(spark: SparkSession, base: str) -> DataFrame:
    return _parsed(spark, base).records


def clean_numbers(spark: SparkSession, base: str) -> DataFrame:
    p = _parsed(spark, base)
    return rows.clean_numbers(p.records, p.bindings)


def number_cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    p = _parsed(spark, base)
    return rows.number_cleaning_audit(rows.clean_numbers(p.records, p.bindings))


def normalize_rows(spark: SparkSession, base: str) -> DataFrame:
    return _parsed(spark, base).rows


def qualify_file_variants(spark: SparkSession, base: str) -> DataFrame:
    return _parsed(spark, base).qualified


def keep_qualified_rows(spark: SparkSession, base: str) -> DataFrame:
    p = _parsed(spark, base)
    return rows.keep_qualified_rows(p.rows, p.qualified)


def split_invalid_rows(spark: SparkSession, base: str) -> DataFrame:
    p = _parsed(spark, base)
    return p.evaluated.filter(F.col("submitted")).select("file_id", "line_no", "reject_reason")


def rejection_summary(spark: SparkSession, base: str) -> DataFrame:
    return rows.rejection_summary(_parsed(spark, base).evaluated)


def ingest_stats(spark: SparkSession, base: str) -> DataFrame:
    p = _parsed(spark, base)
    return rows.ingest_stats(p.info, p.evaluated, p.qualified)


def header_layout_census(spark: SparkSession, base: str) -> DataFrame:
    """Distinct header layouts, how many files use each and the fields they bind."""
    p = _parsed(spark, base)
    bound = F.filter(
        F.array(*[F.when(F.col(f"{f}_idx").isNotNull(), F.lit(f)) for f in REPORT_FIELDS]), lambda x: x.isNotNull()
    )
    header = F.regexp_replace(F.col("header"), "\\A\\x{FEFF}", "")
    per_file = p.layout.join(p.bindings, "file_id").select(header.alias("header"), "found", bound.alias("bound_fields"))
    return per_file.groupBy("header", "found", "bound_fields").agg(F.count(F.lit(1)).alias("files")).select(
        "header", "found", "files", "bound_fields", F.array_contains("bound_fields", "imps").alias("imps_bound"))


def skipped_report_files(spark: SparkSession, base: str) -> DataFrame:
    """Report files that store no row, with the first reason."""
    p = _parsed(spark, base)
    stats = rows.ingest_stats(p.info, p.evaluated, p.qualified)
    joined = stats.join(p.layout.select("file_id", "csv_error"), "file_id", "left").join(
        p.bindings.select("file_id", "debug_idx", "imps_idx"), "file_id", "left"
    )
    reason = (
        F.when(F.coalesce(F.col("csv_error"), F.lit(False)), "failed")
        .when(F.col("total_rows") == 0, "no_records")
        .when(F.col("debug_idx").isNull(), "debug_unbound")
        .when(F.col("imps_idx").isNull(), "imps_unbound")
        .when(F.size("qualified_variants") == 0, "no_qualified_variant")
        .otherwise("all_rejected")
    )
    return joined.filter(F.col("inserted_rows") - F.col("rejected_rows") == 0).select(
        "file_id", reason.alias("reason"), "total_rows"
    )
