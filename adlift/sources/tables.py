"""Reading the stored tables of a folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are
lazy, so Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlift.operators.comparison import union_reports
from adlift.schemas import REPORT_TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_report_tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The media, video and content report tables, as stored."""
    return tuple(read_table(spark, base, name) for name, _ in REPORT_TABLES)


def read_facts(spark: SparkSession, base: str) -> DataFrame:
    """All report rows, each tagged with its table's report type."""
    return union_reports(*read_report_tables(spark, base))


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mail_messages")


def read_attachment_payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mail_attachments")


def read_landed(spark: SparkSession, base: str) -> DataFrame:
    """The landing folder in the ``binaryFile`` layout (path, time, length, content)."""
    return read_table(spark, base, "landed_reports")


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A live landing folder read with the ``binaryFile`` source, same layout."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime", "length", "content")
        .withColumnRenamed("modificationTime", "modification_time")
    )
