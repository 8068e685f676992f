"""Merging the small files that frequent loads leave in the report tables.

Every load adds at least one file to each date it touches, and queries slow down with the
number of files. The rows of such a date are written once more as one file in a new folder, and
then the catalog points the date there. That switch is one step of the catalog, so readers see
either the old files or the new one. A run that stops midway leaves some dates as they were, and
the next run merges those.

The replaced files stay on disk until retention drops their date.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.schemas import REPORT_TABLES
from adlift.session import materialize
from adlift.sources.sinks import TABLE_COLUMNS


def date_files(spark: SparkSession, database: str) -> DataFrame:
    """table_name, date, rows and files: how many data files hold each date of each report table."""
    counts = [
        spark.table(f"`{database}`.`{name}`").groupBy(F.lit(name).alias("table_name"), "date").agg(
            F.count("*").alias("rows"), F.count_distinct("_metadata.file_path").alias("files"))
        for name, _ in REPORT_TABLES
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def merge_files(spark: SparkSession, database: str, name: str, dates: DataFrame) -> None:
    """Rewrites the given dates (column ``date``) of one report table as one file each, by debug and site.

    A date is sorted by one task, which spills what exceeds its memory. Only the names of the
    merged dates, one for each day of the calendar, reach the driver. No load may run meanwhile.
    """
    table = spark.table(f"`{database}`.`{name}`")
    chosen = dates.select(F.col("date").alias("_date"))
    merged = table.join(chosen, F.col("date").eqNullSafe(F.col("_date")), "left_semi").select(*TABLE_COLUMNS)
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/merged/{name}-{uuid.uuid4().hex}"
    merged.repartition("date").sortWithinPartitions("date", "debug", "site").write.partitionBy("date").parquet(folder)
    for (day,) in chosen.distinct().collect():
        value, part = (f"DATE'{day}'", day) if day else ("null", "__HIVE_DEFAULT_PARTITION__")
        spark.sql(f"ALTER TABLE `{database}`.`{name}` PARTITION (`date` = {value}) SET LOCATION '{folder}/date={part}'")


def compact_tables(spark: SparkSession, database: str) -> DataFrame:
    """Merges the files of every date that has several, in the report tables of a database.

    Returns one row per table and date: table_name, date, rows, files_before and files_after. Rows
    don't change, dates with one file stay untouched, and a second run rewrites nothing.
    """
    before = materialize(date_files(spark, database))
    several = before.filter("files > 1")
    for (name,) in several.select("table_name").distinct().collect():
        merge_files(spark, database, name, several.filter(F.col("table_name") == name))
    after = date_files(spark, database).withColumnRenamed("files", "files_after").alias("a")
    same = (F.col("a.table_name") == F.col("b.table_name")) & F.col("a.date").eqNullSafe(F.col("b.date"))
    return after.join(before.alias("b"), same).select(
        "a.table_name", "a.date", "a.rows", F.col("b.files").alias("files_before"), "files_after")
