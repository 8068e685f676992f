"""Finding what report tables hold twice and what they lack.

Fact rows have no key, and equal rows are real. So rows are compared as bags: how often each
row occurs counts, and null equals null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlift.schemas import FACT_COLUMNS
from adlift.session import materialize

LOAD = ["date", "ingest_timestamp"]
DOUBLES = ("ctr", "rpm", "cpm", "revenue")
TEXTS = ("debug", "site", "size", "format")
#: Everything a row says but when it was loaded and, for rows of a file, the type of its table.
VALUES = [c for c in FACT_COLUMNS if c not in ("ingest_timestamp", "report_type")]


def _plain_zero(c: str) -> Column:
    """A column's value, with 0.0 for -0.0."""
    return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if c in DOUBLES else F.col(c)


def row_values(columns: list[str]) -> Column:
    """The columns as one value to group and join on, in which nulls are equal.

    0.0 and -0.0, and all NaN values, are equal too. Doubles are written as text, which names each
    exactly: Spark then joins on the value as it was grouped, without sending the rows again.
    """
    return F.struct(*[_plain_zero(c).cast("string").alias(c) if c in DOUBLES else F.col(c) for c in columns])


def _fingerprint(columns: list[str]) -> list[Column]:
    """Sums over the rows of a load that don't depend on their order."""
    # A hash skips nulls, wherever they are.
    row = F.xxhash64(*map(_plain_zero, columns), *[F.col(c).isNull() for c in columns])
    parts = [F.shiftrightunsigned(row, 32), row.bitwiseAND(F.lit(0xFFFFFFFF))]
    return [F.count("*").alias("rows"), *[F.sum(p).alias(f"sum_{i}") for i, p in enumerate(parts)]]


def repeated_loads(table: DataFrame) -> DataFrame:
    """(date, ingest_timestamp) of the loads of a report table that repeat an earlier one.

    A load is all rows of one date and one load time. It repeats another of its date if both
    hold the same rows equally often. Fingerprints pick the candidates, and only their rows are
    compared with those of the earliest candidate. Until then no whole row leaves its task.
    """
    columns = [c for c in FACT_COLUMNS if c not in LOAD]
    loads = table.filter(F.col("date").isNotNull()).groupBy(*LOAD).agg(*_fingerprint(columns))
    alike = Window.partitionBy("date", "rows", "print")
    candidates = materialize(
        loads.select(*LOAD, "rows", F.xxhash64("sum_0", "sum_1").alias("print"))
        .select(*LOAD, F.min("ingest_timestamp").over(alike).alias("first"), F.count("*").over(alike).alias("loads"))
        .filter("loads > 1").drop("loads"))
    counts = of_dates(table, candidates).join(candidates, LOAD).groupBy(
        "date", "first", "ingest_timestamp", row_values(columns).alias("row")).agg(F.count("*").alias("n"))
    # One entry for each load that holds the row: as many as the date was loaded.
    held = counts.groupBy("date", "first", "row").agg(F.collect_list(F.struct("ingest_timestamp", "n")).alias("held"))
    in_first = F.get(F.filter("held", lambda h: h["ingest_timestamp"] == F.col("first")), 0)["n"]
    compared = held.select("date", "first", in_first.alias("n_first"), F.inline("held"))
    # Loads of one fingerprint have as many rows, so a load that differs has a row more often than the first.
    differ = compared.filter(~F.col("n").eqNullSafe(F.col("n_first"))).select(*LOAD).distinct()
    return candidates.filter("ingest_timestamp > first").select(*LOAD).join(differ, LOAD, "left_anti")


def of_dates(rows: DataFrame, others: DataFrame) -> DataFrame:
    """The rows whose date, or lack of one, is among those of ``others``.

    There are at most as many dates as the calendar has, so each task gets them all and drops
    the other rows before they are sent anywhere.
    """
    dates = others.select(F.col("date").alias("_date")).distinct()
    return rows.join(F.broadcast(dates), F.col("date").eqNullSafe(F.col("_date")), "left_semi")


def _row_digest(row: Column) -> Column:
    """Names a row of ``row_values(VALUES)`` in 16 bytes of SHA-256.

    It covers the numbers and the date, then the lengths of the texts in bytes, then the texts. So
    no two rows are written alike, whatever their texts hold. ``-`` stands for a null.
    """
    sizes = [F.octet_length(row[c]) if c in TEXTS else row[c] for c in sorted(VALUES, key=TEXTS.__contains__)]
    known = [F.coalesce(v.cast("string"), F.lit("-")) for v in sizes]
    return F.unhex(F.substring(F.sha2(F.concat_ws(",", *known, *[row[c] for c in TEXTS]), 256), 1, 32))


def rows_found(file_rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Each distinct row of each file (file_id, report_type, digest, row) with how often the file
    holds it (``in_file``) and how often the table of its type does (``in_table``).

    The tables hold all history, and their rows are only counted. So their digests are sent, not the rows.
    """
    in_files = file_rows.groupBy("file_id", "report_type", row_values(VALUES).alias("row")).agg(F.count("*").alias("in_file"))
    digests = of_dates(tables, file_rows).select("report_type", _row_digest(row_values(VALUES)).alias("digest"))
    in_tables = digests.groupBy("report_type", "digest").agg(F.count("*").alias("in_table"))
    found = in_files.withColumn("digest", _row_digest(F.col("row"))).join(in_tables, ["report_type", "digest"], "left")
    return found.withColumn("in_table", F.coalesce("in_table", F.lit(0)))


def unloaded_files(found: DataFrame) -> DataFrame:
    """Files whose rows are not all in the tables: valid, loaded and missing rows.

    Every file is judged alone, so two copies of a report can both be found in the same rows.
    """
    files = found.groupBy("file_id", "report_type").agg(
        F.sum("in_file").alias("valid_rows"), F.sum(F.least("in_file", "in_table")).alias("loaded_rows"))
    return files.withColumn("missing_rows", F.col("valid_rows") - F.col("loaded_rows")).filter("missing_rows > 0")


def missing_rows(found: DataFrame) -> DataFrame:
    """(report_type and row values) that the tables lack, each as often as it is missing.

    Of several files that hold a row, the one that holds it most often counts.
    """
    # Rows were joined by type and digest, so grouping by these too needs no further exchange.
    lacking = found.groupBy("report_type", "digest", "row").agg((F.max("in_file") - F.max("in_table")).alias("n")).filter("n > 0")
    values = [F.col(f"row.{c}").cast("double").alias(c) if c in DOUBLES else F.col(f"row.{c}") for c in VALUES]
    return lacking.select("report_type", *values, F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy")).drop("copy")
