"""From parsed report records to fact rows: values, qualification, validation.

A variant tag qualifies in a file when one of that file's records has more
than ``min_imps`` impressions (never a sum); every record of a qualified tag
is then submitted, its low-traffic records included. Submitted rows that do
not fit the table types are quarantined with a reason instead of stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlift.functions.numbers import clean_number, number_prefix, stripped_number_text
from adlift.schemas import MIN_IMPS, NUMBER_FIELDS, TEXT_FIELDS

# Calendar dates as written by the reports: four-digit year, then month and
# day of one or two digits.
DATE_TEXT = r"\A\d{4}-\d{1,2}-\d{1,2}\z"
DATE_FORMAT = "yyyy-M-d"
LONG_MIN, LONG_LIMIT = -9.223372036854775808e18, 9.223372036854775808e18


def _cell(field: str) -> Column:
    """The record's cell for a field, '' when unbound or past the record's end."""
    return F.coalesce(F.get(F.col("cells"), F.col(f"{field}_idx")), F.lit(""))


def normalize_rows(records: DataFrame, bindings: DataFrame) -> DataFrame:
    """Fact values of every record: text empty -> NULL, numbers cleaned (0 when missing)."""
    joined = records.join(bindings, "file_id")
    text = [F.nullif(_cell(f), F.lit("")).alias(f) for f in TEXT_FIELDS]
    numbers = [clean_number(_cell(f)).alias(f) for f in NUMBER_FIELDS]
    return joined.select("file_id", "line_no", *text, *numbers)


def clean_numbers(records: DataFrame, bindings: DataFrame) -> DataFrame:
    """(file_id, line_no, field, raw, value) for every record and bound number field."""
    joined = records.join(bindings, "file_id")
    entries = F.array(*[
        F.when(F.col(f"{f}_idx").isNotNull(), F.struct(F.lit(f).alias("field"), _cell(f).alias("raw")))
        for f in NUMBER_FIELDS
    ])
    cells = joined.select("file_id", "line_no", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return cells.select("file_id", "line_no", "e.field", "e.raw", clean_number(F.col("e.raw")).alias("value"))


def number_cleaning_audit(cleaned: DataFrame) -> DataFrame:
    """Per field and kind (clean, partial, zero_from_text, non_finite): cells and files."""
    raw = F.col("raw")
    prefix, stripped = number_prefix(raw), stripped_number_text(raw)
    kind = (
        F.when(prefix == "", "zero_from_text")
        .when(F.abs(F.col("value")) == F.lit(float("inf")), "non_finite")
        .when(F.length(prefix) < F.length(stripped), "partial")
        .otherwise("clean")
    )
    return (
        cleaned.filter(raw != "")
        .groupBy("field", kind.alias("kind"))
        .agg(F.count(F.lit(1)).alias("cells"), F.countDistinct("file_id").alias("files"))
    )


def qualify_file_variants(rows: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    """Per file, the exact ``debug`` texts with a record above ``min_imps``."""
    return (
        rows.filter(F.col("debug").isNotNull() & (F.col("imps") > min_imps))
        .groupBy("file_id", "debug")
        .agg(F.min("line_no").alias("first_line_no"))
    )


def keep_qualified_rows(rows: DataFrame, qualified: DataFrame) -> DataFrame:
    kept = rows.join(qualified.select("file_id", "debug"), ["file_id", "debug"], "left_semi")
    return kept.select(*rows.columns)


def reject_reason() -> Column:
    """Why the table would refuse a row: date, imps, clicks or number; NULL if valid."""
    date = F.col("date")
    bad_date = date.isNotNull() & ~(date.rlike(DATE_TEXT) & F.try_to_date(date, DATE_FORMAT).isNotNull())

    def bad_count(c: str) -> Column:
        v = F.col(c)
        finite = F.abs(v) != F.lit(float("inf"))
        return ~(finite & (v == F.floor(v)) & (v >= F.lit(LONG_MIN)) & (v < F.lit(LONG_LIMIT)))

    non_finite = F.lit(False)
    for c in ("ctr", "rpm", "cpm", "revenue"):
        non_finite = non_finite | (F.abs(F.col(c)) == F.lit(float("inf")))
    return (
        F.when(bad_date, "date")
        .when(bad_count("imps"), "imps")
        .when(bad_count("clicks"), "clicks")
        .when(non_finite, "number")
    )


def split_invalid_rows(kept: DataFrame) -> DataFrame:
    return kept.select("file_id", "line_no", reject_reason().alias("reject_reason"))


def evaluate_rows(rows: DataFrame, min_imps: int = MIN_IMPS) -> tuple[DataFrame, DataFrame]:
    """(rows with ``submitted`` and ``reject_reason``, qualified tags per file).

    One left join marks submitted rows, so stored rows, quarantined rows and
    per-file counts all come from the same pass over the rows.
    """
    qualified = qualify_file_variants(rows, min_imps)
    marks = qualified.select("file_id", "debug", F.lit(True).alias("submitted"))
    evaluated = rows.join(marks, ["file_id", "debug"], "left").withColumn(
        "submitted", F.coalesce(F.col("submitted"), F.lit(False))
    )
    evaluated = evaluated.withColumn("reject_reason", F.when(F.col("submitted"), reject_reason()))
    return evaluated, qualified


def typed_fact_rows(evaluated: DataFrame, files: DataFrame, ingest_ts) -> DataFrame:
    """Stored rows in the fact schema; ``files`` gives each file's report type.

    ``ingest_ts`` is a timestamp literal or a column of the rows.
    """
    stored = evaluated.filter(F.col("submitted") & F.col("reject_reason").isNull())
    typed = stored.join(files.select("file_id", "report_type"), "file_id").select(
        (ingest_ts if isinstance(ingest_ts, Column) else F.lit(ingest_ts).cast("timestamp")).alias("ingest_timestamp"),
        "report_type",
        F.to_date(F.col("date"), DATE_FORMAT).alias("date"),
        "debug", "site", "size", "format",
        F.col("imps").cast("long").alias("imps"),
        F.col("clicks").cast("long").alias("clicks"),
        "ctr", "rpm", "cpm", "revenue",
        "file_id", "line_no",
    )
    return typed


def rejected_rows(evaluated: DataFrame) -> DataFrame:
    """The quarantine: submitted rows the type checks refused, with their values."""
    return evaluated.filter(F.col("reject_reason").isNotNull()).select(
        "file_id", "line_no", "reject_reason", *TEXT_FIELDS, *NUMBER_FIELDS
    )


def rejection_summary(evaluated: DataFrame) -> DataFrame:
    return (
        evaluated.filter(F.col("reject_reason").isNotNull())
        .groupBy("file_id", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("line_no").alias("first_line_no"))
    )


def ingest_stats(file_ids: DataFrame, evaluated: DataFrame, qualified: DataFrame) -> DataFrame:
    """Per file: records, submitted, skipped and rejected rows, and qualified tags
    in order of their first qualifying record. Files without records get zeros."""
    counts = evaluated.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("submitted")).alias("inserted_rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"),
    )
    tags = qualified.groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("first_line_no", "debug"))), lambda x: x["debug"])
        .alias("qualified_variants")
    )
    zero = F.lit(0).cast("long")
    return (
        file_ids.select("file_id").distinct()
        .join(counts, "file_id", "left")
        .join(tags, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("total_rows", zero).alias("total_rows"),
            F.coalesce("inserted_rows", zero).alias("inserted_rows"),
            (F.coalesce("total_rows", zero) - F.coalesce("inserted_rows", zero)).alias("skipped_rows"),
            F.coalesce("rejected_rows", zero).alias("rejected_rows"),
            F.coalesce("qualified_variants", F.array().cast("array<string>")).alias("qualified_variants"),
        )
    )

