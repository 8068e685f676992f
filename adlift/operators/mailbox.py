"""Selecting report mails and their attachments from an exported mailbox.

``messages`` has one row per exported message (an export may repeat a row);
``parts`` lists its top-level attachments in order. The selection follows the
feed's rules: messages of the report sender with an attachment since a
cut-off day, the newest threads first, then every message of those threads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlift.functions.text import contains_text, ends_with_any_case, unicode_trim, utc_day
from adlift.operators.ranking import global_rank

REPORT_SUFFIXES = (".zip", ".csv")
# Report types, in the order they are looked for in file name plus subject.
REPORT_TYPES = (("media", "Media"), ("video", "Video"), ("content", "Content"))


def subject(headers: Column) -> Column:
    """Value of the first header named exactly ``Subject``, else NULL."""
    return F.get(F.filter(headers, lambda h: h["name"] == "Subject"), 0)["value"]


def sender_key(sender: Column) -> Column:
    return F.lower(unicode_trim(sender))


def has_attachment(parts: Column) -> Column:
    return F.coalesce(
        F.exists(parts, lambda p: p["attachment_id"].isNotNull() & (p["attachment_id"] != "")), F.lit(False)
    )


def filter_report_messages(messages: DataFrame, sender: str, as_of: str | None = None,
                           lookback_days: int | None = 2) -> DataFrame:
    """Messages of ``sender`` (case and surrounding blanks ignored) with an
    attachment, received on or after ``as_of - lookback_days`` (UTC day)."""
    cond = (sender_key(F.col("sender")) == F.lit(sender.strip().lower())) & has_attachment(F.col("parts"))
    if lookback_days is not None:
        cutoff = dt.date.fromisoformat(as_of) - dt.timedelta(days=lookback_days)
        cond = cond & (utc_day(F.col("received_at")) >= F.lit(cutoff))
    return messages.filter(F.coalesce(cond, F.lit(False)))


def matched_threads(matches: DataFrame) -> DataFrame:
    return matches.groupBy("thread_id").agg(F.max("received_at").alias("last_matched_at"))


def _thread_order() -> list[Column]:
    return [F.col("last_matched_at").desc(), F.col("thread_id").asc()]


def limit_threads(matches: DataFrame, max_threads: int | None = 10) -> DataFrame:
    """The newest matching threads, at most ``max_threads`` (None keeps all), ranked."""
    threads = matched_threads(matches)
    if max_threads is None:
        return global_rank(threads, _thread_order())
    # A distributed top-k; only ``max_threads`` rows are numbered afterwards.
    top = threads.orderBy(*_thread_order()).limit(max_threads)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_thread_order())).cast("int"))


def thread_backlog(matches: DataFrame, max_threads: int = 10) -> DataFrame:
    """Matching threads the cap leaves out, with their rank (from max_threads + 1)."""
    return global_rank(matched_threads(matches), _thread_order()).filter(F.col("rank") > max_threads)


def expand_threads(messages: DataFrame, threads: DataFrame) -> DataFrame:
    """Every message of the selected threads, whatever its sender or date."""
    return messages.join(threads.select("thread_id"), "thread_id", "left_semi")


def list_report_attachments(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Top-level parts naming a report file: filename, attachment id, .zip/.csv suffix."""
    exploded = messages.select(
        "thread_id", "message_id", "position", "received_at", *keep,
        subject(F.col("headers")).alias("subject"),
        F.posexplode("parts").alias("part_no", "part"),
    )
    filename, attachment = F.col("part.filename"), F.col("part.attachment_id")
    return exploded.filter(
        filename.isNotNull() & attachment.isNotNull() & (attachment != "")
        & ends_with_any_case(filename, *REPORT_SUFFIXES)
    ).select(
        "thread_id", "message_id", "position", "received_at",
        F.col("part_no").cast("int").alias("part_no"),
        filename.alias("filename"), attachment.alias("attachment_id"), "subject", *keep,
    )


def report_type_of(text: Column) -> Column:
    """Media, then Video, then Content, by substring of the lower-cased text."""
    result = None
    for needle, tag in REPORT_TYPES:
        cond = contains_text(text, needle)
        result = F.when(cond, tag) if result is None else result.when(cond, tag)
    return result


def classify_report_type(parts: DataFrame) -> DataFrame:
    """Adds the report type from file name and subject; unmatched parts drop."""
    text = F.concat_ws(" ", F.lower(F.col("filename")), F.lower(F.coalesce(F.col("subject"), F.lit(""))))
    return parts.withColumn("report_type", report_type_of(text)).filter(F.col("report_type").isNotNull())


def sender_report_inventory(classified: DataFrame) -> DataFrame:
    """Per sender, UTC day and type: distinct report mails and report parts."""
    return (
        classified.withColumn("sender_key", sender_key(F.col("sender")))
        .withColumn("day", utc_day(F.col("received_at")))
        .groupBy("sender_key", "day", "report_type")
        .agg(
            F.countDistinct("message_id").alias("messages"),
            F.countDistinct("message_id", "part_no").alias("parts"),
        )
    )
