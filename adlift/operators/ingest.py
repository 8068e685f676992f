"""Composition of the ingestion: report files to evaluated rows, and the mail
selection that chooses which files a run loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.operators import mailbox, parsing, payloads, rows
from adlift.schemas import MIN_IMPS
from adlift.session import materialize


@dataclass(frozen=True)
class ParsedReports:
    """Every stage of parsing a set of report CSVs (all lazy DataFrames)."""

    lines: DataFrame
    info: DataFrame
    parsed: DataFrame
    layout: DataFrame
    bindings: DataFrame
    records: DataFrame
    rows: DataFrame
    evaluated: DataFrame
    qualified: DataFrame


def parse_reports(blocks: DataFrame, fold_case: bool = False, min_imps: int = MIN_IMPS) -> ParsedReports:
    """Parses report CSVs in blocks of whole lines through to evaluated fact rows.

    ``blocks`` (file_id, block_no, first_line_no, csv) is read twice, so it should be a
    written table: once for what is known per file, once for the records.
    """
    lines = parsing.split_report_lines(blocks)
    info = materialize(parsing.header_info(lines))
    parsed = materialize(parsing.parsed_records(parsing.record_texts(lines, info)))
    layout = materialize(parsing.file_layout(parsed, info))
    bindings = parsing.file_bindings(layout, fold_case)
    records = parsing.parse_report_records(parsed, layout)
    values = rows.normalize_rows(records, bindings)
    evaluated, qualified = rows.evaluate_rows(values, min_imps)
    return ParsedReports(lines, info, parsed, layout, bindings, records, values, evaluated, qualified)


def loadable_blocks(blocks: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """The blocks of reports that were read to their end, of ``files`` (file_id) if given."""
    good = blocks.filter(F.col("status") == "ok").select("file_id")
    if files is not None:
        good = good.join(files.select("file_id"), "file_id", "left_semi")
    return blocks.join(good, "file_id", "left_semi").drop("status")


def mail_report_csvs(messages: DataFrame, attachment_rows: DataFrame) -> DataFrame:
    """The report of every report part of every message that decodes and unpacks, in blocks."""
    decoded = payloads.read_attachments(mailbox.list_report_attachments(messages), attachment_rows)
    return loadable_blocks(materialize(payloads.report_blocks(decoded)))


def landed_report_csvs(landed: DataFrame) -> DataFrame:
    return loadable_blocks(materialize(payloads.report_blocks(payloads.landed_report_files(landed))))


def candidate_outcomes(parts: DataFrame, attachment_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(classified report parts with their file's outcome, their reports in blocks).

    Export repeats of a part count once. status is ok, no_csv or error, which includes a
    payload that is missing or not base64; error names the failing stage (payload or archive),
    and arrived tells whether there is a payload at all. The parts and the blocks are each
    written once, so the attachment table is scanned once and every archive is inflated once.
    """
    parts = materialize(parts.dropDuplicates(["message_id", "part_no"]).withColumn(
        "file_id", payloads.file_id(F.col("message_id"), F.col("attachment_id"))
    ))
    blocks = materialize(payloads.report_blocks(payloads.read_attachments(parts, attachment_rows)))
    outcome = blocks.filter(F.col("status").isNotNull()).select("file_id", F.col("status").alias("_status"))
    joined = parts.join(outcome, "file_id", "left")
    unread = F.col("_status").isNull() | (F.col("_status") == "unreadable")
    candidates = joined.withColumns({
        "status": F.when(unread, "error").otherwise(F.col("_status")),
        "error": F.when(unread, "payload").when(F.col("_status") == "error", "archive"),
        "arrived": F.col("_status").isNotNull(),
    })
    return candidates.drop("_status"), blocks


def first_report_per_thread(candidates: DataFrame) -> DataFrame:
    """Per thread, the first candidate in (position, part_no) order that yields a
    CSV or fails; archives without a CSV fall through. An aggregation, not a
    window, so a thread with many attachments is combined map-side."""
    first = candidates.filter(F.col("status") != "no_csv").groupBy("thread_id").agg(
        F.min(F.struct("position", "part_no", "file_id", "message_id", "filename", "report_type", "status",
                       "error")).alias("c")
    )
    return first.select("thread_id", "c.file_id", "c.message_id", "c.filename", "c.report_type", "c.status",
                        "c.error", "c.position", "c.part_no")


def unread_reports(candidates: DataFrame, chosen: DataFrame) -> DataFrame:
    """Candidates after their thread's chosen one, in (position, part_no) order."""
    kept = chosen.select("thread_id", F.struct("position", "part_no").alias("_kept"))
    return (
        candidates.join(kept, "thread_id")
        .filter(F.struct("position", "part_no") > F.col("_kept"))
        .select("thread_id", "file_id", "filename", "report_type", "position", "part_no")
    )


def isolate_failed_threads(chosen: DataFrame, layout: DataFrame) -> DataFrame:
    """The chosen report of each thread with its outcome: payload, archive and
    CSV errors fail the thread; the other threads are unaffected."""
    csv_errors = layout.select("file_id", "csv_error")
    joined = chosen.join(csv_errors, "file_id", "left")
    error = F.coalesce(F.col("error"), F.when(F.col("csv_error"), "csv"))
    return joined.select(
        "thread_id", "file_id", F.when(error.isNotNull(), "failed").otherwise("ok").alias("outcome"),
        error.alias("error"), "message_id", "filename", "report_type",
    )


@dataclass(frozen=True)
class SelectedReports:
    """The threads of a mailbox run, their report parts, the reports in blocks and the chosen ones."""

    threads: DataFrame
    candidates: DataFrame
    blocks: DataFrame
    chosen: DataFrame


def every_report(candidates: DataFrame, blocks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(candidates, blocks, chosen) with every distinct attachment chosen that has a CSV or fails."""
    fields = ["thread_id", "position", "part_no", "message_id", "filename", "report_type", "status", "error"]
    chosen = candidates.filter(F.col("status") != "no_csv").groupBy("file_id").agg(F.min(F.struct(*fields)).alias("c"))
    return candidates, blocks, chosen.select("file_id", "c.*")


def select_reports(messages: DataFrame, attachment_rows: DataFrame, sender: str, as_of: str | None,
                   lookback_days: int | None = 2, max_threads: int | None = 10,
                   per_thread: bool = True) -> SelectedReports:
    """Selects a run's threads and reports without parsing any.

    With ``per_thread`` off, every classified report part of the threads is
    chosen (each distinct attachment once) instead of the first report per thread.
    """
    matches = mailbox.filter_report_messages(messages, sender, as_of, lookback_days)
    # Without a cap every matching thread is selected and no rank is needed.
    threads = (mailbox.limit_threads(matches, max_threads) if max_threads is not None
               else mailbox.matched_threads(matches))
    expanded = mailbox.expand_threads(messages, threads)
    parts = mailbox.classify_report_type(mailbox.list_report_attachments(expanded))
    candidates, blocks = candidate_outcomes(parts, attachment_rows)
    chosen = first_report_per_thread(candidates) if per_thread else every_report(candidates, blocks)[2]
    return SelectedReports(threads, candidates, blocks, chosen)


@dataclass(frozen=True)
class MailRun:
    """One mailbox run: its threads if it selected any, the chosen reports and the parsed files."""

    threads: DataFrame | None
    candidates: DataFrame
    chosen: DataFrame
    isolated: DataFrame
    parsed: ParsedReports
    loaded_files: DataFrame


def parse_chosen(candidates: DataFrame, blocks: DataFrame, chosen: DataFrame, threads: DataFrame | None = None,
                 fold_case: bool = False, min_imps: int = MIN_IMPS) -> MailRun:
    """Parses the chosen reports and tells which of them can be loaded."""
    parsed = parse_reports(loadable_blocks(blocks, chosen), fold_case, min_imps)
    isolated = isolate_failed_threads(chosen, parsed.layout)
    return MailRun(threads, candidates, chosen, isolated, parsed, isolated.filter(F.col("outcome") == "ok"))


def mail_run(messages: DataFrame, attachment_rows: DataFrame, sender: str, as_of: str | None,
             lookback_days: int | None = 2, max_threads: int | None = 10, per_thread: bool = True,
             fold_case: bool = False, min_imps: int = MIN_IMPS) -> MailRun:
    """Selects the run's threads and reports (see ``select_reports``) and parses them."""
    selected = select_reports(messages, attachment_rows, sender, as_of, lookback_days, max_threads, per_thread)
    return parse_chosen(selected.candidates, selected.blocks, selected.chosen, selected.threads, fold_case, min_imps)
