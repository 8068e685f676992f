"""Ingestion jobs: mailbox or landing folder to the three report tables.

A run selects its report files, parses them once into evaluated rows (written once as a
Parquet table), then appends the stored rows to the report tables by type, quarantines
rejected rows with their reason, records per-file statistics and adds run summary events to
an outbox. Its commit record comes last and makes all of it visible at once.

Every job takes the store it appends to. The same store can serve all of them day after day:
each report file is loaded once. Without one, a job fills a new store and returns its rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.operators import comparison as cmp
from adlift.operators import ingest, mailbox, payloads, rows
from adlift.schemas import DEFAULT_SENDER, FACT_COLUMNS, MIN_IMPS, REPORT_TABLES
from adlift.session import fresh_dir, materialize, temporary_stages
from adlift.sources import sinks
from adlift.sources.store import OUTBOX_SCHEMA, ReportStore, new_store, table_of_type
from adlift.sources.tables import read_attachment_payloads, read_landed, read_messages, read_report_tables

TABLE_NAMES = tuple(name for name, _ in REPORT_TABLES)

AS_OF = "2026-07-01"
INGEST_TS = "2026-07-01T08:00:00Z"

#: A report part that waits for its thread to match or for its payload to arrive.
PART_SCHEMA = ("thread_id string, message_id string, position int, part_no int, filename string, "
               "attachment_id string, report_type string")
PAYLOAD_SCHEMA = "message_id string, attachment_id string, data string"


def run_timestamp(ts: str) -> dt.datetime:
    """An ISO-8601 instant as a naive UTC datetime."""
    value = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def ts_literal(ts: str) -> Column:
    """The instant as a timestamp literal; the text carries its zone."""
    return F.lit(ts).cast("timestamp")


def store_files(store: ReportStore, load: str, parsed: ingest.ParsedReports, files: DataFrame,
                ingest_ts: str) -> DataFrame:
    """Writes the rows of ``files`` (file_id, report_type, ...) for a load and returns their statistics.

    ``parsed.evaluated`` is written once; stored rows, quarantine and
    statistics are all read from that copy.
    """
    evaluated = materialize(parsed.evaluated.join(files.select("file_id"), "file_id", "left_semi"))
    stored = rows.typed_fact_rows(evaluated, files, ts_literal(ingest_ts)).select(*FACT_COLUMNS)
    store.write_facts(load, stored.withColumn("table_name", table_of_type(F.col("report_type"))))
    store.write("quarantine", load, rows.rejected_rows(evaluated))
    stats = rows.ingest_stats(files, evaluated, rows.qualify_file_variants(evaluated))
    return store.write("stats", load, stats.join(
        files.select("file_id", "message_id", "filename", "report_type"), "file_id"))


def run_summary(stats: DataFrame, loaded: DataFrame, threads: DataFrame | None, run_ts: str) -> DataFrame:
    """JSON events that list a run's reports.

    With ``threads``, which a capped run has, one event lists all reports in
    thread rank order, or there is none. Runs without a cap write an event per report.
    """
    results = stats.drop("message_id", "filename", "report_type").join(
        loaded.select("file_id", "thread_id", "message_id", "filename", "report_type"), "file_id")
    if threads is not None:
        results = results.join(threads.select("thread_id", "rank"), "thread_id", "left")
    else:
        results = results.withColumn("rank", F.lit(None).cast("int"))
    entry = F.struct(
        F.col("filename"), F.col("report_type").alias("reportType"), F.col("message_id").alias("messageId"),
        F.col("total_rows").alias("totalRows"), F.col("inserted_rows").alias("insertedRows"),
        F.col("skipped_rows").alias("skippedRows"), F.col("qualified_variants").alias("qualifiedVariants"),
        F.col("rejected_rows").alias("rejectedRows"),
    )
    stamp = run_timestamp(run_ts).strftime("%Y-%m-%dT%H:%M:%S.") + f"{run_timestamp(run_ts).microsecond // 1000:03d}Z"
    ordered = results.groupBy(*([] if threads is not None else ["file_id"])).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col("file_id"), entry.alias("e")))).alias("_r")
    )
    payload = F.to_json(F.struct(F.transform("_r", lambda x: x["e"]).alias("results"), F.lit(stamp).alias("timestamp")))
    return ordered.filter(F.size("_r") > 0).select(payload.alias("payload"), F.size("_r").alias("result_count"))


@temporary_stages()
def _mail_run(spark: SparkSession, base: str, store: ReportStore, sender: str, as_of: str, lookback_days: int,
              max_threads: int, fold_case: bool, min_imps: int, ingest_ts: str) -> ReportStore:
    """Loads the first report of each of the newest threads, unless the store has it already."""
    run = ingest.mail_run(read_messages(spark, base), read_attachment_payloads(spark, base), sender, as_of,
                          lookback_days, max_threads, True, fold_case, min_imps)
    loaded = materialize(run.loaded_files.join(store.ledger(), "file_id", "left_anti"))
    load = store.new_load()
    stats = store_files(store, load, run.parsed, loaded, ingest_ts)
    store.write("outbox", load, run_summary(stats, loaded, run.threads, ingest_ts))
    store.write("ledger", load, loaded.select("file_id"))
    store.commit(load, "mail run")
    return store


def ingest_reports(spark: SparkSession, base: str, sender: str = DEFAULT_SENDER, as_of: str = AS_OF,
                   lookback_days: int = 2, max_threads: int = 10, min_imps: int = MIN_IMPS,
                   ingest_ts: str = INGEST_TS, store: ReportStore | None = None) -> DataFrame:
    """One mailbox run: newest threads, first report of each, parsed and loaded.

    Returns all rows of the tables it appended to: those of ``store``, or new ones.
    """
    return _mail_run(spark, base, store or new_store(spark, "ingest"), sender, as_of, lookback_days, max_threads,
                     False, min_imps, ingest_ts).facts()


def ingest_reports_fold_case(spark: SparkSession, base: str, sender: str = DEFAULT_SENDER, as_of: str = AS_OF,
                             lookback_days: int = 2, max_threads: int = 10, min_imps: int = MIN_IMPS,
                             ingest_ts: str = INGEST_TS, store: ReportStore | None = None) -> DataFrame:
    """The mailbox run with case-folded alias binding ('Domain' binds as site)."""
    return _mail_run(spark, base, store or new_store(spark, "ingest-fold"), sender, as_of, lookback_days,
                     max_threads, True, min_imps, ingest_ts).facts()


@temporary_stages()
def load_mail(store: ReportStore, messages: DataFrame, attachment_rows: DataFrame, sender: str = DEFAULT_SENDER,
              min_imps: int = MIN_IMPS, ingest_ts: str | None = None, batch: str | None = None) -> None:
    """Loads every report that newly arrived messages and payloads complete, each once.

    A report loads when its thread holds a mail of the sender and its payload is there. What is
    still missing a part is kept in the store as state: report parts without a payload or a
    matching thread, and payloads whose message is unknown. So the inputs need to hold only
    what is new since the last load, in any order; what was seen before is skipped. A ``batch``
    that was committed under its name does nothing.
    """
    if batch is not None and store.has_batch(batch):
        return
    ingest_ts, load = ingest_ts or now(), store.new_load()
    known = store.read("seen_messages", "message_id string")
    fresh = messages.dropDuplicates(["message_id"]).join(known, "message_id", "left_anti")
    part_names = [c.split(" ")[0] for c in PART_SCHEMA.split(", ")]
    arrived_parts = mailbox.classify_report_type(mailbox.list_report_attachments(fresh)).select(*part_names)
    parts = materialize(store.read_latest("open_parts", "mail", PART_SCHEMA).unionByName(arrived_parts))
    new_threads = mailbox.filter_report_messages(fresh, sender, None, None).select("thread_id").distinct()
    threads = store.read("matched_threads", "thread_id string").unionByName(new_threads)
    waiting = store.read_latest("waiting_payloads", "mail", PAYLOAD_SCHEMA).unionByName(
        attachment_rows.select("message_id", "attachment_id", "data"))

    file_id = payloads.file_id(F.col("message_id"), F.col("attachment_id"))
    ready = parts.join(threads, "thread_id", "left_semi").withColumn("file_id", file_id).join(
        store.ledger(), "file_id", "left_anti").drop("file_id")
    run = ingest.parse_chosen(*ingest.every_report(*ingest.candidate_outcomes(ready, waiting)), min_imps=min_imps)
    loaded = materialize(run.loaded_files)
    stats = store_files(store, load, run.parsed, loaded, ingest_ts)
    store.write("outbox", load, run_summary(stats, loaded, None, ingest_ts))
    settled = store.write("ledger", load, run.candidates.filter("arrived").select("file_id").distinct())

    # What the next load needs.
    seen = store.write("seen_messages", load, fresh.select("message_id"))
    store.write("matched_threads", load, new_threads)
    still_open = store.write("open_parts", load, parts.withColumn("file_id", file_id).join(
        store.ledger().unionByName(settled), "file_id", "left_anti").drop("file_id"))
    unknown = waiting.join(known.unionByName(seen), "message_id", "left_anti")
    unmatched = waiting.join(still_open.select("message_id", "attachment_id"), ["message_id", "attachment_id"], "left_semi")
    store.write("waiting_payloads", load, unknown.unionByName(unmatched).select("message_id", "attachment_id", "data"))
    store.commit(load, "mail", batch)


def backfill_mailbox_reports(spark: SparkSession, base: str, sender: str = DEFAULT_SENDER,
                             min_imps: int = MIN_IMPS, ingest_ts: str = INGEST_TS,
                             store: ReportStore | None = None) -> DataFrame:
    """Every report attachment of every report thread, any date, each once."""
    store = store or new_store(spark, "backfill")
    load_mail(store, read_messages(spark, base), read_attachment_payloads(spark, base), sender, min_imps, ingest_ts)
    return store.facts()


def load_history(store: ReportStore, media: DataFrame, video: DataFrame, content: DataFrame) -> None:
    """Puts the rows of existing report tables into a store, unchanged and only the first time."""
    if store.has_batch("history"):
        return
    load = store.new_load()
    for name, df in zip(TABLE_NAMES, (media, video, content)):
        store.write_history(load, name, df)
    store.commit(load, "history", "history")


def load_mailbox_and_compare(spark: SparkSession, base: str, sender: str = DEFAULT_SENDER, min_imps: int = MIN_IMPS,
                             store: ReportStore | None = None) -> DataFrame:
    """The daily job: appends the reports received since the last run to tables that already
    hold history, then compares the tests over everything loaded."""
    store = store or new_store(spark, "daily")
    load_history(store, *read_report_tables(spark, base))
    load_mail(store, read_messages(spark, base), read_attachment_payloads(spark, base), sender, min_imps)
    return cmp.active_ab_tests(cmp.union_reports(*store.report_tables()), min_imps)


def emit_run_summary(spark: SparkSession, base: str, sender: str = DEFAULT_SENDER, as_of: str = AS_OF,
                     run_ts: str = INGEST_TS) -> DataFrame:
    """The run's summary event as appended to the outbox (zero or one row)."""
    store = _mail_run(spark, base, new_store(spark, "summary"), sender, as_of, 2, 10, False, MIN_IMPS, run_ts)
    return store.read("outbox", OUTBOX_SCHEMA)


def landed_files(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(classified report files of the landing folder, their reports in blocks)."""
    files = payloads.landed_report_files(landed)
    typed = files.withColumn("report_type", mailbox.report_type_of(F.lower(F.col("filename")))).filter(
        F.col("report_type").isNotNull()
    )
    return typed.select("file_id", "filename", "report_type"), payloads.report_blocks(typed)


@temporary_stages()
def load_landed(store: ReportStore, landed: DataFrame, min_imps: int = MIN_IMPS, ingest_ts: str | None = None,
                batch: str | None = None) -> None:
    """Loads the landing-folder files that the store lacks; a broken file stores nothing and affects no other."""
    if batch is not None and store.has_batch(batch):
        return
    ingest_ts, load = ingest_ts or now(), store.new_load()
    new = landed.join(store.ledger().withColumnRenamed("file_id", "path"), "path", "left_anti")
    typed, blocks = landed_files(new)
    parsed = ingest.parse_reports(ingest.loadable_blocks(materialize(blocks)), min_imps=min_imps)
    good = parsed.layout.filter(~F.col("csv_error")).select("file_id")
    files = materialize(typed.join(good, "file_id", "left_semi").withColumn("message_id", F.lit(None).cast("string")))
    stats = store_files(store, load, parsed, files, ingest_ts)
    loaded = files.withColumn("thread_id", F.lit(None).cast("string"))
    store.write("outbox", load, run_summary(stats, loaded, None, ingest_ts))
    store.write("ledger", load, typed.select("file_id"))
    store.commit(load, "landed", batch)


def ingest_landed_reports(spark: SparkSession, base: str, min_imps: int = MIN_IMPS, ingest_ts: str = INGEST_TS,
                          store: ReportStore | None = None) -> DataFrame:
    """Every report file of the landing folder, loaded into the three tables."""
    store = store or new_store(spark, "landed")
    load_landed(store, read_landed(spark, base), min_imps, ingest_ts)
    return store.facts()


def catalog_tables(spark: SparkSession, purpose: str) -> str:
    """A new database with empty catalog tables, partitioned by date, in a fresh folder."""
    database = f"adlift_{uuid.uuid4().hex[:12]}"
    sinks.layout_report_tables(spark, database, f"{fresh_dir(spark, purpose)}/tables")
    return database


def write_report_tables(spark: SparkSession, base: str) -> DataFrame:
    """Routes every stored fact row by its report type into fresh tables; reads them back."""
    media, video, content = read_report_tables(spark, base)
    facts = media.select(*FACT_COLUMNS).unionByName(video.select(*FACT_COLUMNS)).unionByName(
        content.select(*FACT_COLUMNS))
    database = catalog_tables(spark, "tables")
    sinks.write_report_tables(facts, database)
    return sinks.read_written_tables(spark, database)


def expire_report_partitions(spark: SparkSession, base: str, as_of: str = "2027-01-10", days: int = 365) -> DataFrame:
    """Copies the three tables as stored into fresh ones, drops the expired date
    partitions in place, and returns the rows that remain."""
    database = catalog_tables(spark, "retention")
    for name, df in zip(TABLE_NAMES, read_report_tables(spark, base)):
        sinks.append_to_table(df.select(*FACT_COLUMNS), database, name)
    sinks.expire_report_partitions(spark, database, as_of, days)
    return sinks.read_written_tables(spark, database)
