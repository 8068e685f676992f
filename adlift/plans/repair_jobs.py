"""Jobs that keep loaded report tables complete and free of repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.operators import ingest, repair, rows
from adlift.operators.comparison import union_reports
from adlift.plans.ingest_jobs import INGEST_TS, TABLE_NAMES, catalog_tables, landed_files, load_history, ts_literal
from adlift.schemas import DEFAULT_SENDER, FACT_COLUMNS, MIN_IMPS
from adlift.session import materialize, temporary_stages
from adlift.sources import sinks
from adlift.sources.store import ReportStore, new_store, table_of_type
from adlift.sources.tables import read_attachment_payloads, read_facts, read_landed, read_messages, read_report_tables


def remove_repeated_loads(spark: SparkSession, base: str) -> DataFrame:
    """Copies the three tables as stored into fresh ones, removes repeated loads there in place,
    and returns the rows that remain."""
    database = catalog_tables(spark, "repair")
    for name, df in zip(TABLE_NAMES, read_report_tables(spark, base)):
        sinks.append_to_table(df.select(*FACT_COLUMNS), database, name)
    repair_tables(spark, database)
    return sinks.read_written_tables(spark, database)


@temporary_stages()
def repair_tables(spark: SparkSession, database: str) -> None:
    """Removes repeated loads from the report tables of a database.

    Only dates with a repeated load are rewritten, each from a written copy of its other rows.
    Running it again removes nothing.
    """
    for name in TABLE_NAMES:
        table = spark.table(f"`{database}`.`{name}`")
        repeats = materialize(repair.repeated_loads(table))
        if not repeats.isEmpty():
            kept = repair.of_dates(table, repeats).join(repeats, repair.LOAD, "left_anti")
            sinks.replace_dates(materialize(kept), database, name)


def _received(spark: SparkSession, base: str, sender: str, min_imps: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(files, the rows they would store, rejected rows) of every report in the mailbox and the landing folder."""
    messages, landed = read_messages(spark, base), read_landed(spark, base)
    mail = ingest.mail_run(messages, read_attachment_payloads(spark, base), sender, None, None, None, False, min_imps=min_imps)
    times = messages.groupBy("message_id").agg(F.min("received_at").alias("received_at"))
    mailed = mail.loaded_files.join(times, "message_id").select("file_id", "report_type", "received_at")
    typed, blocks = landed_files(landed)
    parsed = ingest.parse_reports(ingest.loadable_blocks(materialize(blocks)), min_imps=min_imps)
    dropped = typed.join(parsed.layout.filter(~F.col("csv_error")).select("file_id"), "file_id", "left_semi").join(
        landed.select(F.col("path").alias("file_id"), F.col("modification_time").alias("received_at")), "file_id")
    files = materialize(mailed.unionByName(dropped.select("file_id", "report_type", "received_at")))
    evaluated = materialize(mail.parsed.evaluated.unionByName(parsed.evaluated).join(files.select("file_id"), "file_id", "left_semi"))
    return files, rows.typed_fact_rows(evaluated, files, ts_literal(INGEST_TS)), rows.rejected_rows(evaluated)


def unloaded_reports(spark: SparkSession, base: str, sender: str = DEFAULT_SENDER, min_imps: int = MIN_IMPS) -> DataFrame:
    """Received reports whose rows are not all in the report tables."""
    files, file_rows, _ = _received(spark, base, sender, min_imps)
    found = repair.unloaded_files(repair.rows_found(file_rows, read_facts(spark, base)))
    return found.join(files.select("file_id", "received_at"), "file_id").select(
        "file_id", "report_type", "received_at", "valid_rows", "loaded_rows", "missing_rows")


def load_missing_reports(spark: SparkSession, base: str, sender: str = DEFAULT_SENDER, min_imps: int = MIN_IMPS,
                         ingest_ts: str = INGEST_TS, store: ReportStore | None = None) -> DataFrame:
    """Appends the rows that received reports hold and the report tables lack; returns them.

    The tables are those of ``store``, which starts with the folder's tables.
    """
    store = store or new_store(spark, "complete")
    load_history(store, *read_report_tables(spark, base))
    media, video, content = store.report_tables()
    _, file_rows, rejected = _received(spark, base, sender, min_imps)
    lacking = repair.missing_rows(repair.rows_found(file_rows, union_reports(media, video, content)))
    added = materialize(lacking.withColumn("ingest_timestamp", ts_literal(ingest_ts)).select(*FACT_COLUMNS))
    load = store.new_load()
    store.write_facts(load, added.withColumn("table_name", table_of_type(F.col("report_type"))))
    store.write("quarantine", load, rejected)
    store.commit(load, "missing")
    return added
