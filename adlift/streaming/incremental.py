"""Incremental loads of the mailbox export and the landing folder.

Each micro-batch is one load of a report store (see ``adlift.sources.store``). Its commit
record carries the stream's id and the batch number, so a batch that is replayed after a restart
does nothing if it was committed, and starts afresh if it was not. A new checkpoint on an old
store loads nothing twice either: the store's ledger lists every file it holds.

The mailbox is read as two streams, messages and payloads, in any order. The store keeps what
is still missing its other half, so a batch reads new input and that state only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlift.plans.ingest_jobs import PAYLOAD_SCHEMA, load_landed, load_mail
from adlift.schemas import DEFAULT_SENDER, LANDED_SCHEMA, MESSAGE_SCHEMA, MIN_IMPS
from adlift.sources.store import ReportStore


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """A name for a micro-batch that no other stream or restart from scratch repeats."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"


def _source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(stream: DataFrame, load, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_mail_stream(store: ReportStore, messages_path: str, payloads_path: str, checkpoint: str,
                      sender: str = DEFAULT_SENDER, min_imps: int = MIN_IMPS, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Starts the incremental mailbox load over exported message and payload files."""
    payload_type = T.StructType.fromDDL(PAYLOAD_SCHEMA)
    messages = _source(store.spark, messages_path, MESSAGE_SCHEMA, max_files_per_trigger).select(
        F.struct("*").alias("message"), F.lit(None).cast(payload_type).alias("payload"))
    arrived = _source(store.spark, payloads_path, payload_type, max_files_per_trigger).select(
        F.lit(None).cast(MESSAGE_SCHEMA).alias("message"), F.struct("*").alias("payload"))

    def load(batch: DataFrame, batch_id: int) -> None:
        load_mail(store, batch.filter("message IS NOT NULL").select("message.*"),
                  batch.filter("payload IS NOT NULL").select("payload.*"), sender, min_imps,
                  batch=batch_name(batch, batch_id))

    return _start(messages.unionByName(arrived), load, checkpoint, available_now)


def start_landed_stream(store: ReportStore, landed_path: str, checkpoint: str, min_imps: int = MIN_IMPS,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        source_format: str = "parquet"):
    """Starts the incremental landing-folder load.

    ``source_format`` 'binaryFile' reads a live landing folder; 'parquet' reads
    exported file listings in the same layout.
    """
    if source_format == "binaryFile":
        reader = store.spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.load(landed_path).select(
            "path", F.col("modificationTime").alias("modification_time"), "length", "content")
    else:
        stream = _source(store.spark, landed_path, LANDED_SCHEMA, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        load_landed(store, batch, min_imps, batch=batch_name(batch, batch_id))

    return _start(stream, load, checkpoint, available_now)
