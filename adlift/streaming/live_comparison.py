"""The A/B comparison kept current while fact rows stream into the report tables.

The stream keeps one state row per tag spelling with mergeable measures
(counts, sums, peaks, date span), so its state grows with the number of
spellings, not rows. Every micro-batch receives the full per-spelling table
(complete mode) and publishes the comparison computed from it under its
batch id. No watermark: a row dated weeks before its load, or a whole date
loaded again, counts like any other row, and the final result equals the
batch comparison over all rows whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.operators import comparison as cmp
from adlift.schemas import FACT_SCHEMA, MIN_IMPS, REPORT_TABLES, SIGNIFICANCE_THRESHOLD


def start_live_comparison(spark: SparkSession, table_paths: dict[str, str], folder: str, checkpoint: str,
                          min_imps: int = MIN_IMPS, threshold: float = SIGNIFICANCE_THRESHOLD,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Starts the stream; ``table_paths`` maps each report table to its file folder or glob."""
    streams = []
    for name, _ in REPORT_TABLES:
        reader = spark.readStream.schema(FACT_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(table_paths[name]))
    stats = cmp.spelling_stats(cmp.parse_variant_tag(cmp.union_reports(*streams)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = cmp.comparison_of_stats(batch, min_imps, threshold)
        result.write.mode("overwrite").parquet(f"{folder}/comparison/batch_id={batch_id}")

    writer = stats.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_live_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison published by the latest batch."""
    published = spark.read.parquet(f"{folder}/comparison")
    latest = published.select(F.max("batch_id")).scalar()
    return published.filter(F.col("batch_id") == latest).select(*cmp.COMPARISON_COLUMNS)
