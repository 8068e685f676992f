"""Sums over the rows before each row, without moving a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlift.session import materialize


def running_totals(rows: DataFrame, key: str, order: list[str], amount: Column) -> DataFrame:
    """``rows`` with ``before``, the sum of ``amount`` over earlier rows of the same ``key``, and
    ``total``, the sum over all of them.

    Rows are range-partitioned by key and order, so a key that holds most rows spans many
    ranges. Each range adds up its own rows and starts from the sums of the ranges before it.
    ``key`` must not be null. Rows that tie in ``order`` come in any order, which is then kept.
    """
    ranged = materialize(
        rows.withColumn("_amount", amount.cast("long"))
        .repartitionByRange(key, *order)
        .withColumn("_range", F.spark_partition_id())
    )
    all_ranges = Window.partitionBy(key)
    earlier_ranges = all_ranges.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range and each key in it.
    starts = ranged.groupBy(key, "_range").agg(F.sum("_amount").alias("_sum")).select(
        key,
        "_range",
        F.coalesce(F.sum("_sum").over(earlier_ranges), F.lit(0)).alias("_start"),
        F.sum("_sum").over(all_ranges).alias("total"),
    )
    earlier_rows = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_start") + F.coalesce(F.sum("_amount").over(earlier_rows), F.lit(0))
    return ranged.join(starts, [key, "_range"]).withColumn("before", before).drop("_amount", "_range", "_start")
