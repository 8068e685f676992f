"""Exact deduplication by radix partitioning on the most significant bytes first.

Texts are split by their size and first bytes, and each group by its next bytes, until
a group is a single text or has ended. Whatever still shares a group is equal byte by
byte, so no digest decides about equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.llm.text import SPACES, text_version, whole_text
from adlift.session import materialize

#: Bytes that the first level compares.
FIRST_WIDTH = 64
#: Each level compares this many times the bytes of the level before, so there are few levels.
GROWTH = 32


def _shared(rows: DataFrame, digits: list[str]) -> DataFrame:
    """The values of ``digits`` that several rows share, each with a new group number.

    The table is written, so its numbers stay the same when a task runs again.
    """
    groups = rows.groupBy(digits).count().where("count > 1").drop("count")
    return materialize(groups.withColumn("group", F.monotonically_increasing_id()))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 and version (hash of the text), one row per input row.

    Texts are equal if they are identical after each run of white space became one space;
    a null text is empty. ``keep_id`` is the smallest doc_id of a group of equal texts.
    Exactly one row of a group is ``kept``, also if rows repeat that doc_id. Null doc_ids
    come after all others. Other columns are ignored.

    A very common text is counted where it is read, and its rows join with one group row.
    """
    text = F.regexp_replace(whole_text(), SPACES, " ")
    read = docs.select("doc_id", text_version(), text.alias("text")).select(
        "doc_id",
        "version",
        F.sha2("text", 256).alias("text_sha256"),
        F.octet_length("text").alias("size"),
        F.encode("text", "UTF-8").alias("bytes"),
    )
    first = read.withColumn("digit", F.expr(f"substring(bytes, 1, {FIRST_WIDTH})"))
    groups = _shared(first.select("size", "digit"), ["size", "digit"])
    # Only texts that may still have an equal one keep their bytes. The joins are merge joins at
    # every size: groups grow with the documents, so a broadcast would only work for small tables.
    rows = materialize(
        first.join(groups.hint("merge"), ["size", "digit"], "left").select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "version",
            "text_sha256",
            "size",
            "group",
            F.when(F.col("group").isNotNull() & (F.col("size") > FIRST_WIDTH), F.col("bytes")).alias("bytes"),
        )
    )
    open_rows = rows.where("group IS NOT NULL").select("row", "doc_id", "size", "group", "bytes")
    longest = rows.where("group IS NOT NULL").agg(F.max("size")).first()[0] or 0
    done, width = FIRST_WIDTH, FIRST_WIDTH
    ended = [open_rows.where(F.col("size") <= done).select("row", "doc_id", F.lit(0).alias("level"), "group")]
    while done < longest:
        width *= GROWTH
        digit = F.expr(f"substring(bytes, {done + 1}, {width})")
        split = open_rows.where(F.col("size") > done).withColumn("digit", digit).withColumnRenamed("group", "parent")
        groups = _shared(split, ["parent", "digit"])
        open_rows = split.join(groups.hint("merge"), ["parent", "digit"]).select("row", "doc_id", "size", "group", "bytes")
        done += width
        if done < longest:
            open_rows = materialize(open_rows)
        ended.append(
            open_rows.where(F.col("size") <= done).select("row", "doc_id", F.lit(len(ended)).alias("level"), "group")
        )
    members = ended[0]
    for more in ended[1:]:
        members = members.union(more)
    members = materialize(members)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    keepers = members.groupBy("level", "group").agg(
        F.count("*").alias("group_size"), F.min(order).alias("keeper")
    )
    found = members.join(materialize(keepers).hint("merge"), ["level", "group"]).select(
        "row", "group_size", F.col("keeper.doc_id").alias("keep_id"), (F.col("keeper.row") == F.col("row")).alias("kept")
    )
    alone = F.col("group_size").isNull()
    return rows.select("row", "doc_id", "version", "text_sha256").join(found.hint("merge"), "row", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("kept", F.lit(True)).alias("kept"),
        "text_sha256",
        "version",
    )
