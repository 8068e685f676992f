"""Removal of lines that other documents already hold.

Hashes of lines are range-partitioned and sorted by document and position, first
occurrences stream out of the ranges, and the decision returns as one small keep
bitmap per document. Text never takes part in the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlift.llm.text import SPACE_CHARS, ascii_lower, bind, text_version, whole_text
from adlift.session import materialize

MIN_LINE_CHARS = 10


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """doc_id, version (hash of the text) and ``keep``: the 64-line words of the keep bitmap
    that drop a line, as structs of word number and bits. Words left out keep all lines.

    A line's key is the line without white space at its ends, A-Z lower-cased. A key of at
    least ``min_chars`` characters that several documents hold stays only in the smallest
    doc_id. Documents that lose nothing have no row.
    """
    # The hash comes first, or every line would hash the whole text again.
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", text_version(), whole_text().alias("text"))
    lines = texts.select("doc_id", "version", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    key = ascii_lower(F.btrim("line", F.lit(SPACE_CHARS)))
    # Two hashes of different families, 96 bits in all, stand for the line.
    hashed = materialize(
        lines.select("doc_id", "version", "position", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select(F.xxhash64("key").alias("h"), F.hash("key").alias("g"), "doc_id", "version", "position")
    )
    # Document and position are part of the range, so a very common line spans many tasks.
    order = ["h", "g", "doc_id", "position"]
    ranged = hashed.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
    # Each sorted range streams by once: its first row of a line is the first occurrence there.
    # So a range gives one row per line, and only lines on a border meet again.
    streamed = ranged.withColumn("range", F.spark_partition_id()).groupBy("range", "h", "g").agg(
        F.first("doc_id").alias("first"), F.last("doc_id").alias("last")
    )
    firsts = materialize(
        streamed.groupBy("h", "g")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .where("first < last")
        .select("h", "g", "first")
    )
    dropped = hashed.join(firsts.hint("merge"), ["h", "g"]).where("doc_id > first")
    return (
        dropped.groupBy("doc_id", "version", F.expr("position div 64").cast("int").alias("word"))
        .agg(F.expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """doc_id, the remaining text, n_lines before dropping and n_dropped, one row per input row.

    A null or empty text is one empty line. Rows with a null doc_id neither lose lines nor
    claim any. Repeated rows of one document are that document and lose the same lines.
    Other columns are ignored.
    """
    texts = docs.select("doc_id", text_version(), whole_text().alias("text"))
    marked = texts.join(keep_bitmaps(docs, min_chars).hint("merge"), ["doc_id", "version"], "left")
    lines = F.split("text", "\n", -1)

    def filled(word: Column, i: Column) -> Column:
        """The bits of a word after those of the words left out before it."""
        before = F.when(i == 0, -1).otherwise(F.get("keep", i - 1)["word"])
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), word["word"] - before - 1), F.array(word["bits"]))

    def kept(bitmap: Column) -> Column:
        bit = lambda _, i: F.getbit(F.coalesce(F.get(bitmap, F.floor(i / 64).cast("int")), F.lit(-1).cast("long")), (i % 64).cast("int")) == 1
        return F.array_join(F.filter(lines, bit), "\n")

    return marked.select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("text")).otherwise(bind(F.flatten(F.transform("keep", filled)), kept)).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.aggregate("keep", F.lit(0), lambda n, w: n + 64 - F.bit_count(w["bits"])), F.lit(0)).cast("long").alias("n_dropped"),
    )
