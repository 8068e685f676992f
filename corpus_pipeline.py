"""Prepares a folder's documents for training: filter, deduplicate, remove secrets, pack.

Each stage reads what its predecessor kept. ``run`` writes every result to the shared
checkpoint folder, so a stage never runs again for the next, and removes the tables that a
stage wrote on its way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlift.llm.exact_dedup import exact_duplicates
from adlift.llm.jobs import tokenizer_file
from adlift.llm.near_dedup import near_duplicates
from adlift.llm.packing import pack_documents
from adlift.llm.quality_rules import keep_good_documents, learn_quality_rules
from adlift.llm.secret_scan import mask_secrets
from adlift.llm.text import text_version, whole_text
from adlift.session import materialize_alone
from adlift.sources.tables import read_table


def _once(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text are in ``kept`` (doc_id, version), each once if it is repeated."""
    ids = kept.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (text_version() == F.col("_version"))
    found = docs.join(ids.hint("merge"), same, "left_semi").withColumn("_version", text_version())
    repeats = Window.partitionBy("doc_id", "_version").orderBy(*docs.columns)
    return found.withColumn("_row", F.row_number().over(repeats)).where("_row = 1").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no rule learned from the folder's labels rejects; short ones stay."""
    return keep_good_documents(docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of equal texts."""
    return _once(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return _once(docs, near_duplicates(docs).where("origin"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask where their texts held secrets."""
    return mask_secrets(docs).withColumn("n_chars", F.length(whole_text()).cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece with its place in a training sequence."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_alone(lambda: stage(spark, docs, sf_dir))
    return docs
