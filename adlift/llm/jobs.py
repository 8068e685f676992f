"""The jobs of this package over a folder of tables ``documents``, ``pages`` and ``labels``.

Each takes a session and the folder, applies one operator to the whole table and
returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.llm import (
    exact_dedup,
    filter_audit,
    html_text,
    line_dedup,
    near_dedup,
    packing,
    quality_rules,
    secret_scan,
    sentence_pieces,
    source_mix,
    url_filter,
)
from adlift.sources.tables import read_table

#: Site rules of the page crawl. General rules judge all other sites.
SITE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the equal one that stays, the size of its group and a digest of the text."""
    return exact_dedup.exact_duplicates(read_table(spark, sf_dir, "documents")).drop("version")


def filtered_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page's URL."""
    rules = [url_filter.site_rule(*rule) for rule in SITE_RULES] + url_filter.general_rules()
    return url_filter.judge_urls(read_table(spark, sf_dir, "pages"), rules)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines every document has and loses to other documents, with a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether the fixed and the learned rules keep it."""
    docs = read_table(spark, sf_dir, "documents")
    rules = quality_rules.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.judge_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def found_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    listed: Column = F.col("spans")
    base = F.filter(listed, lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(listed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_scan.find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        *[count(kind) for kind in secret_scan.BASE_KINDS],
        F.sha2(line(base), 256).alias("base_sha256"),
        line(listed).alias("spans"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sequence and offset of every piece of every tokenised document."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentence_pieces.encode_documents(read_table(spark, sf_dir, "documents"), model)
    return sentence_pieces.decode_documents(encoded, model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near copies that every document belongs to, over three-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, sf_dir, "documents"), width=3, percent=85).drop("version", "origin")


def extracted_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = html_text.extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove from each language in every order, and the good and toxic documents among it."""
    labels = read_table(spark, sf_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    conditions = filter_audit.text_conditions(read_table(spark, sf_dir, "documents"))
    filters = {name: F.col(c) for name, c in zip("ABCDE", ("short", "repetitive", "capitals", "symbols", "copy"))}
    return filter_audit.audit_filters(conditions.join(labels, "doc_id", "left"), filters, ("good", "toxic"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mixture of all sources takes from every document."""
    return source_mix.words_taken(read_table(spark, sf_dir, "documents"))
