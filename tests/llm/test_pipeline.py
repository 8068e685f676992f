"""The stages of the corpus pipeline, each on what its predecessor kept."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from adlift.llm import secret_scan

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]


def good_text(n: int) -> str:
    """An invented text of 120 different words."""
    return " ".join(WORDS[(n * 37 + 7 * i) % len(WORDS)] + str(n) for i in range(120))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: good_text(i) for i in range(80)}
    texts |= {100 + i: "# $ % & " * 30 + good_text(i)[:200] for i in range(60)}  # junk, as labelled
    texts |= {200: good_text(3).replace(" ", "\n"), 201: good_text(4) + " tail", 202: good_text(5)}
    # A made-up key, no real credential.
    texts |= {203: good_text(203) + " password = abcdefghijkl12345 end"}
    rows = [(i, text, "en", "s", len(text)) for i, text in texts.items()]
    spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in texts if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    good = [*range(80), 203]
    assert kept == [sorted([*good, 7, 200, 201, 202]), sorted([*good, 201]), good, good]
    masked = docs.where("doc_id = 203").first()
    assert masked.text == f"{good_text(203)} {secret_scan.MASK} end" and masked.n_chars == len(masked.text)


def test_one_near_copy_stays_where_ids_are_missing_or_shared(spark):
    copies = lambda n: [good_text(n) + f" tail{i}" for i in range(3)]
    rows = [(None, t) for t in copies(1)] + [(5, t) for t in copies(2)] + [(None, t) for t in copies(3)] + [(5, ""), (5, None), (5, good_text(2) + " tail0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(((r.text or "").rsplit(" tail")[0], r.doc_id) for r in kept if r.text) == sorted((good_text(n), i) for n, i in ((1, None), (2, 5), (3, None)))
    assert {r.doc_id for r in kept if not r.text} == {5}


def test_the_whole_run_packs_every_kept_document(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of vocabulary files")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {*range(80), 203}
    assert max(r.offset + r.length for r in packed) <= 1024
