"""Merkle manifest, filter audit and source mixing against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlift.llm import filter_audit, jobs, merkle, source_mix

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows(n: int) -> list[tuple]:
    """Invented documents with nulls, empty and very long texts, copies and repeated rows."""
    texts = [None, "", " \t\n", "UPPER Case text", "a $ sign", "same words " * 80, " ".join(f"w{i}" for i in range(150)), "É \x00 日本 " * 3]
    rows = [(i * 7 % n, (None, "a", "b", "é")[i % 4], ("en", None, "de", "", "en", "en")[i % 6], i if i % 5 else None, texts[i % len(texts)]) for i in range(n)]
    return rows + [rows[3], (n, "a", "en", 3, " ".join(f"v{i}" for i in range(9000))), (n + 1, "z", "xx", None, "alone")]


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and each node's siblings, level by level."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run, k in ((run, k) for run in runs for k in run):
            for leaf in below[k]:
                proofs[leaf] += [nodes[j] for j in run if j != k]
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [h(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], proofs


def test_manifest(spark):
    rows = made_up_rows(1500)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: h(*map(field, r))
    parts = defaultdict(list)
    for row in rows:
        parts[row[2]].append((row[0], leaf(row)))
    langs = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: grow([digest for _, digest in sorted(parts[lang])]) for lang in langs}
    root, above = grow([trees[lang][0] for lang in langs])
    expected = Counter()
    for lang, more in zip(langs, above):
        subroot, proofs = trees[lang]
        for (doc_id, digest), proof in zip(sorted(parts[lang]), proofs):
            expected[doc_id, digest, subroot, root, h(*proof, *more)] += 1
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit("x")).repartition(5)
    # The receiver's copy has another n_chars in every third row.
    fields = [F.lit(-1) if c == "n_chars" else F.col(c) for c in merkle.LEAF_FIELDS]
    got = merkle.verified_rows(docs, F.when(F.col("doc_id") % 3 == 0, merkle.leaf_digest(*fields))).collect()
    assert Counter(tuple(r[:5]) for r in got) == expected
    assert all(r.verified == (r.doc_id % 3 > 0) == (r.folded_root == root) for r in got)
    assert merkle.merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    one = merkle.merkle_manifest(spark.createDataFrame([(None,) * 5], SCHEMA)).first()
    assert one.leaf == one.root == one.subroot == h("-----") and one.witness == []


def test_tree_of_several_blocks_above_blocks():
    digests = [h(str(i)) for i in range(merkle.BLOCK)]
    tree = merkle.GrowingTree(merkle.HEIGHT)
    for digest in digests:
        tree.append(digest)
    root, proofs = grow(digests)
    assert tree.finish() == root
    assert ["".join(s["others"] for s in w) for w in tree.witnesses] == ["".join(p) for p in proofs]


def test_filter_audit(spark, tmp_path):
    rows = made_up_rows(400)
    labels = [(i, i % 3 == 0, i % 7 == 0) for i in range(0, 400, 2)]
    spark.createDataFrame(rows, SCHEMA).withColumn("good", F.lit("x")).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(g), int(t)) for i, g, t in labels] + [(1, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    marks = {i: (g, t) for i, g, t in labels}
    first = {}
    for doc_id, *_, text in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))

    def fails(doc_id, text):
        words = WORDS.findall(text)
        return {f for f, bad in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text), first[text] < doc_id)) if bad}

    docs = [(r[2] or "", fails(r[0], r[4] or ""), *marks.get(r[0], (False, False))) for r in rows]
    expected = {}
    for part in {d[0] for d in docs}:
        here, shapley = [d for d in docs if d[0] == part], Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = here
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[f] += len(gone)
                failing = [d for d in here if f in d[1]]
                expected[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(d[1] == {f} for d in here),
                                               sum(d[2] for d in gone), sum(d[3] for d in gone)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    got = jobs.filter_interactions(spark, str(tmp_path))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): list(r[3:]) for r in got.collect()} == expected
    empty = filter_audit.text_conditions(spark.createDataFrame([], SCHEMA))
    assert filter_audit.audit_filters(empty, {"S": F.col("short")}).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 5, 1000])
def test_positional_counts(n):
    words = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    assert filter_audit.positional_counts(words).tolist() == [int(((words >> i) & 1).sum()) for i in range(32)]


def test_mixture(spark):
    rows = [r for r in made_up_rows(600)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("x")).repartition(5)
    got = source_mix.words_taken(docs, block_words=8, shards=5).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((r[0], len(WORDS.findall(r[4] or ""))) for r in rows)
    size, target, taken = Counter(), {}, Counter()
    source = dict((r[0], r[1]) for r in rows)
    for r in got:
        size[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = r.target
        taken[source[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    weight = dict(zip(["a", "b", "z", "é", None], [5, 2, 1, 5, 2]))
    free = {s: target[s] / weight[s] for s in size if target[s] < 2 * size[s] - 1e-6}
    assert max(free.values()) - min(free.values()) < 1e-6 * max(free.values())
    assert all(2 * size[s] / weight[s] <= max(free.values()) + 1e-6 for s in size if s not in free)
    assert all(abs(taken[s] - target[s]) <= 16 for s in size)
    again = source_mix.words_taken(docs, block_words=8, shards=5).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert source_mix.words_taken(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mixed_texts_hold_whole_blocks(spark):
    rows = [(i, "a" if i % 3 else "b", None, None, " ".join(f"{i}.{k}" for k in range(i % 40))) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    blocks = source_mix.mixed_texts(docs, block_words=10, shards=4).collect()
    slots = defaultdict(list)
    for b in blocks:
        slots[b.shard].append(b.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(b.text.split(" ")) != 10 for b in blocks) <= 4  # the last block of each source, twice at most
    seen = Counter(word for b in blocks for word in b.text.split(" "))
    assert set(seen) <= {w for r in rows for w in r[4].split()} and max(seen.values()) <= 2


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 17, 1000):
        index = np.arange(size)
        placed = source_mix.permuted(index, np.full(size, size), np.full(size, 5))
        assert sorted(placed.tolist()) == index.tolist()
