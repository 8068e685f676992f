"""Near-duplicate documents by b-bit MinHash.

Documents are sets of word shingles. Minima of many hash functions pick candidates that
agree in a whole band. Only the low bits of the minima are kept as a signature; their
agreement, corrected for chance, estimates the similarity of candidates. What may reach
the threshold is confirmed on the full sets.

A group of m near copies isn't compared pair by pair. Each band bucket first compares its
members with one of them. Members that this joins need no comparison with each other.
Those left apart are compared only with sets that share one of their rarest shingles,
which is a necessary condition for similar sets and so loses no link.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlift.llm.components import connected_components
from adlift.llm.text import text_version, whole_text
from adlift.session import materialize

#: A pair of similarity 0.85 shares no band with probability 4e-7, one of 0.8 with 5e-5.
BANDS, ROWS = 25, 5
HASHES = 128
#: Bits kept of each minimum, and the longs that hold them all.
BITS = 2
LONGS = HASHES * BITS // 64
REMEMBERED_WORDS = 1_000_000

_random = np.random.default_rng(20240229)
_MULTIPLIERS = _random.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)
_BAND_FACTORS = _random.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hashes of words, each computed when it is first seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes, width: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``width`` words, A-Z lower-cased.

    A text with fewer words is one shingle, one without words has none.
    """
    words = text.lower().split()  # for bytes both know ASCII only
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), 1)] if words else [], dtype=np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    joined = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        joined = (joined + hashes[i : len(joined) + i]) * _MIX
        joined ^= joined >> np.uint64(31)
    return np.unique(joined)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    best = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 2048):  # blocks that stay in the cache
        block = low[None, at : at + 2048] * _MULTIPLIERS[:, None]
        block += _OFFSETS[:, None]
        np.minimum(best, block.min(axis=1), out=best)
    return best


def signed_documents(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, version (hash of the text), n_shingles, key (digest of the set), bands and signature."""
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            sizes, keys, bands, signatures = [], [], [], []
            for text in batch.column(2).to_pylist():
                hashes = shingles(text, width, known)
                sizes.append(len(hashes))
                if not len(hashes):
                    keys.append(None), bands.append(None), signatures.append(None)
                    continue
                keys.append(hashlib.blake2b(hashes, digest_size=16).digest())
                least = minima(hashes).astype(np.uint64)
                banded = (least[: BANDS * ROWS].reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1)
                bands.append((banded ^ (banded >> np.uint64(29))).view(np.int64))
                kept = (least & np.uint64(2**BITS - 1)).reshape(LONGS, -1) << shifts
                signatures.append(np.bitwise_or.reduce(kept, axis=1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(signatures, pa.list_(pa.int64())),
                ],
                ["doc_id", "version", "n_shingles", "key", "bands", "signature"],
            )

    read = docs.select(F.col("doc_id").cast("long"), text_version(), whole_text().cast("binary"))
    return read.mapInArrow(
        sign, "doc_id long, version long, n_shingles long, key binary, bands array<long>, signature array<long>"
    )


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity from the share of equal low bits; unequal minima agree in them by chance too."""
    unequal = F.lit(0)
    ones = sum(1 << i for i in range(0, 64, BITS))
    for i in range(LONGS):
        differ = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        for shift in range(1, BITS):
            differ = differ.bitwiseOR(F.shiftrightunsigned(F.col(a)[i].bitwiseXOR(F.col(b)[i]), shift))
        unequal = unequal + F.bit_count(differ.bitwiseAND(F.lit(ones)))
    chance = 2.0**-BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def _least_estimate(similarity: float) -> float:
    """Five standard errors below the threshold, so that an estimate loses no pair."""
    chance = 2.0**-BITS
    agree = similarity + (1 - similarity) * chance
    return similarity - 5 * math.sqrt(agree * (1 - agree) / HASHES) / (1 - chance)


def _shingle_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(node, hashes): the full sets of the texts that ``wanted`` (node, doc_id, version) names."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            sets = [shingles(text, width, known).view(np.int64) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "hashes"])

    texts = docs.select(F.col("doc_id").cast("long").alias("_doc"), whole_text().alias("_text"))
    same = F.col("_doc").eqNullSafe(F.col("doc_id")) & (F.xxhash64("_text") == F.col("version"))
    found = texts.join(wanted.hint("merge"), same).select("node", F.col("_text").cast("binary"))
    return materialize(found.mapInArrow(build, "node long, hashes array<long>"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("hashes").alias(f"set_{name}")).hint("merge")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    sized = both.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return sized.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """One row per node, root, apart, n and ``hash`` of the shingles that a similar set may not all lack.

    A set of n shingles that has ``percent`` percent of a union in common with another shares at
    least that part of its own. So the two share one of the n - ceil(n * percent / 100) + 1
    rarest, in one order for all sets. Shingles of a single set come first and match nothing.
    With a set that isn't smaller it shares even more, so fewer of its rarest shingles do:
    these are ``early``. Texts around one template that differ too much have none of the
    template's shingles among them, so they don't meet. ``left`` counts the set's shingles from
    this one on in that order.
    """
    given = ["node", "root", "apart", "n"]
    held = sets.select(*given[:3], F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
    common = held.groupBy("hash").agg(F.count_distinct("node").alias("sets")).where("sets > 1")
    shared = held.join(common.hint("merge"), "hash").groupBy(*given).agg(
        F.sort_array(F.collect_set(F.struct("sets", "hash"))).alias("shared")
    )
    alone = F.col("n") - F.size("shared")
    length = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone
    rarest = F.slice("shared", F.lit(1), F.greatest(length, F.lit(0)).cast("int"))
    listed = shared.select(*given, F.size("shared").alias("size"), F.posexplode(rarest).alias("place", "item"))
    before = F.col("n") - F.col("size") + F.col("place")
    early = before <= F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent))
    return listed.select(*given, (F.col("size") - F.col("place")).alias("left"), early.alias("early"), "item.hash")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, version (hash of the text), origin and kept, one row per input row.

    Documents are linked if their sets of ``width``-word shingles have at least ``percent``
    percent of their union in common. ``component_id`` is the smallest doc_id that links
    reach, and the document with that id is ``kept``. Texts that are null or have no words
    are linked with nothing. Rows with a null doc_id take part, and are kept only if no
    document with an id is in their component. ``origin`` marks one text of each component also
    where its documents share an id or have none. Other columns are ignored.
    """
    signed = materialize(signed_documents(docs, width))
    # Documents with equal sets are one node. Copies meet where they are read.
    sets = materialize(
        signed.where("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "version")).alias("first"),
            F.first("bands").alias("bands"),
            F.first("signature").alias("signature"),
        )
        .select(F.monotonically_increasing_id().alias("node"), "key", "first", "bands", "signature")
    )
    banded = sets.select("node", "first", F.posexplode("bands").alias("band", "value"))
    # The earliest document of a bucket is the likeliest origin of its copies.
    shared = banded.groupBy("band", "value").agg(
        F.min(F.struct("first", "node"))["node"].alias("hub"), F.count("*").alias("held")
    )
    shared = materialize(shared.where("held > 1").select("band", "value", "hub"))
    members = materialize(banded.select("node", "band", "value").join(shared.hint("merge"), ["band", "value"]))

    signatures = sets.select("node", "signature")
    near = estimated_similarity("signature_a", "signature_b") >= _least_estimate(percent / 100)
    signature_of = lambda side: signatures.select(
        F.col("node").alias(side), F.col("signature").alias(f"signature_{side}")
    ).hint("merge")
    to_hub = members.select(F.col("hub").alias("a"), F.col("node").alias("b")).where("a <> b").distinct()
    first_pairs = to_hub.join(signature_of("a"), "a").join(signature_of("b"), "b").where(near).select("a", "b")

    wanted = members.select("node").distinct().join(sets.hint("merge"), "node")
    full = _shingle_sets(docs, wanted.select("node", "first.doc_id", "first.version"), width)
    links = materialize(_confirmed(first_pairs, full, percent))
    roots = connected_components(links)

    # Any link still missing joins two components, and one of them is not the hub's.
    root_of = lambda node, name: roots.select(F.col("node").alias(node), F.col("root").alias(name)).hint("merge")
    placed = materialize(
        members.join(root_of("node", "root"), "node", "left")
        .join(root_of("hub", "hub_root"), "hub", "left")
        .select("band", "value", "node", F.coalesce("root", "node").alias("root"), F.coalesce("hub_root", "hub").alias("hub_root"))
    )
    mixed = placed.where("root <> hub_root").select("band", "value").distinct()
    open_nodes = (
        placed.join(mixed.hint("merge"), ["band", "value"], "left_semi")
        .groupBy("node", "root")
        .agg(F.max(F.col("root") != F.col("hub_root")).alias("apart"))
    )
    rare = _rarest_shingles(full.join(materialize(open_nodes).hint("merge"), "node"), percent)
    rare = materialize(rare.join(signatures.hint("merge"), "node"))
    side = lambda rows, s: rows.select("hash", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "root", "apart", "n", "left", "signature")])
    # The larger set, or the later of equal ones, looks for the other among the early shingles.
    once = (F.col("n_b") < F.col("n_a")) | ((F.col("n_b") == F.col("n_a")) & (F.col("node_b") < F.col("node_a")))
    once = once & (F.col("apart_a") | F.col("apart_b"))
    # At the first shingle that two sets share, all they share is still to come in both.
    enough = (100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("n_a") + F.col("n_b"))
    wanted_pair = (F.col("root_a") != F.col("root_b")) & once & enough & near
    rest = side(rare, "a").join(side(rare.where("early"), "b").hint("merge"), "hash").where(wanted_pair)
    rest = rest.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    more = _confirmed(materialize(rest.distinct()), full, percent)
    roots = connected_components(links.unionByName(more))

    rooted = sets.select("node", "key", "first").join(
        roots.hint("merge"), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    rooted = materialize(rooted)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("origin"))
    components = materialize(rooted.join(smallest.hint("merge"), "root").select("key", "origin"))
    own, origin = F.col("key").isNull(), F.col("origin")
    found = signed.select("doc_id", "n_shingles", "key", "version").join(components.hint("merge"), "key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(own, F.col("doc_id")).otherwise(origin["doc_id"]).alias("component_id"),
        "version",
        (own | (F.col("doc_id").eqNullSafe(origin["doc_id"]) & (F.col("version") == origin["version"]))).alias("origin"),
    )
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
