"""Mixing sources of documents to target weights.

Each source's words are cut into blocks of fixed length. Every output shard draws its number
of blocks from each source by a multinomial draw. The k-th block drawn from a source is the
one that a pseudorandom permutation of the source's blocks puts at k, so no block comes twice
before all came once. A join by source and block number then fetches the words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.llm.running import running_totals
from adlift.llm.text import bind, whole_text, words
from adlift.session import materialize

BLOCK_WORDS = 64
SHARDS = 64
#: Slots that one row expands to at a time, so that a large source doesn't fill one task.
CHUNK = 65_536


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """Words to take from each source: ``share`` times all words, by weight.

    No source gives more than ``most`` times its own size. What it can't give is shared out
    among the others by weight, until none is above its limit.
    """
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    limit, left = most * size, min(share, most) * size.sum()
    target, free = np.zeros(len(size)), size > 0
    while free.any():
        part = np.where(free, left * weight / weight[free].sum(), 0)
        full = free & (part >= limit)
        if not full.any():
            target[free] = part[free]
            break
        target[full] = limit[full]
        left -= limit[full].sum()
        free &= ~full
    return target


def draw_counts(wanted: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source in each shard: multinomial draws from what is still wanted.

    All shards together take exactly ``wanted``.
    """
    random, left = np.random.default_rng(seed), wanted.astype(np.int64)
    drawn = np.zeros((shards, len(wanted)), np.int64)
    for shard in range(shards):
        slots = left.sum() // (shards - shard)
        if slots:
            counts = np.minimum(random.multinomial(slots, left / left.sum()), left)
            for source in np.argsort(counts - left):  # what a source lacks comes from those with most left
                counts[source] += min(slots - counts.sum(), left[source] - counts[source])
            drawn[shard], left = counts, left - counts
    return drawn


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0..size-1, one for each seed, puts ``index``.

    A Feistel network permutes the next power of four, and values beyond ``size`` go through
    it again until they are inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask, seed = (np.uint64(1) << half) - np.uint64(1), seed.astype(np.uint64)
    value, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        v, h, m, s = value[outside], half[outside], mask[outside], seed[outside]
        left, right = v >> h, v & m
        for turn in range(4):
            mixed = (right + s * np.uint64(8) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        value[outside] = (left << h) | right
        outside = value >= size.astype(np.uint64)
    return value.astype(np.int64)


def sized_documents(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """row (a number for each row), doc_id, source, size in words and, on request, text."""
    text = whole_text()
    read = docs.select("doc_id", "source", F.size(words(text)).cast("long").alias("size"), F.xxhash64(text).alias("version"), *[text.alias("text")] * with_text)
    return materialize(read.withColumn("row", F.monotonically_increasing_id()))


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> list[tuple]:
    """(source, number, size, target) of each source in order of code points, null last.

    One row for each source reaches the driver. ``weights`` repeat over the sources.
    """
    found = sized.groupBy("source").agg(F.sum("size")).collect()
    found.sort(key=lambda r: (r[0] is None, r[0] or ""))
    target = target_sizes([r[1] for r in found], [weights[i % len(weights)] for i in range(len(found))], share, most)
    return [(source, i, size, float(target[i])) for i, (source, size) in enumerate(found)]


def mix_sources(sized: DataFrame, targets: list[tuple], block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The mixture as pieces: shard, slot, ``at`` (words of the slot before the piece), row, start and
    length (in words of the document), and text if ``sized`` has it.

    ``sized`` comes from ``sized_documents`` and ``targets`` from ``source_targets``. A slot holds
    one block. The last block of a source may be shorter. The same rows and seed give the same mixture.
    """
    spark = sized.sparkSession
    sources = spark.createDataFrame([t[:2] for t in targets], "_source string, number int")
    numbered = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).where("size > 0")
    placed = running_totals(numbered.drop("source", "_source"), "number", ["doc_id", "version", "row"], F.col("size"))
    first, end = F.col("before"), F.col("before") + F.col("size")
    blocks = F.sequence(F.floor(first / block_words), F.floor((end - 1) / block_words))
    start, stop = (lambda b: F.greatest(first, b * block_words)), (lambda b: F.least(end, (b + 1) * block_words))

    def pieces(held):
        piece = lambda b: F.struct(
            b.alias("block"), (start(b) - b * block_words).cast("int").alias("at"), (start(b) - first).alias("start"), (stop(b) - start(b)).alias("length"),
            *([F.array_join(F.slice(held, (start(b) - first + 1).cast("int"), (stop(b) - start(b)).cast("int")), " ").alias("text")] if held is not None else []),
        )
        return F.transform(blocks, piece)

    cut = placed.select("number", "row", F.inline(bind(words(F.col("text")), pieces) if "text" in sized.columns else pieces(None)))

    # Rounding to whole blocks of the source keeps a target of twice its size at exactly two rounds.
    held = np.array([-(-size // block_words) for *_, size, _ in targets], np.int64)
    wanted = np.array([round(target / size * n) if size else 0 for (*_, size, target), n in zip(targets, held)], np.int64)
    drawn = draw_counts(wanted, shards, seed)
    earlier, in_shard = drawn.cumsum(axis=0) - drawn, drawn.cumsum(axis=1) - drawn
    rows = [
        (shard, number, int(drawn[shard, number]), int(earlier[shard, number]), int(in_shard[shard, number]), int(drawn[shard].sum()), int(held[number]))
        for shard, number in np.argwhere(drawn).tolist()
    ]
    draws = spark.createDataFrame(rows, "shard int, number int, drawn long, earlier long, in_shard long, slots long, blocks long")
    # The rows to expand are few and small, so the number of tasks is given and not left to their size.
    chunks = draws.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("drawn") - 1, F.lit(CHUNK).cast("long")))).repartition(shards, "shard", "number", "from")
    each = chunks.withColumn("k", F.explode(F.sequence("from", F.least(F.col("from") + CHUNK, F.col("drawn")) - 1)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, number, nth, slot, slots, blocks = (batch.column(i).to_numpy() for i in range(6))
            # Each round through a source has its own permutation.
            block = permuted(nth % blocks, blocks, (nth // blocks * len(targets) + number) * 2 + 2**20 * seed)
            slot = permuted(slot, slots, shard * 2 + 1 + 2**20 * seed)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slot), batch.column(1), pa.array(block)], ["shard", "slot", "number", "block"])

    nth = each.select("shard", "number", F.col("earlier") + F.col("k"), F.col("in_shard") + F.col("k"), "slots", "blocks")
    slots = nth.mapInArrow(place, "shard int, slot long, number int, block long")
    return slots.join(cut.hint("merge"), ["number", "block"]).drop("number", "block")


def mixed_texts(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, **options) -> DataFrame:
    """shard, slot and ``text`` of every block of the mixture, its words joined by spaces."""
    sized = sized_documents(docs, with_text=True)
    pieces = mix_sources(sized, source_targets(sized, weights, share, most), **options)
    parts = F.sort_array(F.collect_list(F.struct("at", "text")))
    return pieces.groupBy("shard", "slot").agg(F.array_join(F.transform(parts, lambda p: p["text"]), " ").alias("text"))


def words_taken(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, **options) -> DataFrame:
    """doc_id, size, source_size, target (both of its source) and ``taken`` words of every row of ``docs``.

    Words that the mixture repeats count each time. Texts that are null or have no words give
    none. Null sources are one source. Rows that repeat a doc_id are counted each. Other
    columns are ignored.
    """
    sized = sized_documents(docs)
    targets = source_targets(sized, weights, share, most)
    taken = mix_sources(sized, targets, **options).groupBy("row").agg(F.sum("length").alias("taken"))
    sources = docs.sparkSession.createDataFrame([(s, n, t) for s, _, n, t in targets], "_source string, source_size long, target double")
    return (
        sized.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .join(taken.hint("merge"), "row", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
    )
