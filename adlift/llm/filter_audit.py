"""What each of several filters removes, alone and after others, in every order of them.

A document becomes a 32-bit word with one bit for each subset of up to five filters: the bit
is set if the document survives that subset. Counting the bits at each position over many
words gives the survivors of all subsets at once. Everything else follows from these counts.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlift.llm.text import bind, whole_text, words
from adlift.session import materialize

SUBSETS = 32
#: For each set of filters that a document fails, the word of the subsets that it survives.
SURVIVED = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)


def positional_counts(survived: np.ndarray) -> np.ndarray:
    """How many of the words have each of the 32 bits set.

    Carry-save adders turn three words of one weight into a word of that weight and a word of
    twice the weight, until at most two of each weight are left.
    """
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(survived):
        carried = [survived[:0]]
        while len(survived) > 2:
            a, b, c = survived[: len(survived) // 3 * 3].reshape(3, -1)
            rest = survived[3 * len(a) :]
            either = a ^ b
            carried.append((a & b) | (either & c))
            survived = np.concatenate([either ^ c, rest])
        counts += weight * ((survived[:, None] >> np.arange(SUBSETS, dtype=np.uint32)) & 1).sum(axis=0, dtype=np.int64)
        survived, weight = np.concatenate(carried), 2 * weight
    return counts


def subset_survivors(rows: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """part, subset (a bit for each filter) and how many rows survive it: ``kept``, and one count a label.

    ``rows`` has part, ``failed`` (a bit for each filter) and a boolean column for each label.
    """
    names = ["part", "subset", "kept", *labels]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            part_of = parts.indices.to_numpy()
            survived = SURVIVED[batch.column(1).to_numpy()]
            labelled = [np.ones(len(part_of), bool)] + [batch.column(2 + i).to_numpy(zero_copy_only=False) for i in range(len(labels))]
            for i, part in enumerate(parts.dictionary.to_pylist()):
                here = part_of == i
                counts = [pa.array(positional_counts(survived[here & which])) for which in labelled]
                yield pa.RecordBatch.from_arrays([pa.array([part] * SUBSETS), pa.array(range(SUBSETS), pa.int32()), *counts], names)

    schema = "part string, subset int, kept long" + "".join(f", {name} long" for name in labels)
    counted = rows.select("part", "failed", *labels).mapInArrow(count, schema)
    return counted.groupBy("part", "subset").agg(*[F.sum(name).alias(name) for name in ("kept", *labels)])


def audit_filters(rows: DataFrame, filters: dict[str, Column], labels: tuple[str, ...] = ()) -> DataFrame:
    """One row per part, order of the ``filters`` and step in that order.

    ``rows`` has ``part`` (not null) and boolean label columns. ``filters`` maps up to five
    names to the condition under which a row fails; an unknown condition counts as passed,
    and so does an unknown label as false. ``filter_order`` joins the names in the order of use.
    Within the part, ``kept`` rows are left after the step, which ``removed`` others;
    ``redundant`` ones fail its filter too but were gone; ``unique_fails`` fail no other filter.
    ``<label>_lost`` counts removed rows of a label. ``shapley`` adds up what the step's filter
    removes over all orders. An empty table gives no rows.
    """
    if not 1 <= len(filters) <= 5:
        raise ValueError("a 32-bit word holds the subsets of one to five filters")
    names = list(filters)
    failed = reduce(Column.__add__, [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())])
    known = [F.coalesce(F.col(name), F.lit(False)).alias(name) for name in labels]
    counts = subset_survivors(rows.select("part", failed.alias("failed"), *known), labels)
    # At most 32 counts a part, and one step for each place in each order.
    survivors = counts.groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("subset", F.struct("kept", *labels)))).alias("left")
    )
    steps = [
        {"filter_order": "".join(names[i] for i in order), "step": k + 1, "own": 1 << i, "before": sum(1 << j for j in order[:k])}
        for order in itertools.permutations(range(len(names)))
        for k, i in enumerate(order)
    ]
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    each = survivors.select("part", "left", F.inline(listed))
    left = lambda subset, name="kept": F.element_at("left", subset)[name]
    own, before, every = F.col("own"), F.col("before"), F.lit((1 << len(names)) - 1)
    removed = lambda name: left(before, name) - left(before + own, name)
    return each.select(
        "part",
        "filter_order",
        "step",
        left(before + own).alias("kept"),
        removed("kept").alias("removed"),
        (left(F.lit(0)) - left(own) - removed("kept")).alias("redundant"),
        (left(every - own) - left(every)).alias("unique_fails"),
        *[removed(name).alias(f"{name}_lost") for name in labels],
        F.sum(removed("kept")).over(Window.partitionBy("part", "own")).alias("shapley"),
    )


def text_conditions(docs: DataFrame) -> DataFrame:
    """doc_id, part (lang, empty if null) and the conditions ``short``, ``repetitive``, ``capitals``,
    ``symbols`` and ``copy`` of each row, which is read once.

    ``copy`` tells that a smaller doc_id has the same text. Rows with a null doc_id are no copies.
    """
    text = whole_text()
    sizes = bind(words(text), lambda w: F.struct(F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct")))
    read = materialize(
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text")).select(
            "doc_id",
            "part",
            sizes.alias("n"),
            (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 10 * F.length("text")).alias("capitals"),
            F.col("text").rlike("[#$%&*|]").alias("symbols"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    # The first document of each repeated text; a text that a third of all rows share has one row.
    firsts = materialize(read.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1"))
    return read.join(firsts.select("digest", "first").hint("merge"), "digest", "left").select(
        "doc_id",
        "part",
        (F.col("n.words") < 100).alias("short"),
        (100 * F.col("n.distinct") < 80 * F.col("n.words")).alias("repetitive"),
        "capitals",
        "symbols",
        F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)).alias("copy"),
    )
