"""A Merkle manifest of a table: one root hash, and for every row the witness that proves it.

Rows of a part (here a language) are the leaves of a tree in which every eight consecutive
nodes have one parent. Nodes are appended in order. A subtree that is still open keeps the
partial witnesses of its leaves, and each run of siblings that completes extends them. Spark
builds aligned blocks of leaves in parallel, and the roots of blocks are appended in the same
way to the tree above them. The roots of all parts form one more tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlift.llm.running import running_totals
from adlift.session import materialize

#: Children of a node.
RUN = 8
#: Levels that one block of leaves builds, and its leaves.
HEIGHT = 3
BLOCK = RUN**HEIGHT
#: Fields of a document that its leaf commits to.
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: For each level, the place of the node among its siblings and the digests of the others.
WITNESS = "array<struct<place:int,others:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text; null is ``-``."""
    texts = [v.cast("string") for v in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness."""

    def parent(digest: Column, step: Column) -> Column:
        left = step["place"] * 64
        return F.sha2(F.concat(F.substring(step["others"], F.lit(1), left), digest, F.substring(step["others"], left + 1, F.length(step["others"]))), 256)

    return F.aggregate(witness, leaf, parent)


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all sibling digests of a witness, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: step["others"]), ""), 256)


class GrowingTree:
    """A tree of fixed height that takes its leaves in order and keeps a witness for each."""

    def __init__(self, height: int):
        #: For each level the open run of siblings: their digests and the leaves below them.
        self.runs: list[list[tuple[str, range]]] = [[] for _ in range(height)]
        self.witnesses: list[list[dict]] = []
        self.root = ""

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, range(len(self.witnesses) - 1, len(self.witnesses)))

    def finish(self) -> str:
        """Closes the runs that are still open and returns the root."""
        for level, run in enumerate(self.runs):
            if run:
                self._complete(level)
        return self.root

    def _add(self, level: int, digest: str, leaves: range) -> None:
        if level == len(self.runs):
            self.root = digest
            return
        self.runs[level].append((digest, leaves))
        if len(self.runs[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run = self.runs[level]
        digests = [digest for digest, _ in run]
        for place, (_, leaves) in enumerate(run):
            step = {"place": place, "others": "".join(digests[:place] + digests[place + 1 :])}
            for leaf in leaves:
                self.witnesses[leaf].append(step)
        first, last = run[0][1], run[-1][1]
        run.clear()
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), range(first.start, last.stop))


def _grow(nodes: pa.Table) -> GrowingTree:
    """The tree over one block's nodes, which are in order."""
    total, height = nodes.column("total")[0].as_py(), 0
    while height < HEIGHT and RUN**height < total:
        height += 1
    tree = GrowingTree(height)
    for digest in nodes.column("digest").to_pylist():
        tree.append(digest)
    tree.finish()
    return tree


def with_witnesses(nodes: DataFrame, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (tree, position, total, digest and others) with ``witness`` and what ``top`` adds.

    ``position`` counts a tree's nodes from 0 and ``total`` is their number. ``top`` takes the
    roots of all trees as such nodes and returns them with ``witness`` and any string columns.
    """

    def block_root(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        first = block.slice(0, 1)
        position, total = first.column("position")[0].as_py(), first.column("total")[0].as_py()
        return pa.table({
            "tree": first.column("tree").cast(pa.string()), "position": pa.array([position // BLOCK], pa.int64()),
            "total": pa.array([-(-total // BLOCK)], pa.int64()), "digest": pa.array([_grow(block).root], pa.string()),
        })

    in_blocks = nodes.withColumn("block", F.floor(F.col("position") / BLOCK).cast("long"))
    roots = materialize(
        in_blocks.groupBy("tree", "block").applyInArrow(block_root, "tree string, position long, total long, digest string")
    )
    # The number of blocks in the largest tree decides whether there is a level above.
    above = with_witnesses(roots, top) if (roots.agg(F.max("total")).first()[0] or 0) > 1 else top(roots)
    added = [c for c in above.columns if c not in ("tree", "position", "total", "digest", "witness")]
    above = above.select("tree", F.col("position").alias("block"), F.col("witness").alias("above"), *added)

    def extend(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("position").drop_columns(["block"])
        same = pa.array([0] * len(block), pa.int32())
        step = pa.struct([("place", pa.int32()), ("others", pa.string())])
        block = block.append_column("witness", pa.array(_grow(block).witnesses, pa.list_(step)))
        for name in ("above", *added):
            block = block.append_column(name, root.column(name).take(same))
        return block

    steps = above.schema["above"].dataType
    schema = T.StructType([*nodes.schema.fields, T.StructField("witness", steps), T.StructField("above", steps), *[above.schema[c] for c in added]])
    extended = in_blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(extend, schema)
    return extended.withColumn("witness", F.concat("witness", "above")).drop("above")


def merkle_manifest(docs: DataFrame, **carried: Column) -> DataFrame:
    """doc_id, leaf, subroot, root and ``witness`` of every row of ``docs``, and the ``carried`` columns.

    A leaf commits to doc_id, source, lang, n_chars and text. Each ``lang``, null included, has a
    tree over its leaves by doc_id (null first); leaves that tie are in order of their digest.
    The subroots, null first and then by the bytes of lang, give the root. Repeated rows are
    leaves of their own. An empty table has an empty manifest. Other columns are ignored.
    ``carried`` columns are computed from the rows of ``docs`` and returned with them.
    """
    # Null sorts before every language, whose key starts with a sign.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"), "doc_id", leaf_digest(*map(F.col, LEAF_FIELDS)).alias("digest"), *[c.alias(n) for n, c in carried.items()]
    )
    placed = materialize(running_totals(leaves, "tree", ["doc_id", "digest"], F.lit(1)).withColumnRenamed("before", "position"))

    def one_root(roots: DataFrame) -> DataFrame:
        return roots.select("*", F.array().cast(WITNESS).alias("witness"), F.col("digest").alias("root"))

    def join_trees(roots: DataFrame) -> DataFrame:
        subroots = roots.select(F.lit("all").alias("tree"), F.col("tree").alias("part"), "digest")
        forest = materialize(running_totals(subroots, "tree", ["part"], F.lit(1)).withColumnRenamed("before", "position"))
        found = with_witnesses(forest, one_root)
        return found.select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("position"), "witness", F.col("digest").alias("subroot"), "root")

    return with_witnesses(placed, join_trees).select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "witness", *carried)


def verified_rows(docs: DataFrame, received: Column) -> DataFrame:
    """doc_id, leaf, subroot, root, proof_sha256, folded_root and verified, one row per row of ``docs``.

    ``received`` is the leaf digest of the row as someone else holds it, null if it is the same.
    With the witness of the original it folds to ``folded_root``, and a row is verified if that is
    the root. ``proof_sha256`` is a digest of the witness. Nulls and repeats: see ``merkle_manifest``.
    """
    manifest = merkle_manifest(docs, received=received)
    folded = folded_root(F.coalesce("received", "leaf"), F.col("witness"))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
