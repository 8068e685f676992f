"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.session import materialize


def _follow(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by its parent, where it has one."""
    step = parents.select(F.col("node").alias(column), F.col("parent").alias("_next"))
    joined = rows.join(step.hint("merge"), column, "left")
    return joined.withColumn(column, F.coalesce("_next", column)).select(rows.columns)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that is not itself the root of its component.

    Each node points to its smallest neighbour if that is smaller. Following these pointers,
    twice as far each time, merges every node but local minima. The links between what is
    left form a smaller graph, until none remains. No node's neighbours are ever gathered.
    """
    links = materialize(links.select("a", "b").where("a <> b"))
    labels = None
    while not links.isEmpty():
        ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        parents = materialize(ends.groupBy("node").agg(F.min("parent").alias("parent")))
        while True:
            further = materialize(_follow(parents.withColumn("old", F.col("parent")), "parent", parents))
            parents = further.select("node", "parent")
            if further.where("old <> parent").isEmpty():
                break
        merged = parents.select("node", F.col("parent").alias("root"))
        labels = merged if labels is None else materialize(_follow(labels, "root", parents).unionByName(merged))
        links = materialize(_follow(_follow(links, "a", parents), "b", parents).where("a <> b").distinct())
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels
