"""Reachability over parent-to-child model links.

``search`` is a semi-naive breadth-first search run as DataFrame joins: each
round extends only the pairs found in the previous round by one edge, keeps the
pairs not seen before (anti-join), and checkpoints them.  Because rounds go level
by level, the round in which a pair first appears is its shortest depth.
Cycles end naturally: a pair is never rediscovered.  The number of rounds is
the longest shortest path; every round is a distributed join, so a parent with
a huge number of children is split by adaptive skew handling rather than held
by one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govtables.session import checkpoint_dir

#: Levels of a search kept apart before they are merged, so that plans stay small.
MERGE_LEVELS = 16


def model_edges(children: DataFrame) -> DataFrame:
    """Distinct (parent, child) model links with both ends known, any activity."""
    return (
        children.where(F.col("ims_model_number_parent").isNotNull() & F.col("ims_model_number_child").isNotNull())
        .select(F.col("ims_model_number_parent").alias("parent"), F.col("ims_model_number_child").alias("child"))
        .distinct()
    )


def search(first: DataFrame, edges: DataFrame, depth: int = 0) -> DataFrame:
    """Every (origin, node) reachable from the pairs ``first`` along ``edges``,
    with its least ``depth``; those of ``first`` are at the given one.

    Each level is written once and stays where it is: the known pairs are the
    union of all levels, merged into one table only every ``MERGE_LEVELS``.
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select("parent", "child").checkpoint(eager=True)
    level = first.select("origin", "node").distinct().withColumn("depth", F.lit(depth)).checkpoint(eager=True)
    levels = [level]
    while not level.isEmpty():
        depth += 1
        step = level.join(e, F.col("node") == F.col("parent")).select("origin", F.col("child").alias("node")).distinct()
        level = step.join(_union(levels), ["origin", "node"], "left_anti").withColumn("depth", F.lit(depth))
        level = level.checkpoint(eager=True)
        levels.append(level)
        if len(levels) > MERGE_LEVELS:
            levels = [_union(levels).checkpoint(eager=True)]
    return _union(levels)


def _union(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, levels)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """(ancestor, descendant, depth) for every pair joined by a path of one or
    more edges; depth is the least number of edges."""
    pairs = search(edges.select(F.col("parent").alias("origin"), F.col("child").alias("node")), edges, depth=1)
    return pairs.select(F.col("origin").alias("ancestor"), F.col("node").alias("descendant"), "depth")


def cyclic_part(edges: DataFrame) -> DataFrame:
    """Edges between models that have both a parent and a child among those left.

    Every cycle is kept; plain trees above and below vanish level by level.
    """
    checkpoint_dir(edges.sparkSession)
    left, before = edges.checkpoint(eager=True), None
    while (n := left.count()) != before:
        before = n
        inner = left.select(F.col("child").alias("m")).intersect(left.select(F.col("parent").alias("m")))
        left = left.join(inner, F.col("parent") == F.col("m"), "left_semi").join(
            inner, F.col("child") == F.col("m"), "left_semi"
        ).checkpoint(eager=True)
    return left


def cycles(closure: DataFrame) -> DataFrame:
    """Models that are their own ancestors, with the shortest cycle length."""
    return closure.where(F.col("ancestor") == F.col("descendant")).select(
        F.col("ancestor").alias("model_id"), F.col("depth").alias("cycle_length")
    )


def roots(edges: DataFrame) -> DataFrame:
    """(model_id, root, depth) for each top-most ancestor of a model; a root is a
    parent that is never a child, and is its own root at depth 0."""
    top = edges.select(F.col("parent").alias("node")).distinct().join(
        edges.select(F.col("child").alias("node")).distinct(), "node", "left_anti"
    )
    found = search(top.select("node", F.col("node").alias("origin")), edges)
    return found.select(F.col("node").alias("model_id"), F.col("origin").alias("root"), "depth")
