"""Connected components by alternating star contractions.

Every link points from its larger to its smaller node.  A large star moves a
node's larger neighbours to the node's smallest neighbour; a small star moves
its smaller neighbours and itself there.  Alternating them keeps the graph's
components and shortens chains geometrically, so a chain of a million nodes
takes about as many rounds as its length has bits.  The result is one link
from each node to the smallest node of its component.

Each round is two minimum aggregates (combined map-side) joined back on the
node.  A node with very many neighbours is a skewed join key, which adaptive
execution splits.  Rounds are written to the shared checkpoint folder, so
lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.sources.store import stage


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that a link of ``links`` touches.

    ``component`` is the smallest node reachable.  Links may repeat, point
    either way or join a node to itself; links with a null end are ignored.
    """
    ends = links.select(F.col(a).alias("_a"), F.col(b).alias("_b")).dropna()
    loops = ends.filter(F.col("_a") == F.col("_b")).select(F.col("_a").alias("node")).distinct()
    loops = stage(loops, "graph-loops")
    stars = stage(ends.filter(F.col("_a") != F.col("_b")).select(
        F.greatest("_a", "_b").alias("high"), F.least("_a", "_b").alias("low")).distinct(), "graph-links")
    before = _state(stars)
    while before[0]:
        stars = stage(_small_star(_large_star(stars)), "graph-links")
        after = _state(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("low").alias("node")).distinct()
    found = stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
    alone = loops.join(found, "node", "left_anti").select("node", F.col("node").alias("component"))
    return found.unionByName(alone)


def bipartite_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component) where nodes are linked by sharing a value of ``right``."""
    smallest = links.groupBy(right).agg(F.min(left).alias("_smallest"))
    return components(links.join(smallest, right), left, "_smallest").withColumnRenamed("node", left)


def _state(stars: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")),
                           F.bit_xor(F.xxhash64("low", "high"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    smallest = stars.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("_smallest"))
    # A node without smaller neighbours is itself the smallest of its star.
    return stars.join(smallest, F.col("low") == F.col("_node"), "left").select(
        "high", F.coalesce("_smallest", "low").alias("low")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    smallest = stars.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("_smallest"))
    moved = stars.join(smallest, F.col("high") == F.col("_node")).filter(F.col("low") != F.col("_smallest")).select(
        F.col("low").alias("high"), F.col("_smallest").alias("low"))
    kept = smallest.select(F.col("_node").alias("high"), F.col("_smallest").alias("low"))
    return moved.unionByName(kept).distinct()
