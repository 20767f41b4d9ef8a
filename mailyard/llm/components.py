"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.llm import corpus


def toward_least(edges: DataFrame, upward: bool) -> DataFrame:
    """One star step over edges (high, low): attach neighbours to a node's least neighbour.

    Upward, each node attaches its larger neighbours; otherwise its smaller
    ones and itself. Both keep the components and shorten the paths.
    """
    sides = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if upward:
        sides = sides.union(edges.select("low", "high"))
    # Written, so a node with very many neighbours can be split in the join.
    least = corpus.stored(sides.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "components")
    joined = sides.join(least, "node")
    if upward:
        moved = joined.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("other").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.where("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (high > low) with the least node it can reach: (node, root).

    Alternating the two star steps takes about log(n) rounds; it ends when a
    round changes nothing. Nodes without edges aren't returned.
    """
    current, before = corpus.stored(edges.distinct(), "components"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003)).first()
        if state == before:
            return current.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                current.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        before = state
        current = corpus.stored(toward_least(toward_least(current, upward=True), upward=False), "components")
