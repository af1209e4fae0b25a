"""Connected components of a graph that no machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import written


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link every node's neighbours to the least node around it.

    Both ways, only neighbours above the node are linked ("large star");
    otherwise each edge counts for its upper node alone ("small star").
    """
    near = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if both_ways:
        near = near.union(near.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = near.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    linked = near.join(least, "node")
    if both_ways:
        linked = linked.where("other > node")
    else:
        linked = linked.union(least.select("node", F.col("node").alias("other"), "least"))
    return linked.where("other <> least").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``, two longs).

    ``component`` is the least node that can be reached. Alternating star
    operations shrink the graph to one star per component in a number of rounds
    that grows with the logarithm of the longest path; each round is written to
    the shared folder. Links of a node to itself and null ends are ignored.
    """
    edges = written(edges.where("a <> b").select("a", "b"), "edges")
    state = None
    while True:
        edges = written(_stars(_stars(edges, True), False), "edges")
        now = edges.agg(F.count(F.lit(1)), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select(F.col("b"), F.col("b")).distinct())
