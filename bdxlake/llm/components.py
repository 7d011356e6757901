"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bdxlake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links` (a, b); the component is its smallest node.

    Each round hangs every node's neighbours, and the node itself, under the
    smallest of them, until all hang under one root. Rounds grow with the
    logarithm of the longest path, and no neighbour list is gathered.
    """
    pairs = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high <> low")
    edges, before = materialize(pairs.distinct()), None
    while True:
        # Larger neighbours of a node go under its smallest neighbour ...
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("root"))
        least = least.select("node", F.least("node", "root").alias("root"))
        up = both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("root").alias("low"))
        up = up.distinct()
        # ... and then a node with all its smaller neighbours under the smallest of those.
        smallest = up.groupBy("high").agg(F.min("low").alias("root"))
        moved = up.join(smallest, "high").filter("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = materialize(moved.union(smallest.select("high", F.col("root").alias("low"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("low").distinct()
    return edges.toDF("node", "component").union(roots.select("low", F.col("low").alias("component")))
