"""Connected components of a graph given as links, without gathering it anywhere.

Large-star and small-star steps take turns: each node's larger neighbours, then its
smaller ones, are linked to the smallest node it knows. A component ends as a star around
its smallest node after a few steps, whatever its shape, and the number of links never
grows. Every step is one aggregation and one join; a hub's links are split by adaptive
execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_insights.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to its smallest one."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    side = both.where("b > a") if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    joined = side.join(smallest, "a")
    moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.union(joined.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def smallest_reachable(links: DataFrame, from_column: str, to_column: str) -> DataFrame:
    """(node, root) for every node that has a link; ``root`` is the smallest node it reaches."""
    edges = stored(links.select(F.col(from_column).alias("a"), F.col(to_column).alias("b")).where("a <> b"), "links")
    seen = None
    while True:
        edges = stored(_star(_star(edges, large=True), large=False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select("node", F.col("node").alias("root")))
