"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links(a, b)``.

    Returns (node, root) for every node that has a link. Each round points a node's
    larger neighbours, then its smaller ones, at the smallest node known to it, which
    shortens long chains quickly. Minima are combined before the shuffle and joins on a
    node with very many links can be split, so no node's links meet in one task.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.union(least.select("a", "low")).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    # Every edge now leads from a node straight to the smallest of its component.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
