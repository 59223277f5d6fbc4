"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of ``links`` (a, b); a component is named by one of its
    nodes, the same on every run.

    Each round every node joins its neighbour of the smallest hash, links between joined nodes
    vanish, and the rest carries on between their representatives.  The hash order keeps long
    chains from taking one round per link; a hub is only ever met through grouped minima.
    """
    def both_ways(pairs: DataFrame) -> DataFrame:
        return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    pairs = reliable_checkpoint(both_ways(links.select("a", "b").where("a != b")).distinct())
    names = None
    while not pairs.isEmpty():
        def rank(name: str):
            return F.struct(F.xxhash64(name).alias("hash"), F.col(name).alias("node"))

        nearest = pairs.groupBy("a").agg(F.min(rank("b")).alias("b"))
        moves = reliable_checkpoint(nearest.select(F.col("a").alias("node"), F.least("b", rank("a"))["node"].alias("next")))
        if names is None:
            names = moves.withColumnRenamed("next", "component")
        else:
            onward = moves.withColumnRenamed("node", "component")
            names = names.join(onward, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
        names = reliable_checkpoint(names)
        moved = pairs.join(moves.select(F.col("node").alias("a"), F.col("next").alias("new_a")), "a")
        moved = moved.join(moves.select(F.col("node").alias("b"), F.col("next").alias("new_b")), "b")
        pairs = reliable_checkpoint(moved.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).where("a != b").distinct())
    return names if names is not None else pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
