"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.session import checkpoint_root


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node that it reaches.

    Each step rewires all larger neighbours of a node to its smallest one, then
    does the same for smaller neighbours, until nothing changes; the number of
    steps grows with the logarithm of the longest path. Links never leave the
    executors, and a node with very many links costs one aggregated row per task.
    """
    checkpoint_root(links.sparkSession)
    a, b = F.col("a").cast("long"), F.col("b").cast("long")
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before, now = None, _state(edges)
    while before != now:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
        large = larger.join(least, "u").select(F.col("w").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(smallest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        before, now = now, _state(edges)
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(edges.select("v", "v").distinct())
