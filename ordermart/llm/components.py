"""Connected components of large graphs by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the smallest of its
neighbourhood, a small-star step every smaller one. Each is an aggregation and a join, so
no node's neighbours meet in one place, and a hub's links are spread by the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.common import stored


def are_stars(links: DataFrame) -> bool:
    """Whether no node of ``links (a, b)``, distinct and with ``b`` below ``a``, has two parents or is parent and child."""
    ends = F.expr("stack(2, a, 1, b, 0) as (node, child)")
    nodes = links.select(ends).groupBy("node").agg(F.sum("child").alias("parents"), F.min("child").alias("only_child"))
    return nodes.where((F.col("parents") > 1) | (F.col("parents") > F.col("only_child"))).isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; the root is the component's smallest node.

    Links of a node with itself are allowed; an empty table gives no rows. Links that are stars
    already take no step.
    """
    nodes = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    now = nodes.where("a != b")
    while not are_stars(now):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "stars")
    every = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return every.join(now.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("root"))
