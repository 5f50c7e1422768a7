"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormline.llm.common import write_once


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    larger = both.where("v > u").join(_smallest(both), "u")
    return larger.select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every smaller neighbour of a node, and the node, to the smallest of them."""
    roots = _smallest(edges)
    moved = edges.join(roots, "u").where("v > root").select(F.col("v").alias("u"), F.col("root").alias("v"))
    return moved.union(roots.select("u", F.col("root").alias("v"))).distinct()


def _tangled(edges: DataFrame) -> bool:
    """Whether some node has two smaller neighbours, or a smaller and a larger one: the edges aren't stars yet."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").agg(F.count("*")).first()[0] > 0


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    Alternates large-star and small-star rounds until the edges form one star
    per component, which takes a number of rounds logarithmic in practice.
    Every round is a grouped minimum and a join, so a node with very many
    links is spread over tasks.  Nodes without a link to another node do not
    appear.  ``links`` is read several times and should be stored; an earlier
    result may be part of it, which then counts as already joined.
    """
    a, b = F.col(left), F.col(right)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v")
    while _tangled(edges):
        edges = write_once(_small_star(_large_star(edges)), "components")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
