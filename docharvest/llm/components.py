"""Connected components by alternating large-star and small-star steps.

Each step is a grouped minimum and a join, so no node's neighbours are ever
gathered in one place.  Edges are written to the shared folder after each
round; a lost executor re-reads them.  Rounds end as soon as every component
is a star around its smallest node, which links that already are stars need none for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docharvest.llm.common import work_table


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.union(edges.select("b", "a").toDF("a", "b"))
    # stored, so that the join reads two plain shuffles and Spark can split a hub's edges over tasks
    least = work_table(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "component-minima")
    # one row for each edge at most; the small star removes repeated ones
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges point from larger (a) to smaller (b)."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return least.select("a", F.col("root").alias("b")).union(moved).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return nodes.where("ups > 1 or (ups = 1 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); a component is named by its smallest node.

    Links with a null end or from a node to itself are ignored; repeated links and either direction are fine.
    """
    edges = work_table(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges"
    )
    while not _all_stars(edges):
        edges = work_table(_small_star(_large_star(edges)), "component-edges")
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
