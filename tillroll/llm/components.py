"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import saved


def hang_below_roots(links: DataFrame) -> bool:
    """Whether each ``a`` has one ``b``, and no ``b`` is an ``a`` itself. ``links`` has no row twice."""
    ends = links.selectExpr("inline(array(named_struct('node', a, 'above', 1), named_struct('node', b, 'above', 0)))")
    # A node that something hangs below has more ends than nodes above it.
    nodes = ends.groupBy("node").agg(F.sum("above").alias("above"), F.count("*").alias("ends"))
    return nodes.where("above > 0 and ends > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns ``a`` and ``b``): ``node`` and ``root``.

    ``root`` is the smallest node reachable from it. Each round hangs all neighbours of a
    node, then all its smaller neighbours, below the smallest one, until every node hangs
    directly below its root. That takes a number of rounds that grows with the logarithm
    of the number of nodes, and none if they hang so from the start. Rows move only as
    pairs of nodes, and none is gathered by node.
    Links with a null end, or from a node to itself, are left out.
    """
    links = saved(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    while not hang_below_roots(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        # Every neighbour above the node hangs below the node's smallest neighbour.
        large = (
            both.join(least, F.col("a") == F.col("node"))
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        # Every neighbour below the node does, and so does the node itself.
        lowest = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, F.col("a") == F.col("node"))
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where(F.col("a") != F.col("b"))
            .distinct()
        )
        links = saved(small)
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(links.select("b", "b").distinct())
