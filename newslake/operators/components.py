"""Connected components of a graph of links, whatever its size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.session import staged


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """node, neighbour and the smallest id among the node and all its neighbours."""
    smallest = links.groupBy("node").agg(F.min("neighbour").alias("least"))
    return links.join(smallest, "node").withColumn("least", F.least("node", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two id columns of one type, ``a`` and ``b``, in any order and with repeats.
    Every round hangs each node's larger neighbours under its smallest neighbour, then
    its smaller ones, which shortens chains by half or more; a hub is summed up by its
    smallest neighbour and never gathered.  Rounds end when only stars are left.

    Returns node and component, without ids that have no link to another id.
    """
    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not _all_stars(edges):
        both = edges.selectExpr("a AS node", "b AS neighbour").union(edges.selectExpr("b", "a"))
        large = (
            _smallest_neighbour(both)
            .where("neighbour > node")
            .select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
            .distinct()
        )
        small = _smallest_neighbour(large)
        moved = small.selectExpr("neighbour AS a", "least AS b").union(small.selectExpr("node", "least"))
        edges = staged(moved.where("a <> b").distinct(), "links")
    return edges.selectExpr("a AS node", "b AS component").union(edges.selectExpr("b", "b").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or only larger ones, as finished components do."""
    sides = edges.selectExpr("a AS node", "1 AS low", "0 AS high").union(edges.selectExpr("b", "0", "1"))
    sums = sides.groupBy("node").agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
    return sums.where("low > 1 OR (low = 1 AND high > 0)").isEmpty()
