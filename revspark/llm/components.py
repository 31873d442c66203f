"""Connected components of large graphs by alternating star contractions.

Every round re-hangs the neighbours of each node on the smallest node in sight, first the larger neighbours, then the
smaller ones. The number of rounds grows with the logarithm of the longest path. Each round is two aggregations and
two joins over the edge list, kept in the shared checkpoint folder; no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspark.llm.tables import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one smaller node, which itself hangs on none."""
    ends = edges.selectExpr("a node", "1 hangs", "0 holds").union(edges.selectExpr("b", "0", "1"))
    return ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where("hangs > 1 or hangs = 1 and holds = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: columns ``node`` and ``component``, its smallest node.

    ``edges`` has two columns of one orderable type. Edges with a null end, loops and repeats are ignored; without
    edges the result is empty.
    """
    pairs = edges.toDF("a", "b").where("a != b")
    current = saved(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(current):
        current = saved(_small_star(_large_star(current)))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
