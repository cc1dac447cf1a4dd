"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, as (node, component).

    `edges` has two bigint columns, `u` and `v`.  A component is named by its
    smallest node.  Loops, repeated edges and either direction are fine; nodes
    without an edge to another node do not appear.

    Every round points each node's larger neighbours, then each node and its
    smaller neighbours, at the smallest node known among them.  Edges never
    outnumber those of the input, and the rounds grow with the logarithm of the
    graph, so long chains end quickly.  Each round is written to the shared
    folder, which cuts the lineage.
    """
    now = stage(_downward(edges), "links")
    before = None
    while (mark := _checksum(now)) != before:
        before = mark
        now = stage(_small_star(_large_star(now)), "links")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges that lead from the larger node to the smaller one."""
    return (
        edges.where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _checksum(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(
        edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("v", "u"))).first()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = edges.union(edges.select("v", "u").toDF("u", "v"))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return _downward(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _downward(moved.union(least.select("u", F.col("m").alias("v"))))
