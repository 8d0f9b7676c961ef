"""Connected components of a large undirected graph, by alternating star contractions.

Every round hangs each node on the least node it can see, first among its larger neighbours, then
among its smaller ones; the number of rounds grows with the logarithm of the longest chain. Only a
minimum per node is aggregated, so a node with very many links never gathers them in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import cut_lineage


def spanning_links(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same nodes as all the pairs, one fewer than nodes per group."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    return [(x, root(x)) for x in parent if root(x) != x]


def _edges(pairs: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``u`` to the smaller node ``v``."""
    return cut_lineage(
        pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    )


def _hang(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Replace every edge of a node by an edge from the neighbour to the node's least neighbour."""
    return edges.join(cut_lineage(least), "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one node that hangs on none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    seen = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return seen.where("hangs > 1 or hangs = 1 and holds = 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label the nodes of the edges (``a``, ``b``) with the least node they reach.

    Returns (``node``, ``component``) for every node other than the component's least one. Loops
    and repeated edges have no effect; without edges the result is empty.
    """
    edges = _edges(pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    while not _all_stars(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = _edges(_hang(both.where("v > u"), least).union(edges.select("u", "v")))
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = _edges(_hang(edges, least).union(least.select("u", "m")))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
