"""Iterative graph computations on the trip-flow graph, written as DataFrame rounds.

Edges are aggregated from trips first (one row per id pair), so every round works on the route
graph, whatever the number of trips. State that every round reads (ranks, labels, distances)
is one row per location id; the planner picks its joins, and lineage is cut in the shared checkpoint folder every few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import cut_lineage

def route_edges(fact: DataFrame, min_trips: int = 1) -> DataFrame:
    """Directed (src, dst, w) with w = trips from src to dst, self-loops kept, w >= min_trips."""
    edges = fact.groupBy(
        F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")
    ).agg(F.count(F.lit(1)).alias("w"))
    return edges.where(F.col("w") >= min_trips)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    rounds_per_check: int = 10,
) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread over all nodes.

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + D/N), D the rank held by nodes without
    out-weight. Because dangling mass goes where teleport goes (uniformly), r is the normalised
    solution of x = (1-d)/N + d * sum_u x(u) w(u,v)/W(u) with dangling nodes passing nothing on,
    so a round reads the previous vector exactly once and rounds chain without re-reading it.
    Every ``rounds_per_check`` rounds the vector is checkpointed and iteration stops once it
    moved less than ``tol`` (L1). Returns (location_id, rank).
    """
    nodes = cut_lineage(
        edges.select(F.col("src").alias("id"))
        .union(edges.select(F.col("dst").alias("id")))
        .distinct()
    )
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    flows = edges.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("out_weight")).alias("p")
    )
    # A zero-weight self row per node keeps every node in each round's output.
    keep = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"))
    trans = cut_lineage(flows.unionByName(keep))
    # Rounds shuffle per destination into a number of partitions sized by the graph, not by
    # the session's shuffle setting: tiny graphs take one task per round, large ones spread.
    width = max(1, min(edges.sparkSession.sparkContext.defaultParallelism * 4, n // 20_000))
    x = cut_lineage(nodes.select("id", F.lit(1.0 / max(n, 1)).alias("x")))
    checked = x
    teleport = (1.0 - damping) / max(n, 1)
    for i in count(1):
        held = x.select(F.col("id").alias("src"), "x")
        x = trans.join(held, "src").repartition(width, "dst").groupBy(F.col("dst").alias("id")).agg(
            (F.lit(teleport) + F.lit(damping) * F.sum(F.col("p") * F.col("x"))).alias("x")
        )
        if i % rounds_per_check == 0:
            x = cut_lineage(x)
            moved = (
                x.alias("a")
                .join(checked.alias("b"), "id")
                .agg(F.sum(F.abs(F.col("a.x") - F.col("b.x"))))
                .first()[0]
            )
            checked = x
            if moved is None or moved < tol:
                break
    total = x.agg(F.sum("x").alias("_total")).withColumn("_k", F.lit(1))
    return (
        x.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .select(F.col("id").alias("location_id"), (F.col("x") / F.col("_total")).alias("rank"))
    )


def hop_distances(edges: DataFrame, source: int) -> DataFrame:
    """Breadth-first search: the least number of edges from ``source`` to each reachable node.

    Each round expands the current frontier by one edge and keeps nodes not reached before.
    Returns (location_id, hops); unreachable nodes have no row.
    """
    spark = edges.sparkSession
    links = cut_lineage(edges.select("src", "dst").distinct())
    reached = cut_lineage(spark.createDataFrame([(source, 0)], "id int, hops int"))
    frontier = reached
    for hop in count(1):
        step = (
            links.join(frontier.select(F.col("id").alias("src")), "src")
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(reached.select("id"), "id", "left_anti")
            .select("id", F.lit(hop).alias("hops"))
        )
        frontier = cut_lineage(step)
        if frontier.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(frontier))
    return reached.select(F.col("id").alias("location_id"), "hops")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the least node id of its component.

    ``pairs`` holds (a, b) edges. Each round every node takes the least label among itself and
    its neighbours, until no label changes. Returns (location_id, component).
    """
    both = cut_lineage(
        pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        .union(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))
        .distinct()
    )
    labels = cut_lineage(both.select(F.col("src").alias("id")).distinct().withColumn("label", F.col("id")))
    while True:
        offered = both.join(labels.select(F.col("id").alias("src"), "label"), "src").groupBy(
            F.col("dst").alias("id")
        ).agg(F.min("label").alias("offer"))
        updated = cut_lineage(
            labels.join(offered, "id", "left").select(
                "id", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
            )
        )
        changed = updated.alias("u").join(labels.alias("l"), "id").where(
            F.col("u.label") != F.col("l.label")
        )
        labels = updated
        if changed.isEmpty():
            break
    return labels.select(F.col("id").alias("location_id"), F.col("label").alias("component"))


def shortest_ways(links: DataFrame) -> DataFrame:
    """The least total length of a way from one node to another, for every pair that links connect.

    ``links`` holds directed (src, dst, length) with whole lengths above 0. Each round joins the ways
    known so far end to end, so that it covers ways of twice as many links, until none gets shorter.
    A round makes at most nodes ** 3 rows, whatever the number of trips. Returns (src, dst, length)
    with src other than dst.
    """
    ways = cut_lineage(links.where("src <> dst").groupBy("src", "dst").agg(F.min("length").alias("length")))
    state = None
    while True:
        # Rounds only add ways or shorten them, so an unchanged count and sum mean that nothing changed.
        reached = tuple(ways.agg(F.count("*"), F.sum("length")).first())
        if reached == state:
            return ways
        state = reached
        onward = ways.select(F.col("src").alias("via"), F.col("dst").alias("target"), F.col("length").alias("rest"))
        longer = ways.join(onward, ways["dst"] == onward["via"]).where("src <> target").select(
            "src", F.col("target").alias("dst"), (F.col("length") + F.col("rest")).alias("length")
        )
        ways = cut_lineage(ways.unionByName(longer).groupBy("src", "dst").agg(F.min("length").alias("length")))
