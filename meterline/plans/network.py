"""Queries on the trip-flow graph: location importance, hop distance, busy-route groups and travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions import as_int, as_wallclock
from meterline.operators.graph import connected_components, hop_distances, pagerank, route_edges, shortest_ways
from meterline.plans.fact import bronze_trips, trip_fact
from meterline.plans.quality import distinct_records
from meterline.session import cut_lineage

HUB_LOCATION = 161
WELL_USED_TRIPS = 5
BUSY_ROUTE_TRIPS = 20


def zone_flow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank locations by importance in the directed, trip-weighted flow graph."""
    return pagerank(route_edges(trip_fact(spark, tables_dir)))


def zone_hop_distance(
    spark: SparkSession, tables_dir: str, source: int = HUB_LOCATION, min_trips: int = WELL_USED_TRIPS
) -> DataFrame:
    """Fewest trip legs from the hub location to each location over routes with enough trips."""
    return hop_distances(route_edges(trip_fact(spark, tables_dir), min_trips), source)


def route_components(
    spark: SparkSession, tables_dir: str, min_trips: int = BUSY_ROUTE_TRIPS
) -> DataFrame:
    """Groups of locations joined by routes busy in either direction (trips both ways summed)."""
    edges = route_edges(trip_fact(spark, tables_dir)).where(F.col("src") != F.col("dst"))
    pairs = (
        edges.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.sum("w").alias("w"))
        .where(F.col("w") >= min_trips)
    )
    return connected_components(pairs)


def travel_times(trips: DataFrame, min_trips: int = WELL_USED_TRIPS) -> DataFrame:
    """Typical minutes between every two connected locations, from (``origin``, ``target``, ``start``, ``end``).

    A route with ``min_trips`` trips is a link as long as the median trip. Trips are counted per route
    and duration first, so the busiest route has no more rows than distinct durations. Lengths stay
    whole numbers (sums of the two middle durations), so equal ways compare equal.
    """
    micros = lambda time: F.unix_micros(F.col(time).cast("timestamp"))
    durations = trips.where("origin <> target").groupBy(
        F.col("origin").alias("src"), F.col("target").alias("dst"), (micros("end") - micros("start")).alias("lasts")
    ).agg(F.count("*").alias("n"))
    route = Window.partitionBy("src", "dst")
    placed = durations.withColumn("upto", F.sum("n").over(route.orderBy("lasts"))).withColumn("trips", F.sum("n").over(route))
    middle = lambda place: F.min(F.when(F.col("upto") >= F.expr(place), F.col("lasts")))
    routes = cut_lineage(
        placed.groupBy("src", "dst", "trips").agg((middle("(trips + 1) div 2") + middle("trips div 2 + 1")).alias("length"))
    )
    ways = shortest_ways(routes.where(F.col("trips") >= min_trips))
    return ways.join(routes.drop("length"), ["src", "dst"], "left").select(
        F.col("src").alias("from_id"),
        F.col("dst").alias("to_id"),
        (F.col("length") / 2 / 60e6).alias("minutes"),
        F.coalesce("trips", F.lit(0)).alias("direct_trips"),
    )


def zone_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical minutes between every two locations, by way of others where that is faster or the only way.

    Every distinct trip record with both times, both locations and a drop-off after its pickup counts once.
    """
    trips = distinct_records(bronze_trips(spark, tables_dir)).select(
        as_int("PULocationID").alias("origin"),
        as_int("DOLocationID").alias("target"),
        as_wallclock("tpep_pickup_datetime").alias("start"),
        as_wallclock("tpep_dropoff_datetime").alias("end"),
    )
    return travel_times(trips.where(F.col("end") > F.col("start")))
