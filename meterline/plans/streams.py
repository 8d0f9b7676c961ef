"""Streaming queries over the staged trip table, each run to completion on what has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import read_table, scratch_path
from meterline.streaming import trips as S


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_hourly_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running trip count per pickup hour over the staged trips read as a stream."""
    out, ckpt = _paths(spark, "hourly-pickups")
    S.hourly_pickups(spark, S.staged_trip_stream(spark, tables_dir, "raw_trips.parquet"), out, ckpt)
    return spark.read.parquet(out)


def stream_route_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly borough ride ranking kept current as trips stream in."""
    out, ckpt = _paths(spark, "route-ranking")
    stream = S.staged_trip_stream(spark, tables_dir, "raw_trips.parquet")
    S.route_ranking(spark, stream, read_table(spark, tables_dir, "raw_zones"), out, ckpt)
    return spark.read.parquet(out)


def stream_dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trip records per source file after streaming de-duplication."""
    out, ckpt = _paths(spark, "dedupe")
    S.dedupe_trips(spark, S.staged_trip_stream(spark, tables_dir, "raw_trips.parquet"), out, ckpt)
    records = spark.read.parquet(out)
    return records.groupBy("source_file").agg(F.count(F.lit(1)).alias("trips"))


def stream_late_trip_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for trips staged more than 45 days after their pickup day."""
    out, ckpt = _paths(spark, "late-alerts")
    S.late_trip_alerts(spark, S.staged_trip_stream(spark, tables_dir, "raw_trips.parquet"), out, ckpt)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- the same results at rest, in SQL

STREAM_HOURLY_PICKUPS_SQL = """
SELECT date_trunc('hour', COALESCE(TRY_CAST(NULLIF(tpep_pickup_datetime, 'nan') AS TIMESTAMP),
                                   TIMESTAMP '1900-01-01 00:00:00')) AS window_start,
       CAST(COUNT(*) AS BIGINT) AS trips
FROM raw_trips GROUP BY 1"""

STREAM_DEDUPE_TRIPS_SQL = """
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS trips FROM (SELECT DISTINCT * EXCLUDE (load_timestamp)
FROM raw_trips) GROUP BY 1"""

STREAM_LATE_TRIP_ALERTS_SQL = """
SELECT * FROM (
  SELECT source_file, tpep_pickup_datetime, load_timestamp,
         CAST(date_diff('day', CAST(TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) AS DATE),
                        CAST(load_timestamp AS DATE)) AS INTEGER) AS days_late
  FROM raw_trips WHERE tpep_pickup_datetime IS NOT NULL AND tpep_pickup_datetime <> 'nan')
WHERE days_late > 45"""
