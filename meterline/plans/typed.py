"""The typed-staging variant: delimited yellow-trip files typed on load, a slim monthly trip
table, and the passenger and ride reports built from it with the typed zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import month_label, round_half_even_int
from meterline.operators.ranking import rank_within, top_k_with_ties
from meterline.plans.reports import REPORT_MONTH, TOP_ZONES, route_totals
from meterline.session import read_table, use_utc


def slim_trips(typed: DataFrame) -> DataFrame:
    """One slim row per typed trip: ID, month label of the pickup, both ids and passengers.

    NULL pickups give a NULL month; passengers are rounded half to even, NULL stays NULL.
    """
    pu = F.col("tpep_pickup_datetime")
    return typed.select(
        F.monotonically_increasing_id().alias("ID"),
        F.when(pu.isNotNull(), month_label(pu)).alias("Date"),
        "PULocationID",
        "DOLocationID",
        round_half_even_int("passenger_count").alias("passenger_count"),
    )


def write_slim_trips(typed: DataFrame, path: str) -> None:
    """Replace the whole slim table at ``path``."""
    slim_trips(typed).write.mode("overwrite").parquet(path)


def build_slim_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slim monthly trip rows from typed staging."""
    use_utc(spark)
    return slim_trips(read_table(spark, tables_dir, "typed_trips"))


def _month_slim(spark: SparkSession, tables_dir: str, month: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    typed = read_table(spark, tables_dir, "typed_trips")
    # Pickup month bounds as wall-clock times reach the Parquet scan.
    start = F.lit(f"{month}-01 00:00:00").cast("timestamp_ntz")
    typed = typed.where(
        (F.col("tpep_pickup_datetime") >= start)
        & (F.col("tpep_pickup_datetime") < F.add_months(start.cast("date"), 1).cast("timestamp_ntz"))
    )
    slim = slim_trips(typed).where(F.col("Date") == month).withColumnRenamed("Date", "month")
    return slim, read_table(spark, tables_dir, "zone_lookup")


def typed_top_zones_by_passengers(
    spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Top five drop-off zones per pickup zone by passengers for one month, from typed staging."""
    slim, lookup = _month_slim(spark, tables_dir, month)
    routes = route_totals(slim, lookup, lookup, "Zone", ["month"], "passengers", "total_passengers")
    return top_k_with_ties(routes, ["month", "pick_up"], "total_passengers", TOP_ZONES).select(
        "month", "pick_up", "drop_off", "total_passengers", "ranking"
    )


def typed_borough_ride_ranking(
    spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Every drop-off borough of each pickup borough ranked by rides, from typed staging."""
    slim, lookup = _month_slim(spark, tables_dir, month)
    routes = route_totals(slim, lookup, lookup, "Borough", ["month"], "rides", "total_rides")
    return rank_within(routes, ["month", "pick_up"], "total_rides").select(
        "month", "pick_up", "drop_off", "total_rides", "ranking"
    )


# ---------------------------------------------------------------- the same in SQL

_SLIM_SQL = """
slim AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS Date, PULocationID, DOLocationID,
         CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count
  FROM typed_trips)"""

BUILD_SLIM_TRIPS_SQL = f"""WITH {_SLIM_SQL}
SELECT row_number() OVER () AS ID, Date, PULocationID, DOLocationID, passenger_count FROM slim"""

TYPED_TOP_ZONES_BY_PASSENGERS_SQL = f"""WITH {_SLIM_SQL},
r AS (SELECT s.Date AS month, p.Zone AS pick_up, d.Zone AS drop_off,
             CAST(SUM(s.passenger_count) AS BIGINT) AS total_passengers
      FROM slim s LEFT JOIN zone_lookup p ON s.PULocationID = p.LocationID
                  LEFT JOIN zone_lookup d ON s.DOLocationID = d.LocationID
      WHERE s.Date = '{REPORT_MONTH}' GROUP BY 1, 2, 3)
SELECT * FROM (SELECT month, pick_up, drop_off, total_passengers,
  CAST(rank() OVER (PARTITION BY pick_up ORDER BY total_passengers DESC NULLS LAST) AS INTEGER) AS ranking
  FROM r) WHERE ranking <= {TOP_ZONES}"""

TYPED_BOROUGH_RIDE_RANKING_SQL = f"""WITH {_SLIM_SQL},
r AS (SELECT s.Date AS month, p.Borough AS pick_up, d.Borough AS drop_off,
             CAST(COUNT(*) AS BIGINT) AS total_rides
      FROM slim s LEFT JOIN zone_lookup p ON s.PULocationID = p.LocationID
                  LEFT JOIN zone_lookup d ON s.DOLocationID = d.LocationID
      WHERE s.Date = '{REPORT_MONTH}' GROUP BY 1, 2, 3)
SELECT month, pick_up, drop_off, total_rides,
  CAST(rank() OVER (PARTITION BY pick_up ORDER BY total_rides DESC) AS INTEGER) AS ranking FROM r"""
