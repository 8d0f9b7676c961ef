"""The four fixed questions over the trip fact and their combined answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import calendar_date
from meterline.operators.quantiles import exact_quantiles
from meterline.plans.fact import FACT_ROWS_SQL, trip_fact

QUESTION_DAY = "2023-06-17"
QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("first_quartile", "median", "third_quartile")
DISTANCE_STATS = (
    "mean_distance",
    "stddev_distance",
    "min_distance",
    "max_distance",
    *QUARTILE_NAMES,
)


def count_trips(fact: DataFrame) -> DataFrame:
    """One row: the number of fact rows (0 for an empty fact)."""
    return fact.agg(F.count(F.lit(1)).alias("total_trips"))


def count_trips_within_day(fact: DataFrame, day: str) -> DataFrame:
    """One row: trips whose pickup and drop-off both fall on calendar date ``day``."""
    d = F.lit(day).cast("date")
    within = (calendar_date("PUDate") == d) & (calendar_date("DODate") == d)
    return fact.agg(F.count_if(within).cast("long").alias("trips"))


def longest_trip_days(fact: DataFrame) -> DataFrame:
    """Pickup date of every trip whose distance equals the greatest distance; one row per trip."""
    longest = fact.select(F.max("trip_distance")).scalar()
    return fact.where(F.col("trip_distance") == longest).select(
        calendar_date("PUDate").alias("trip_date")
    )


def distance_summary(fact: DataFrame) -> DataFrame:
    """One row: mean, sample standard deviation, extremes and exact quartiles of distance.

    Everything comes from one pass of the exact-quantile operator over the (distance, count)
    table; every column is NULL for an empty fact.
    """
    stats = exact_quantiles(
        fact,
        "trip_distance",
        QUARTILES,
        QUARTILE_NAMES,
        moments=("_n", "mean_distance", "stddev_distance", "min_distance", "max_distance"),
    ).withColumn("_one", F.lit(1))
    base = fact.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return base.join(stats, "_one", "left").select(*DISTANCE_STATS)


def total_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of trips in the fact table."""
    return count_trips(trip_fact(spark, tables_dir))


def trips_within_day(spark: SparkSession, tables_dir: str, day: str = QUESTION_DAY) -> DataFrame:
    """Number of trips that both started and ended on one calendar day."""
    return count_trips_within_day(trip_fact(spark, tables_dir), day)


def longest_trip_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup day of the longest trip by distance, one row per tied trip."""
    return longest_trip_days(trip_fact(spark, tables_dir))


def distance_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, standard deviation, extremes and quartiles of trip distance over the whole fact."""
    return distance_summary(trip_fact(spark, tables_dir))


def all_answers(spark: SparkSession, tables_dir: str, day: str = QUESTION_DAY) -> DataFrame:
    """The four questions in one result: one row per longest-trip row, or one row if none.

    One aggregate gives the counts; the distance statistics come from one pass of the
    exact-quantile operator, whose maximum also selects the longest trips. The one-row parts are
    joined on a constant key, keeping a row with a NULL day for an empty fact.
    """
    fact = trip_fact(spark, tables_dir)
    d = F.lit(day).cast("date")
    head = fact.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if((calendar_date("PUDate") == d) & (calendar_date("DODate") == d))
        .cast("long")
        .alias("trips_on_day"),
    ).withColumn("_one", F.lit(1))
    stats = distance_summary(fact).withColumn("_one", F.lit(1))
    longest = stats.select("max_distance").scalar()
    days = fact.where(F.col("trip_distance") == longest).select(
        F.lit(1).alias("_one"), calendar_date("PUDate").alias("longest_trip_day")
    )
    return (
        head.join(days, "_one", "left")
        .join(stats, "_one", "left")
        .select("total_trips", "trips_on_day", "longest_trip_day", *DISTANCE_STATS)
    )


# ---------------------------------------------------------------- the same questions in SQL

TOTAL_TRIPS_SQL = f"WITH {FACT_ROWS_SQL} SELECT CAST(COUNT(*) AS BIGINT) AS total_trips FROM fact"

TRIPS_WITHIN_DAY_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT CAST(COUNT(*) AS BIGINT) AS trips FROM fact
WHERE CAST(PUDate AS DATE) = DATE '{QUESTION_DAY}' AND CAST(DODate AS DATE) = DATE '{QUESTION_DAY}'"""

LONGEST_TRIP_DAY_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT CAST(PUDate AS DATE) AS trip_date FROM fact
WHERE trip_distance = (SELECT MAX(trip_distance) FROM fact)"""

DISTANCE_DISTRIBUTION_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT AVG(trip_distance) AS mean_distance, STDDEV_SAMP(trip_distance) AS stddev_distance,
       MIN(trip_distance) AS min_distance, MAX(trip_distance) AS max_distance,
       quantile_cont(trip_distance, 0.25) AS first_quartile,
       quantile_cont(trip_distance, 0.5) AS median,
       quantile_cont(trip_distance, 0.75) AS third_quartile
FROM fact"""

ALL_ANSWERS_SQL = f"""WITH {FACT_ROWS_SQL},
head AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS total_trips,
         CAST(COUNT(*) FILTER (WHERE CAST(PUDate AS DATE) = DATE '{QUESTION_DAY}'
                               AND CAST(DODate AS DATE) = DATE '{QUESTION_DAY}') AS BIGINT) AS trips_on_day,
         AVG(trip_distance) AS mean_distance, STDDEV_SAMP(trip_distance) AS stddev_distance,
         MIN(trip_distance) AS min_distance, MAX(trip_distance) AS max_distance,
         quantile_cont(trip_distance, 0.25) AS first_quartile,
         quantile_cont(trip_distance, 0.5) AS median,
         quantile_cont(trip_distance, 0.75) AS third_quartile
  FROM fact),
days AS (SELECT CAST(PUDate AS DATE) AS longest_trip_day FROM fact
         WHERE trip_distance = (SELECT MAX(trip_distance) FROM fact))
SELECT total_trips, trips_on_day, longest_trip_day, mean_distance, stddev_distance,
       min_distance, max_distance, first_quartile, median, third_quartile
FROM head LEFT JOIN days ON TRUE"""
