"""Ranked origin-to-destination reports (the gold layer).

Each report filters a period, names both ends of every trip through the location dimension,
aggregates per route and ranks destinations per origin with ``rank()`` (ties share a rank).
Trips are aggregated by location id *before* the names are joined, so at any scale the join and
the ranking see at most one row per (period, id pair), never the trips themselves; the pickup
hot spots only meet partial (map-side) aggregation.

Two grains exist:

- month grain (default): one group per (month, pick_up, drop_off);
- first-day grain: the reports as a literal first-day run computes them, one group per exact
  pickup instant of the month's first day and route, ranked per pickup name over the whole day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions import calendar_date, month_label
from meterline.operators.locations import location_dimension, name_routes
from meterline.operators.ranking import rank_within, top_k_with_ties
from meterline.plans.fact import (
    FACT_ROWS_SQL,
    bronze_trips,
    clean_trips,
    pickup_text_starts,
    stored_fact,
)
from meterline.session import read_table

REPORT_MONTH = "2024-06"
HISTORY_START = "2024-01"
FIRST_DAY = "2024-06-01"
TOP_ZONES = 5
TOP_BOROUGHS = 10


# ---------------------------------------------------------------- inputs


def fact_for_month(spark: SparkSession, tables_dir: str, month: str) -> DataFrame:
    """Fact rows whose pickup lies in ``month``; the raw-text pre-filter reaches the Parquet scan
    (over a warehouse, the month partition is pruned instead)."""
    stored = stored_fact(tables_dir)
    if stored is not None:
        return stored.where(F.col("month") == month)
    bronze = bronze_trips(spark, tables_dir)
    if not month.startswith("1900-01"):
        bronze = bronze.where(pickup_text_starts(month + "-"))
    return clean_trips(bronze).where(F.col("month") == month)


def fact_for_months(spark: SparkSession, tables_dir: str, first: str, last: str) -> DataFrame:
    """Fact rows with a pickup month in [first, last]; the text range reaches the Parquet scan."""
    stored = stored_fact(tables_dir)
    if stored is not None:
        return stored.where(F.col("month").between(first, last))
    bronze = bronze_trips(spark, tables_dir)
    if first > "1900-01":
        bronze = bronze.where(
            (F.col("tpep_pickup_datetime") >= first) & (F.col("tpep_pickup_datetime") < last + "~")
        )
    fact = clean_trips(bronze)
    return fact.where((F.col("month") >= first) & (F.col("month") <= last))


def fact_for_day(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    """Fact rows whose pickup falls on calendar date ``day`` ('yyyy-MM-dd')."""
    stored = stored_fact(tables_dir)
    if stored is not None:
        return stored.where(
            (F.col("month") == day[:7]) & (calendar_date("PUDate") == F.lit(day).cast("date"))
        )
    bronze = bronze_trips(spark, tables_dir)
    if not day.startswith("1900-01-01"):
        bronze = bronze.where(pickup_text_starts(day))
    return clean_trips(bronze).where(calendar_date("PUDate") == F.lit(day).cast("date"))


def zone_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location dimension loaded from every staged zone row (a warehouse's stored one)."""
    if hasattr(tables_dir, "read_input"):
        return tables_dir.read("dim_pickup")
    return location_dimension(read_table(spark, tables_dir, "raw_zones"))


# ---------------------------------------------------------------- route aggregation


def route_totals(
    trips: DataFrame,
    pickup_dim: DataFrame,
    dropoff_dim: DataFrame,
    attribute: str,
    group_cols: Sequence[str],
    measure: str,
    out: str,
    pickup_id: str = "PULocationID",
    dropoff_id: str = "DOLocationID",
) -> DataFrame:
    """Per (group_cols, pick_up, drop_off): rides (``measure='rides'``) or passenger sums.

    Trips are first reduced per (group_cols, pickup id, drop-off id); names are joined to that
    small table and the partial totals re-aggregated per name pair. Passenger sums skip NULL
    counts and are NULL when every count is NULL.
    """
    if measure == "rides":
        partial = F.count(F.lit(1))
    elif measure == "passengers":
        partial = F.sum(F.col("passenger_count").cast("long"))
    else:
        # An already aggregated column of a per-id-route table (see :func:`id_routes`).
        partial = F.sum(F.col(measure).cast("long"))
    by_ids = trips.groupBy(*group_cols, pickup_id, dropoff_id).agg(partial.alias("_m"))
    named = name_routes(by_ids, pickup_dim, dropoff_dim, attribute, pickup_id, dropoff_id)
    return named.groupBy(*group_cols, "pick_up", "drop_off").agg(
        F.sum("_m").cast("long").alias(out)
    )


def id_routes(fact: DataFrame, group_cols: Sequence[str] = ("month",)) -> DataFrame:
    """Rides and passengers per (group_cols, pickup id, drop-off id): the one fact scan that
    both month reports can be derived from."""
    return fact.groupBy(*group_cols, "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("route_rides"),
        F.sum(F.col("passenger_count").cast("long")).alias("route_passengers"),
    )


def zone_passenger_top(
    fact: DataFrame,
    pickup_dim: DataFrame,
    dropoff_dim: DataFrame,
    k: int = TOP_ZONES,
    measure: str = "passengers",
) -> DataFrame:
    """Top-k drop-off zones per pickup zone by passengers, per month of ``fact``; ties kept.

    ``fact`` may also be an :func:`id_routes` table, with ``measure='route_passengers'``.
    """
    routes = route_totals(
        fact, pickup_dim, dropoff_dim, "Zone", ["month"], measure, "total_passengers"
    )
    return top_k_with_ties(routes, ["month", "pick_up"], "total_passengers", k).select(
        "month", "pick_up", "drop_off", "total_passengers", "ranking"
    )


def borough_ride_ranks(
    fact: DataFrame, pickup_dim: DataFrame, dropoff_dim: DataFrame, measure: str = "rides"
) -> DataFrame:
    """Every drop-off borough of each pickup borough ranked by rides, each month on its own.

    ``fact`` may also be an :func:`id_routes` table, with ``measure='route_rides'``.
    """
    routes = route_totals(fact, pickup_dim, dropoff_dim, "Borough", ["month"], measure, "total_rides")
    return rank_within(routes, ["month", "pick_up"], "total_rides").select(
        "month", "pick_up", "drop_off", "total_rides", "ranking"
    )


def top_of_ranking(ranking: DataFrame, k: int = TOP_BOROUGHS) -> DataFrame:
    """Rows of a borough ranking with rank at most ``k``, as (month, pick_up, drop_off, ranking)."""
    return ranking.where(F.col("ranking") <= k).select("month", "pick_up", "drop_off", "ranking")


def rank_changes_step(current_top: DataFrame, previous_changes: DataFrame) -> DataFrame:
    """One month of rank-change history: current top rows absent from last month's stored changes.

    The comparison is a three-key anti join; NULL keys never match, so rows naming an unknown
    borough always stay.
    """
    prev = previous_changes.select("pick_up", "drop_off", "ranking")
    return current_top.join(prev, ["pick_up", "drop_off", "ranking"], "left_anti").select(
        "month", "pick_up", "drop_off", "ranking"
    )


def rank_change_history(top_rows: DataFrame, first_month: str) -> DataFrame:
    """The month-by-month fold of :func:`rank_changes_step` from ``first_month``, in one pass.

    Folding out(m) = cur(m) minus out(m-1) with out(first-1) empty means a (pick_up, drop_off,
    ranking) triple that is in cur for a run of consecutive calendar months appears in the
    output in the run's 1st, 3rd, 5th... month. Runs are found with a window per triple
    (gaps and islands), so no month waits for the previous one. Triples with a NULL field match
    nothing and always appear.
    """
    rows = top_rows.where(F.col("month") >= first_month)
    idx = (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int"))
    keyed = rows.withColumn("_mi", idx)
    nullable = (
        F.col("pick_up").isNull() | F.col("drop_off").isNull() | F.col("ranking").isNull()
    )
    w = Window.partitionBy("pick_up", "drop_off", "ranking").orderBy("_mi")
    complete = keyed.where(~nullable)
    runs = complete.withColumn("_island", F.col("_mi") - F.row_number().over(w))
    w_run = Window.partitionBy("pick_up", "drop_off", "ranking", "_island")
    kept = runs.withColumn("_run_start", F.min("_mi").over(w_run)).where(
        ((F.col("_mi") - F.col("_run_start")) % 2) == 0
    )
    cols = ["month", "pick_up", "drop_off", "ranking"]
    return kept.select(*cols).unionByName(keyed.where(nullable).select(*cols))


def current_snapshot(ranking: DataFrame, k: int = TOP_BOROUGHS) -> DataFrame:
    """The month's top-k borough routes without month and total: (pick_up, drop_off, ranking)."""
    return ranking.where(F.col("ranking") <= k).select("pick_up", "drop_off", "ranking")


def first_day_zone_passengers(
    day_fact: DataFrame, pickup_dim: DataFrame, dropoff_dim: DataFrame, k: int = TOP_ZONES
) -> DataFrame:
    """First-day grain: groups per (pickup instant, zone pair), ranked per pickup zone; top k."""
    routes = route_totals(
        day_fact, pickup_dim, dropoff_dim, "Zone", ["PUDate"], "passengers", "total_passengers"
    )
    return top_k_with_ties(routes, ["pick_up"], "total_passengers", k).select(
        month_label("PUDate").alias("month"), "pick_up", "drop_off", "total_passengers", "ranking"
    )


def first_day_borough_rides(
    day_fact: DataFrame, pickup_dim: DataFrame, dropoff_dim: DataFrame
) -> DataFrame:
    """First-day grain: rides per (pickup instant, borough pair), ranked per pickup borough."""
    routes = route_totals(day_fact, pickup_dim, dropoff_dim, "Borough", ["PUDate"], "rides", "total_rides")
    return rank_within(routes, ["pick_up"], "total_rides").select(
        month_label("PUDate").alias("month"), "pick_up", "drop_off", "total_rides", "ranking"
    )


# ---------------------------------------------------------------- queries over the input tables


def top_zones_by_passengers(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    """For one month, the top five drop-off zones of each pickup zone by passengers, ties kept."""
    dim = zone_dimension(spark, tables_dir)
    return zone_passenger_top(fact_for_month(spark, tables_dir, month), dim, dim)


def borough_ride_ranking(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    """For one month, every drop-off borough of each pickup borough ranked by rides."""
    dim = zone_dimension(spark, tables_dir)
    return borough_ride_ranks(fact_for_month(spark, tables_dir, month), dim, dim)


def borough_rank_changes(
    spark: SparkSession,
    tables_dir: str,
    first_month: str = HISTORY_START,
    last_month: str = REPORT_MONTH,
) -> DataFrame:
    """Month-by-month history of top-ten borough routes whose rank differs from last month's changes."""
    dim = zone_dimension(spark, tables_dir)
    ranking = borough_ride_ranks(fact_for_months(spark, tables_dir, first_month, last_month), dim, dim)
    return rank_change_history(top_of_ranking(ranking), first_month)


def current_top_boroughs(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    """Snapshot of the month's top-ten drop-off boroughs per pickup borough."""
    return current_snapshot(borough_ride_ranking(spark, tables_dir, month))


def top_zones_by_passengers_first_day(
    spark: SparkSession, tables_dir: str, day: str = FIRST_DAY
) -> DataFrame:
    """Top passenger zone routes on the month's first day, grouped by exact pickup instant."""
    dim = zone_dimension(spark, tables_dir)
    return first_day_zone_passengers(fact_for_day(spark, tables_dir, day), dim, dim)


def borough_ride_ranking_first_day(
    spark: SparkSession, tables_dir: str, day: str = FIRST_DAY
) -> DataFrame:
    """Borough routes on the month's first day, counted per pickup instant, ranked per borough."""
    dim = zone_dimension(spark, tables_dir)
    return first_day_borough_rides(fact_for_day(spark, tables_dir, day), dim, dim)


def borough_rank_changes_first_day(
    spark: SparkSession, tables_dir: str, day: str = FIRST_DAY
) -> DataFrame:
    """First-day top-ten borough groups; compared with a history that is emptied first, so all stay."""
    ranking = borough_ride_ranking_first_day(spark, tables_dir, day)
    return ranking.where(F.col("ranking") <= TOP_BOROUGHS).select(
        "month", "pick_up", "drop_off", "ranking"
    )


def current_top_boroughs_first_day(
    spark: SparkSession, tables_dir: str, day: str = FIRST_DAY
) -> DataFrame:
    """First-day top-ten borough groups without month; duplicate rows kept."""
    ranking = borough_ride_ranking_first_day(spark, tables_dir, day)
    return current_snapshot(ranking)


# ---------------------------------------------------------------- the same reports in SQL

LOCATION_DIM_SQL = """
dim AS (
  SELECT LocationID, Borough, Zone, load_timestamp FROM (
    SELECT CAST(trim(LocationID) AS INTEGER) AS LocationID, Borough, Zone, load_timestamp,
           row_number() OVER (PARTITION BY CAST(trim(LocationID) AS INTEGER)
                              ORDER BY load_timestamp NULLS FIRST, Borough NULLS FIRST,
                                       Zone NULLS FIRST) AS rn
    FROM raw_zones
    WHERE regexp_full_match(trim(LocationID), '[+-]?[0-9]+')
  ) WHERE rn = 1
)"""

TOP_ZONES_BY_PASSENGERS_SQL = f"""
WITH {FACT_ROWS_SQL}, {LOCATION_DIM_SQL},
routes AS (
  SELECT f.month, p.Zone AS pick_up, d.Zone AS drop_off,
         CAST(SUM(f.passenger_count) AS BIGINT) AS total_passengers
  FROM fact f LEFT JOIN dim p ON f.PULocationID = p.LocationID
              LEFT JOIN dim d ON f.DOLocationID = d.LocationID
  WHERE f.month = '{REPORT_MONTH}'
  GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT month, pick_up, drop_off, total_passengers,
         CAST(rank() OVER (PARTITION BY pick_up ORDER BY total_passengers DESC) AS INTEGER) AS ranking
  FROM routes) WHERE ranking <= {TOP_ZONES}
"""

BOROUGH_RIDES_BY_MONTH_SQL = f"""
{FACT_ROWS_SQL}, {LOCATION_DIM_SQL},
borough_rides AS (
  SELECT month, pick_up, drop_off, total_rides,
         CAST(rank() OVER (PARTITION BY month, pick_up ORDER BY total_rides DESC) AS INTEGER) AS ranking
  FROM (
    SELECT f.month, p.Borough AS pick_up, d.Borough AS drop_off, COUNT(*) AS total_rides
    FROM fact f LEFT JOIN dim p ON f.PULocationID = p.LocationID
                LEFT JOIN dim d ON f.DOLocationID = d.LocationID
    GROUP BY 1, 2, 3) r
)"""

BOROUGH_RIDE_RANKING_SQL = f"""
WITH {BOROUGH_RIDES_BY_MONTH_SQL}
SELECT month, pick_up, drop_off, CAST(total_rides AS BIGINT) AS total_rides, ranking
FROM borough_rides WHERE month = '{REPORT_MONTH}'
"""

CURRENT_TOP_BOROUGHS_SQL = f"""
WITH {BOROUGH_RIDES_BY_MONTH_SQL}
SELECT pick_up, drop_off, ranking
FROM borough_rides WHERE month = '{REPORT_MONTH}' AND ranking <= {TOP_BOROUGHS}
"""

FIRST_DAY_ZONE_PASSENGERS_SQL = f"""
WITH {FACT_ROWS_SQL}, {LOCATION_DIM_SQL},
groups AS (
  SELECT f.PUDate, p.Zone AS pick_up, d.Zone AS drop_off,
         CAST(SUM(f.passenger_count) AS BIGINT) AS total_passengers
  FROM fact f LEFT JOIN dim p ON f.PULocationID = p.LocationID
              LEFT JOIN dim d ON f.DOLocationID = d.LocationID
  WHERE CAST(f.PUDate AS DATE) = DATE '{FIRST_DAY}'
  GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT strftime(PUDate, '%Y-%m') AS month, pick_up, drop_off, total_passengers,
         CAST(rank() OVER (PARTITION BY pick_up ORDER BY total_passengers DESC) AS INTEGER) AS ranking
  FROM groups) WHERE ranking <= {TOP_ZONES}
"""

FIRST_DAY_BOROUGH_RIDES_CTE_SQL = f"""
{FACT_ROWS_SQL}, {LOCATION_DIM_SQL},
day_rides AS (
  SELECT strftime(PUDate, '%Y-%m') AS month, pick_up, drop_off, total_rides,
         CAST(rank() OVER (PARTITION BY pick_up ORDER BY total_rides DESC) AS INTEGER) AS ranking
  FROM (
    SELECT f.PUDate, p.Borough AS pick_up, d.Borough AS drop_off, CAST(COUNT(*) AS BIGINT) AS total_rides
    FROM fact f LEFT JOIN dim p ON f.PULocationID = p.LocationID
                LEFT JOIN dim d ON f.DOLocationID = d.LocationID
    WHERE CAST(f.PUDate AS DATE) = DATE '{FIRST_DAY}'
    GROUP BY 1, 2, 3) g
)"""

FIRST_DAY_BOROUGH_RIDES_SQL = f"WITH {FIRST_DAY_BOROUGH_RIDES_CTE_SQL} SELECT * FROM day_rides"

FIRST_DAY_RANK_CHANGES_SQL = f"""WITH {FIRST_DAY_BOROUGH_RIDES_CTE_SQL}
SELECT month, pick_up, drop_off, ranking FROM day_rides WHERE ranking <= {TOP_BOROUGHS}"""

FIRST_DAY_CURRENT_TOP_SQL = f"""WITH {FIRST_DAY_BOROUGH_RIDES_CTE_SQL}
SELECT pick_up, drop_off, ranking FROM day_rides WHERE ranking <= {TOP_BOROUGHS}"""

LOCATION_DIM_QUERY_SQL = f"WITH {LOCATION_DIM_SQL} SELECT LocationID, Borough, Zone, load_timestamp FROM dim"

BACKFILL_RANKINGS_SQL = f"""WITH {BOROUGH_RIDES_BY_MONTH_SQL}
SELECT month, pick_up, drop_off, CAST(total_rides AS BIGINT) AS total_rides, ranking
FROM borough_rides WHERE month BETWEEN '2023-01' AND '2024-12'
"""

ALL_MONTHS_BOROUGH_RANKING_SQL = f"""WITH {BOROUGH_RIDES_BY_MONTH_SQL}
SELECT month, pick_up, drop_off, CAST(total_rides AS BIGINT) AS total_rides, ranking FROM borough_rides
"""
