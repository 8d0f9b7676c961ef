"""How many cabs the trips need: under way at once, waiting at midnight, saved by sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions import as_int, as_wallclock, is_missing
from meterline.plans.fact import FACT_ROWS_SQL, bronze_trips, clean_trips
from meterline.plans.quality import distinct_records
from meterline.session import cut_lineage


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Per day with a pickup: trips_started, peak_trips and peak_at, from (``start``, ``end``) times.

    A trip counts from its start up to, but not including, its end, over as many days as it takes.
    Starts and ends become steps up and down, summed per instant before any shuffle. Totals per day
    carry the trips still under way into the next day, so each day is swept by itself, over no more
    rows than it has distinct instants.
    """
    midnight = F.date_trunc("day", "start").cast("timestamp_ntz")
    steps = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("started")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("started")),
        F.struct(midnight.alias("at"), F.lit(0).alias("step"), F.lit(0).alias("started")),
    )
    moments = trips.select(F.explode(steps).alias("s")).groupBy("s.at").agg(
        F.sum("s.step").alias("step"), F.sum("s.started").alias("started")
    )
    moments = cut_lineage(moments.withColumn("day", F.col("at").cast("date")))
    days = moments.groupBy("day").agg(F.sum("step").alias("change"), F.sum("started").alias("trips_started"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    days = days.select("day", "trips_started", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    so_far = F.sum("step").over(Window.partitionBy("day").orderBy("at"))
    peaks = moments.select("day", "at", so_far.alias("running")).groupBy("day").agg(
        F.min(F.struct((-F.col("running")).alias("lower"), "at")).alias("peak")
    )
    return days.where("trips_started > 0").join(peaks, "day").select(
        "day", "trips_started", (F.col("carried") - F.col("peak.lower")).alias("peak_trips"), F.col("peak.at").alias("peak_at")
    )


def peak_trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day the greatest number of trips under way at once, and when it was first reached.

    Every distinct trip record with both times and a drop-off after its pickup counts once.
    """
    trips = distinct_records(bronze_trips(spark, tables_dir)).select(
        as_wallclock("tpep_pickup_datetime").alias("start"), as_wallclock("tpep_dropoff_datetime").alias("end")
    )
    return trips_in_progress(trips.where(F.col("end") > F.col("start")))


PEAK_TRIPS_IN_PROGRESS_SQL = """
WITH trips AS (
  SELECT TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) AS s, TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP) AS e
  FROM (SELECT DISTINCT * EXCLUDE (load_timestamp) FROM raw_trips)),
good AS (SELECT * FROM trips WHERE e > s),
moments AS (
  SELECT moment, SUM(step) AS step, SUM(started) AS started FROM (
    SELECT s AS moment, 1 AS step, 1 AS started FROM good
    UNION ALL SELECT e, -1, 0 FROM good
    UNION ALL SELECT DISTINCT date_trunc('day', s)::TIMESTAMP, 0, 0 FROM good) GROUP BY moment),
swept AS (SELECT *, CAST(moment AS DATE) AS day, SUM(step) OVER (ORDER BY moment) AS running FROM moments)
SELECT day, CAST(SUM(started) AS BIGINT) AS trips_started, CAST(MAX(running) AS BIGINT) AS peak_trips,
       arg_max(moment, (running, -epoch_us(moment))) AS peak_at
FROM swept GROUP BY day HAVING SUM(started) > 0"""


def cab_placement(trips: DataFrame) -> DataFrame:
    """Per day and location: pickups, drop_offs, cabs_needed at midnight and cabs_left at the day's end.

    Takes (``start``, ``end``, ``origin``, ``target``). Pickups and drop-offs are summed per location and
    instant before the sweep, so a busy location has no more rows in a day than distinct instants. A
    cab that arrives serves a pickup at the same instant.
    """
    ends = F.array(
        F.struct(F.col("start").alias("at"), F.col("origin").alias("location_id"), F.lit(1).alias("taken"), F.lit(0).alias("freed")),
        F.struct(F.col("end").alias("at"), F.col("target").alias("location_id"), F.lit(0).alias("taken"), F.lit(1).alias("freed")),
    )
    day = F.col("at").cast("date").alias("day")
    moments = trips.select(F.explode(ends).alias("e")).select("e.*").groupBy(day, "location_id", "at").agg(
        F.sum("taken").alias("taken"), F.sum("freed").alias("freed")
    )
    so_far = Window.partitionBy("day", "location_id").orderBy("at")
    short = moments.withColumn("short", F.sum(F.col("taken") - F.col("freed")).over(so_far))
    needed = F.greatest(F.max("short"), F.lit(0).cast("long"))
    return short.groupBy("day", "location_id").agg(
        F.sum("taken").alias("pickups"), F.sum("freed").alias("drop_offs"), needed.alias("cabs_needed")
    ).withColumn("cabs_left", F.col("cabs_needed") - F.col("pickups") + F.col("drop_offs"))


def midnight_cab_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many free cabs each location needs at midnight so that every pickup of the day finds one.

    Every distinct trip record with both times, both locations and a drop-off after its pickup counts
    once. Each day is reckoned on its own.
    """
    trips = distinct_records(bronze_trips(spark, tables_dir)).select(
        as_wallclock("tpep_pickup_datetime").alias("start"),
        as_wallclock("tpep_dropoff_datetime").alias("end"),
        as_int("PULocationID").alias("origin"),
        as_int("DOLocationID").alias("target"),
    )
    return cab_placement(trips.where("end > start AND origin IS NOT NULL AND target IS NOT NULL"))


def located_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of every distinct trip record with a pickup time and both locations."""
    known = ~(is_missing("tpep_pickup_datetime") | is_missing("PULocationID") | is_missing("DOLocationID"))
    records = distinct_records(bronze_trips(spark, tables_dir)).where(known)
    return clean_trips(records.withColumnRenamed("first_load_timestamp", "load_timestamp"))


#: Longest wait in seconds between two pickups that can share a cab.
SHARING_WAIT = 600


def shared_rides(trips: DataFrame) -> DataFrame:
    """Per route: trips, and cabs_saved, the most pairs of trips with pickups at most ``SHARING_WAIT`` apart.

    Takes (``PULocationID``, ``DOLocationID``, ``at``). In a run of pickups without a longer gap each trip
    can pair with its neighbour, so a run of n trips saves n / 2 cabs, rounded down. Runs are found
    within each day first. A day has at most 144 of them, so joining runs across midnight takes few
    rows even on the busiest route.
    """
    route = ["PULocationID", "DOLocationID"]

    def numbered(rows: DataFrame, *within: str) -> DataFrame:
        order = Window.partitionBy(*within).orderBy("first")
        gap = F.unix_seconds(F.col("first").cast("timestamp")) - F.unix_seconds(F.lag("last").over(order).cast("timestamp"))
        return rows.withColumn("gap", (gap > SHARING_WAIT).cast("int")).withColumn("run", F.sum("gap").over(order))

    def merged(rows: DataFrame, *within: str) -> DataFrame:
        runs = numbered(rows, *within).groupBy(*within, F.coalesce("run", F.lit(0)).alias("run"))
        return runs.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))

    moments = trips.groupBy(*route, F.col("at").cast("date").alias("day"), F.col("at").alias("first")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    daily = merged(moments.withColumn("last", F.col("first")), *route, "day")
    return merged(daily.drop("day", "run"), *route).groupBy(*route).agg(
        F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("cabs_saved")
    )


def shared_ride_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cab rides each route could have saved if parties leaving within ten minutes had shared in pairs.

    Every distinct trip record of one or two passengers with a pickup time and both locations counts once.
    """
    trips = located_trips(spark, tables_dir)
    return shared_rides(trips.where("passenger_count IN (1, 2)").withColumnRenamed("PUDate", "at"))


MIDNIGHT_CAB_PLACEMENT_SQL = """
WITH trips AS (
  SELECT TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) AS s, TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP) AS e,
         TRY_CAST(PULocationID AS INTEGER) AS a, TRY_CAST(DOLocationID AS INTEGER) AS b
  FROM (SELECT DISTINCT * EXCLUDE (load_timestamp) FROM raw_trips)),
good AS (SELECT * FROM trips WHERE e > s AND a IS NOT NULL AND b IS NOT NULL),
events AS (SELECT s AS moment, a AS location_id, 1 AS taken FROM good UNION ALL SELECT e, b, 0 FROM good),
swept AS (SELECT *, CAST(moment AS DATE) AS day,
            SUM(2 * taken - 1) OVER (PARTITION BY location_id, CAST(moment AS DATE) ORDER BY moment, taken) AS short
          FROM events),
days AS (SELECT day, location_id, CAST(SUM(taken) AS BIGINT) AS pickups, CAST(SUM(1 - taken) AS BIGINT) AS drop_offs,
           CAST(GREATEST(MAX(short) FILTER (taken = 1), 0) AS BIGINT) AS cabs_needed
         FROM swept GROUP BY ALL)
SELECT *, cabs_needed - pickups + drop_offs AS cabs_left FROM days"""

LOCATED_TRIPS_SQL = FACT_ROWS_SQL.replace("FROM raw_trips", """FROM (
    SELECT *, TIMESTAMP '2000-01-01' AS load_timestamp FROM (SELECT DISTINCT * EXCLUDE (load_timestamp) FROM raw_trips)
    WHERE NOT (COALESCE(tpep_pickup_datetime, 'nan') = 'nan' OR COALESCE(PULocationID, 'nan') = 'nan'
               OR COALESCE(DOLocationID, 'nan') = 'nan'))""")

SHARED_RIDE_SAVINGS_SQL = f"""
WITH {LOCATED_TRIPS_SQL},
gaps AS (
  SELECT PULocationID, DOLocationID, PUDate,
         CASE WHEN date_diff('second', LAG(PUDate) OVER route, PUDate) > 600 THEN 1 ELSE 0 END AS gap
  FROM fact WHERE passenger_count IN (1, 2) WINDOW route AS (PARTITION BY PULocationID, DOLocationID ORDER BY PUDate)),
runs AS (
  SELECT PULocationID, DOLocationID,
         SUM(gap) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY PUDate) AS run FROM gaps),
sizes AS (SELECT PULocationID, DOLocationID, run, COUNT(*) AS n FROM runs GROUP BY ALL)
SELECT PULocationID, DOLocationID, CAST(SUM(n) AS BIGINT) AS trips, CAST(SUM(n // 2) AS BIGINT) AS cabs_saved
FROM sizes GROUP BY ALL"""
