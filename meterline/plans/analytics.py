"""Analytic summaries over the trip fact and the raw trip records.

Every query aggregates before it joins a dimension or applies a window, so windows and joins
only ever see per-id, per-day or per-route rows; the trips themselves are reduced by partial
(map-side) aggregation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions import DEFAULT_TIME, as_double, calendar_date, integer_key, present
from meterline.operators.quantiles import exact_quantiles
from meterline.operators.ranking import top_k_with_ties
from meterline.plans.fact import FACT_ROWS_SQL, bronze_trips, trip_fact
from meterline.plans.quality import zone_versions
from meterline.plans.reports import LOCATION_DIM_SQL, route_totals, zone_dimension
from meterline.session import read_table

SPAN_START = "2023-01-01"
SPAN_END = "2024-12-31"
ROLLUP_YEAR = 2024
TOP_ROUTES = 10


def _real_times() -> F.Column:
    default = F.lit(DEFAULT_TIME).cast("timestamp_ntz")
    return (F.col("PUDate") != default) & (F.col("DODate") != default)


def _seconds() -> F.Column:
    return F.timestamp_diff("SECOND", F.col("PUDate"), F.col("DODate"))


def _in_span() -> F.Column:
    d = calendar_date("PUDate")
    return (d >= F.lit(SPAN_START).cast("date")) & (d <= F.lit(SPAN_END).cast("date"))


def _share(part: str, partition_cols: list[str]) -> F.Column:
    return F.col(part) / F.sum(part).over(Window.partitionBy(*partition_cols))


# ---------------------------------------------------------------- time summaries


def monthly_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month: trips, passengers, distance and revenue totals."""
    return (
        trip_fact(spark, tables_dir)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(F.col("passenger_count").cast("long")).alias("passengers"),
            F.sum("trip_distance").alias("distance"),
            F.sum("total_amount").alias("revenue"),
        )
        .withColumn("mean_distance", F.col("distance") / F.col("trips"))
    )


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of trips per pickup calendar day."""
    return (
        trip_fact(spark, tables_dir)
        .groupBy(calendar_date("PUDate").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def hourly_demand_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per pickup zone id and hour of day over the whole fact."""
    return (
        trip_fact(spark, tables_dir)
        .groupBy("PULocationID", F.hour("PUDate").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def trip_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month: count, mean, exact median and maximum of trip minutes."""
    fact = trip_fact(spark, tables_dir)
    rows = fact.where(_real_times() & (F.col("DODate") >= F.col("PUDate"))).select(
        "month", (_seconds() / 60.0).alias("minutes")
    )
    head = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
    medians = exact_quantiles(rows, "minutes", [0.5], ["median_minutes"], by=["month"])
    return head.join(medians, "month").select(
        "month", "trips", "mean_minutes", "median_minutes", "max_minutes"
    )


def speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average trip speed in miles per hour by pickup hour of day."""
    fact = trip_fact(spark, tables_dir)
    rows = fact.where(
        _real_times() & (F.col("DODate") > F.col("PUDate")) & (F.col("trip_distance") > 0)
    )
    return rows.groupBy(F.hour("PUDate").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("trip_distance") / (_seconds() / 3600.0)).alias("mean_mph"),
    )


def rolling_7day_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pickups in the 2023-2024 span with the trailing seven-calendar-day total.

    The window runs over one row per day of the span (a bounded table), ordered by day number,
    with a range frame so that days without pickups count as zero.
    """
    days = (
        trip_fact(spark, tables_dir)
        .where(_in_span())
        .groupBy(calendar_date("PUDate").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    day_no = F.datediff(F.col("pickup_date"), F.lit(SPAN_START).cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return days.withColumn("trips_7d", F.sum("trips").over(w))


def trips_crossing_midnight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month: trips with real times and those ending on a later calendar day."""
    fact = trip_fact(spark, tables_dir).where(_real_times())
    return fact.groupBy("month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(calendar_date("DODate") > calendar_date("PUDate")).cast("long").alias("crossing"),
    )


# ---------------------------------------------------------------- money and payment


def payment_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month: trips by payment type and each type's share of the month."""
    counts = (
        trip_fact(spark, tables_dir)
        .groupBy("month", "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return counts.withColumn("share", _share("trips", ["month"]))


def tip_rate_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip as a share of fare for card-paid trips (payment type '1'), per pickup borough."""
    raw = bronze_trips(spark, tables_dir)
    tip, fare = as_double("tip_amount"), as_double("fare_amount")
    card = raw.where((F.col("payment_type") == "1") & tip.isNotNull() & fare.isNotNull())
    by_id = card.groupBy(integer_key("PULocationID").alias("PULocationID")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(tip).alias("tips"), F.sum(fare).alias("fares")
    )
    dim = zone_dimension(spark, tables_dir)
    named = by_id.join(
        dim.select("LocationID", F.col("Borough").alias("pick_up")),
        by_id["PULocationID"] == dim["LocationID"],
        "left",
    )
    out = named.groupBy("pick_up").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("tips").alias("tips"),
        F.sum("fares").alias("fares"),
    )
    return out.select(
        "pick_up",
        "trips",
        F.when(F.col("fares") != 0, F.col("tips") / F.col("fares")).alias("tip_rate"),
    )


def fare_per_mile_by_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare per mile for each rate code as stored (missing codes form the NULL group)."""
    raw = bronze_trips(spark, tables_dir)
    fare, dist = as_double("fare_amount"), as_double("trip_distance")
    rows = raw.where(fare.isNotNull() & dist.isNotNull() & (dist > 0))
    return (
        rows.groupBy(present("RatecodeID").alias("rate_code"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(fare).alias("f"), F.sum(dist).alias("d"))
        .select("rate_code", "trips", (F.col("f") / F.col("d")).alias("fare_per_mile"))
    )


def revenue_by_vendor_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per vendor text and pickup month text, from the raw records."""
    raw = bronze_trips(spark, tables_dir)
    return raw.groupBy(
        present("VendorID").alias("vendor"),
        F.substring(present("tpep_pickup_datetime"), 1, 7).alias("month"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum(as_double("total_amount")).alias("revenue"))


# ---------------------------------------------------------------- places and routes


def borough_od_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and pickup borough, each destination borough's share of rides."""
    dim = zone_dimension(spark, tables_dir)
    routes = route_totals(trip_fact(spark, tables_dir), dim, dim, "Borough", ["month"], "rides", "rides")
    return routes.withColumn("share", _share("rides", ["month", "pick_up"]))


def borough_zone_rollup(spark: SparkSession, tables_dir: str, year: int = ROLLUP_YEAR) -> DataFrame:
    """Pickups of one calendar year by borough and zone, with borough subtotals and a total."""
    fact = trip_fact(spark, tables_dir).where(F.year("PUDate") == year)
    by_id = fact.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    dim = zone_dimension(spark, tables_dir)
    named = by_id.join(
        dim.select("LocationID", F.col("Borough").alias("borough"), F.col("Zone").alias("zone")),
        by_id["PULocationID"] == dim["LocationID"],
        "left",
    )
    rolled = named.rollup("borough", "zone").agg(
        F.sum("n").cast("long").alias("trips"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "zone").when(F.col("_gid") == 1, "borough").otherwise("all")
    return rolled.select(level.alias("level"), "borough", "zone", "trips")


def top_routes_overall(spark: SparkSession, tables_dir: str, k: int = TOP_ROUTES) -> DataFrame:
    """The k busiest zone-to-zone routes over the whole fact, ties kept.

    The ranking spans all origins; a partial per-partition group limit runs before the single
    final window, so that window only receives candidate routes.
    """
    dim = zone_dimension(spark, tables_dir)
    routes = route_totals(trip_fact(spark, tables_dir), dim, dim, "Zone", [], "rides", "trips")
    return top_k_with_ties(routes, [], "trips", k).select("pick_up", "drop_off", "trips", "ranking")


def route_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id route and month: trips and the change from the same route's previous calendar month."""
    fact = trip_fact(spark, tables_dir).where(_in_span())
    counts = fact.groupBy("month", "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )
    idx = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    cur = counts.withColumn("_mi", idx)
    prev = cur.select(
        F.col("PULocationID").alias("_pu"),
        F.col("DOLocationID").alias("_do"),
        (F.col("_mi") + 1).alias("_pmi"),
        F.col("trips").alias("prev_trips"),
    )
    joined = cur.join(
        prev,
        (cur["PULocationID"] == prev["_pu"])
        & (cur["DOLocationID"] == prev["_do"])
        & (cur["_mi"] == prev["_pmi"]),
        "left",
    )
    prev_trips = F.coalesce(F.col("prev_trips"), F.lit(0)).cast("long")
    return joined.select(
        "month",
        "PULocationID",
        "DOLocationID",
        "trips",
        prev_trips.alias("prev_trips"),
        (F.col("trips") - prev_trips).alias("change"),
    )


def busiest_hour_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pickup zone id, the hour(s) of day with the most pickups."""
    counts = (
        trip_fact(spark, tables_dir)
        .groupBy("PULocationID", F.hour("PUDate").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    best = counts.withColumn("_best", F.max("trips").over(Window.partitionBy("PULocationID")))
    return best.where(F.col("trips") == F.col("_best")).select("PULocationID", "hour", "trips")


def distance_quartiles_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distance quartiles per pickup borough (NULL borough for unknown ids)."""
    fact = trip_fact(spark, tables_dir)
    dim = zone_dimension(spark, tables_dir)
    rows = fact.join(
        dim.select("LocationID", F.col("Borough").alias("pick_up")),
        fact["PULocationID"] == dim["LocationID"],
        "left",
    ).select("pick_up", "trip_distance")
    counts = rows.groupBy("pick_up").agg(F.count(F.lit(1)).alias("trips"))
    quartiles = exact_quantiles(
        rows, "trip_distance", [0.25, 0.5, 0.75], ["first_quartile", "median", "third_quartile"],
        by=["pick_up"],
    ).withColumnRenamed("pick_up", "_pk")
    return counts.join(quartiles, counts["pick_up"].eqNullSafe(quartiles["_pk"]), "left").select(
        "pick_up", "trips", "first_quartile", "median", "third_quartile"
    )


def service_zone_trip_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips by pickup service zone: count and mean distance."""
    typed = read_table(spark, tables_dir, "typed_trips")
    by_id = typed.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("trip_distance").alias("d"),
        F.count("trip_distance").alias("dn"),
    )
    lookup = read_table(spark, tables_dir, "zone_lookup").select("LocationID", "service_zone")
    named = by_id.join(lookup, by_id["PULocationID"] == lookup["LocationID"], "left")
    return named.groupBy("service_zone").agg(
        F.sum("n").cast("long").alias("trips"),
        (F.sum("d") / F.sum("dn")).alias("mean_distance"),
    )


def unknown_location_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose pickup or drop-off id has no dimension row, by role and id (0 included)."""
    fact = trip_fact(spark, tables_dir)
    roles = fact.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
            )
        ).alias("r")
    ).select("r.role", "r.location_id")
    counts = roles.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    dim = zone_dimension(spark, tables_dir).select("LocationID")
    return counts.join(dim, counts["location_id"] == dim["LocationID"], "left_anti")


# ---------------------------------------------------------------- sketches and samples


def approx_distinct_routes_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct id routes per pickup month (1% relative std. error)."""
    fact = trip_fact(spark, tables_dir)
    return fact.groupBy("month").agg(
        F.approx_count_distinct(F.xxhash64("PULocationID", "DOLocationID"), rsd=0.01).alias(
            "routes_estimate"
        )
    )


APPROX_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greenwald-Khanna distance percentiles with rank error at most n/10000."""
    fact = trip_fact(spark, tables_dir)
    probs = list(APPROX_PROBS)
    values = fact.agg(F.percentile_approx("trip_distance", probs, 10000).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("v"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.v").alias("value"))


def heavy_hitter_routes(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Id routes carrying at least ``share`` of all trips, with their counts.

    Route counts are exact (a partial aggregate over a domain bounded by the id pairs), so every
    qualifying route is reported and none below the threshold.
    """
    fact = trip_fact(spark, tables_dir)
    n = fact.select(F.count(F.lit(1))).scalar()
    counts = fact.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips_estimate")
    )
    return counts.where(F.col("trips_estimate") >= F.lit(share) * n)


OUTLIER_MIN_TRIPS = 30


def route_fare_outliers(
    spark: SparkSession, tables_dir: str, min_trips: int = OUTLIER_MIN_TRIPS
) -> DataFrame:
    """Per id route with enough paid trips: fare-per-mile quartiles, Tukey fences and the number
    of trips outside them, for refund and meter-error review.

    Rows are fact trips with distance > 0 and total > 0; fare per mile = total / distance. The
    quartiles come from the distributed exact-quantile operator grouped by route, so a hot route
    is spread over range slices; the fences (one row per route) are then joined back to count
    the outliers.
    """
    fact = trip_fact(spark, tables_dir)
    rows = fact.where((F.col("trip_distance") > 0) & (F.col("total_amount") > 0)).select(
        "PULocationID", "DOLocationID", (F.col("total_amount") / F.col("trip_distance")).alias("fpm")
    )
    route = ["PULocationID", "DOLocationID"]
    counts = rows.groupBy(*route).agg(F.count(F.lit(1)).alias("trips")).where(
        F.col("trips") >= min_trips
    )
    busy = rows.join(counts.select(*route), route, "left_semi")
    quartiles = exact_quantiles(busy, "fpm", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=route)
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.select(
        *route, "q1", "median", "q3",
        (F.col("q1") - 1.5 * iqr).alias("low_fence"),
        (F.col("q3") + 1.5 * iqr).alias("high_fence"),
    )
    flagged = busy.join(fences.select(*route, "low_fence", "high_fence"), route).groupBy(*route).agg(
        F.count_if((F.col("fpm") < F.col("low_fence")) | (F.col("fpm") > F.col("high_fence")))
        .cast("long")
        .alias("outliers")
    )
    return counts.join(fences, route).join(flagged, route).select(
        *route, "trips", "q1", "median", "q3", "low_fence", "high_fence", "outliers"
    )


def borough_as_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per month by pickup borough as the warehouse knew it when each trip was loaded,
    beside the first-loaded borough the insert-only dimension reports.

    An as-of join: the versioned zone history (valid_from, valid_to) is matched to each trip's
    load stamp. Trips are first reduced per (month, pickup id, load stamp), so the range join
    works on a few rows per month and id; the version table is a small lookup the planner
    broadcasts, with the equality on the id and the validity range as the join condition.
    """
    fact = trip_fact(spark, tables_dir)
    reduced = fact.groupBy("month", "PULocationID", "load_timestamp").agg(
        F.count(F.lit(1)).alias("n")
    )
    versions = zone_versions(read_table(spark, tables_dir, "raw_zones")).select(
        F.col("LocationID").alias("_vid"),
        F.col("Borough").alias("as_loaded"),
        "valid_from",
        "valid_to",
    )
    as_of = reduced.join(
        versions,
        (reduced["PULocationID"] == versions["_vid"])
        & (versions["valid_from"] <= reduced["load_timestamp"])
        & (versions["valid_to"].isNull() | (reduced["load_timestamp"] < versions["valid_to"])),
        "left",
    )
    dim = zone_dimension(spark, tables_dir).select(
        F.col("LocationID").alias("_did"), F.col("Borough").alias("first_loaded")
    )
    named = as_of.join(dim, as_of["PULocationID"] == dim["_did"], "left")
    return named.groupBy(
        "month",
        F.col("as_loaded").alias("pick_up_as_loaded"),
        F.col("first_loaded").alias("pick_up_first_loaded"),
    ).agg(F.sum("n").cast("long").alias("rides"))


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240601


def sample_trips_by_month(
    spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Each fact row kept with probability ``fraction``; the seed fixes the sample.

    A hash of the row's values and the seed decides, so the sample does not depend on how files
    are split, and exact repeats of a row stay or go together. It needs no shuffle, and every month
    is sampled at the same rate independently of its size.
    """
    fact = trip_fact(spark, tables_dir)
    values = [F.col(name) for name in sorted(fact.columns) if name != "ID"]
    chance = F.pmod(F.xxhash64(F.lit(seed), *values), F.lit(1_000_000)) / 1_000_000
    return fact.where(chance < fraction).select(
        "month",
        "PUDate",
        "DODate",
        "PULocationID",
        "DOLocationID",
        "passenger_count",
        "trip_distance",
        "total_amount",
    )


# ---------------------------------------------------------------- the same summaries in SQL

MONTHLY_TRIP_SUMMARY_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT month, CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(passenger_count) AS BIGINT) AS passengers,
       SUM(trip_distance) AS distance, SUM(total_amount) AS revenue,
       SUM(trip_distance) / COUNT(*) AS mean_distance
FROM fact GROUP BY month"""

DAILY_TRIP_COUNTS_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT CAST(PUDate AS DATE) AS pickup_date, CAST(COUNT(*) AS BIGINT) AS trips FROM fact GROUP BY 1"""

HOURLY_DEMAND_BY_ZONE_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT PULocationID, CAST(hour(PUDate) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS trips
FROM fact GROUP BY 1, 2"""

_REAL_TIMES_SQL = (
    "PUDate <> TIMESTAMP '1900-01-01 00:00:00' AND DODate <> TIMESTAMP '1900-01-01 00:00:00'"
)

TRIP_DURATION_STATS_SQL = f"""WITH {FACT_ROWS_SQL},
rows AS (SELECT month, date_diff('second', PUDate, DODate) / 60.0 AS minutes FROM fact
         WHERE {_REAL_TIMES_SQL} AND DODate >= PUDate)
SELECT month, CAST(COUNT(*) AS BIGINT) AS trips, AVG(minutes) AS mean_minutes,
       quantile_cont(minutes, 0.5) AS median_minutes, MAX(minutes) AS max_minutes
FROM rows GROUP BY month"""

SPEED_BY_HOUR_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT CAST(hour(PUDate) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS trips,
       AVG(trip_distance / (date_diff('second', PUDate, DODate) / 3600.0)) AS mean_mph
FROM fact WHERE {_REAL_TIMES_SQL} AND DODate > PUDate AND trip_distance > 0 GROUP BY 1"""

ROLLING_7DAY_TRIPS_SQL = f"""WITH {FACT_ROWS_SQL},
days AS (SELECT CAST(PUDate AS DATE) AS pickup_date, CAST(COUNT(*) AS BIGINT) AS trips FROM fact
         WHERE CAST(PUDate AS DATE) BETWEEN DATE '{SPAN_START}' AND DATE '{SPAN_END}' GROUP BY 1)
SELECT a.pickup_date, a.trips, CAST(SUM(b.trips) AS BIGINT) AS trips_7d
FROM days a JOIN days b ON b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date
GROUP BY a.pickup_date, a.trips"""

TRIPS_CROSSING_MIDNIGHT_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT month, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(COUNT(*) FILTER (WHERE CAST(DODate AS DATE) > CAST(PUDate AS DATE)) AS BIGINT) AS crossing
FROM fact WHERE {_REAL_TIMES_SQL} GROUP BY month"""

PAYMENT_MIX_MONTHLY_SQL = f"""WITH {FACT_ROWS_SQL},
c AS (SELECT month, payment_type, CAST(COUNT(*) AS BIGINT) AS trips FROM fact GROUP BY 1, 2)
SELECT month, payment_type, trips, trips / SUM(trips) OVER (PARTITION BY month) AS share FROM c"""

TIP_RATE_BY_BOROUGH_SQL = f"""WITH {LOCATION_DIM_SQL},
card AS (
  SELECT CASE WHEN regexp_full_match(trim(PULocationID), '[+-]?[0-9]+')
              THEN CAST(trim(PULocationID) AS INTEGER) END AS pu,
         TRY_CAST(NULLIF(tip_amount, 'nan') AS DOUBLE) AS tip,
         TRY_CAST(NULLIF(fare_amount, 'nan') AS DOUBLE) AS fare
  FROM raw_trips WHERE payment_type = '1')
SELECT d.Borough AS pick_up, CAST(COUNT(*) AS BIGINT) AS trips,
       CASE WHEN SUM(fare) <> 0 THEN SUM(tip) / SUM(fare) END AS tip_rate
FROM card LEFT JOIN dim d ON card.pu = d.LocationID
WHERE tip IS NOT NULL AND fare IS NOT NULL
GROUP BY 1"""

FARE_PER_MILE_BY_RATE_SQL = """
WITH r AS (SELECT NULLIF(RatecodeID, 'nan') AS rate_code,
                  TRY_CAST(NULLIF(fare_amount, 'nan') AS DOUBLE) AS fare,
                  TRY_CAST(NULLIF(trip_distance, 'nan') AS DOUBLE) AS dist FROM raw_trips)
SELECT rate_code, CAST(COUNT(*) AS BIGINT) AS trips, SUM(fare) / SUM(dist) AS fare_per_mile
FROM r WHERE fare IS NOT NULL AND dist IS NOT NULL AND dist > 0 GROUP BY 1"""

REVENUE_BY_VENDOR_MONTH_SQL = """
SELECT NULLIF(VendorID, 'nan') AS vendor, substr(NULLIF(tpep_pickup_datetime, 'nan'), 1, 7) AS month,
       CAST(COUNT(*) AS BIGINT) AS trips, SUM(TRY_CAST(NULLIF(total_amount, 'nan') AS DOUBLE)) AS revenue
FROM raw_trips GROUP BY 1, 2"""

BOROUGH_OD_SHARE_SQL = f"""WITH {FACT_ROWS_SQL}, {LOCATION_DIM_SQL},
r AS (SELECT f.month, p.Borough AS pick_up, d.Borough AS drop_off, CAST(COUNT(*) AS BIGINT) AS rides
      FROM fact f LEFT JOIN dim p ON f.PULocationID = p.LocationID
                  LEFT JOIN dim d ON f.DOLocationID = d.LocationID GROUP BY 1, 2, 3)
SELECT month, pick_up, drop_off, rides, rides / SUM(rides) OVER (PARTITION BY month, pick_up) AS share
FROM r"""

BOROUGH_ZONE_ROLLUP_SQL = f"""WITH {FACT_ROWS_SQL}, {LOCATION_DIM_SQL},
t AS (SELECT p.Borough AS borough, p.Zone AS zone FROM fact f
      LEFT JOIN dim p ON f.PULocationID = p.LocationID WHERE year(f.PUDate) = {ROLLUP_YEAR})
SELECT CASE GROUPING(borough, zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END AS level,
       borough, zone, CAST(COUNT(*) AS BIGINT) AS trips
FROM t GROUP BY ROLLUP (borough, zone)"""

TOP_ROUTES_OVERALL_SQL = f"""WITH {FACT_ROWS_SQL}, {LOCATION_DIM_SQL},
r AS (SELECT p.Zone AS pick_up, d.Zone AS drop_off, CAST(COUNT(*) AS BIGINT) AS trips
      FROM fact f LEFT JOIN dim p ON f.PULocationID = p.LocationID
                  LEFT JOIN dim d ON f.DOLocationID = d.LocationID GROUP BY 1, 2)
SELECT * FROM (SELECT pick_up, drop_off, trips,
                      CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS ranking FROM r)
WHERE ranking <= {TOP_ROUTES}"""

ROUTE_MONTH_OVER_MONTH_SQL = f"""WITH {FACT_ROWS_SQL},
c AS (SELECT month, PULocationID, DOLocationID, CAST(COUNT(*) AS BIGINT) AS trips FROM fact
      WHERE CAST(PUDate AS DATE) BETWEEN DATE '{SPAN_START}' AND DATE '{SPAN_END}' GROUP BY 1, 2, 3)
SELECT a.month, a.PULocationID, a.DOLocationID, a.trips,
       CAST(COALESCE(b.trips, 0) AS BIGINT) AS prev_trips,
       CAST(a.trips - COALESCE(b.trips, 0) AS BIGINT) AS change
FROM c a LEFT JOIN c b ON a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID
 AND b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

BUSIEST_HOUR_PER_ZONE_SQL = f"""WITH {FACT_ROWS_SQL},
c AS (SELECT PULocationID, CAST(hour(PUDate) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS trips
      FROM fact GROUP BY 1, 2)
SELECT PULocationID, hour, trips FROM c
WHERE trips = (SELECT MAX(trips) FROM c c2 WHERE c2.PULocationID = c.PULocationID)"""

DISTANCE_QUARTILES_BY_BOROUGH_SQL = f"""WITH {FACT_ROWS_SQL}, {LOCATION_DIM_SQL}
SELECT p.Borough AS pick_up, CAST(COUNT(*) AS BIGINT) AS trips,
       quantile_cont(trip_distance, 0.25) AS first_quartile,
       quantile_cont(trip_distance, 0.5) AS median,
       quantile_cont(trip_distance, 0.75) AS third_quartile
FROM fact f LEFT JOIN dim p ON f.PULocationID = p.LocationID GROUP BY 1"""

SERVICE_ZONE_TRIP_MIX_SQL = """
SELECT z.service_zone, CAST(COUNT(*) AS BIGINT) AS trips, AVG(t.trip_distance) AS mean_distance
FROM typed_trips t LEFT JOIN zone_lookup z ON t.PULocationID = z.LocationID GROUP BY 1"""

UNKNOWN_LOCATION_TRIPS_SQL = f"""WITH {FACT_ROWS_SQL}, {LOCATION_DIM_SQL},
r AS (SELECT 'pickup' AS role, PULocationID AS location_id FROM fact
      UNION ALL SELECT 'dropoff', DOLocationID FROM fact)
SELECT role, location_id, CAST(COUNT(*) AS BIGINT) AS trips FROM r
WHERE location_id NOT IN (SELECT LocationID FROM dim) GROUP BY 1, 2"""

HEAVY_HITTER_ROUTES_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT PULocationID, DOLocationID, CAST(COUNT(*) AS BIGINT) AS trips_estimate FROM fact
GROUP BY 1, 2 HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM fact)"""

ROUTE_FARE_OUTLIERS_SQL = f"""WITH {FACT_ROWS_SQL},
r AS (SELECT PULocationID, DOLocationID, total_amount / trip_distance AS fpm FROM fact
      WHERE trip_distance > 0 AND total_amount > 0),
q AS (SELECT PULocationID, DOLocationID, CAST(COUNT(*) AS BIGINT) AS trips,
             quantile_cont(fpm, 0.25) AS q1, quantile_cont(fpm, 0.5) AS median,
             quantile_cont(fpm, 0.75) AS q3
      FROM r GROUP BY 1, 2 HAVING COUNT(*) >= {OUTLIER_MIN_TRIPS}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q)
SELECT f.PULocationID, f.DOLocationID, f.trips, f.q1, f.median, f.q3, f.low_fence, f.high_fence,
       CAST(COUNT(*) FILTER (WHERE r.fpm < f.low_fence OR r.fpm > f.high_fence) AS BIGINT) AS outliers
FROM f JOIN r USING (PULocationID, DOLocationID)
GROUP BY ALL"""

BOROUGH_AS_LOADED_SQL = f"""WITH {FACT_ROWS_SQL}, {LOCATION_DIM_SQL},
k AS (SELECT CAST(trim(LocationID) AS INTEGER) AS LocationID, Borough, Zone, load_timestamp
      FROM raw_zones WHERE regexp_full_match(trim(LocationID), '[+-]?[0-9]+')),
o AS (SELECT *, row_number() OVER w AS rn, lag(Borough) OVER w AS pb, lag(Zone) OVER w AS pz
      FROM k WINDOW w AS (PARTITION BY LocationID ORDER BY load_timestamp NULLS FIRST,
                          Borough NULLS FIRST, Zone NULLS FIRST)),
v0 AS (SELECT LocationID, Borough, Zone, load_timestamp AS valid_from FROM o
       WHERE rn = 1 OR NOT (Borough IS NOT DISTINCT FROM pb AND Zone IS NOT DISTINCT FROM pz)),
v AS (SELECT LocationID, Borough, valid_from,
             lead(valid_from) OVER (PARTITION BY LocationID ORDER BY valid_from NULLS FIRST,
                                    Borough NULLS FIRST, Zone NULLS FIRST) AS valid_to FROM v0)
SELECT f.month, v.Borough AS pick_up_as_loaded, d.Borough AS pick_up_first_loaded,
       CAST(COUNT(*) AS BIGINT) AS rides
FROM fact f
LEFT JOIN v ON f.PULocationID = v.LocationID AND v.valid_from <= f.load_timestamp
           AND (v.valid_to IS NULL OR f.load_timestamp < v.valid_to)
LEFT JOIN dim d ON f.PULocationID = d.LocationID
GROUP BY 1, 2, 3"""
