"""Trip counts that can be given to anyone without exposing single riders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.locations import name_routes
from meterline.plans.fleet import LOCATED_TRIPS_SQL, located_trips
from meterline.plans.reports import LOCATION_DIM_SQL, zone_dimension
from meterline.session import cut_lineage, scratch_path
from meterline.warehouse.tables import Warehouse

#: Fewest trips that a published row may stand for.
LEAST_TRIPS = 10


def releasable_counts(trips: DataFrame, dim: DataFrame, least: int = LEAST_TRIPS) -> DataFrame:
    """Trip counts of at least ``least``, each trip in the finest group that is large enough.

    Trips are grouped by day and locations; those of small groups by month and locations; those still
    in small groups by month and boroughs. What is left then stays unpublished. Trips are read once:
    the coarser levels add up the counts of the finer ones. Returns level, period, pick_up, drop_off, trips.
    """
    ids = ["PULocationID", "DOLocationID"]
    small, total = F.col("trips") < least, F.sum("trips").alias("trips")
    daily = cut_lineage(trips.groupBy("month", F.col("PUDate").cast("date").alias("day"), *ids).agg(F.count("*").alias("trips")))
    monthly = cut_lineage(daily.where(small).groupBy("month", *ids).agg(total))
    boroughs = name_routes(monthly.where(small), dim, dim, "Borough").groupBy("month", "pick_up", "drop_off").agg(total)

    def published(groups: DataFrame, level: str, period: str, pick_up: str, drop_off: str) -> DataFrame:
        ends = F.col(pick_up).cast("string").alias("pick_up"), F.col(drop_off).cast("string").alias("drop_off")
        return groups.where(~small).select(F.lit(level).alias("level"), F.col(period).cast("string").alias("period"), *ends, "trips")

    return published(daily, "day", "day", *ids).unionByName(published(monthly, "month", "month", *ids)).unionByName(
        published(boroughs, "borough", "month", "pick_up", "drop_off")
    )


def publish_counts(wh: Warehouse, counts: DataFrame, least: int = LEAST_TRIPS) -> None:
    """Replace the public table; a row of fewer than ``least`` trips fails the run and leaves the table as it was."""
    counts = cut_lineage(counts)
    exposed = counts.where(F.coalesce(F.col("trips") < least, F.lit(True))).count()
    if exposed:
        raise ValueError(f"{exposed} rows stand for fewer than {least} trips")
    wh.overwrite("public_trip_counts", counts)


def public_trip_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish trip counts as fine in time and place as ten trips a row allow; the stored table.

    Every distinct trip record with a pickup time and both locations counts once.
    """
    counts = releasable_counts(located_trips(spark, tables_dir), zone_dimension(spark, tables_dir))
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    publish_counts(wh, counts)
    return wh.read("public_trip_counts")


PUBLIC_TRIP_RELEASE_SQL = f"""
WITH {LOCATED_TRIPS_SQL}, {LOCATION_DIM_SQL},
daily AS (SELECT month, CAST(CAST(PUDate AS DATE) AS VARCHAR) AS day, PULocationID AS a, DOLocationID AS b, COUNT(*) AS n
          FROM fact GROUP BY ALL),
monthly AS (SELECT month, a, b, SUM(n) AS n FROM daily WHERE n < 10 GROUP BY ALL),
boroughs AS (SELECT month, p.Borough AS a, d.Borough AS b, SUM(n) AS n
             FROM monthly LEFT JOIN dim p ON a = p.LocationID LEFT JOIN dim d ON b = d.LocationID
             WHERE n < 10 GROUP BY month, p.Borough, d.Borough)
SELECT 'day' AS level, day AS period, CAST(a AS VARCHAR) AS pick_up, CAST(b AS VARCHAR) AS drop_off, CAST(n AS BIGINT) AS trips
FROM daily WHERE n >= 10
UNION ALL SELECT 'month', month, CAST(a AS VARCHAR), CAST(b AS VARCHAR), CAST(n AS BIGINT) FROM monthly WHERE n >= 10
UNION ALL SELECT 'borough', month, a, b, CAST(n AS BIGINT) FROM boroughs WHERE n >= 10"""
