"""Published rankings that later files changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.locations import location_dimension, name_routes
from meterline.operators.ranking import rank_within
from meterline.plans.fact import FACT_ROWS_SQL, trip_fact
from meterline.session import read_table

FIRST_MONTH, LAST_MONTH = "2023-01", "2024-12"


def restated_rankings(fact: DataFrame, dim: DataFrame, first: str, last: str) -> DataFrame:
    """Borough routes whose rides or rank differ between a month's first publication and now.

    A month is published on the first day of the next one, from the rows loaded by the end of that
    day. One pass counts both states per id route; names are joined to these few rows.
    """
    published_by = F.date_add(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), 1).cast("timestamp")
    routes = fact.where(F.col("month").between(first, last)).groupBy("month", "PULocationID", "DOLocationID").agg(
        F.count("*").alias("final"), F.count_if(F.col("load_timestamp") < published_by).alias("published")
    )
    rides = name_routes(routes, dim, dim, "Borough").groupBy("month", "pick_up", "drop_off").agg(
        F.sum("published").alias("published_rides"), F.sum("final").alias("final_rides")
    )
    ranked = rank_within(rides, ["month", "pick_up"], "final_rides", "final_ranking")
    ranked = rank_within(ranked, ["month", "pick_up"], "published_rides", "place")
    # Routes without rides then come last in that order, so they don't move the others.
    ranked = ranked.withColumn("published_ranking", F.when(F.col("published_rides") > 0, F.col("place")))
    return ranked.where(
        (F.col("published_rides") != F.col("final_rides"))
        | ~F.col("published_ranking").eqNullSafe(F.col("final_ranking"))
    ).select("month", "pick_up", "drop_off", "published_rides", "final_rides", "published_ranking", "final_ranking")


def restated_borough_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which published borough rankings no longer hold, now that late and restaged files are in."""
    dim = location_dimension(read_table(spark, tables_dir, "raw_zones"))
    return restated_rankings(trip_fact(spark, tables_dir), dim, FIRST_MONTH, LAST_MONTH)


RESTATED_BOROUGH_RANKINGS_SQL = f"""
WITH {FACT_ROWS_SQL},
dim AS (
  SELECT CAST(trim(LocationID) AS INTEGER) AS id,
         arg_min(struct_pack(b := Borough), (load_timestamp, Borough IS NOT NULL, Borough, Zone IS NOT NULL, Zone)).b AS Borough
  FROM raw_zones WHERE regexp_full_match(trim(LocationID), '[+-]?[0-9]+') GROUP BY 1),
rides AS (
  SELECT month, p.Borough AS pick_up, d.Borough AS drop_off, COUNT(*) AS final_rides,
         COUNT(*) FILTER (WHERE load_timestamp <
           timezone('UTC', CAST(month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH + INTERVAL 1 DAY)) AS published_rides
  FROM fact LEFT JOIN dim p ON PULocationID = p.id LEFT JOIN dim d ON DOLocationID = d.id
  WHERE month BETWEEN '{FIRST_MONTH}' AND '{LAST_MONTH}' GROUP BY ALL),
published AS (
  SELECT month, pick_up, drop_off, RANK() OVER (PARTITION BY month, pick_up ORDER BY published_rides DESC) AS r
  FROM rides WHERE published_rides > 0),
final AS (SELECT *, RANK() OVER (PARTITION BY month, pick_up ORDER BY final_rides DESC) AS r FROM rides)
SELECT f.month, f.pick_up, f.drop_off, f.published_rides, f.final_rides,
       CAST(p.r AS INTEGER) AS published_ranking, CAST(f.r AS INTEGER) AS final_ranking
FROM final f LEFT JOIN published p ON f.month = p.month AND f.pick_up IS NOT DISTINCT FROM p.pick_up
  AND f.drop_off IS NOT DISTINCT FROM p.drop_off
WHERE f.published_rides <> f.final_rides OR p.r IS DISTINCT FROM f.r"""
