"""How the coded columns of landed trip files change from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions import file_month, present
from meterline.plans.fact import bronze_trips
from meterline.schemas import TRIP_COLUMNS
from meterline.session import cut_lineage

#: Times, distances and amounts that differ from trip to trip; all other columns hold codes or fixed charges.
MEASURED = {
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
}
CODED = [name for name in TRIP_COLUMNS if name not in MEASURED]


def value_drift(bronze: DataFrame) -> DataFrame:
    """Per file month and coded column: missing_share, new_values and drift from the month before.

    One pass counts every value per month; all else works on those counts. A missing value is NULL
    there. Each month's shares are set against the previous month's by adding them once to their
    own month and taking them once from the next, so that values that vanished count too.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), present(name).alias("value")) for name in CODED])
    counts = bronze.select(file_month("source_file").alias("file_month"), F.explode(cells).alias("cell"))
    counts = cut_lineage(counts.groupBy("file_month", "cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n")))

    months = counts.where(F.col("column_name") == CODED[0]).groupBy("file_month").agg(F.sum("n").alias("rows"))
    order = Window.orderBy("file_month")  # one row a month
    months = months.select(
        "file_month", "rows", F.lead("file_month").over(order).alias("next"), (F.row_number().over(order) == 1).alias("is_first")
    )
    first_seen = F.min("file_month").over(Window.partitionBy("column_name", "value")) == F.col("file_month")
    shares = counts.withColumn("is_new", first_seen & F.col("value").isNotNull()).join(months, "file_month").withColumn(
        "share", F.col("n") / F.col("rows")
    )
    both = F.array(
        F.struct("file_month", F.col("share").alias("change"), "share", "is_new"),
        F.struct(F.col("next").alias("file_month"), (-F.col("share")).alias("change"), F.lit(0.0).alias("share"), F.lit(False).alias("is_new")),
    )
    changes = shares.select("column_name", "value", F.explode(both).alias("m")).where("m.file_month IS NOT NULL")
    changes = changes.groupBy("m.file_month", "column_name", "value").agg(
        F.sum("m.change").alias("change"), F.sum("m.share").alias("share"), F.max("m.is_new").alias("is_new")
    )
    found = changes.groupBy("file_month", "column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("share")).otherwise(0.0)).alias("missing_share"),
        F.count_if("is_new").alias("new_values"),
        (F.sum(F.abs("change")) / 2).alias("drift"),
    )
    return found.join(months, "file_month").select(
        "file_month", "column_name", "missing_share", "new_values", F.when(~F.col("is_first"), F.col("drift")).alias("drift")
    )


def landed_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show renumbered codes, swapped columns and lost values in landed files before reports change.

    Drift is half the summed difference of the values' shares: 0 for the same mix as the month before,
    1 for nothing in common, NULL in the first month. Files without a month in their name are left out.
    """
    return value_drift(bronze_trips(spark, tables_dir).where(file_month("source_file").isNotNull()))


LANDED_VALUE_DRIFT_SQL = f"""
WITH cells AS (
  UNPIVOT (SELECT regexp_extract(source_file, 'yellow_tripdata_(.{{7}})', 1) AS file_month,
                  {", ".join(f"COALESCE({name}, 'nan') AS {name}" for name in CODED)} FROM raw_trips)
  ON {", ".join(CODED)} INTO NAME column_name VALUE v),
counts AS (SELECT file_month, column_name, v, COUNT(*) AS n FROM cells GROUP BY ALL),
shares AS (SELECT *, n / SUM(n) OVER (PARTITION BY file_month, column_name) AS share,
                  MIN(file_month) OVER (PARTITION BY column_name, v) AS seen FROM counts),
months AS (SELECT file_month, LAG(file_month) OVER (ORDER BY file_month) AS before FROM (SELECT DISTINCT file_month FROM counts)),
drifts AS (
  SELECT m.file_month, k.column_name, SUM(ABS(COALESCE(a.share, 0) - COALESCE(b.share, 0))) / 2 AS drift
  FROM months m CROSS JOIN (SELECT DISTINCT column_name, v FROM counts) k
  LEFT JOIN shares a ON a.file_month = m.file_month AND a.column_name = k.column_name AND a.v = k.v
  LEFT JOIN shares b ON b.file_month = m.before AND b.column_name = k.column_name AND b.v = k.v
  WHERE m.before IS NOT NULL GROUP BY ALL)
SELECT s.file_month, s.column_name, COALESCE(SUM(share) FILTER (v = 'nan'), 0) AS missing_share,
       COUNT(*) FILTER (v <> 'nan' AND seen = s.file_month) AS new_values, ANY_VALUE(drift) AS drift
FROM shares s LEFT JOIN drifts d USING (file_month, column_name) GROUP BY ALL"""
