"""The cleaned trip fact: typed, defaulted, month-labelled rows of bronze trips.

Cleaning rules (missing means NULL or exactly the text ``nan``):

- ``PUDate``/``DODate``: the pickup/drop-off text as a zone-less timestamp; missing gives
  1900-01-01 00:00:00.
- ``PULocationID``/``DOLocationID``: integer; missing gives 0.
- ``passenger_count``: the number rounded half to even to an integer; missing gives 0.
- ``trip_distance``, ``total_amount``, ``payment_type``: double; missing gives 0.0.
- ``load_timestamp``: the bronze row's staging stamp; ``month``: ``PUDate`` as 'yyyy-MM'.

No row is dropped: repeats and re-staged files stay, so the fact has exactly one row per
bronze row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions import (
    DEFAULT_TIME,
    as_double,
    as_int,
    as_wallclock,
    month_label,
    round_half_even_int,
)
from meterline.session import limit_scans, read_table, use_utc

# Fact rows in SQL over a view raw_trips, for checking the Spark plan with another engine.
FACT_ROWS_SQL = """
fact AS (
  SELECT
    COALESCE(TRY_CAST(NULLIF(tpep_pickup_datetime, 'nan') AS TIMESTAMP),
             TIMESTAMP '1900-01-01 00:00:00') AS PUDate,
    COALESCE(TRY_CAST(NULLIF(tpep_dropoff_datetime, 'nan') AS TIMESTAMP),
             TIMESTAMP '1900-01-01 00:00:00') AS DODate,
    COALESCE(TRY_CAST(NULLIF(PULocationID, 'nan') AS INTEGER), 0) AS PULocationID,
    COALESCE(TRY_CAST(NULLIF(DOLocationID, 'nan') AS INTEGER), 0) AS DOLocationID,
    COALESCE(CAST(round_even(TRY_CAST(NULLIF(passenger_count, 'nan') AS DOUBLE), 0) AS INTEGER), 0)
      AS passenger_count,
    COALESCE(TRY_CAST(NULLIF(trip_distance, 'nan') AS DOUBLE), 0.0) AS trip_distance,
    COALESCE(TRY_CAST(NULLIF(total_amount, 'nan') AS DOUBLE), 0.0) AS total_amount,
    COALESCE(TRY_CAST(NULLIF(payment_type, 'nan') AS DOUBLE), 0.0) AS payment_type,
    load_timestamp,
    strftime(COALESCE(TRY_CAST(NULLIF(tpep_pickup_datetime, 'nan') AS TIMESTAMP),
             TIMESTAMP '1900-01-01 00:00:00'), '%Y-%m') AS month
  FROM raw_trips
)"""

FACT_COLUMNS = [
    "PUDate",
    "DODate",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "total_amount",
    "payment_type",
    "load_timestamp",
    "month",
]


def clean_trips(bronze: DataFrame, *also: str) -> DataFrame:
    """Bronze trip rows to fact rows (without ``ID``); a pure projection, one row per input row.

    ``also`` names bronze columns to carry along unchanged.
    """
    default_time = F.lit(DEFAULT_TIME).cast("timestamp_ntz")
    pu = F.coalesce(as_wallclock("tpep_pickup_datetime"), default_time)
    return bronze.select(
        pu.alias("PUDate"),
        F.coalesce(as_wallclock("tpep_dropoff_datetime"), default_time).alias("DODate"),
        F.coalesce(as_int("PULocationID"), F.lit(0)).alias("PULocationID"),
        F.coalesce(as_int("DOLocationID"), F.lit(0)).alias("DOLocationID"),
        F.coalesce(round_half_even_int(as_double("passenger_count")), F.lit(0)).alias(
            "passenger_count"
        ),
        F.coalesce(as_double("trip_distance"), F.lit(0.0)).alias("trip_distance"),
        F.coalesce(as_double("total_amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(as_double("payment_type"), F.lit(0.0)).alias("payment_type"),
        F.col("load_timestamp"),
        month_label(pu).alias("month"),
        *also,
    )


def with_ids(fact: DataFrame, first_id: int = 1) -> DataFrame:
    """Add a dense bigint ``ID``: ``first_id``, ``first_id + 1``, ... one per row, no gaps.

    Each input partition numbers its rows locally; a small table of per-partition row counts
    (one row per partition) gives every partition its starting offset. No shuffle of the rows
    is needed, and because ids stay dense, successive loads never approach the bigint limit.
    The input's partitioning must be deterministic (a file scan and row-wise operators).
    """
    local_bits = (1 << 33) - 1
    tagged = fact.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id().bitwiseAND(F.lit(local_bits))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.lit(first_id).cast("long") + F.col("_offset") + F.col("_row")).alias("ID"),
        *fact.columns,
    )


def bronze_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged bronze trip rows of ``raw_trips`` (or of a warehouse's bronze layer)."""
    use_utc(spark)
    limit_scans(spark)
    return read_table(spark, tables_dir, "raw_trips")


def stored_fact(tables_dir) -> DataFrame | None:
    """The typed, month-partitioned fact when ``tables_dir`` is a warehouse, else None."""
    if hasattr(tables_dir, "read_input"):
        return tables_dir.read("fact_trips").select(*FACT_COLUMNS)
    return None


def trip_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of every bronze trip (no ``ID``), the input of the analytic queries.

    Over a folder of input tables the rows are cleaned from ``raw_trips``; over a warehouse
    the stored typed fact is read instead (no text parsing, month partitions prunable).
    """
    use_utc(spark)
    limit_scans(spark)
    stored = stored_fact(tables_dir)
    return stored if stored is not None else clean_trips(bronze_trips(spark, tables_dir))


def pickup_text_starts(prefix: str) -> F.Column:
    """A pre-filter on the raw pickup text that Parquet can evaluate against row-group stats.

    Pickup text is 'YYYY-MM-DD HH:MM:SS', so rows whose pickup lies in a month or day start with
    its label. Callers still apply the exact filter on the parsed time.
    """
    return F.col("tpep_pickup_datetime").startswith(prefix)


def load_trip_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze trip row cleaned into the fact, with a unique ``ID``."""
    return with_ids(trip_fact(spark, tables_dir))
