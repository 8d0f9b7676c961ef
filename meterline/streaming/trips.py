"""Structured Streaming jobs over trip files as they arrive.

Every job keeps its progress in a checkpoint folder: the file source records which files it has
read, state stores keep running aggregates, and the Parquet file sink commits each batch with a
log entry, so a restart neither skips nor repeats a file. Jobs run with an available-now trigger
(process what has arrived, then stop); schedule them, or start them with a processing-time
trigger to run continuously.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import as_wallclock, file_month, is_missing
from meterline.operators.locations import location_dimension, name_routes
from meterline.operators.ranking import rank_within
from meterline.plans.fact import clean_trips
from meterline.plans.quality import distinct_records
from meterline.schemas import BRONZE_TRIPS, TRIP_COLUMNS
from meterline.session import cut_lineage, limit_scans, path_exists, use_utc
from meterline.sources.landing import TRIP_PATTERN
from meterline.streaming.landed_files import LandedFiles

LATE_AFTER_DAYS = 45


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def landing_trip_stream(spark: SparkSession, landing_root: str, log: str) -> DataFrame:
    """New trip files under the landing root as a stream of bronze rows.

    Every key of the trip pattern counts, hidden names too, and columns are bound by position as in
    batch staging. ``log`` is the folder where the source remembers arrivals; it belongs to one
    checkpoint. ``load_timestamp`` is the batch's processing time, shared by all rows of a file.
    """
    use_utc(spark)
    spark.dataSource.register(LandedFiles)
    stream = spark.readStream.format("landed_files").options(
        path=landing_root, pattern=TRIP_PATTERN, log=log, columns=json.dumps(TRIP_COLUMNS)
    ).load()
    return stream.select(*TRIP_COLUMNS, F.current_timestamp().alias("load_timestamp"), "source_file")


def ingest_trip_stream(spark: SparkSession, landing_root: str, bronze_path: str, checkpoint: str) -> None:
    """Append every newly arrived trip file to bronze exactly once (file sink commit log)."""
    stream = landing_trip_stream(spark, landing_root, f"{checkpoint}/arrivals")
    _run(stream.writeStream.format("parquet").option("path", bronze_path).outputMode("append"), f"{checkpoint}/query")


def staged_trip_stream(spark: SparkSession, folder: str, file_glob: str) -> DataFrame:
    """Staged bronze trip rows (with their own stamps and source files) read as a stream.

    ``file_glob`` matches Parquet files in the folder, or tables stored there as folders of part files.
    """
    use_utc(spark)
    limit_scans(spark)
    # The braces make any name a pattern: Spark streams a plain path only if it is a folder.
    return spark.readStream.schema(BRONZE_TRIPS).parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def hourly_pickups(spark: SparkSession, bronze: DataFrame, out_path: str, checkpoint: str) -> None:
    """Running trip count per pickup hour; late trips still update their hour.

    No watermark: the state holds one counter per hour of the data's span, and every batch
    republishes the complete, updated table.
    """
    counts = (
        clean_trips(bronze)
        .groupBy(F.date_trunc("hour", F.col("PUDate")).cast("timestamp_ntz").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def route_ranking(
    spark: SparkSession, bronze: DataFrame, zones: DataFrame, out_path: str, checkpoint: str
) -> None:
    """Keep the monthly borough ride ranking current as trips stream in.

    The state holds ride counts per (month, pickup id, drop-off id); each batch names the
    updated id routes through the location dimension (at rest), ranks every month and
    republishes the ranking.
    """
    counts = clean_trips(bronze).groupBy("month", "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n")
    )
    dim = location_dimension(zones)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        ranking = _rank_counted(batch, dim)
        ranking.write.mode("overwrite").parquet(out_path)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def _rank_counted(counted: DataFrame, dim: DataFrame) -> DataFrame:
    named = name_routes(counted, dim, dim, "Borough")
    routes = named.groupBy("month", "pick_up", "drop_off").agg(
        F.sum("n").cast("long").alias("total_rides")
    )
    return rank_within(routes, ["month", "pick_up"], "total_rides").select(
        "month", "pick_up", "drop_off", "total_rides", "ranking"
    )


def stored_records(spark: SparkSession, out_path: str, batch: DataFrame) -> DataFrame:
    """De-duplicated records of the files that ``batch`` carries; no other record can equal one of the batch.

    The list of files has one row a file, so it is sent to where the records are.
    """
    files = batch.select("source_file", F.coalesce(file_month("source_file"), F.lit("unknown")).alias("file_month"))
    files = cut_lineage(files.distinct())
    months = [r[0] for r in files.select("file_month").distinct().collect()]  # labels
    stored = spark.read.parquet(out_path).where(F.col("file_month").isin(months))
    return stored.join(F.broadcast(files), stored["source_file"].eqNullSafe(files["source_file"]), "left_semi")


def dedupe_trips(spark: SparkSession, bronze: DataFrame, out_path: str, checkpoint: str) -> None:
    """Write each distinct trip record once to a de-duplicated table as records stream in.

    Each batch collapses its own copies, then anti-joins (NULL equal to NULL) the records the
    table already holds, so a re-staged file, or a batch replayed after a restart, adds nothing.
    The table itself is the de-duplication state; it is partitioned by the month named in the
    file name, so a batch only reads the partitions of the files it carries, and compares its
    records with those of the same files only.
    """
    keys = TRIP_COLUMNS + ["source_file"]

    def merge(batch: DataFrame, _batch_id: int) -> None:
        landed = F.coalesce(file_month("source_file"), F.lit("unknown"))
        fresh = distinct_records(batch).select(*keys, "first_load_timestamp").withColumn("file_month", landed)
        if path_exists(spark, out_path):
            existing = stored_records(spark, out_path, batch).select(*keys, "file_month")
            cond = [fresh[c].eqNullSafe(existing[c]) for c in keys + ["file_month"]]
            fresh = fresh.join(existing, cond, "left_anti")
        fresh.write.mode("append").partitionBy("file_month").parquet(out_path)

    _run(bronze.writeStream.foreachBatch(merge), checkpoint)


def late_trip_alerts(spark: SparkSession, bronze: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append an alert for every trip staged more than 45 days after its pickup day.

    A stateless filter into the Parquet file sink, whose commit log makes each alert appear once.
    """
    pickup_day = as_wallclock("tpep_pickup_datetime").cast("date")
    days_late = F.datediff(F.to_date("load_timestamp"), pickup_day)
    alerts = bronze.where(~is_missing("tpep_pickup_datetime")).select(
        "source_file", "tpep_pickup_datetime", "load_timestamp", days_late.alias("days_late")
    ).where(F.col("days_late") > LATE_AFTER_DAYS)
    _run(alerts.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint)
