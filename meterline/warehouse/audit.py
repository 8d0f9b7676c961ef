"""Loading new trip files only after each has passed an audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.plans.quality import outside_file_month, quarantine_reason
from meterline.schemas import TRIP_COLUMNS
from meterline.session import cut_lineage, use_utc
from meterline.sources.landing import rows_of_files
from meterline.sources.scans import scan_trip_files
from meterline.warehouse.ingest import new_files, record_files, repair_ledger
from meterline.warehouse.pipeline import load_fact_increment
from meterline.warehouse.removal import finish_removals
from meterline.warehouse.tables import Warehouse

#: Largest share of a file's rows, in percent, that may lie outside its month or be bad.
OUTSIDE_PERCENT, BAD_PERCENT = 3, 2


def judge_files(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per file of ``keys``: source_file, rows, outside_month, bad_rows and verdict.

    The verdict is the first that applies of empty, wrong_month, bad_rows and published.
    """
    counted = rows.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        F.count_if(outside_file_month()).alias("outside_month"),
        F.count_if(quarantine_reason().isNotNull()).alias("bad_rows"),
    )
    verdict = (
        F.when(F.col("rows") == 0, "empty")
        .when(100 * F.col("outside_month") > OUTSIDE_PERCENT * F.col("rows"), "wrong_month")
        .when(100 * F.col("bad_rows") > BAD_PERCENT * F.col("rows"), "bad_rows")
        .otherwise("published")
    )
    files = keys.select(F.col("key").alias("source_file"))
    return files.join(counted, "source_file", "left").na.fill(0).withColumn("verdict", verdict)


def load_audited_trips(wh: Warehouse, landing_root: str, run_time: dt.datetime) -> DataFrame:
    """Judge every new trip file whole, load the good ones and hold the others back.

    The rows judged are stored first and loaded from there, so a file that changes meanwhile can't slip
    in unjudged. Published files reach bronze, the ledger and the fact with all their rows. The others
    stand in ``held_trip_files`` and are judged again by the next run, so a corrected file can pass. A
    run that stopped is completed by the next one. ``run_time`` must be later than that of earlier
    loads, as the fact takes what was staged since.

    Returns the verdicts with each file's rows in the fact (``fact_rows``).
    """
    use_utc(wh.spark)
    finish_removals(wh)
    repair_ledger(wh, run_time)
    keys = cut_lineage(new_files(wh, landing_root, "trip"))
    rows = cut_lineage(scan_trip_files(wh.spark, landing_root, keys))
    verdicts = cut_lineage(judge_files(keys, rows))
    wh.overwrite("held_trip_files", verdicts.where("verdict <> 'published'"))
    good = verdicts.where("verdict = 'published'").select("source_file")
    if not good.isEmpty():
        staged = rows_of_files(rows, good.withColumnRenamed("source_file", "key"))
        wh.append("bronze_trips", staged.select(*TRIP_COLUMNS, F.lit(run_time).cast("timestamp").alias("load_timestamp"), "source_file"))
        record_files(wh, good.withColumnRenamed("source_file", "filename"), run_time)
    load_fact_increment(wh)
    loaded = wh.read("fact_trips").groupBy("source_file").agg(F.count("*").alias("fact_rows"))
    return verdicts.join(loaded, "source_file", "left").na.fill(0, ["fact_rows"])
