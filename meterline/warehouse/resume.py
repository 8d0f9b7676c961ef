"""Finishing a load that stopped partway, so that every landed trip counts once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.plans.fact import clean_trips
from meterline.schemas import TRIP_COLUMNS
from meterline.session import cut_lineage, use_utc
from meterline.sources.landing import LOADER_PATTERNS, list_landing, match_loaders, rows_of_files, unrecorded
from meterline.sources.scans import scan_trip_files
from meterline.warehouse.ingest import record_files
from meterline.warehouse.pipeline import append_to_fact, load_fact_increment
from meterline.warehouse.removal import remove_files
from meterline.warehouse.tables import Warehouse


def resume_interrupted_load(wh: Warehouse, landing_root: str, run_time: dt.datetime) -> DataFrame:
    """Load every landed trip file that the ledger doesn't record, whatever is there of it.

    Only the ledger tells finished files from unfinished ones. Rows of unfinished files leave bronze
    and the fact, the files are staged whole with ``run_time``, their rows join the fact, and last they
    are recorded. A stop at any point is resumed by the next run in the same way; a run with nothing
    unfinished changes no table.

    Returns one row per landed trip file: source_file, resumed, discarded_rows, bronze_rows, fact_rows.
    """
    use_utc(wh.spark)
    landed = cut_lineage(match_loaders(list_landing(wh.spark, landing_root), {"trip": LOADER_PATTERNS["trip"]}).select("key"))
    unfinished = cut_lineage(unrecorded(landed, wh.read("file_ledger")))
    counted = lambda rows, name: rows.groupBy(F.col("source_file").alias("key")).agg(F.count("*").alias(name))
    before = wh.read_folders_of(unfinished) if wh.exists("bronze_trips") else wh.read("bronze_trips")
    discarded = cut_lineage(counted(rows_of_files(before, unfinished), "discarded_rows"))
    if not unfinished.isEmpty():
        remove_files(wh, unfinished)
        load_fact_increment(wh)  # finished files whose rows never reached the fact
        staged = scan_trip_files(wh.spark, landing_root, unfinished)
        wh.append("bronze_trips", staged.select(*TRIP_COLUMNS, F.lit(run_time).cast("timestamp").alias("load_timestamp"), "source_file"))
        fresh = rows_of_files(wh.read_folders_of(unfinished), unfinished)
        append_to_fact(wh, clean_trips(fresh, "source_file"))
        record_files(wh, unfinished.withColumnRenamed("key", "filename"), run_time)
    rows = landed.join(unfinished.withColumn("resumed", F.lit(True)), "key", "left").join(discarded, "key", "left")
    for table, name in (("bronze_trips", "bronze_rows"), ("fact_trips", "fact_rows")):
        rows = rows.join(counted(wh.read(table), name), "key", "left")
    return rows.na.fill(False, ["resumed"]).na.fill(0).withColumnRenamed("key", "source_file").select(
        "source_file", "resumed", "discarded_rows", "bronze_rows", "fact_rows"
    )
