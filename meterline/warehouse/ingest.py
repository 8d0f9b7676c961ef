"""Staging landed files into bronze, driven by the file ledger.

One run: record files that bronze holds but the ledger lacks (the trace of a run that stopped
between the two writes), list the landing area, keep the keys a loader's pattern matches, drop
keys the ledger records, scan every new file in one pass per physical schema, stamp the rows with the run time
and append them to bronze; only then record one ledger row per new file. A rerun finds nothing
new and adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.schemas import TRIP_COLUMNS, ZONE_COLUMNS
from meterline.session import cut_lineage
from meterline.sources.landing import LOADER_PATTERNS, list_landing, match_loaders, unrecorded
from meterline.sources.scans import scan_trip_files, scan_zone_files
from meterline.warehouse.removal import finish_removals
from meterline.warehouse.tables import Warehouse

BRONZE_TABLE = {"trip": "bronze_trips", "zone": "bronze_zones"}


def new_files(wh: Warehouse, landing_root: str, kind: str) -> DataFrame:
    """Keys of ``kind`` in the landing area that the ledger does not record."""
    listing = list_landing(wh.spark, landing_root)
    candidates = match_loaders(listing, {kind: LOADER_PATTERNS[kind]}).select("key")
    return unrecorded(candidates, wh.read("file_ledger"))


def missing_ledger_rows(wh: Warehouse, kind: str = "trip") -> DataFrame:
    """Files staged in bronze but absent from the ledger: filename, rows, first_loaded.

    These are the traces of a run that stopped between the bronze write and the ledger write.
    """
    bronze = wh.read(BRONZE_TABLE[kind])
    return files_missing_from_ledger(bronze, wh.read("file_ledger"))


def files_missing_from_ledger(bronze: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per distinct bronze source_file equal to no ledger filename: row count and first stamp."""
    per_file = bronze.groupBy(F.col("source_file").alias("filename")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("load_timestamp").alias("first_loaded")
    )
    names = ledger.select("filename").where(F.col("filename").isNotNull())
    return per_file.join(names, "filename", "left_anti")


def record_files(wh: Warehouse, filenames: DataFrame, run_time: dt.datetime) -> None:
    """Append one ledger row per filename with a new unique id and the run time."""
    ledger = wh.read("file_ledger")
    next_id = ledger.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    rows = filenames.select(
        (F.lit(next_id).cast("long") + F.monotonically_increasing_id()).alias("id"),
        F.col("filename"),
        F.lit(run_time).cast("timestamp").alias("processed_datetime"),
    )
    wh.append("file_ledger", rows)


def repair_ledger(wh: Warehouse, run_time: dt.datetime, kind: str = "trip") -> DataFrame:
    """Record the files bronze holds without a ledger row; returns what was found."""
    missing = cut_lineage(missing_ledger_rows(wh, kind))
    record_files(wh, missing.select("filename"), run_time)
    return missing


def stage_files(
    wh: Warehouse,
    landing_root: str,
    kind: str,
    run_time: dt.datetime,
    replace: bool = False,
) -> DataFrame:
    """Stage every new ``kind`` file ('trip' or 'zone') into bronze; returns the new keys (``key``).

    ``replace=True`` empties bronze once and loads all new files when at least one exists, and
    leaves bronze untouched otherwise. Files with no rows are still recorded in the ledger.
    """
    spark = wh.spark
    finish_removals(wh)
    if not replace:
        # Files a stopped run staged without recording are recorded now, not loaded again.
        repair_ledger(wh, run_time, kind)
    keys = cut_lineage(new_files(wh, landing_root, kind))
    if keys.isEmpty():
        return keys
    scan = scan_trip_files if kind == "trip" else scan_zone_files
    columns = TRIP_COLUMNS if kind == "trip" else ZONE_COLUMNS
    rows = scan(spark, landing_root, keys).select(
        *columns, F.lit(run_time).cast("timestamp").alias("load_timestamp"), "source_file"
    )
    table = BRONZE_TABLE[kind]
    if replace:
        wh.overwrite(table, rows)
    else:
        wh.append(table, rows)
    record_files(wh, keys.withColumnRenamed("key", "filename"), run_time)
    return keys
