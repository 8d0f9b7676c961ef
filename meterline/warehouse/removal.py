"""Taking single files' rows out of the stored trip tables, in steps that can be stopped and rerun.

The rows that stay in the affected months are first written aside, then listed as a pending removal,
and only then put in place of the old ones. A stop before the listing leaves the tables untouched; a
stop after it is finished by the next load, from the rows written aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import path_exists, stamp_statistics
from meterline.sources.landing import rows_of_files
from meterline.warehouse.tables import FILE_MONTH, Warehouse

# Tables with a source_file column, and the column their folders are named by.
FOLDERS = {"fact_trips": "month", "bronze_trips": FILE_MONTH}


def _aside(wh: Warehouse, table: str, part: str) -> str:
    return f"{wh.root}/_removals/{table}/{part}"


def _with_folder(wh: Warehouse, table: str) -> DataFrame:
    return wh.read_by_file_month() if table == "bronze_trips" else wh.read(table)


def _around(wh: Warehouse, table: str, files: DataFrame) -> DataFrame:
    """The part of the table that can hold the ``files``; only bronze folders are named by file."""
    return wh.read_folders_of(files) if table == "bronze_trips" else wh.read(table)


def write_aside(wh: Warehouse, table: str, files: DataFrame) -> None:
    """Store what the months hold without the ``files`` (column ``key``), then list these months."""
    folder, rows = FOLDERS[table], _around(wh, table, files)
    months = [r[0] for r in rows_of_files(rows, files).select(folder).distinct().collect()]  # labels
    if months:
        kept = rows_of_files(rows.where(F.col(folder).isin(months)), files, "left_anti")
        kept.write.mode("overwrite").parquet(_aside(wh, table, "kept"))
        listed = wh.spark.createDataFrame([(month,) for month in months], "month string")
        listed.coalesce(1).write.mode("overwrite").parquet(_aside(wh, table, "pending"))


def finish_removals(wh: Warehouse) -> None:
    """Put rows written aside in place of the old ones, where a removal is pending."""
    for table, folder in FOLDERS.items():
        pending = _aside(wh, table, "pending")
        if not path_exists(wh.spark, f"{pending}/_SUCCESS"):
            continue
        months = [r[0] for r in wh.spark.read.schema("month string").parquet(pending).collect()]
        if not months:
            continue
        kept = wh.spark.read.schema(_with_folder(wh, table).schema).parquet(_aside(wh, table, "kept"))
        left = {r[0] for r in kept.select(folder).distinct().collect()}
        if left:
            with stamp_statistics(wh.spark):
                kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(folder).parquet(wh.path(table))
        for month in set(months) - left:
            kept.limit(0).drop(folder).write.mode("overwrite").parquet(f"{wh.path(table)}/{folder}={month}")
        wh.spark.createDataFrame([], "month string").write.mode("overwrite").parquet(pending)


def remove_files(wh: Warehouse, files: DataFrame) -> None:
    """Remove all rows of the ``files`` (column ``key``) from the fact and from bronze."""
    finish_removals(wh)
    for table in FOLDERS:
        if wh.exists(table):
            write_aside(wh, table, files)
            finish_removals(wh)
