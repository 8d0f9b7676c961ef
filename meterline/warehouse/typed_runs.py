"""The warehouse run over delimited files: typed staging, slim trips and the month reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.plans.reports import (
    borough_ride_ranks,
    current_snapshot,
    rank_change_history,
    top_of_ranking,
    zone_passenger_top,
)
from meterline.plans.typed import slim_trips
from meterline.schemas import TYPED_ZONES
from meterline.session import cut_lineage, use_utc
from meterline.sources.scans import scan_typed_csv, scan_zone_csv
from meterline.warehouse.pipeline import month_range, write_months
from meterline.warehouse.tables import Warehouse

REPORTS = {
    "top_zones_by_passengers": "total_passengers",
    "borough_ride_ranking": "total_rides",
    "borough_rank_changes": None,
    "current_top_boroughs": None,
}


def refresh_typed_warehouse(wh: Warehouse, trips_root: str, zones_path: str, first: str, last: str) -> DataFrame:
    """One run from delimited files to reports, for the months from ``first`` to ``last``.

    Typed trips, the typed lookup and the slim trips are replaced, each stored before the next step
    reads it, then all months are ranked in one pass over the slim trips. A file whose header or
    field count doesn't fit stops the run before its table is replaced. A second run leaves the same
    rows. Returns the rows of all four reports.
    """
    use_utc(wh.spark)
    # Both files are read whole before anything is replaced.
    trips, zones = cut_lineage(scan_typed_csv(wh.spark, trips_root)), cut_lineage(scan_zone_csv(wh.spark, zones_path, TYPED_ZONES))
    wh.overwrite("typed_trips", trips)
    wh.overwrite("typed_zones", zones)
    wh.overwrite("slim_trips", slim_trips(wh.read("typed_trips")))
    slim = wh.read("slim_trips").withColumnRenamed("Date", "month").where(F.col("month").between(first, last))
    zones, months = wh.read("typed_zones"), month_range(first, last)
    ranking = cut_lineage(borough_ride_ranks(slim, zones, zones))
    write_months(wh, "top_zones_by_passengers", cut_lineage(zone_passenger_top(slim, zones, zones)), months)
    write_months(wh, "borough_ride_ranking", ranking, months)
    write_months(wh, "borough_rank_changes", cut_lineage(rank_change_history(top_of_ranking(ranking), first)), months)
    wh.overwrite("current_top_boroughs", current_snapshot(ranking.where(F.col("month") == last)))
    return stored_reports(wh)


def stored_reports(wh: Warehouse) -> DataFrame:
    """The four report tables as one: report, month, pick_up, drop_off, total and ranking."""
    rows = None
    for report, total in REPORTS.items():
        table = wh.read(report)
        part = table.select(
            F.lit(report).alias("report"),
            (F.col("month") if "month" in table.columns else F.lit(None).cast("string")).alias("month"),
            "pick_up",
            "drop_off",
            (F.col(total) if total else F.lit(None).cast("long")).alias("total"),
            "ranking",
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows
