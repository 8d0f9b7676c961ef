"""Loads and report runs over a :class:`Warehouse`: dimensions, the fact increment, the month
reports, the monthly refresh and the backfill of a month range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.periods import month_before
from meterline.operators.locations import location_dimension, new_dimension_rows
from meterline.plans.fact import clean_trips, with_ids
from meterline.plans.reports import (
    borough_rank_changes_first_day,
    borough_ride_ranking_first_day,
    borough_ride_ranks,
    id_routes,
    current_snapshot,
    current_top_boroughs_first_day,
    rank_change_history,
    rank_changes_step,
    top_of_ranking,
    top_zones_by_passengers_first_day,
    zone_passenger_top,
)
from meterline.plans.quality import assert_reconciled, merge_zone_batch, reconcile
from meterline.plans.typed import slim_trips
from meterline.session import cut_lineage, path_exists, read_table, scratch_path, use_utc
from meterline.warehouse.ingest import stage_files
from meterline.warehouse.removal import finish_removals
from meterline.warehouse.tables import Warehouse

EMPTY_MARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


previous_month = month_before


def month_range(first: str, last: str) -> list[str]:
    out, cur = [], last
    while cur >= first:
        out.append(cur)
        cur = previous_month(cur)
    return out[::-1]


# ---------------------------------------------------------------- silver loads


def load_location_dims(wh: Warehouse) -> None:
    """Insert bronze zone keys not yet present into both location dimensions; never update."""
    bronze = wh.read("bronze_zones")
    for table in ("dim_pickup", "dim_dropoff"):
        new_rows = cut_lineage(new_dimension_rows(wh.read(table), bronze))
        wh.append(table, new_rows)


def rebuild_location_dims(wh: Warehouse) -> None:
    """Replace both location dimensions with the dimension built from all of bronze zones."""
    dim = cut_lineage(location_dimension(wh.read("bronze_zones")))
    for table in ("dim_pickup", "dim_dropoff"):
        wh.overwrite(table, dim)


def merge_zone_history(wh: Warehouse, batch: DataFrame) -> None:
    """Merge a newly staged zone file into the stored versions; changed current versions are closed.

    The history holds a few rows a zone, so it is written anew as a whole.
    """
    wh.overwrite("zone_history", cut_lineage(merge_zone_batch(wh.read("zone_history"), batch)))


def _marks_path(wh: Warehouse) -> str:
    # Beside the fact, not inside it; the leading '_' keeps it out of table listings.
    return f"{wh.root}/silver/_fact_marks"


def fact_mark(wh: Warehouse) -> tuple[dt.datetime, int]:
    """The fact's latest load stamp (1900-01-01 when empty) and the next free ID.

    Each load records its mark in a one-row-per-load table beside the fact. The recorded mark
    is trusted only after checking that the fact holds a row with its stamp and none beyond it,
    filters Parquet answers from row-group statistics; otherwise (or with no record) the fact's two columns are scanned.
    """
    spark = wh.spark
    fact = wh.read("fact_trips")
    if path_exists(spark, _marks_path(wh)):
        rec = spark.read.parquet(_marks_path(wh)).agg(
            F.max("load_timestamp"), F.max("next_id")
        ).first()
        if rec[0] is not None:
            beyond = fact.where(
                (F.col("load_timestamp") > F.lit(rec[0])) | (F.col("ID") >= F.lit(rec[1]))
            )
            reached = fact.where(F.col("load_timestamp") == F.lit(rec[0]))
            if beyond.isEmpty() and not reached.isEmpty():
                return rec[0], int(rec[1])
    row = fact.agg(F.max("load_timestamp"), F.max("ID")).first()
    mark = row[0] if row[0] is not None else EMPTY_MARK
    return mark, (row[1] or 0) + 1


def append_to_fact(wh: Warehouse, rows: DataFrame) -> None:
    """Append cleaned trips with free ids; the next increment scans the fact for its mark.

    The rows are read twice, so they must come from a file scan and row-wise operators.
    """
    _, next_id = fact_mark(wh)
    wh.append("fact_trips", with_ids(rows, next_id))


def load_fact_increment(wh: Warehouse) -> None:
    """Append the increment to the month partitions of the fact; a rerun adds nothing.

    The mark and the next id are read first, so the append's plan reads bronze only. After
    the append, the new mark (latest stamp loaded, next free id) is recorded; a stop before
    that record, or rows staged during the load, only make the next run scan for the mark.
    """
    finish_removals(wh)
    mark, next_id = fact_mark(wh)
    fresh = wh.read("bronze_trips").where(F.col("load_timestamp") > F.lit(mark))
    # What this load covers, read before the append: should more rows arrive meanwhile, the
    # fact ends up beyond the recorded mark and the next run falls back to scanning.
    # Parquet skips row groups at or below the old mark.
    loaded = fresh.agg(F.max("load_timestamp").alias("m"), F.count(F.lit(1)).alias("n")).first()
    wh.append("fact_trips", with_ids(clean_trips(fresh, "source_file"), next_id))
    if loaded["m"] is not None:
        wh.spark.createDataFrame(
            [(loaded["m"], next_id + loaded["n"])], "load_timestamp timestamp, next_id long"
        ).write.mode("append").parquet(_marks_path(wh))


def merge_restaged_files(wh: Warehouse) -> list[str]:
    """Remove from the fact the rows of earlier stagings of files that were staged again.

    A file's latest staging is the one with its greatest load stamp in bronze; files staged in one
    batch may share a stamp. Only the month partitions holding replaced rows are rewritten, and
    their old files stay until the new ones are complete. A rerun finds nothing to remove.
    Returns the months rewritten.
    """
    latest = cut_lineage(
        wh.read("bronze_trips").groupBy("source_file").agg(F.max("load_timestamp").alias("_latest"))
    )
    fact = wh.read("fact_trips")
    stagings = F.broadcast(latest)  # one row a file
    replaced = (fact["source_file"] == latest["source_file"]) & (fact["load_timestamp"] < latest["_latest"])
    # The affected months: one label per month with replaced rows.
    hit = fact.join(stagings, replaced, "left_semi").select("month").distinct()
    months = sorted(r["month"] for r in hit.collect())
    if months:
        kept = cut_lineage(fact.where(F.col("month").isin(months)).join(stagings, replaced, "left_anti"))
        write_months(wh, "fact_trips", kept, months)
    return months


# ---------------------------------------------------------------- gold runs


def write_month_reports(wh: Warehouse, month: str) -> None:
    """Replace ``month``'s partition of the three month reports and the current snapshot.

    The fact partition is scanned once into a per-id-route table that feeds both rankings; the
    borough ranking is kept and reused by the ranking, the rank-change step and the snapshot. The change step compares with the stored changes of
    the previous month, so a rerun of a month requires rerunning later months.
    """
    fact = wh.read("fact_trips").where(F.col("month") == month)
    dp, dd = wh.read("dim_pickup"), wh.read("dim_dropoff")
    routes = cut_lineage(id_routes(fact))
    top_zones = zone_passenger_top(routes, dp, dd, measure="route_passengers")
    wh.replace_partition("top_zones_by_passengers", month, top_zones)
    ranking = cut_lineage(borough_ride_ranks(routes, dp, dd, measure="route_rides"))
    wh.replace_partition("borough_ride_ranking", month, ranking)
    prev = cut_lineage(wh.read_partition("borough_rank_changes", previous_month(month)))
    changes = rank_changes_step(top_of_ranking(ranking), prev)
    wh.replace_partition("borough_rank_changes", month, changes)
    wh.overwrite("current_top_boroughs", current_snapshot(ranking))


def touched_months(wh: Warehouse, since: dt.datetime) -> list[str]:
    """Months of fact rows loaded after ``since``: the report months a load changed.

    Late trips land in their own (earlier) month, so a load can touch several months. The list
    is one label per month.
    """
    fresh = wh.read("fact_trips").where(F.col("load_timestamp") > F.lit(since))
    return sorted(r[0] for r in fresh.select("month").distinct().collect())


def rerun_months(wh: Warehouse, months: list[str], first: str, through: str) -> list[str]:
    """Rewrite the reports of the touched months within [first, through] and refold the
    rank-change history from the earliest of them through ``through``; returns the months
    rewritten.

    Rankings depend only on their own month, so only touched months are rewritten; the
    rank-change history depends on the previous month's stored changes, so it is refolded
    month by month. Touched months outside the reported range (wild pickup years) are left.
    """
    months = sorted(m for m in months if first <= m <= through)
    if not months:
        return []
    dp, dd = wh.read("dim_pickup"), wh.read("dim_dropoff")
    for month in months:
        fact = wh.read("fact_trips").where(F.col("month") == month)
        routes = cut_lineage(id_routes(fact))
        wh.replace_partition(
            "top_zones_by_passengers",
            month,
            zone_passenger_top(routes, dp, dd, measure="route_passengers"),
        )
        wh.replace_partition(
            "borough_ride_ranking",
            month,
            borough_ride_ranks(routes, dp, dd, measure="route_rides"),
        )
    for month in month_range(months[0], through):
        ranking = cut_lineage(wh.read_partition("borough_ride_ranking", month))
        if month == first:
            prev = wh.empty("borough_rank_changes")
        else:
            prev = cut_lineage(wh.read_partition("borough_rank_changes", previous_month(month)))
        wh.replace_partition(
            "borough_rank_changes", month, rank_changes_step(top_of_ranking(ranking), prev)
        )
        if month == through:
            wh.overwrite("current_top_boroughs", current_snapshot(ranking))
    return months


def write_first_day_reports(wh: Warehouse, day: str) -> None:
    """Replace the four first-day tables with the reports of ``day``."""
    spark = wh.spark
    ranking = cut_lineage(borough_ride_ranking_first_day(spark, wh, day))
    wh.overwrite("top_zones_by_passengers_first_day", top_zones_by_passengers_first_day(spark, wh, day))
    wh.overwrite("borough_ride_ranking_first_day", ranking)
    wh.overwrite("borough_rank_changes_first_day", top_of_ranking(ranking))
    wh.overwrite("current_top_boroughs_first_day", current_snapshot(ranking))


def write_months(wh: Warehouse, table: str, rows: DataFrame, months: list[str]) -> None:
    present = {r[0] for r in rows.select("month").distinct().collect()}
    cols = [f.name for f in wh.schema(table).fields]
    if present:
        (
            rows.select(*cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(wh.path(table))
        )
    for m in months:
        if m not in present:
            wh.replace_partition(table, m, wh.empty(table))


def backfill(wh: Warehouse, first: str, last: str) -> None:
    """Write the three month reports for every month of [first, last] and the final snapshot.

    The fact range is scanned once into a per-(month, id route) table; all months are ranked
    from it in one pass grouped by month; the rank-change history is folded in
    closed form (runs of consecutive months per route and rank), equal to running the months
    one by one from ``first``. Months without trips get empty partitions.
    """
    months = month_range(first, last)
    fact = wh.read("fact_trips").where(F.col("month").between(first, last))
    dp, dd = wh.read("dim_pickup"), wh.read("dim_dropoff")
    routes = cut_lineage(id_routes(fact))
    ranking = cut_lineage(borough_ride_ranks(routes, dp, dd, measure="route_rides"))
    top_zones = cut_lineage(zone_passenger_top(routes, dp, dd, measure="route_passengers"))
    write_months(wh, "top_zones_by_passengers", top_zones, months)
    write_months(wh, "borough_ride_ranking", ranking, months)
    history = cut_lineage(rank_change_history(top_of_ranking(ranking), first))
    write_months(wh, "borough_rank_changes", history, months)
    wh.overwrite("current_top_boroughs", current_snapshot(ranking.where(F.col("month") == last)))


def monthly_refresh(
    wh: Warehouse, landing_root: str, month: str, run_time: dt.datetime
) -> DataFrame:
    """One run from landing files to reports; returns each table's row count afterwards.

    Stage new trip and zone files, insert new dimension keys, append the fact increment, then
    replace the month's report partitions and the snapshot. A second identical run finds no
    new files, adds nothing and rewrites the same reports.
    """
    wh.create_all()
    stage_files(wh, landing_root, "trip", run_time)
    stage_files(wh, landing_root, "zone", run_time)
    load_location_dims(wh)
    load_fact_increment(wh)
    write_month_reports(wh, month)
    return wh.row_counts()


# ---------------------------------------------------------------- queries over the input tables


def warehouse_from_tables(
    spark: SparkSession, tables_dir: str, load_fact: bool = True
) -> Warehouse:
    """A new warehouse in the shared scratch space whose bronze layer is the staged input
    tables, read in place, with both dimensions (and, unless told not to, the fact) loaded."""
    use_utc(spark)
    base = tables_dir.rstrip("/")
    wh = Warehouse(
        spark,
        scratch_path(spark, "warehouse"),
        external={
            "bronze_trips": f"{base}/raw_trips.parquet",
            "bronze_zones": f"{base}/raw_zones.parquet",
        },
    )
    load_location_dims(wh)
    if load_fact:
        load_fact_increment(wh)
    return wh


BACKFILL_FIRST = "2023-01"
BACKFILL_LAST = "2024-12"


def backfill_months(
    spark: SparkSession, tables_dir: str, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST
) -> DataFrame:
    """Month reports for every month of the range; returns the stored borough rankings."""
    wh = warehouse_from_tables(spark, tables_dir)
    backfill(wh, first, last)
    return wh.read("borough_ride_ranking").where(F.col("month").between(first, last)).select(
        "month", "pick_up", "drop_off", "total_rides", "ranking"
    )


def load_location_dims_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both dimensions loaded from the staged zone rows; returns the pickup dimension."""
    wh = warehouse_from_tables(spark, tables_dir, load_fact=False)
    return wh.read("dim_pickup")


def rebuild_location_dims_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimensions emptied and rebuilt from all staged zone rows; returns the pickup dimension."""
    wh = warehouse_from_tables(spark, tables_dir, load_fact=False)
    rebuild_location_dims(wh)
    return wh.read("dim_pickup")


def zone_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored zone history after merging the staged zone files one by one."""
    use_utc(spark)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    staged = read_table(spark, tables_dir, "raw_zones")
    stamps = staged.select("load_timestamp").distinct().orderBy("load_timestamp").collect()  # one a file
    for (stamp,) in stamps:
        merge_zone_history(wh, staged.where(F.col("load_timestamp") == F.lit(stamp)))
    return wh.read("zone_history")


def bronze_fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per staging stamp in bronze and in the stored fact; a difference fails the run."""
    wh = warehouse_from_tables(spark, tables_dir)
    return assert_reconciled(reconcile(wh.read("bronze_trips"), wh.read("fact_trips")))


def load_trip_fact_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged trip cleaned into the month-partitioned fact; returns the stored fact."""
    wh = warehouse_from_tables(spark, tables_dir)
    return wh.read("fact_trips").drop("source_file")


INCREMENT_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def load_trip_fact_incremental(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = INCREMENT_CUTOFF
) -> DataFrame:
    """Fact already holding rows staged before ``cutoff``; returns the rows the increment adds."""
    use_utc(spark)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.create_all()
    raw = read_table(spark, tables_dir, "raw_trips")
    wh.append("bronze_trips", raw.where(F.col("load_timestamp") < F.lit(cutoff)))
    load_fact_increment(wh)
    wh.append("bronze_trips", raw.where(F.col("load_timestamp") >= F.lit(cutoff)))
    before, _ = fact_mark(wh)
    load_fact_increment(wh)
    return wh.read("fact_trips").where(F.col("load_timestamp") > F.lit(before)).drop("source_file")


def monthly_refresh_late_rerun(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = INCREMENT_CUTOFF
) -> DataFrame:
    """An increment with late trips, then new reports for every month it touched.

    The fact and all month reports first hold the rows staged before ``cutoff``. The rest is loaded,
    the touched months are rewritten and the rank-change history is refolded from the earliest of
    them. Returns the rank changes from that month on; none if no month was touched.
    """
    use_utc(spark)
    base = tables_dir.rstrip("/")
    wh = Warehouse(
        spark, scratch_path(spark, "warehouse"), external={"bronze_zones": f"{base}/raw_zones.parquet"}
    )
    wh.create_all()
    load_location_dims(wh)
    raw = read_table(spark, tables_dir, "raw_trips")
    wh.append("bronze_trips", raw.where(F.col("load_timestamp") < F.lit(cutoff)))
    load_fact_increment(wh)
    backfill(wh, BACKFILL_FIRST, BACKFILL_LAST)
    before, _ = fact_mark(wh)
    wh.append("bronze_trips", raw.where(F.col("load_timestamp") >= F.lit(cutoff)))
    load_fact_increment(wh)
    months = rerun_months(wh, touched_months(wh, before), BACKFILL_FIRST, BACKFILL_LAST)
    first = min(months, default="9999-99")
    return wh.read("borough_rank_changes").where(F.col("month") >= first).select("month", "pick_up", "drop_off", "ranking")


def _stored(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` as the whole content of ``table`` in a new warehouse, read back."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.overwrite(table, rows)
    return wh.read(table)


def store_top_zones_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-day table of top zones by passengers, replaced and read back."""
    rows = top_zones_by_passengers_first_day(spark, tables_dir)
    return _stored(spark, "top_zones_by_passengers_first_day", rows)


def store_borough_ranking_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-day table of ranked borough routes, replaced and read back."""
    return _stored(spark, "borough_ride_ranking_first_day", borough_ride_ranking_first_day(spark, tables_dir))


def store_rank_changes_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-day table of rank changes, replaced and read back."""
    return _stored(spark, "borough_rank_changes_first_day", borough_rank_changes_first_day(spark, tables_dir))


def store_current_top_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-day snapshot table of top boroughs, replaced and read back."""
    return _stored(spark, "current_top_boroughs_first_day", current_top_boroughs_first_day(spark, tables_dir))


def store_slim_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slim trip table, replaced from typed staging and read back."""
    use_utc(spark)
    return _stored(spark, "slim_trips", slim_trips(read_table(spark, tables_dir, "typed_trips")))
