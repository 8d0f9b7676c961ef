"""Files and reruns that a load must not get wrong."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from compare import DATA_ROOT
from pyspark.sql import functions as F

from meterline.functions.cleaning import integer_key
from meterline.plans.analytics import sample_trips_by_month
from meterline.schemas import BRONZE_TRIPS, TRIP_COLUMNS
from meterline.sources.scans import scan_trip_files, scan_zone_csv
from meterline.warehouse.pipeline import load_fact_increment, monthly_refresh_late_rerun
from meterline.warehouse.removal import remove_files
from meterline.warehouse.tables import Warehouse


@pytest.fixture()
def tables():
    return f"{DATA_ROOT}/sf0.001"


def write_file(spark, root, key, names, value="x"):
    row = [f"{value}{i}" for i in range(len(names))]
    spark.createDataFrame([row], names).coalesce(1).write.parquet(f"{root}/{key}")


def test_reordered_columns_bind_by_position(spark, workdir):
    write_file(spark, workdir, "a.parquet", TRIP_COLUMNS)
    write_file(spark, workdir, "b.parquet", TRIP_COLUMNS[::-1])
    rows = scan_trip_files(spark, workdir, ["a.parquet", "b.parquet"]).select("VendorID", "airport_fee").collect()
    assert [tuple(r) for r in rows] == [("x0", "x18"), ("x0", "x18")]


def test_file_with_a_missing_column_is_refused(spark, workdir):
    write_file(spark, workdir, "a.parquet", TRIP_COLUMNS)
    write_file(spark, workdir, "b.parquet", TRIP_COLUMNS[:-1])
    with pytest.raises(ValueError, match="18 columns"):
        scan_trip_files(spark, workdir, ["a.parquet", "b.parquet"])


@pytest.mark.parametrize(
    ("value", "text"),
    [
        (1.2345678901234568e-05, "0.000012345678901234568"),
        (-2e-07, "-0.0000002"),
        (123456789012.5, "123456789012.5"),
        (1e20, "100000000000000000000.0"),
        (3.32, "3.32"),
    ],
)
def test_doubles_keep_every_digit(spark, workdir, value, text):
    values = [value] * len(TRIP_COLUMNS)
    spark.createDataFrame([values], TRIP_COLUMNS).coalesce(1).write.parquet(f"{workdir}/a.parquet")
    assert scan_trip_files(spark, workdir, ["a.parquet"]).first()["trip_distance"] == text


def test_malformed_line_fails_a_count(spark, workdir):
    path = f"{workdir}/zones.csv"
    with open(path, "w") as out:
        out.write("LocationID,Borough,Zone\n1,Queens,Astoria\n2,Queens\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        scan_zone_csv(spark, path).select("LocationID").collect()


def test_any_white_space_around_a_key_is_ignored(spark):
    rows = spark.createDataFrame([("\t12",), (" 12\n",), ("1 2",)], "k string").select(integer_key("k").alias("k"))
    assert [r.k for r in rows.collect()] == [12, 12, None]


def test_reset_fact_is_loaded_again_in_full(spark, workdir, tables):
    wh = Warehouse(spark, workdir, external={"bronze_trips": f"{tables}/raw_trips.parquet"})
    load_fact_increment(wh)
    before = wh.read("fact_trips").count()
    wh.reset_all()
    assert wh.read("fact_trips").count() == 0
    load_fact_increment(wh)
    assert wh.read("fact_trips").count() == before > 0


def test_sample_does_not_depend_on_file_splits(spark, workdir, tables):
    raw = spark.read.parquet(f"{tables}/raw_trips.parquet")
    raw.repartition(7).write.parquet(f"{workdir}/raw_trips.parquet")
    first, second = (sample_trips_by_month(spark, t, fraction=0.2) for t in (tables, workdir))
    assert first.count() == second.count() > 0
    assert first.exceptAll(second).isEmpty()


def test_late_rerun_equals_reports_of_the_whole_fact(spark, tables):
    from meterline.warehouse.pipeline import backfill, warehouse_from_tables

    rerun = monthly_refresh_late_rerun(spark, tables, dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))
    whole = warehouse_from_tables(spark, tables)
    backfill(whole, "2023-01", "2024-12")
    first = rerun.agg(F.min("month")).first()[0]
    expected = whole.read("borough_rank_changes").where(F.col("month") >= first).select(*rerun.columns)
    assert rerun.exceptAll(expected).isEmpty()
    assert expected.exceptAll(rerun).isEmpty()


def stage(spark, wh, files):
    """Two equal trips without any values for each file."""
    stamp = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    rows = [(*[None] * len(TRIP_COLUMNS), stamp, file) for file in files for _ in range(2)]
    wh.append("bronze_trips", spark.createDataFrame(rows, BRONZE_TRIPS))


def test_removing_files_reads_their_folders_only_and_keeps_all_other_rows(spark, workdir):
    wh = Warehouse(spark, workdir)
    january, february = (f"trip data/yellow_tripdata_2024-0{n}.parquet" for n in (1, 2))
    others = ["trip data/late/yellow_tripdata_2024-01.parquet", february, "trip data/other.parquet", ""]
    stage(spark, wh, [january, "trip data/odd.parquet", *others])
    gone = spark.createDataFrame([(january,), ("trip data/odd.parquet",), ("trip data/never staged.parquet",)], "key string")
    assert {r.file_month for r in wh.read_folders_of(gone).collect()} == {"2024-01", "unknown"}
    remove_files(wh, gone)
    assert sorted(r.source_file for r in wh.read("bronze_trips").collect()) == sorted(2 * others)


def test_stored_stamps_have_statistics_for_filters(spark, workdir):
    setting = "spark.sql.parquet.outputTimestampType"
    usual, wh = spark.conf.get(setting), Warehouse(spark, workdir)
    stage(spark, wh, ["trip data/yellow_tripdata_2024-01.parquet"])
    load_fact_increment(wh)
    for table in ("bronze_trips", "fact_trips"):
        for path in glob.glob(f"{wh.path(table)}/*/*.parquet"):
            group = pq.ParquetFile(path).metadata.row_group(0)
            columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
            assert columns["load_timestamp"].statistics.has_min_max
    assert spark.conf.get(setting) == usual
