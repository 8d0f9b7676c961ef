"""Landed files of any name and column type, listed, staged and streamed."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from meterline.schemas import TRIP_COLUMNS
from meterline.sources.landing import list_landing
from meterline.sources.scans import scan_trip_files
from meterline.streaming.trips import ingest_trip_stream


def land(root, key, values, names=TRIP_COLUMNS, groups=1):
    """Write one file of made-up trips; every column holds ``values``."""
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    column = pa.array(values)
    pq.write_table(pa.table([column] * 19, names=names), path, row_group_size=max(1, len(values) // groups))


def land_odd_files(root):
    land(root, "trip data/a b.parquet", ["x", None, "nan"])
    land(root, "trip data/2024/_hidden.parquet", [1.2345678e-05, 3.0, None], names=[c.lower() + "_" for c in TRIP_COLUMNS])
    land(root, "trip data/.dot+100%.parquet", [7, 8, None, 9], groups=2)
    land(root, "trip data/é.parquet", [dt.datetime(2024, 5, 6, 7, 8, 9)])
    land(root, "trip data/none.parquet", pa.array([], pa.string()))
    land(root, "Trip data/other.parquet", ["not a trip file"])


EXPECTED = {
    ("trip data/a b.parquet", "x"), ("trip data/a b.parquet", None), ("trip data/a b.parquet", "nan"),
    ("trip data/2024/_hidden.parquet", "0.000012345678"), ("trip data/2024/_hidden.parquet", "3.0"),
    ("trip data/2024/_hidden.parquet", None), ("trip data/.dot+100%.parquet", "7"), ("trip data/.dot+100%.parquet", "8"),
    ("trip data/.dot+100%.parquet", "9"), ("trip data/.dot+100%.parquet", None), ("trip data/é.parquet", "2024-05-06 07:08:09"),
}


def both_ends(df):
    rows = df.select("source_file", "VendorID", "airport_fee").collect()
    assert all(r.VendorID == r.airport_fee for r in rows) and len(rows) == len(EXPECTED)
    return {(r.source_file, r.VendorID) for r in rows}


def test_listing_and_scan_keep_every_name(spark, workdir):
    land_odd_files(workdir)
    listed = {r.key: r.size_bytes for r in list_landing(spark, workdir).collect()}
    assert set(listed) == {k for k, _ in EXPECTED} | {"trip data/none.parquet", "Trip data/other.parquet"}
    assert all(size == os.path.getsize(os.path.join(workdir, key)) for key, size in listed.items())
    keys = list_landing(spark, workdir).where("key like 'trip data%'")
    assert both_ends(scan_trip_files(spark, workdir, keys)) == EXPECTED


def test_stream_lands_the_same_rows_and_a_restart_repeats_none(spark, workdir):
    root, bronze, checkpoint = (f"{workdir}/{name}" for name in ("landing", "bronze", "checkpoint"))
    land_odd_files(root)
    ingest_trip_stream(spark, root, bronze, checkpoint)
    assert both_ends(spark.read.parquet(bronze)) == EXPECTED
    ingest_trip_stream(spark, root, bronze, checkpoint)
    assert spark.read.parquet(bronze).count() == len(EXPECTED)
    land(root, "trip data/0 late.parquet", ["late"])
    os.utime(f"{root}/trip data/0 late.parquet", (0, 0))  # arrives with an old modification time
    ingest_trip_stream(spark, root, bronze, checkpoint)
    rows = spark.read.parquet(bronze)
    assert rows.count() == len(EXPECTED) + 1 and rows.where("VendorID = 'late'").count() == 1
