"""The read-only guard, running requests, JSON records and the streaming jobs at rest."""

from __future__ import annotations

import json

import pytest

from compare import assert_matches_sql, duckdb_rows, tables
from meterline.plans import reports, streams
from meterline.schemas import BRONZE_TRIPS, TRIP_COLUMNS

# Requests made up for the test; table names are those the warehouse registers.
ALLOWED = [
    "SELECT 1",
    "  select pick_up, drop_off from gold.cur_popular_dest ;  ",
    "-- drop the old rows? no, just read them\nSELECT * FROM silver.dim_dropoff",
    "WITH a AS (SELECT 1 AS x) SELECT x FROM a",
    "VALUES (1), (2)",
    "SELECT 1 UNION ALL SELECT 2",
    "SELECT 'delete me' AS note FROM unknown_table",
]
REFUSED = [
    "",
    "   ",
    "DROP TABLE silver.fact_trips",
    "delete from bronze.staging_yellow_trips",
    "TRUNCATE TABLE gold.cur_popular_dest",
    "UPDATE silver.dim_pickup SET Zone = 'x'",
    "INSERT INTO gold.cur_popular_dest VALUES ('a', 'b', 1)",
    "WITH a AS (SELECT 1) INSERT INTO t SELECT * FROM a",
    "CREATE TABLE t AS SELECT 1",
    "SELECT 1; DROP TABLE silver.fact_trips",
    "SELECT 1;;",
    "SELEC 1",
]


@pytest.mark.parametrize(
    "query,sql",
    [
        (streams.stream_hourly_pickups, streams.STREAM_HOURLY_PICKUPS_SQL),
        (streams.stream_dedupe_trips, streams.STREAM_DEDUPE_TRIPS_SQL),
        (streams.stream_late_trip_alerts, streams.STREAM_LATE_TRIP_ALERTS_SQL),
        (streams.stream_route_ranking, reports.ALL_MONTHS_BOROUGH_RANKING_SQL),
    ],
    ids=["hourly", "dedupe", "late_alerts", "route_ranking"],
)
def test_streams_equal_tables_at_rest(spark, query, sql):
    assert_matches_sql(query(spark, tables("odd")), tables("odd"), sql)


@pytest.mark.parametrize(
    "query,sql",
    [
        (streams.stream_hourly_pickups, streams.STREAM_HOURLY_PICKUPS_SQL),
        (streams.stream_dedupe_trips, streams.STREAM_DEDUPE_TRIPS_SQL),
        (streams.stream_late_trip_alerts, streams.STREAM_LATE_TRIP_ALERTS_SQL),
        (streams.stream_route_ranking, reports.ALL_MONTHS_BOROUGH_RANKING_SQL),
    ],
    ids=["hourly", "dedupe", "late_alerts", "route_ranking"],
)
def test_streams_read_tables_stored_as_part_files(spark, workdir, query, sql):
    for name in ("raw_trips", "raw_zones"):
        table = spark.read.parquet(f"{tables('odd')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    assert_matches_sql(query(spark, workdir), tables("odd"), sql)


def test_dedupe_stream_replay_adds_nothing(spark, workdir):
    from meterline.streaming import trips as S

    d = tables("odd")
    out = workdir + "/dedupe"
    S.dedupe_trips(spark, S.staged_trip_stream(spark, d, "raw_trips.parquet"), out, workdir + "/c1")
    first = spark.read.parquet(out).count()
    # A lost checkpoint replays every file; the table's own records keep the output unchanged.
    S.dedupe_trips(spark, S.staged_trip_stream(spark, d, "raw_trips.parquet"), out, workdir + "/c2")
    assert spark.read.parquet(out).count() == first
    _, expected = duckdb_rows(d, "SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (load_timestamp) FROM raw_trips)")
    assert first == expected[0][0]


def test_late_alert_stream_restart_emits_nothing_twice(spark, workdir):
    from meterline.streaming import trips as S

    d = tables("odd")
    out, ckpt = workdir + "/alerts", workdir + "/ckpt"
    S.late_trip_alerts(spark, S.staged_trip_stream(spark, d, "raw_trips.parquet"), out, ckpt)
    n = spark.read.parquet(out).count()
    S.late_trip_alerts(spark, S.staged_trip_stream(spark, d, "raw_trips.parquet"), out, ckpt)
    assert spark.read.parquet(out).count() == n > 0


def test_dedupe_stream_compares_records_of_the_same_file_only(spark, workdir):
    from meterline.streaming import trips as S

    def land(name, *files):
        rows = [(*[None] * len(TRIP_COLUMNS), None, file) for file in files for _ in range(2)]
        spark.createDataFrame(rows, BRONZE_TRIPS).write.parquet(f"{workdir}/{name}")
        return spark.read.parquet(f"{workdir}/{name}")

    first, second = "a/yellow_tripdata_2024-01.parquet", "b/yellow_tripdata_2024-01.parquet"
    out = f"{workdir}/out"
    land("one", first, None)
    S.dedupe_trips(spark, S.staged_trip_stream(spark, workdir, "one"), out, f"{workdir}/c1")
    later = land("two", second, None)
    assert [r.source_file for r in S.stored_records(spark, out, later).collect()] == [None]
    S.dedupe_trips(spark, S.staged_trip_stream(spark, workdir, "two"), out, f"{workdir}/c2")
    assert sorted(str(r.source_file) for r in spark.read.parquet(out).collect()) == ["None", first, second]
