"""Quality checks, the typed variant and the warehouse loads agree with SQL or their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, duckdb_rows, same_rows, tables
from meterline.plans import fact as fact_plan
from meterline.plans import quality as Q
from meterline.plans import reports
from meterline.plans import typed as T
from meterline.warehouse import pipeline

CASES = [
    (Q.trip_quality_by_file, Q.TRIP_QUALITY_BY_FILE_SQL),
    (Q.late_trips_by_month, Q.LATE_TRIPS_BY_MONTH_SQL),
    (Q.quarantine_bad_trips, Q.QUARANTINE_BAD_TRIPS_SQL),
    (Q.dedupe_raw_trips, Q.DEDUPE_RAW_TRIPS_SQL),
    (Q.replace_restaged_files, Q.REPLACE_RESTAGED_FILES_SQL),
    (Q.repair_file_ledger, Q.REPAIR_FILE_LEDGER_SQL),
    (Q.ledger_consistency, Q.LEDGER_CONSISTENCY_SQL),
    (Q.discover_files, Q.DISCOVER_FILES_SQL),
    (Q.pending_files, Q.PENDING_FILES_SQL),
    (pipeline.zone_history_scd2, Q.ZONE_HISTORY_SCD2_SQL),
    (T.typed_top_zones_by_passengers, T.TYPED_TOP_ZONES_BY_PASSENGERS_SQL),
    (T.typed_borough_ride_ranking, T.TYPED_BOROUGH_RIDE_RANKING_SQL),
    (pipeline.load_location_dims_query, f"WITH {reports.LOCATION_DIM_SQL} SELECT * FROM dim"),
    (pipeline.rebuild_location_dims_query, f"WITH {reports.LOCATION_DIM_SQL} SELECT * FROM dim"),
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, copy, query, sql):
    assert_matches_sql(query(spark, tables(copy)), tables(copy), sql)


def _without_id(df):
    return [tuple(r) for r in df.drop("ID").collect()]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_stored_fact_equals_cleaning_rules(spark, copy):
    d = tables(copy)
    stored = pipeline.load_trip_fact_query(spark, d)
    assert stored.select("ID").distinct().count() == stored.count()
    _, expected = duckdb_rows(d, f"WITH {fact_plan.FACT_ROWS_SQL} SELECT * FROM fact")
    same_rows(_without_id(stored), expected)


def test_increment_plus_start_equals_full_load(spark):
    d = tables("sf0.01")
    inc = pipeline.load_trip_fact_incremental(spark, d)
    _, expected = duckdb_rows(
        d,
        f"WITH {fact_plan.FACT_ROWS_SQL} SELECT * FROM fact "
        "WHERE load_timestamp >= TIMESTAMPTZ '2024-07-01 00:00:00+00'",
    )
    same_rows(_without_id(inc), expected)


def test_slim_trips_rows(spark):
    d = tables("sf0.01")
    slim = T.build_slim_trips(spark, d)
    assert slim.select("ID").distinct().count() == slim.count()
    _, expected = duckdb_rows(
        d,
        "SELECT strftime(tpep_pickup_datetime, '%Y-%m'), PULocationID, DOLocationID, "
        "CAST(round_even(passenger_count, 0) AS INTEGER) FROM typed_trips",
    )
    same_rows(_without_id(slim), expected)


def test_quarantine_partitions_rows(spark, workdir):
    bronze = fact_plan.bronze_trips(spark, tables("odd"))
    good, bad = Q.split_quarantine(bronze)
    assert good.count() + bad.count() == bronze.count()
    clean_path, held_path = Q.write_quarantine(bronze, workdir + "/q")
    assert spark.read.parquet(clean_path).count() == good.count()
    assert spark.read.parquet(held_path).count() == bad.count()


def test_zone_batches_merge_like_one_load(spark):
    zones = spark.read.parquet(tables("odd") + "/raw_zones.parquet")
    stamps = sorted({r[0] for r in zones.select("load_timestamp").distinct().collect()})
    history = Q.zone_versions(zones.where(F.col("load_timestamp") == stamps[0]))
    for s in stamps[1:]:
        history = Q.merge_zone_batch(history, zones.where(F.col("load_timestamp") == s))
    same_rows([tuple(r) for r in history.collect()], [tuple(r) for r in Q.zone_versions(zones).collect()])
