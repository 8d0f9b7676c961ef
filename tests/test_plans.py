"""Physical plans: filters reach the scan, dimensions are broadcast, no Python runs per row."""

from __future__ import annotations

import pytest

from compare import tables
from meterline.plans import analytics, questions, reports
from meterline.plans.fact import bronze_trips
from meterline.sources.landing import rows_of_files
from meterline.warehouse import pipeline


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_report_pushes_the_month_and_broadcasts_dimensions(spark):
    plan = plan_text(reports.top_zones_by_passengers(spark, tables("sf0.01")))
    assert "StringStartsWith(tpep_pickup_datetime,2024-06-)" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    df = reports.borough_ride_ranking(spark, tables("sf0.01"))
    df.collect()
    explained = df._jdf.queryExecution().executedPlan().toString()
    assert "fare_amount" not in explained and "tip_amount" not in explained


def test_stored_fact_prunes_month_partitions(spark):
    wh = pipeline.warehouse_from_tables(spark, tables("sf0.001"))
    df = reports.top_zones_by_passengers(spark, wh)
    df.collect()
    executed = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in executed or "partitionFilters" in executed.lower()
    assert "2024-06" in executed


@pytest.mark.parametrize(
    "query",
    [questions.total_trips, analytics.monthly_trip_summary, analytics.heavy_hitter_routes,
     analytics.top_routes_overall, analytics.busiest_hour_per_zone],
    ids=lambda q: q.__name__,
)
def test_no_python_in_hot_paths(spark, query):
    plan = plan_text(query(spark, tables("sf0.01")))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_partial_aggregation_before_shuffle(spark):
    plan = plan_text(analytics.hourly_demand_by_zone(spark, tables("sf0.01")))
    assert plan.count("HashAggregate") >= 2


def test_as_of_join_is_a_broadcast_hash_join(spark):
    from meterline.plans import analytics as A

    plan = plan_text(A.borough_as_loaded(spark, tables("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_trip_scans_are_dealt_in_small_parts(spark):
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    try:
        for given, kept in (("128m", str(16 << 20)), ("1m", "1m")):
            spark.conf.set(setting, given)
            bronze_trips(spark, tables("sf0.001"))
            assert spark.conf.get(setting) == kept
    finally:
        spark.conf.set(setting, usual)


def test_trips_are_not_shuffled_for_a_list_of_files(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    trips = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "b"), ("4", None)], "VendorID string, source_file string")
    files = spark.createDataFrame([("b",), ("c",)], "key string")
    try:
        spark.conf.set(setting, "-1")  # as if the list were of unknown size
        for how, vendors in (("left_semi", ["2", "3"]), ("left_anti", ["1", "4"])):
            part = rows_of_files(trips, files, how)
            assert "BroadcastHashJoin" in plan_text(part) and "SortMergeJoin" not in plan_text(part)
            assert sorted(row.VendorID for row in part.collect()) == vendors
    finally:
        spark.conf.set(setting, usual)
