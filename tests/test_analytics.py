"""Analytic summaries agree with SQL; sketches and samples meet their error bounds."""

from __future__ import annotations

import math

import pytest

from compare import assert_matches_sql, duckdb_rows, tables
from meterline.plans import analytics as A
from meterline.plans.fact import FACT_ROWS_SQL

CASES = [
    (A.monthly_trip_summary, A.MONTHLY_TRIP_SUMMARY_SQL),
    (A.daily_trip_counts, A.DAILY_TRIP_COUNTS_SQL),
    (A.hourly_demand_by_zone, A.HOURLY_DEMAND_BY_ZONE_SQL),
    (A.trip_duration_stats, A.TRIP_DURATION_STATS_SQL),
    (A.speed_by_hour, A.SPEED_BY_HOUR_SQL),
    (A.rolling_7day_trips, A.ROLLING_7DAY_TRIPS_SQL),
    (A.trips_crossing_midnight, A.TRIPS_CROSSING_MIDNIGHT_SQL),
    (A.payment_mix_monthly, A.PAYMENT_MIX_MONTHLY_SQL),
    (A.tip_rate_by_borough, A.TIP_RATE_BY_BOROUGH_SQL),
    (A.fare_per_mile_by_rate, A.FARE_PER_MILE_BY_RATE_SQL),
    (A.revenue_by_vendor_month, A.REVENUE_BY_VENDOR_MONTH_SQL),
    (A.borough_od_share, A.BOROUGH_OD_SHARE_SQL),
    (A.borough_zone_rollup, A.BOROUGH_ZONE_ROLLUP_SQL),
    (A.top_routes_overall, A.TOP_ROUTES_OVERALL_SQL),
    (A.route_month_over_month, A.ROUTE_MONTH_OVER_MONTH_SQL),
    (A.busiest_hour_per_zone, A.BUSIEST_HOUR_PER_ZONE_SQL),
    (A.distance_quartiles_by_borough, A.DISTANCE_QUARTILES_BY_BOROUGH_SQL),
    (A.service_zone_trip_mix, A.SERVICE_ZONE_TRIP_MIX_SQL),
    (A.unknown_location_trips, A.UNKNOWN_LOCATION_TRIPS_SQL),
    (A.heavy_hitter_routes, A.HEAVY_HITTER_ROUTES_SQL),
    (A.route_fare_outliers, A.ROUTE_FARE_OUTLIERS_SQL),
    (A.borough_as_loaded, A.BOROUGH_AS_LOADED_SQL),
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_summary_matches_sql(spark, copy, query, sql):
    assert_matches_sql(query(spark, tables(copy)), tables(copy), sql)


def test_distinct_route_estimates_within_five_percent(spark):
    d = tables("sf0.01")
    _, exact = duckdb_rows(
        d, f"WITH {FACT_ROWS_SQL} SELECT month, COUNT(DISTINCT (PULocationID, DOLocationID)) FROM fact GROUP BY 1"
    )
    est = {r["month"]: r["routes_estimate"] for r in A.approx_distinct_routes_monthly(spark, d).collect()}
    assert set(est) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(est[month] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark):
    d = tables("sf0.01")
    _, vals = duckdb_rows(d, f"WITH {FACT_ROWS_SQL} SELECT trip_distance FROM fact")
    values = sorted(v for (v,) in vals)
    n = len(values)
    rows = A.approx_distance_quantiles(spark, d).collect()
    assert [r["p"] for r in rows] == list(A.APPROX_PROBS)
    for r in rows:
        below = sum(1 for v in values if v < r["value"])
        at_or_below = sum(1 for v in values if v <= r["value"])
        assert r["value"] in set(values)
        assert below <= r["p"] * n + 0.01 * n
        assert at_or_below >= r["p"] * n - 0.01 * n


def test_monthly_sample_sizes(spark):
    d = tables("sf0.1")
    _, sizes = duckdb_rows(d, f"WITH {FACT_ROWS_SQL} SELECT month, COUNT(*) FROM fact GROUP BY 1")
    sample = A.sample_trips_by_month(spark, d)
    got = {r["month"]: r["n"] for r in sample.groupBy("month").count().withColumnRenamed("count", "n").collect()}
    for month, n in sizes:
        k = got.get(month, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, (month, k, n)
    again = A.sample_trips_by_month(spark, d)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
