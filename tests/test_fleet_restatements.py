"""Cabs needed and saved, restated rankings, and drifting values."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import assert_matches_sql, tables

from meterline.plans import drift, fleet, release, restatements
from meterline.warehouse.tables import Warehouse


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (fleet.peak_trips_in_progress, fleet.PEAK_TRIPS_IN_PROGRESS_SQL),
        (fleet.midnight_cab_placement, fleet.MIDNIGHT_CAB_PLACEMENT_SQL),
        (fleet.shared_ride_savings, fleet.SHARED_RIDE_SAVINGS_SQL),
        (drift.landed_value_drift, drift.LANDED_VALUE_DRIFT_SQL),
        (restatements.restated_borough_rankings, restatements.RESTATED_BOROUGH_RANKINGS_SQL),
        (release.public_trip_release, release.PUBLIC_TRIP_RELEASE_SQL),
    ],
)
def test_queries_match_sql(spark, copy, query, sql):
    assert_matches_sql(query(spark, tables(copy)), tables(copy), sql)


def test_trips_over_several_days_match_brute_force(spark):
    rng, first = random.Random(6), dt.datetime(2024, 2, 27)
    trips = []
    for _ in range(300):
        start = first + dt.timedelta(minutes=rng.randrange(5 * 1440 // 10) * 10)
        trips.append((start, start + dt.timedelta(minutes=rng.choice([10, 20, 1440, 5000]))))
    expected = {}
    for day in {s.date() for s, _ in trips}:
        midnight = dt.datetime.combine(day, dt.time())
        instants = {midnight} | {t for trip in trips for t in trip if t.date() == day}
        running = {t: sum(s <= t < e for s, e in trips) for t in instants}
        peak = max(running.values())
        expected[day] = (sum(s.date() == day for s, _ in trips), peak, min(t for t in instants if running[t] == peak))
    got = fleet.trips_in_progress(spark.createDataFrame(trips, "start timestamp_ntz, end timestamp_ntz")).collect()
    assert {r.day: (r.trips_started, r.peak_trips, r.peak_at) for r in got} == expected


def test_a_rank_moved_by_another_route_is_restated(spark):
    early, late = (dt.datetime(2024, 2, day, tzinfo=dt.timezone.utc) for day in (1, 2))
    rows = [("2024-01", 1, 1, early)] * 3 + [("2024-01", 1, 2, early)] * 2 + [("2024-01", 1, 2, late)] * 2 + [("2024-01", 2, 1, early)]
    fact = spark.createDataFrame(rows, "month string, PULocationID int, DOLocationID int, load_timestamp timestamp")
    dim = spark.createDataFrame([(1, "A"), (2, "B")], "LocationID int, Borough string")
    got = restatements.restated_rankings(fact, dim, "2023-01", "2024-12").collect()
    assert {tuple(r) for r in got} == {("2024-01", "A", "A", 3, 3, 1, 2), ("2024-01", "A", "B", 2, 4, 2, 1)}


def test_most_pairs_of_shared_rides_across_midnight(spark):
    rng, first = random.Random(8), dt.datetime(2024, 2, 27, 22)
    trips = [(route, 7, first + dt.timedelta(seconds=rng.randrange(4 * 3600))) for route in range(12) for _ in range(3 * route + 1)]
    trips += [(99, 7, dt.datetime(2024, 3, 1)), (99, 7, dt.datetime(2024, 3, 1, 0, 10)), (98, 7, first), (98, 7, first + dt.timedelta(seconds=601))]

    def most_pairs(times):  # the last trip stays alone or pairs with the one before
        most = [0, 0]
        for before, last in zip(times, times[1:]):
            most.append(max(most[-1], most[-2] + 1 if (last - before).total_seconds() <= 600 else 0))
        return most[-1]

    expected = {r: (len(t), most_pairs(t)) for r in {x[0] for x in trips} for t in [sorted(x[2] for x in trips if x[0] == r)]}
    got = fleet.shared_rides(spark.createDataFrame(trips, "PULocationID int, DOLocationID int, at timestamp_ntz")).collect()
    assert {r.PULocationID: (r.trips, r.cabs_saved) for r in got} == expected
    assert expected[99] == (2, 1) and expected[98] == (2, 0)


def test_an_arriving_cab_serves_the_same_instant(spark):
    at = lambda hour: dt.datetime(2024, 2, 1, hour)
    trips = [(at(8), at(9), 1, 2), (at(9), at(10), 2, 1), (at(9), at(11), 2, 3)]
    rows = spark.createDataFrame(trips, "start timestamp_ntz, end timestamp_ntz, origin int, target int")
    got = {r.location_id: tuple(r)[2:] for r in fleet.cab_placement(rows).collect()}
    assert got == {1: (1, 1, 1, 1), 2: (2, 1, 1, 0), 3: (0, 1, 0, 1)}


def test_trips_are_released_at_the_finest_level_that_hides_riders(spark, workdir):
    day = lambda d: dt.datetime(2024, 2, d, 8)
    groups = [(1, 1, 2, 12), (2, 1, 2, 6), (3, 1, 2, 5), (1, 3, 2, 4), (1, 3, 1, 7), (1, 8, 8, 9), (1, 9, 9, 1), (1, 2, 2, 9)]
    rows = [("2024-02", day(d), a, b) for d, a, b, n in groups for _ in range(n)]
    trips = spark.createDataFrame(rows, "month string, PUDate timestamp_ntz, PULocationID int, DOLocationID int")
    dim = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "LocationID int, Borough string")
    counts = release.releasable_counts(trips, dim)
    expected = {
        ("day", "2024-02-01", "1", "2", 12),
        ("month", "2024-02", "1", "2", 11),
        ("borough", "2024-02", "B", "A", 11),
        ("borough", "2024-02", None, None, 10),  # locations that no zone table knows
    }
    assert {tuple(r) for r in counts.collect()} == expected
    wh = Warehouse(spark, workdir)
    release.publish_counts(wh, counts)
    with pytest.raises(ValueError, match="1 rows"):
        release.publish_counts(wh, spark.createDataFrame([("day", "2024-02-01", "1", "2", 9)], counts.schema))
    assert {tuple(r) for r in wh.read("public_trip_counts").collect()} == expected
