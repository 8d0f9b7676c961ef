"""Graph queries against brute-force computations on the same route counts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from compare import duckdb_rows, tables
from meterline.plans import network
from meterline.plans.fact import FACT_ROWS_SQL


def _routes(d):
    _, rows = duckdb_rows(
        d, f"WITH {FACT_ROWS_SQL} SELECT PULocationID, DOLocationID, COUNT(*) FROM fact GROUP BY 1, 2"
    )
    return rows


def test_pagerank_is_the_fixed_point(spark):
    d = tables("odd")
    routes = _routes(d)
    ids = sorted({u for u, _, _ in routes} | {v for _, v, _ in routes})
    pos = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for u, v, c in routes:
        w[pos[u], pos[v]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        has = out > 0
        flow += (r[has, None] * w[has] / out[has, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (flow + r[~has].sum() / n)
    got = {row["location_id"]: row["rank"] for row in network.zone_flow_pagerank(spark, d).collect()}
    assert set(got) == set(ids)
    for v in ids:
        assert abs(got[v] - r[pos[v]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_hops_equal_breadth_first_search(spark):
    d = tables("sf0.01")
    adj = {}
    for u, v, c in _routes(d):
        if c >= 5:
            adj.setdefault(u, set()).add(v)
    dist, frontier = {161: 0}, [161]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    got = {r["location_id"]: r["hops"] for r in network.zone_hop_distance(spark, d).collect()}
    assert got == dist


def test_components_equal_union_find(spark):
    d = tables("sf0.01")
    both = {}
    for u, v, c in _routes(d):
        if u != v:
            key = (min(u, v), max(u, v))
            both[key] = both.get(key, 0) + c
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (a, b), c in both.items():
        if c >= 20:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    expected = {x: find(x) for x in parent}
    got = {r["location_id"]: r["component"] for r in network.route_components(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("copy", ["sf0.001", "sf0.01", "odd"])
def test_travel_times_match_brute_force(spark, copy):
    d = tables(copy)
    _, routes = duckdb_rows(d, """
        WITH t AS (
          SELECT TRY_CAST(PULocationID AS INTEGER) AS a, TRY_CAST(DOLocationID AS INTEGER) AS b,
                 date_diff('second', TRY_CAST(tpep_pickup_datetime AS TIMESTAMP), TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP)) AS s
          FROM (SELECT DISTINCT * EXCLUDE (load_timestamp) FROM raw_trips))
        SELECT a, b, COUNT(*), median(s) / 60 FROM t WHERE s > 0 AND a <> b GROUP BY 1, 2""")
    ids = sorted({end for a, b, *_ in routes for end in (a, b)})
    place = {location: i for i, location in enumerate(ids)}
    least = np.full((len(ids), len(ids)), np.inf)
    for a, b, n, minutes in routes:
        if n >= network.WELL_USED_TRIPS:
            least[place[a], place[b]] = minutes
    for via in range(len(ids)):
        least = np.minimum(least, least[:, via, None] + least[None, via])
    trips = {(a, b): n for a, b, n, _ in routes}
    expected = {(a, b): least[i, j] for a, i in place.items() for b, j in place.items() if a != b and least[i, j] < np.inf}
    got = {(r.from_id, r.to_id): r for r in network.zone_travel_times(spark, d).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(r.minutes - expected[pair]) < 1e-6 and r.direct_trips == trips.get(pair, 0) for pair, r in got.items())


def test_travel_times_go_round_and_halve_the_middle(spark):
    start = dt.datetime(2024, 2, 1)
    minutes = {(1, 2): [1, 2, 3, 4, 90, 91], (2, 3): [5] * 5, (1, 3): [60] * 7, (3, 4): [1] * 4, (4, 4): [1] * 9}
    rows = [(a, b, start, start + dt.timedelta(minutes=m)) for (a, b), all_ in minutes.items() for m in all_]
    trips = spark.createDataFrame(rows, "origin int, target int, start timestamp_ntz, end timestamp_ntz")
    assert {tuple(r) for r in network.travel_times(trips).collect()} == {(1, 2, 3.5, 6), (2, 3, 5.0, 5), (1, 3, 8.5, 7)}
