"""Operators on small rows built here, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.operators.locations import location_dimension, new_dimension_rows
from meterline.operators.quantiles import exact_quantiles
from meterline.operators.ranking import top_k_with_ties
from meterline.plans.reports import rank_change_history


def _interp(values, p):
    v = sorted(values)
    h = p * (len(v) - 1)
    lo, hi = int(np.floor(h)), int(np.ceil(h))
    return v[lo] + (v[hi] - v[lo]) * (h - lo)


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_exact_quantiles_match_sorting(spark, slices):
    rng = random.Random(7)
    rows = []
    # A hot group holding most rows, many repeats, a NULL group, a one-row group, NULL values.
    for _ in range(3000):
        rows.append(("hot", float(rng.choice([0.0, 1.5, 2.25, 2.25, 3.0, 10.0, 345729.44]))))
    for _ in range(200):
        rows.append(("warm", round(rng.uniform(-5, 50), 2)))
    for _ in range(50):
        rows.append((None, round(rng.uniform(0, 1), 3)))
    rows += [("single", 4.0), ("warm", None), ("only_null", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, names, by=["g"], slices=slices).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        for p, name in zip(probs, names):
            assert got[g][name] == pytest.approx(_interp(vals, p), rel=1e-12, abs=1e-12)


def test_exact_quantiles_without_groups(spark):
    vals = [5.0, 1.0, 3.0, 3.0, 8.0, -2.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    row = exact_quantiles(df, "v", [0.25, 0.5], ["a", "b"]).first()
    assert (row["a"], row["b"]) == (pytest.approx(_interp(vals, 0.25)), pytest.approx(_interp(vals, 0.5)))


def test_top_k_keeps_ties_at_the_cutoff(spark):
    # Twelve routes from one origin: ties at ranks 5 and 10 stay, later ranks go.
    counts = [50, 40, 30, 20, 10, 10, 9, 8, 7, 6, 6, 1]
    df = spark.createDataFrame(
        [("A", f"d{i}", c) for i, c in enumerate(counts)] + [(None, "x", 3), (None, "y", 3)],
        "pick_up string, drop_off string, n long",
    )
    top5 = top_k_with_ties(df, ["pick_up"], "n", 5).collect()
    assert sorted(r["n"] for r in top5 if r["pick_up"] == "A") == [10, 10, 20, 30, 40, 50]
    assert sorted(r["ranking"] for r in top5 if r["pick_up"] is None) == [1, 1]
    top10 = top_k_with_ties(df, ["pick_up"], "n", 10).where(F.col("pick_up") == "A").collect()
    assert len(top10) == 11


def test_location_dimension_first_row_wins(spark):
    t1, t2 = dt.datetime(2023, 2, 1), dt.datetime(2024, 3, 1)
    # Made-up zone rows: a padded key, a NULL key, 'nan', a later rename, exact repeats, NULL names.
    rows = [
        ("12", "North", "Birch", t1, "a"),
        (" 12", "North", "Birch Yards", t2, "b"),
        ("7", None, "Cedar", t1, "a"),
        ("7", "East", "Cedar", t1, "a"),
        ("nan", "nan", "nan", t2, "b"),
        (None, "East", "Ghost", t2, "b"),
        ("9", "West", "Dune", t2, "b"),
        ("9", "West", "Dune", t2, "b"),
    ]
    zones = spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, load_timestamp timestamp, source_file string")
    dim = {r["LocationID"]: (r["Borough"], r["Zone"]) for r in location_dimension(zones).collect()}
    assert dim == {12: ("North", "Birch"), 7: (None, "Cedar"), 9: ("West", "Dune")}
    existing = spark.createDataFrame([(9, "Old", "Name", t1)], "LocationID int, Borough string, Zone string, load_timestamp timestamp")
    assert sorted(r["LocationID"] for r in new_dimension_rows(existing, zones).collect()) == [7, 12]


def test_rank_history_with_gaps_and_nulls(spark):
    rows = [
        ("2024-01", "A", "B", 1), ("2024-02", "A", "B", 1), ("2024-03", "A", "B", 1),
        ("2024-05", "A", "B", 1), ("2024-06", "A", "B", 1),
        ("2024-02", None, "B", 2), ("2024-03", None, "B", 2),
        ("2023-12", "A", "B", 1),
    ]
    df = spark.createDataFrame(rows, "month string, pick_up string, drop_off string, ranking int")
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    got = sorted((tuple(r) for r in rank_change_history(df, "2024-01").collect()), key=key)
    assert got == sorted([
        ("2024-01", "A", "B", 1), ("2024-03", "A", "B", 1), ("2024-05", "A", "B", 1),
        ("2024-02", None, "B", 2), ("2024-03", None, "B", 2),
    ], key=key)


def test_positional_scan_mixes_layouts(spark, workdir):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from meterline.schemas import TRIP_COLUMNS
    from meterline.sources.scans import scan_trip_files

    root = os.path.join(workdir, "landing")
    os.makedirs(os.path.join(root, "trip data", "x"), exist_ok=True)
    # Made-up trip rows: one text file with the landing names, one typed file with other names,
    # one file whose name Spark's file index would hide.
    text = pa.table({c: ["1" if i == 0 else f"v{i}"] for i, c in enumerate(TRIP_COLUMNS)})
    pq.write_table(text, os.path.join(root, "trip data", "a.parquet"))
    typed = pa.table({f"c{i}": [float(i) + 0.5] if i % 2 else [i] for i in range(19)})
    pq.write_table(typed, os.path.join(root, "trip data", "x", "b.parquet"))
    pq.write_table(text, os.path.join(root, "trip data", "_c.parquet"))
    keys = ["trip data/a.parquet", "trip data/x/b.parquet", "trip data/_c.parquet"]
    rows = {r["source_file"]: r for r in scan_trip_files(spark, root, keys).collect()}
    assert set(rows) == set(keys)
    assert rows["trip data/a.parquet"]["trip_distance"] == "v4"
    assert rows["trip data/x/b.parquet"]["VendorID"] == "0"
    assert rows["trip data/x/b.parquet"]["tpep_pickup_datetime"] == "1.5"
    assert rows["trip data/_c.parquet"]["airport_fee"] == "v18"


def test_positional_scan_refuses_other_widths(spark, workdir):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from meterline.sources.scans import scan_trip_files

    os.makedirs(os.path.join(workdir, "l"), exist_ok=True)
    pq.write_table(pa.table({"a": ["1"], "b": ["2"]}), os.path.join(workdir, "l", "narrow.parquet"))
    with pytest.raises(ValueError):
        scan_trip_files(spark, workdir, ["l/narrow.parquet"]).collect()


def test_exact_quantile_moments_match_numpy(spark):
    rng = random.Random(3)
    rows = [("a", float(rng.choice([0.0, 1.25, 2.5, 2.5, 900.0]))) for _ in range(500)]
    rows += [(None, round(rng.uniform(0, 3), 2)) for _ in range(40)] + [("one", 7.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {
        r["g"]: r
        for r in exact_quantiles(
            df, "v", [0.5], ["med"], by=["g"], moments=("n", "mean", "sd", "lo", "hi")
        ).collect()
    }
    for g in ("a", None, "one"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        r = out[g]
        assert r["n"] == len(vals)
        assert r["mean"] == pytest.approx(vals.mean(), rel=1e-12)
        assert (r["lo"], r["hi"]) == (vals.min(), vals.max())
        if len(vals) > 1:
            assert r["sd"] == pytest.approx(vals.std(ddof=1), rel=1e-10)
        else:
            assert r["sd"] is None


def test_command_line_query_and_sql(spark, workdir):
    from meterline.__main__ import main

    out = workdir + "/trips"
    assert main(["query", "total_trips", "--tables", __import__("compare").tables("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).first()["total_trips"] > 0
    assert main(["backfill", "--warehouse", workdir + "/wh", "--first", "2024-01", "--last", "2024-01"]) == 0
    with pytest.raises(Exception):
        main(["sql", "DROP TABLE silver.fact_trips", "--warehouse", workdir + "/wh"])
