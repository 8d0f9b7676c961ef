"""The closed-form rank-change history equals the month-by-month fold, and backfill equals
running the months one by one."""

from __future__ import annotations

from compare import duckdb_rows, same_rows, tables
from meterline.plans import reports
from meterline.warehouse import pipeline
from meterline.warehouse.tables import Warehouse


def _fold(rows, months):
    """out(m) = cur(m) minus out(m-1), NULL matching nothing; rows are (month, pu, do, rank)."""
    out, prev = [], set()
    for m in months:
        cur = [r for r in rows if r[0] == m]
        kept = [r for r in cur if None in r[1:] or (r[1], r[2], r[3]) not in prev]
        out += kept
        prev = {(r[1], r[2], r[3]) for r in kept if None not in r[1:]}
    return out


def test_rank_changes_equal_fold(spark):
    d = tables("sf0.01")
    _, cur = duckdb_rows(
        d,
        f"WITH {reports.BOROUGH_RIDES_BY_MONTH_SQL} SELECT month, pick_up, drop_off, ranking "
        "FROM borough_rides WHERE ranking <= 10 AND month BETWEEN '2024-01' AND '2024-06'",
    )
    expected = _fold(cur, pipeline.month_range("2024-01", "2024-06"))
    got = [tuple(r) for r in reports.borough_rank_changes(spark, d).collect()]
    same_rows(got, expected)


def test_backfill_equals_monthly_runs(spark):
    d = tables("sf0.001")
    wh = pipeline.warehouse_from_tables(spark, d)
    months = pipeline.month_range("2024-01", "2024-04")
    for m in months:
        pipeline.write_month_reports(wh, m)
    one_by_one = {
        t: [tuple(r) for r in wh.read(t).collect()]
        for t in ("top_zones_by_passengers", "borough_ride_ranking", "borough_rank_changes", "current_top_boroughs")
    }
    wh2 = pipeline.warehouse_from_tables(spark, d)
    pipeline.backfill(wh2, "2024-01", "2024-04")
    for t, rows in one_by_one.items():
        same_rows([tuple(r) for r in wh2.read(t).collect()], rows)


def test_queries_over_a_warehouse_equal_queries_over_tables(spark):
    from meterline.plans import analytics, questions

    d = tables("sf0.01")
    wh = pipeline.warehouse_from_tables(spark, d)
    for q in (
        questions.all_answers,
        reports.top_zones_by_passengers,
        reports.borough_ride_ranking_first_day,
        reports.borough_rank_changes,
        analytics.monthly_trip_summary,
        analytics.distance_quartiles_by_borough,
        analytics.tip_rate_by_borough,
    ):
        same_rows([tuple(r) for r in q(spark, wh).collect()], [tuple(r) for r in q(spark, d).collect()])


def test_restaged_file_rows_are_replaced_in_the_fact(spark):
    from meterline.plans.quality import staging_summary

    d = tables("sf0.01")
    wh = pipeline.warehouse_from_tables(spark, d)
    before = wh.read("fact_trips").count()
    replaced = sum(r["replaced_rows"] for r in staging_summary(wh.read("bronze_trips")).collect())
    assert replaced > 0
    months = pipeline.merge_restaged_files(wh)
    assert months
    assert wh.read("fact_trips").count() == before - replaced
    assert pipeline.merge_restaged_files(wh) == []
    assert wh.read("fact_trips").count() == before - replaced


def test_one_restaged_file_of_a_shared_batch_is_replaced(spark, workdir):
    import datetime as dt

    from pyspark.sql import functions as F

    wh = Warehouse(spark, workdir + "/wh")
    wh.create_all()
    old, new = (dt.datetime(2024, 7, day, tzinfo=dt.timezone.utc) for day in (1, 2))
    trip = wh.empty("bronze_trips")

    def stage(file, stamp, pickups):
        rows = spark.createDataFrame([(p,) for p in pickups], "tpep_pickup_datetime string")
        known = {"load_timestamp": F.lit(stamp), "source_file": F.lit(file), "tpep_pickup_datetime": F.col("tpep_pickup_datetime")}
        wh.append("bronze_trips", rows.select(*[known.get(c, F.lit(None).cast("string")).alias(c) for c in trip.columns]))

    stage("a", old, ["2024-05-01 10:00:00", "2024-06-01 10:00:00"])
    stage("b", old, ["2024-06-02 10:00:00"])
    pipeline.load_fact_increment(wh)
    stage("a", new, ["2024-06-01 11:00:00"])
    pipeline.load_fact_increment(wh)
    assert pipeline.merge_restaged_files(wh) == ["2024-05", "2024-06"]
    left = wh.read("fact_trips").select("source_file", F.col("PUDate").cast("string")).collect()
    assert sorted(map(tuple, left)) == [("a", "2024-06-01 11:00:00"), ("b", "2024-06-02 10:00:00")]
    assert pipeline.merge_restaged_files(wh) == []


def test_first_day_tables_are_replaced(spark, workdir):
    wh = pipeline.warehouse_from_tables(spark, tables("sf0.01"))
    for _ in range(2):
        pipeline.write_first_day_reports(wh, reports.FIRST_DAY)
        for name in ("top_zones_by_passengers", "borough_ride_ranking", "borough_rank_changes", "current_top_boroughs"):
            expected = getattr(reports, f"{name}_first_day")(spark, tables("sf0.01"))
            stored = wh.read(f"{name}_first_day")
            assert stored.count() > 0
            same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in expected.collect()])


def test_recorded_mark_is_used_and_checked(spark):
    from pyspark.sql import functions as F

    d = tables("sf0.001")
    wh = pipeline.warehouse_from_tables(spark, d)
    mark, next_id = pipeline.fact_mark(wh)
    fact = wh.read("fact_trips")
    assert next_id == fact.count() + 1
    assert mark == fact.agg(F.max("load_timestamp")).first()[0]
    # A second load adds nothing and keeps the mark.
    pipeline.load_fact_increment(wh)
    assert wh.read("fact_trips").count() == fact.count()
    assert pipeline.fact_mark(wh) == (mark, next_id)


def test_late_trips_rerun_touched_months(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from meterline.warehouse.tables import Warehouse
    from meterline.session import scratch_path

    d = tables("sf0.01")
    raw = spark.read.parquet(d + "/raw_trips.parquet")
    cutoff = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    wh = Warehouse(spark, scratch_path(spark, "wh"))
    wh.create_all()
    wh.append("bronze_zones", spark.read.parquet(d + "/raw_zones.parquet"))
    pipeline.load_location_dims(wh)
    wh.append("bronze_trips", raw.where(F.col("load_timestamp") < F.lit(cutoff)))
    pipeline.load_fact_increment(wh)
    pipeline.backfill(wh, "2024-01", "2024-06")
    # Later files arrive; some of their trips are late and belong to months already reported.
    mark, _ = pipeline.fact_mark(wh)
    wh.append("bronze_trips", raw.where(F.col("load_timestamp") >= F.lit(cutoff)))
    pipeline.load_fact_increment(wh)
    touched = pipeline.touched_months(wh, mark)
    assert touched and any(m <= "2024-06" for m in touched)
    assert pipeline.rerun_months(wh, touched, "2024-01", "2024-06")
    # The result equals a fresh backfill over everything loaded.
    fresh = pipeline.warehouse_from_tables(spark, d)
    pipeline.backfill(fresh, "2024-01", "2024-06")
    for t in ("top_zones_by_passengers", "borough_ride_ranking", "borough_rank_changes", "current_top_boroughs"):
        got = wh.read(t)
        exp = fresh.read(t)
        if "month" in got.columns:
            got, exp = got.where("month between '2024-01' and '2024-06'"), exp.where("month between '2024-01' and '2024-06'")
        same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in exp.collect()])
