"""Reports and the fixed questions agree with their SQL statements on the input tables."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql, tables
from meterline.plans import questions, reports

CASES = [
    (questions.total_trips, questions.TOTAL_TRIPS_SQL),
    (questions.trips_within_day, questions.TRIPS_WITHIN_DAY_SQL),
    (questions.longest_trip_day, questions.LONGEST_TRIP_DAY_SQL),
    (questions.distance_distribution, questions.DISTANCE_DISTRIBUTION_SQL),
    (questions.all_answers, questions.ALL_ANSWERS_SQL),
    (reports.top_zones_by_passengers, reports.TOP_ZONES_BY_PASSENGERS_SQL),
    (reports.borough_ride_ranking, reports.BOROUGH_RIDE_RANKING_SQL),
    (reports.current_top_boroughs, reports.CURRENT_TOP_BOROUGHS_SQL),
    (reports.top_zones_by_passengers_first_day, reports.FIRST_DAY_ZONE_PASSENGERS_SQL),
    (reports.borough_ride_ranking_first_day, reports.FIRST_DAY_BOROUGH_RIDES_SQL),
    (reports.borough_rank_changes_first_day, reports.FIRST_DAY_RANK_CHANGES_SQL),
    (reports.current_top_boroughs_first_day, reports.FIRST_DAY_CURRENT_TOP_SQL),
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, copy, query, sql):
    assert_matches_sql(query(spark, tables(copy)), tables(copy), sql)


def test_report_periods(spark):
    from meterline.functions import month_before, report_periods

    cur, prev = report_periods("2024-06-17", "2024-05-31")
    row = spark.range(1).select(cur.alias("c"), prev.alias("p")).first()
    assert (str(row["c"]), str(row["p"])) == ("2024-06-01", "2024-05-01")
    assert month_before("2024-01") == "2023-12" and month_before("2024-06") == "2024-05"


def test_questions_on_an_empty_fact(spark, workdir):
    from meterline.schemas import BRONZE_TRIPS

    spark.createDataFrame([], BRONZE_TRIPS).write.parquet(workdir + "/raw_trips.parquet")
    assert questions.total_trips(spark, workdir).first()[0] == 0
    assert questions.trips_within_day(spark, workdir).first()[0] == 0
    assert questions.longest_trip_day(spark, workdir).count() == 0
    stats = questions.distance_distribution(spark, workdir).collect()
    assert len(stats) == 1 and all(v is None for v in stats[0])
    answers = questions.all_answers(spark, workdir).collect()
    assert len(answers) == 1
    assert (answers[0]["total_trips"], answers[0]["trips_on_day"], answers[0]["longest_trip_day"]) == (0, 0, None)
    assert answers[0]["median"] is None


def test_one_trip_has_no_standard_deviation(spark, workdir):
    import datetime as dt

    from meterline.schemas import TRIP_COLUMNS, BRONZE_TRIPS

    # A single made-up trip row; every other column is the missing-value text.
    row = {c: "nan" for c in TRIP_COLUMNS}
    row.update(tpep_pickup_datetime="2023-06-17 10:00:00", tpep_dropoff_datetime="2023-06-17 10:30:00",
               trip_distance="2.5")
    values = [row[c] for c in TRIP_COLUMNS] + [dt.datetime(2023, 7, 1), "trip data/x.parquet"]
    spark.createDataFrame([values], BRONZE_TRIPS).write.parquet(workdir + "/raw_trips.parquet")
    stats = questions.distance_distribution(spark, workdir).first()
    assert stats["stddev_distance"] is None
    assert stats["mean_distance"] == stats["median"] == stats["first_quartile"] == 2.5
    assert questions.trips_within_day(spark, workdir).first()[0] == 1
