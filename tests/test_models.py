"""Model queries: row counts and baseline match an independent computation; models beat it."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, tables
from meterline.plans import models
from meterline.plans.fact import FACT_ROWS_SQL

ROWS_SQL = f"""WITH {FACT_ROWS_SQL},
r AS (SELECT *, date_diff('second', PUDate, DODate) / 60.0 AS minutes FROM fact
      WHERE PUDate <> TIMESTAMP '1900-01-01 00:00:00' AND DODate <> TIMESTAMP '1900-01-01 00:00:00'),
k AS (SELECT * FROM r WHERE minutes > 0 AND minutes <= 180 AND trip_distance > 0 AND trip_distance <= 100
      AND total_amount > 0 AND total_amount <= 500)
SELECT
  (SELECT COUNT(*) FROM k WHERE year(PUDate) = 2023),
  (SELECT COUNT(*) FROM k WHERE year(PUDate) = 2024),
  (SELECT sqrt(AVG(power(LABEL - (SELECT AVG(LABEL) FROM k WHERE year(PUDate) = 2023), 2)))
   FROM k WHERE year(PUDate) = 2024)"""


@pytest.mark.parametrize(
    "query,label,bound",
    [(models.fare_model, "total_amount", 0.5), (models.duration_model, "minutes", 0.7)],
    ids=["fare", "duration"],
)
def test_model_beats_baseline(spark, query, label, bound):
    d = tables("sf0.01")
    row = query(spark, d).first()
    _, [(n_train, n_test, base)] = duckdb_rows(d, ROWS_SQL.replace("LABEL", label))
    assert (row["train_rows"], row["test_rows"]) == (n_train, n_test)
    assert abs(row["baseline_rmse"] - base) < 1e-9 * max(1.0, base)
    assert row["rmse"] <= bound * row["baseline_rmse"]


def test_forecast_covers_next_month(spark):
    f = models.demand_forecast(spark, tables("sf0.01"))
    hours = {r[0] for r in f.select("hour_start").distinct().collect()}
    assert len(hours) == 31 * 24
    assert f.where("forecast_trips < 0").count() == 0


def test_clusters_label_every_zone_once(spark):
    d = tables("sf0.01")
    c = models.zone_demand_clusters(spark, d)
    _, zones = duckdb_rows(d, f"WITH {FACT_ROWS_SQL} SELECT COUNT(DISTINCT PULocationID) FROM fact")
    assert c.count() == c.select("PULocationID").distinct().count() == zones[0][0]
