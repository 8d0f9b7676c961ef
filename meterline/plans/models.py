"""Learned models over the trip fact: fare and duration regressors evaluated on a later year, an
hourly demand forecast per zone, and clusters of zones with similar daily pickup patterns.

Training and scoring run on Spark ML (distributed feature assembly, tree and linear learners);
models and test predictions are written to the shared scratch space.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions import DEFAULT_TIME, calendar_date
from meterline.plans.fact import trip_fact
from meterline.session import cut_lineage, scratch_path

TRAIN_YEAR = 2023
TEST_YEAR = 2024


def model_rows(fact: DataFrame) -> DataFrame:
    """Plausible trips for learning: real times, 0 < minutes <= 180, 0 < distance <= 100 and
    0 < total <= 500; with minutes, hour of day, day of week and year added."""
    default = F.lit(DEFAULT_TIME).cast("timestamp_ntz")
    minutes = F.timestamp_diff("SECOND", F.col("PUDate"), F.col("DODate")) / 60.0
    return (
        fact.where((F.col("PUDate") != default) & (F.col("DODate") != default))
        .withColumn("minutes", minutes)
        .where(
            (F.col("minutes") > 0)
            & (F.col("minutes") <= 180)
            & (F.col("trip_distance") > 0)
            & (F.col("trip_distance") <= 100)
            & (F.col("total_amount") > 0)
            & (F.col("total_amount") <= 500)
        )
        .withColumn("hour", F.hour("PUDate"))
        .withColumn("weekday", F.dayofweek("PUDate"))
        .withColumn("year", F.year("PUDate"))
    )


def _fit_and_evaluate(
    spark: SparkSession, rows: DataFrame, label: str, features: list[str], learner, name: str
) -> DataFrame:
    train = cut_lineage(rows.where(F.col("year") == TRAIN_YEAR))
    test = cut_lineage(rows.where(F.col("year") == TEST_YEAR))
    model = Pipeline(
        stages=[VectorAssembler(inputCols=features, outputCol="features"), learner]
    ).fit(train)
    base = scratch_path(spark, name)
    model.write().overwrite().save(f"{base}/model")
    scored = model.transform(test).select(*features, label, "prediction")
    scored.write.mode("overwrite").parquet(f"{base}/predictions")
    predictions = spark.read.parquet(f"{base}/predictions")
    mean = train.agg(F.avg(label).alias("_mean")).withColumn("_k", F.lit(1))
    scored_mean = predictions.withColumn("_k", F.lit(1)).join(F.broadcast(mean), "_k")
    err = scored_mean.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg((F.col(label) - F.col("_mean")) ** 2)).alias("baseline_rmse"),
        F.sqrt(F.avg((F.col(label) - F.col("prediction")) ** 2)).alias("rmse"),
    ).withColumn("_k", F.lit(1))
    n_train = train.agg(F.count(F.lit(1)).alias("train_rows")).withColumn("_k", F.lit(1))
    return n_train.join(err, "_k").select("train_rows", "test_rows", "baseline_rmse", "rmse")


def fare_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a trip's total amount from distance, minutes, time, locations and passengers.

    Gradient-boosted trees on 2023 trips, evaluated on 2024 trips against the train-mean baseline.
    """
    rows = model_rows(trip_fact(spark, tables_dir))
    features = [
        "trip_distance",
        "minutes",
        "hour",
        "weekday",
        "PULocationID",
        "DOLocationID",
        "passenger_count",
        "payment_type",
    ]
    learner = GBTRegressor(
        featuresCol="features", labelCol="total_amount", maxIter=30, maxDepth=5, seed=11
    )
    return _fit_and_evaluate(spark, rows, "total_amount", features, learner, "fare-model")


def duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict trip minutes from distance, pickup time, locations, passengers and payment type.

    A linear model on 2023 trips (minutes grow nearly linearly with distance), evaluated on 2024.
    """
    rows = model_rows(trip_fact(spark, tables_dir))
    features = [
        "trip_distance",
        "hour",
        "weekday",
        "PULocationID",
        "DOLocationID",
        "passenger_count",
        "payment_type",
    ]
    learner = LinearRegression(featuresCol="features", labelCol="minutes")
    return _fit_and_evaluate(spark, rows, "minutes", features, learner, "duration-model")


# ---------------------------------------------------------------- demand forecast

HISTORY_MONTHS = 3


def demand_forecast(spark: SparkSession, tables_dir: str, history_months: int = HISTORY_MONTHS) -> DataFrame:
    """Hourly pickups per zone for the month after the last month with data.

    Seasonal average: for each (zone, weekday, hour), the mean pickups per such hour over the
    last ``history_months`` calendar months; every hour of the next month gets the mean of its
    weekday and hour, 0 where the zone had no pickup then. Pickups dated after their file was staged
    are clock errors and don't count. Counts are reduced per (zone, date, hour) before any
    join, and the calendar of the next month is a small generated table.
    """
    fact = trip_fact(spark, tables_dir)
    day = calendar_date("PUDate")
    span = fact.where(day <= F.to_date("load_timestamp"))
    last_month = span.agg(F.max(F.trunc(day, "month")).alias("m"))
    hourly = span.groupBy("PULocationID", day.alias("d"), F.hour("PUDate").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    window = last_month.select(
        F.add_months("m", -(history_months - 1)).alias("first"),
        F.add_months("m", 1).alias("next"),
        F.lit(1).alias("_k"),
    )
    recent = hourly.withColumn("_k", F.lit(1)).join(F.broadcast(window), "_k").where(
        (F.col("d") >= F.col("first")) & (F.col("d") < F.col("next"))
    )
    # How many times each weekday occurs in the history window (calendar days, not data).
    days = window.select(
        F.explode(F.sequence("first", F.date_sub("next", 1))).alias("d"), "next"
    )
    weekday_days = days.groupBy(F.dayofweek("d").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days")
    )
    slot = recent.groupBy("PULocationID", F.dayofweek("d").alias("weekday"), "hour").agg(
        F.sum("n").alias("n")
    )
    every_slot = (
        recent.select("PULocationID")
        .distinct()
        .withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    rate = (
        every_slot.join(slot, ["PULocationID", "weekday", "hour"], "left")
        .join(F.broadcast(weekday_days), "weekday")
        .select(
            "PULocationID",
            "weekday",
            "hour",
            (F.coalesce("n", F.lit(0)) / F.col("days")).alias("forecast_trips"),
        )
    )
    next_hours = window.select(
        F.explode(
            F.sequence(
                F.col("next").cast("timestamp_ntz"),
                F.add_months("next", 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 HOUR"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour_start")
    ).select(
        "hour_start",
        F.dayofweek("hour_start").alias("weekday"),
        F.hour("hour_start").alias("hour"),
    )
    return rate.join(F.broadcast(next_hours), ["weekday", "hour"]).select(
        "PULocationID", "hour_start", "forecast_trips"
    )


# ---------------------------------------------------------------- zone clusters

CLUSTERS = 4


def zone_demand_clusters(spark: SparkSession, tables_dir: str, k: int = CLUSTERS) -> DataFrame:
    """Group pickup zones by the shape of their daily pickup curve (share of pickups per hour).

    Each zone becomes a 24-value profile (one pivot over the fixed hours), profiles are scaled
    and clustered with k-means. Returns (PULocationID, cluster, trips, peak_hour).
    """
    fact = trip_fact(spark, tables_dir)
    counts = fact.groupBy("PULocationID", F.hour("PUDate").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    shares = counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("PULocationID"))
    )
    hours = list(range(24))
    profile = shares.groupBy("PULocationID").pivot("hour", hours).agg(F.first("share")).fillna(0.0)
    totals = counts.groupBy("PULocationID").agg(
        F.sum("n").alias("trips"), F.max_by("hour", "n").alias("peak_hour")
    )
    cols = [str(h) for h in hours]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=5),
        ]
    ).fit(profile)
    return model.transform(profile).select("PULocationID", "cluster").join(totals, "PULocationID")
