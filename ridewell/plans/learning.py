"""Cancellation scoring and hourly demand forecasting on DataFrames.

The cancellation model is a Spark ML pipeline (one-hot hour, weekday and
vehicle type, distance with a missing flag, logistic regression), trained and
applied in the cluster.  The demand forecast is seasonal: the mean rides of
each (weekday, hour) over all earlier weeks, recent ones weighing more, scaled by
how the latest week compares with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewell.functions.columns import hour_start, is_cancelled, status_key
from ridewell.plans.reports import newest_vehicle_type
from ridewell.sources.tables import as_timestamp


def cancellation_features(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rides with a known status and the model's raw features."""
    known = rides.where(status_key().isin("completed", "cancelled"))
    return known.join(newest_vehicle_type(vehicles), "driver_id", "left").select(
        "ride_id",
        "created_at",
        F.hour("created_at").cast("double").alias("hour"),
        (F.dayofweek("created_at") - 1).cast("double").alias("weekday"),
        F.coalesce(F.col("distance_km").cast("double"), F.lit(0.0)).alias("distance"),
        F.col("distance_km").isNull().cast("double").alias("distance_missing"),
        F.coalesce("vehicle_type", F.lit("none")).alias("vehicle_type"),
        is_cancelled().cast("double").alias("label"),
    )


def cancellation_model(rides: DataFrame, vehicles: DataFrame, split: str | dt.datetime = "2024-06-01 00:00:00") -> DataFrame:
    """Chance of cancellation for rides created on or after ``split``, learned from earlier rides."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = cancellation_features(rides, vehicles)
    cut = as_timestamp(split)
    train, score = data.where(F.col("created_at") < cut), data.where(F.col("created_at") >= cut)
    stages = [
        StringIndexer(inputCol="vehicle_type", outputCol="vt_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["hour", "weekday", "vt_idx"], outputCols=["hour_v", "weekday_v", "vt_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["hour_v", "weekday_v", "vt_v", "distance", "distance_missing"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score)
    return scored.select("ride_id", vector_to_array("probability")[1].alias("p_cancel"))


def hourly_counts(rides: DataFrame) -> DataFrame:
    return rides.groupBy(hour_start("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rides")
    )


def hourly_demand_forecast(
    spark: SparkSession,
    rides: DataFrame,
    start: str | dt.datetime = "2024-06-15 00:00:00",
    hours: int = 14 * 24,
    half_life_weeks: float = 2.0,
) -> DataFrame:
    """Rides per hour for ``hours`` hours from ``start``, learned from all rides before it.

    A week weighs half as much as one ``half_life_weeks`` later.  Hours without rides count as zero.  The seasonal table has at most 168
    rows (weekday x hour), so joining the forecast grid to it is bounded.
    """
    begin = dt.datetime.fromisoformat(str(start))
    known = rides.where(F.col("created_at") < as_timestamp(begin))
    earliest = known.agg(F.min("created_at")).first()[0] or begin
    weeks = -(-(begin - earliest) // dt.timedelta(weeks=1))
    first = begin - dt.timedelta(weeks=weeks)
    counts = hourly_counts(known)
    past = spark.range(weeks * 7 * 24).select(
        (as_timestamp(first) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour_start")
    )
    history = past.join(counts, "hour_start", "left").select(
        "hour_start", F.coalesce("rides", F.lit(0)).cast("double").alias("rides"),
        F.dayofweek("hour_start").alias("wd"), F.hour("hour_start").alias("hr"),
        (F.col("hour_start") >= as_timestamp(begin - dt.timedelta(weeks=1))).alias("last_week"),
        F.pow(F.lit(0.5), F.datediff(F.lit(begin.date()), F.to_date("hour_start")) / (7 * half_life_weeks)).alias("weight"),
    ).where(F.col("hour_start") >= as_timestamp(earliest.replace(minute=0, second=0, microsecond=0)))
    seasonal = history.groupBy("wd", "hr").agg(
        (F.sum(F.col("rides") * F.col("weight")) / F.sum("weight")).alias("mean"), F.avg(F.when(F.col("last_week"), F.col("rides"))).alias("recent")
    )
    level = seasonal.agg((F.sum("recent") / F.sum("mean")).alias("level")).first()["level"] or 1.0
    level = 0.5 + 0.5 * float(level)
    grid = spark.range(hours).select((as_timestamp(begin) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour_start"))
    grid = grid.select("hour_start", F.dayofweek("hour_start").alias("wd"), F.hour("hour_start").alias("hr"))
    return grid.join(F.broadcast(seasonal), ["wd", "hr"], "left").select(
        "hour_start", F.greatest(F.coalesce(F.col("mean"), F.lit(0.0)) * F.lit(level), F.lit(0.0)).alias("forecast")
    )
