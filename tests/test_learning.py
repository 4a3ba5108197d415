"""Held-out quality of the cancellation model and the demand forecast."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ridewell.functions.columns import is_cancelled, status_key
from ridewell.jobs import learning
from ridewell.operators.resolve import resolved
from ridewell.plans.learning import hourly_counts
from ridewell.sources.tables import Sources


def test_cancellation_model_ranks_and_calibrates(spark, sf01):
    p = learning.cancellation_model(spark, sf01)
    truth = resolved(Sources(spark, sf01).rides, "ride_id").where(status_key().isin("completed", "cancelled"))
    j = p.join(truth.select("ride_id", is_cancelled().cast("double").alias("label")), "ride_id")
    assert p.where((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="label").evaluate(j)
    mean_p, rate = j.agg(F.avg("p_cancel"), F.avg("label")).first()
    assert auc >= 0.6 and abs(mean_p - rate) <= 0.03


def test_forecast_covers_every_hour_and_tracks_actuals(spark, sf01):
    f = learning.hourly_demand_forecast(spark, sf01)
    assert f.count() == 14 * 24 and f.where(F.col("forecast") < 0).count() == 0
    actual = hourly_counts(resolved(Sources(spark, sf01).rides, "ride_id"))
    err, total = f.join(actual, "hour_start", "left").fillna(0, ["rides"]).agg(
        F.sum(F.abs(F.col("forecast") - F.col("rides"))), F.sum("rides")
    ).first()
    assert err / total <= 0.5
