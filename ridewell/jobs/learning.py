"""Runnable scoring and forecasting jobs: ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewell.operators.resolve import resolved
from ridewell.plans import learning as M
from ridewell.sources.tables import Sources


def cancellation_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellation chance of rides from 2024-06-01 on, learned from earlier rides."""
    s = Sources(spark, source_dir)
    return M.cancellation_model(resolved(s.rides, "ride_id"), s.vehicles)


def hourly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides per hour forecast for 2024-06-15 to 2024-06-28 from the weeks before."""
    return M.hourly_demand_forecast(spark, resolved(Sources(spark, source_dir).rides, "ride_id"))
