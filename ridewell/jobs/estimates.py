"""Runnable approximate reports and samples: ``job(spark, source_dir, **params) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewell.operators.resolve import resolved
from ridewell.plans import estimates as E
from ridewell.sources.tables import Sources


def approx_distinct_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers riding each day."""
    return E.approx_distinct_customers_daily(Sources(spark, source_dir).rides)


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of completed ride minutes per driver."""
    return E.approx_duration_quantiles(resolved(Sources(spark, source_dir).rides, "ride_id"))


def heavy_hitter_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers holding more than 1% of all ride rows, found with bounded-memory sketches."""
    return E.heavy_hitter_drivers(spark, Sources(spark, source_dir).rides)


def sample_rides_by_day(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible sample of resolved rides: each kept with probability ``fraction``."""
    return E.sample_by_key(resolved(Sources(spark, source_dir).rides, "ride_id"), "ride_id", fraction, seed)
