"""Approximate answers in bounded memory, and reproducible samples.

Every estimate here is an aggregate whose per-task state is a fixed-size
sketch merged across tasks, so a hot key or a huge day costs no extra memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewell.functions.columns import duration_minutes, is_completed, ride_date
from ridewell.functions.draws import uniform


def approx_distinct_customers_daily(rides: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per day (HyperLogLog++, relative error ``rsd``)."""
    return rides.groupBy(ride_date("created_at").alias("ride_date")).agg(
        F.approx_count_distinct("cust_id", rsd).cast("double").alias("approx_customers")
    )


def approx_duration_quantiles(rides: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of completed ride minutes per driver.

    ``percentile_approx`` keeps a mergeable quantile summary per driver and
    task; rank error is at most 1/accuracy.
    """
    done = rides.where(is_completed()).select("driver_id", duration_minutes("start_time", "end_time").alias("m"))
    g = done.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.percentile_approx("m", [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select("driver_id", "rides", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))


def heavy_hitter_drivers(spark: SparkSession, rides: DataFrame, share: float = 0.01) -> DataFrame:
    """Drivers holding more than ``share`` of all rows, with their estimated counts.

    One pass over the rides: a frequent-items sketch of fixed size is built in each task and
    merged.  It tracks a hundred items for every one that can reach the share, so a count is off
    by a small part of the share at most.
    """
    most = math.ceil(1 / share)
    found = rides.agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(CAST(driver_id AS BIGINT), {most}, {100 * most})").alias("top")
    )
    each = found.select("total", F.explode("top").alias("t"))
    return each.where((F.col("t.count") > F.lit(share) * F.col("total")) & F.col("t.item").isNotNull()).select(
        F.col("t.item").alias("driver_id"), F.col("t.count").cast("double").alias("approx_rides")
    )


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by ``seed`` and ``key`` only."""
    return df.where(uniform(seed, "sample", key) < F.lit(fraction))
