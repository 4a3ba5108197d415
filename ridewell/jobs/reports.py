"""Runnable ride reports: ``job(spark, source_dir, **params) -> DataFrame``.

Each report reads the extracts in ``source_dir``, resolves rides (copies once,
conflicting ride ids left out) and returns a lazy plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewell.functions.columns import duration_minutes
from ridewell.operators.resolve import resolved
from ridewell.plans import reports as P
from ridewell.plans import warehouse as W
from ridewell.sources.tables import Sources
from ridewell.sources.warehouse import Warehouse


def _rides(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolved(Sources(spark, source_dir).rides, "ride_id")


def daily_ride_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: rides, completions, cancellations, fare, distance, lost revenue, cancel rate."""
    return P.daily_ride_summary(_rides(spark, source_dir))


def hourly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides and cancellations per day and hour, for demand planning."""
    return P.hourly_demand(_rides(spark, source_dir))


def driver_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver and day: rides, completed rides, minutes driven, fare earned."""
    return P.driver_daily_activity(_rides(spark, source_dir))


def customer_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first and last ride, counts, spend and active days."""
    return P.customer_lifetime(_rides(spark, source_dir), Sources(spark, source_dir).riders)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly signup cohorts and how many of each ride in each later month."""
    return P.cohort_retention(_rides(spark, source_dir), Sources(spark, source_dir).riders)


def top_drivers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three drivers with the highest completed fare on each day."""
    return P.top_drivers_daily(_rides(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred customers with the most rides over all time."""
    return P.top_customers(_rides(spark, source_dir))


def vehicle_type_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides and fare per day and vehicle type of each driver's newest vehicle."""
    return P.vehicle_type_daily(_rides(spark, source_dir), Sources(spark, source_dir).vehicles)


def cancellation_by_distance_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellation rate by trip distance band."""
    return P.cancellation_by_distance_band(_rides(spark, source_dir))


def revenue_loss_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lost revenue by hour of day across all days."""
    return P.revenue_loss_by_hour(_rides(spark, source_dir))


def inactive_drivers(spark: SparkSession, source_dir: str, as_of: str | dt.datetime = "2024-06-29 00:00:00") -> DataFrame:
    """Drivers with no completed ride in the 30 days before ``as_of``."""
    return P.inactive_drivers(_rides(spark, source_dir), Sources(spark, source_dir).drivers, as_of)


def customer_churn(spark: SparkSession, source_dir: str, as_of: str | dt.datetime = "2024-06-29 00:00:00") -> DataFrame:
    """Customers who rode before but not in the 30 days before ``as_of``."""
    return P.customer_churn(_rides(spark, source_dir), as_of)


def drivers_without_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers with no vehicle and how many rides reach the fact without vehicle attributes."""
    s = Sources(spark, source_dir)
    return P.drivers_without_vehicle(s.drivers, s.vehicles, s.rides)


def multi_vehicle_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers with several vehicles and how they multiply rows in the fact and loyalty mart."""
    s = Sources(spark, source_dir)
    return P.multi_vehicle_drivers(s.drivers, s.vehicles, s.rides)


def customer_driver_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and driver pairs who ride together at least three times."""
    return P.customer_driver_pairs(_rides(spark, source_dir))


def driver_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each driver's completed rides cut into shifts at gaps over an hour."""
    return P.driver_shifts(_rides(spark, source_dir))


def rides_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides under way at once in every hour, on average and at the peak, to size the fleet."""
    return P.rides_under_way(_rides(spark, source_dir))


def customer_ride_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes between consecutive rides of each customer, summarised."""
    return P.customer_ride_gaps(_rides(spark, source_dir))


def late_arriving_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides a strict high-water-mark load misses because a newer ride arrived first."""
    return P.late_arriving_rides(Sources(spark, source_dir).rides)


def status_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored spellings of ride status with their canonical status and row counts."""
    return P.status_variants(Sources(spark, source_dir).rides)


def fact_mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals of rides, minutes, fare and distance in the fact and both marts, side by side."""
    s = Sources(spark, source_dir)
    m = W.build_all(s.riders, s.drivers, s.vehicles, s.rides)
    wh = Warehouse.create_new(spark, "reconciliation")
    wh.create("fact_rides", m["fact_rides"])
    fact = wh.read("fact_rides")
    cust, drv = W.mart_customer_daily(fact), W.mart_driver_loyalty(m["dim_driver"], fact)
    names = ["no_of_rides", "total_ride_duration_min", "total_fare", "total_distance_km"]

    def total(c):
        return F.coalesce(F.sum(c).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))

    f = fact.agg(
        total(F.when(F.col("ride_id").isNotNull(), 1)).alias("no_of_rides"),
        total(duration_minutes("ride_start_time", "ride_end_time")).alias("total_ride_duration_min"),
        total("fare").alias("total_fare"),
        total("distance_km").alias("total_distance_km"),
    )
    c = cust.agg(*[total(n).alias(n) for n in names])
    d = drv.agg(*[total(n).alias(n) for n in names])

    def long(df, value):
        stack = ", ".join(f"'{n}', `{n}`" for n in names)
        return df.selectExpr(f"stack({len(names)}, {stack}) as (measure, {value})")

    out = long(f, "fact_total").join(long(c, "customer_mart_total"), "measure").join(long(d, "driver_mart_total"), "measure")
    return out.select(
        "measure", "fact_total", "customer_mart_total", "driver_mart_total",
        (F.col("customer_mart_total") == F.col("fact_total")).alias("customer_ok"),
    )


def driver_weekly_earnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver and Monday-based week: rides, completed rides, completed fare and minutes."""
    return P.driver_weekly_earnings(_rides(spark, source_dir))
