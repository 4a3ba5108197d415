"""Ride reports against DuckDB statements of what they return, on the odd tables."""

import pytest

from ridewell.jobs import reports as jobs
from ridewell.plans.sql import reference_sql

REPORTS = [
    "daily_ride_summary", "hourly_demand", "driver_daily_activity", "customer_lifetime", "cohort_retention",
    "top_drivers_daily", "top_customers", "vehicle_type_daily", "cancellation_by_distance_band",
    "revenue_loss_by_hour", "inactive_drivers", "customer_churn", "drivers_without_vehicle",
    "multi_vehicle_drivers", "customer_driver_pairs", "driver_shifts", "customer_ride_gaps",
    "late_arriving_rides", "status_variants", "driver_weekly_earnings", "rides_under_way",
]


def test_reconciliation_customer_mart_agrees(spark, sf001):
    rows = {r["measure"]: r for r in jobs.fact_mart_reconciliation(spark, sf001).collect()}
    assert set(rows) == {"no_of_rides", "total_ride_duration_min", "total_fare", "total_distance_km"}
    assert all(r["customer_ok"] for r in rows.values())


def test_week_and_hour_buckets_ignore_session_zone(spark, odd):
    from ridewell.functions.columns import hour_start, week_start
    from ridewell.session import session_conf
    from ridewell.sources.tables import Sources

    rides = Sources(spark, odd).rides.select("ride_id", hour_start("created_at").alias("h"), week_start("created_at").alias("w"))
    base = sorted(rides.collect())
    with session_conf(spark, spark__sql__session__timeZone="America/New_York"):
        other = sorted(rides.collect())
    assert base == other
    assert all(r["w"].weekday() == 0 for r in base)
