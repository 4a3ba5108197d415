"""The nine warehouse models against DuckDB statements of what they return."""

import pytest
from ridewell.plans.sql import reference_sql
from ridewell.plans import warehouse as W
from ridewell.sources.warehouse import Warehouse

MODELS = [
    "stg_customer", "stg_driver", "stg_vehicle", "stg_ride",
    "dim_customer", "dim_driver", "fact_rides",
    "mart_customer_daily", "mart_driver_loyalty",
]


def test_customer_days_are_shuffled_once(spark):
    # Made-up fact rows: 40 customers and rides without one, on three days.
    fact = spark.range(600).selectExpr(
        "id AS ride_id", "nullif(id % 41, 40) AS cust_id", "concat('c', id % 41) AS cust_name", "'e' AS cust_email", "string(null) AS cust_phone_number",
        "timestamp_ntz'2024-03-01 10:00:00' + make_dt_interval(int(id % 3)) AS created_at", "timestamp_ntz'2024-03-01 10:00:00' AS ride_start_time",
        "timestamp_ntz'2024-03-01 10:09:00' AS ride_end_time", "decimal(id) AS fare", "decimal(1) AS distance_km",
    )
    by_day, plain = W.customer_daily_by_day(fact), W.mart_customer_daily(fact)
    assert by_day._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert by_day.columns == plain.columns
    assert sorted(by_day.collect(), key=str) == sorted(plain.collect(), key=str)


def test_small_partitioned_tables_are_not_shuffled(spark):
    wh = Warehouse.create_new(spark, "sizes")
    wh.create("people", spark.range(20).selectExpr("id", "id % 2 AS part"), "part")
    joined = spark.range(1000).join(wh.read("people"), "id", "left")
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().sparkPlan().toString()
    wh.measure("people")
    joined = spark.range(1000).join(wh.read("people"), "id", "left")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()
