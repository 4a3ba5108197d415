"""Ride reports over resolved rides, as pure DataFrame transforms.

Unless a report says otherwise its input is the resolved rides table
(:func:`ridewell.operators.resolve.resolved` on ``ride_id``): copies count once
and conflicting keys are left out.  Status is read trimmed and
case-insensitively; a ride's day is the date of its ``created_at``.

Aggregations rely on partial (map-side) aggregation, so a hot driver or
customer is combined before the shuffle.  Ordered per-key sequences use the
bucketed prefix scans of :mod:`ridewell.operators.sequences`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewell.functions.columns import (
    canonical_status,
    duration_minutes,
    duration_seconds,
    hour_start,
    is_cancelled,
    is_completed,
    ride_date,
    week_start,
)
from ridewell.operators.resolve import resolved
from ridewell.operators.sequences import prefix_max_before, previous_value, running_sum, top_k
from ridewell.sources.tables import as_timestamp


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def _loss():
    return (F.col("total_distance_km") - F.col("total_fare")).alias("rev_opportunity_loss")


def _ratio(num: str, den: str):
    return (F.col(num).cast("double") / F.col(den).cast("double"))


def daily_ride_summary(rides: DataFrame) -> DataFrame:
    """Per day: rides, completed, cancelled, fare, distance, lost revenue, cancel rate."""
    g = rides.groupBy(ride_date("created_at").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("rides"),
        _count_if(is_completed()).alias("completed"),
        _count_if(is_cancelled()).alias("cancelled"),
        F.sum("fare").alias("total_fare"),
        F.sum("distance_km").alias("total_distance_km"),
    )
    return g.select(
        "ride_date", "rides", "completed", "cancelled", "total_fare", "total_distance_km", _loss(),
        _ratio("cancelled", "rides").alias("cancel_rate"),
    )


def hourly_demand(rides: DataFrame) -> DataFrame:
    """Rides and cancellations per day and hour of day."""
    return rides.groupBy(
        ride_date("created_at").alias("ride_date"), F.hour("created_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("rides"), _count_if(is_cancelled()).alias("cancelled"))


def driver_daily_activity(rides: DataFrame) -> DataFrame:
    """Per driver and day: rides, completed rides, minutes driven and fare earned."""
    done = is_completed()
    return rides.groupBy("driver_id", ride_date("created_at").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("rides"),
        _count_if(done).alias("completed"),
        F.coalesce(F.sum(F.when(done, duration_minutes("start_time", "end_time"))), F.lit(0)).cast("bigint").alias("minutes"),
        F.sum(F.when(done, F.col("fare"))).alias("fare"),
    )


def customer_lifetime(rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Per resolved customer: first and last ride, counts, spend and active days."""
    per = rides.groupBy("cust_id").agg(
        F.min("created_at").alias("first_ride"),
        F.max("created_at").alias("last_ride"),
        F.count(F.lit(1)).alias("rides"),
        _count_if(is_completed()).alias("completed"),
        F.sum("fare").alias("total_fare"),
        F.count_distinct(ride_date("created_at")).alias("active_days"),
    )
    customers = resolved(riders, "cust_id").select("cust_id")
    return customers.join(per, "cust_id", "left").select(
        "cust_id", "first_ride", "last_ride",
        F.coalesce("rides", F.lit(0)).alias("rides"),
        F.coalesce("completed", F.lit(0)).alias("completed"),
        "total_fare",
        F.coalesce("active_days", F.lit(0)).alias("active_days"),
    )


def _month_index(d):
    return F.year(d) * 12 + F.month(d)


def cohort_retention(rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Customers of each monthly signup cohort riding in each later month."""
    customers = resolved(riders, "cust_id").select(
        "cust_id", F.trunc(F.to_date("created_at"), "month").alias("cohort")
    )
    sizes = customers.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        rides.select("cust_id", F.to_date("created_at").alias("d"))
        .join(customers, "cust_id")
        .select("cohort", "cust_id", (_month_index(F.col("d")) - _month_index(F.col("cohort"))).cast("int").alias("month_offset"))
        .distinct()
        .groupBy("cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort").select(
        "cohort", "month_offset", "cohort_size", "active", _ratio("active", "cohort_size").alias("retention")
    )


def top_drivers_daily(rides: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` drivers by completed fare on each day, ties to the smaller id."""
    earned = (
        rides.where(is_completed() & F.col("fare").isNotNull())
        .groupBy(ride_date("created_at").alias("ride_date"), "driver_id")
        .agg(F.sum("fare").alias("earned"))
    )
    ranked = top_k(earned, "ride_date", [F.desc("earned"), F.asc("driver_id")], top, spread="driver_id")
    return ranked.select("ride_date", "rank", "driver_id", "earned")


def top_customers(rides: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` customers by ride count over all time, ties to the smaller id."""
    counts = rides.groupBy("cust_id").agg(F.count(F.lit(1)).alias("rides"))
    best = counts.orderBy(F.desc("rides"), F.asc_nulls_first("cust_id")).limit(top)
    w = Window.orderBy(F.desc("rides"), F.asc_nulls_first("cust_id"))
    return best.select(F.row_number().over(w).alias("rank"), "cust_id", "rides")


def newest_vehicle_type(vehicles: DataFrame) -> DataFrame:
    """Per driver, the cleaned type of its vehicle with the greatest id."""
    k = F.lower(F.regexp_replace(F.col("_type"), r"^\s+|\s+$", ""))
    return (
        vehicles.groupBy("driver_id")
        .agg(F.max_by("vehicle_type", "vehicle_id").alias("_type"))
        .select(
            "driver_id",
            F.when(k == "car", "Car").when(k == "motorcycle", "Motorcycle").otherwise("unknown").alias("vehicle_type"),
        )
    )


def vehicle_type_daily(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rides and fare per day and the type of each driver's newest vehicle."""
    types = newest_vehicle_type(vehicles)
    return (
        rides.join(types, "driver_id", "left")
        .groupBy(ride_date("created_at").alias("ride_date"), F.coalesce("vehicle_type", F.lit("none")).alias("vehicle_type"))
        .agg(F.count(F.lit(1)).alias("rides"), _count_if(is_completed()).alias("completed"), F.sum("fare").alias("total_fare"))
    )


def distance_band(c: str = "distance_km"):
    d = F.col(c)
    return (
        F.when(d.isNull(), "unknown")
        .when(d < 2, "0-2")
        .when(d < 4, "2-4")
        .when(d < 6, "4-6")
        .when(d < 8, "6-8")
        .when(d < 10, "8-10")
        .otherwise("10+")
    )


def cancellation_by_distance_band(rides: DataFrame) -> DataFrame:
    """Cancellation rate by trip distance band."""
    g = rides.groupBy(distance_band().alias("band")).agg(
        F.count(F.lit(1)).alias("rides"), _count_if(is_cancelled()).alias("cancelled")
    )
    return g.select("band", "rides", "cancelled", _ratio("cancelled", "rides").alias("cancel_rate"))


def revenue_loss_by_hour(rides: DataFrame) -> DataFrame:
    """Distance not paid for, by hour of day across all days."""
    g = rides.groupBy(F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("distance_km").alias("total_distance_km"),
        F.sum("fare").alias("total_fare"),
    )
    return g.select("hour", "rides", "total_distance_km", "total_fare", _loss())


def inactive_drivers(rides: DataFrame, drivers: DataFrame, as_of: str | dt.datetime, days: int = 30) -> DataFrame:
    """Drivers created before ``as_of`` with no completed ride in the ``days`` before it."""
    end = as_timestamp(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    done = rides.where(is_completed() & (F.col("created_at") < end))
    recent = done.where(F.col("created_at") >= start).select("driver_id")
    last = done.groupBy("driver_id").agg(F.max("created_at").alias("last_completed"))
    pool = drivers.where(F.col("created_at") < end).select("driver_id").distinct()
    return pool.join(recent, "driver_id", "left_anti").join(last, "driver_id", "left").select("driver_id", "last_completed")


def customer_churn(rides: DataFrame, as_of: str | dt.datetime, days: int = 30) -> DataFrame:
    """Customers whose newest ride before ``as_of`` is older than ``days`` days."""
    end = as_timestamp(as_of)
    per = (
        rides.where(F.col("created_at") < end)
        .groupBy("cust_id")
        .agg(F.max("created_at").alias("last_ride"), F.count(F.lit(1)).alias("rides"))
    )
    return per.where(F.col("last_ride") < end - F.make_dt_interval(F.lit(days))).select(
        "cust_id", "last_ride", F.timestamp_diff("DAY", F.col("last_ride"), end).cast("int").alias("days_since"), "rides"
    )


def drivers_without_vehicle(drivers: DataFrame, vehicles: DataFrame, rides: DataFrame) -> DataFrame:
    """Drivers with no vehicle, with how many rides they hold."""
    lonely = drivers.select("driver_id").distinct().join(vehicles.select("driver_id"), "driver_id", "left_anti")
    per = rides.groupBy("driver_id").agg(F.count_distinct("ride_id").alias("rides"))
    return lonely.join(per, "driver_id", "left").select("driver_id", F.coalesce("rides", F.lit(0)).alias("rides"))


def multi_vehicle_drivers(drivers: DataFrame, vehicles: DataFrame, rides: DataFrame) -> DataFrame:
    """Drivers with two or more vehicles and their fan-out in the fact and loyalty mart."""
    known = drivers.select("driver_id").distinct()
    k = (
        vehicles.select("driver_id", "vehicle_id")
        .join(known, "driver_id", "left_semi")
        .groupBy("driver_id")
        .agg(F.count_distinct("vehicle_id").alias("vehicles"))
        .where(F.col("vehicles") >= 2)
    )
    per = rides.groupBy("driver_id").agg(F.count_distinct("ride_id").alias("rides"))
    out = k.join(per, "driver_id", "left").withColumn("rides", F.coalesce("rides", F.lit(0)))
    return out.select(
        "driver_id", "vehicles", "rides",
        (F.col("rides") * F.col("vehicles")).alias("fact_rows"),
        (F.col("rides") * F.col("vehicles") * F.col("vehicles")).alias("loyalty_rows"),
    )


def customer_driver_pairs(rides: DataFrame, min_rides: int = 3) -> DataFrame:
    """Customer and driver pairs with at least ``min_rides`` rides together."""
    return (
        rides.groupBy("cust_id", "driver_id")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            _count_if(is_completed()).alias("completed"),
            F.min("created_at").alias("first_ride"),
            F.max("created_at").alias("last_ride"),
        )
        .where(F.col("rides") >= min_rides)
    )


def driver_shifts(rides: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Completed rides of each driver cut into shifts at gaps over ``gap_minutes``.

    Rides are ordered by start time, then id.  A ride opens a new shift when it
    starts more than ``gap_minutes`` after the latest end of the driver's
    earlier rides.  Running max and shift numbering are bucketed by the start
    hour, so a driver with a large share of rides spreads over many tasks.
    """
    order = ["start_time", "ride_id"]
    done = rides.where(is_completed()).select(
        "driver_id", "ride_id", "start_time", "end_time", hour_start("start_time").alias("_hour")
    )
    marked = prefix_max_before(done, "driver_id", "_hour", order, "end_time", "_prev_end")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    marked = marked.withColumn(
        "_opens", F.when(F.col("_prev_end").isNull() | (F.col("start_time") > F.col("_prev_end") + gap), 1).otherwise(0)
    )
    numbered = running_sum(marked, "driver_id", "_hour", order, "_opens", "_shift")
    return numbered.groupBy("driver_id", "_shift").agg(
        F.min("start_time").alias("shift_start"),
        F.max("end_time").alias("shift_end"),
        F.count(F.lit(1)).alias("rides"),
        F.sum(duration_minutes("start_time", "end_time")).alias("busy_minutes"),
    ).drop("_shift")


def rides_under_way(rides: DataFrame) -> DataFrame:
    """How many completed rides are under way in each clock hour: at the peak, and on average.

    A ride is cut at full hours.  Each part adds one to the count when it begins and takes one
    away when it ends; changes of one instant are summed before the shuffle, and the running
    count is a prefix scan over minutes, so that a busy hour is shared by many tasks.
    """
    hour, instant = F.make_dt_interval(hours=F.lit(1)), F.make_dt_interval(secs=F.lit("0.000001").cast("decimal(8,6)"))
    hours = (duration_seconds(hour_start("start_time"), hour_start(F.col("end_time") - instant)) / 3_600).cast("int")
    done = rides.where(is_completed() & (F.col("start_time") < F.col("end_time")))
    parts = done.select("start_time", "end_time", F.explode(F.sequence(F.lit(0), hours)).alias("_n")).select(
        "start_time", "end_time", (hour_start("start_time") + F.make_dt_interval(hours=F.col("_n"))).alias("hour_start")
    )
    begin, end = F.greatest("start_time", "hour_start"), F.least(F.col("end_time"), F.col("hour_start") + hour)
    begins = F.struct(begin.alias("at"), F.lit(1).alias("change"), duration_seconds(begin, end).alias("seconds"))
    ends = F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("decimal(18,6)").alias("seconds"))
    changes = parts.select("hour_start", F.inline(F.array(begins, ends))).groupBy("hour_start", "at").agg(
        F.sum("change").alias("change"), F.sum("seconds").alias("seconds")
    )
    changes = changes.withColumn("_minute", duration_minutes("hour_start", "at"))
    counted = running_sum(changes, "hour_start", "_minute", "at", "change", "_rides")
    return counted.groupBy("hour_start").agg(
        F.max("_rides").alias("peak_rides"),
        F.min_by("at", F.struct(-F.col("_rides"), "at")).alias("peak_at"),
        (F.sum("seconds").cast("double") / 3_600).alias("average_rides"),
    )


def customer_ride_gaps(rides: DataFrame) -> DataFrame:
    """Minutes between consecutive rides of each customer, summarised per customer."""
    order = ["created_at", "ride_id"]
    base = rides.select("cust_id", "ride_id", "created_at", F.to_date("created_at").alias("_day"))
    prev = previous_value(base, "cust_id", "_day", order, "created_at", "_prev_at")
    gaps = prev.where(F.col("_prev_at").isNotNull()).withColumn("_gap", F.timestamp_diff("MINUTE", F.col("_prev_at"), F.col("created_at")))
    return gaps.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min("_gap").alias("min_gap_min"),
        F.max("_gap").alias("max_gap_min"),
        F.avg(F.col("_gap").cast("double")).alias("avg_gap_min"),
    )


def late_arriving_rides(rides: DataFrame, bucket_width: int = 100_000) -> DataFrame:
    """Rides whose created_at is at or before the newest created_at of rides with smaller ids.

    Arrival order is ride id order; a ride with several rows uses its smallest
    created_at.  The running max over all earlier ids is a prefix scan over id
    ranges of ``bucket_width``: each range is one task, and only the per-range
    maxima meet in a single ordered window.
    """
    per = rides.groupBy("ride_id").agg(F.min("created_at").alias("created_at"))
    per = per.withColumn("_bucket", F.floor(F.col("ride_id") / F.lit(bucket_width)))
    marked = prefix_max_before(per, [], "_bucket", "ride_id", "created_at", "mark")
    late = marked.where(F.col("mark").isNotNull() & (F.col("created_at") <= F.col("mark")))
    return late.select(
        "ride_id", "created_at", "mark", F.timestamp_diff("SECOND", F.col("created_at"), F.col("mark")).alias("lag_seconds")
    )


def status_variants(rides_raw: DataFrame) -> DataFrame:
    """Each stored spelling of ride_status, its canonical status and raw row count."""
    return rides_raw.groupBy("ride_status").agg(F.count(F.lit(1)).alias("rows")).select(
        "ride_status", canonical_status("ride_status").alias("canonical"), "rows"
    )



def driver_weekly_earnings(rides: DataFrame) -> DataFrame:
    """Per driver and week (Monday start): rides, completed rides, fare and minutes of completed rides.

    The weekly payout view of driver activity; partial aggregation combines a
    busy driver's rides before the shuffle.
    """
    done = is_completed()
    return rides.groupBy("driver_id", week_start("created_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("rides"),
        _count_if(done).alias("completed"),
        F.sum(F.when(done, F.col("fare"))).alias("fare"),
        F.coalesce(F.sum(F.when(done, duration_minutes("start_time", "end_time"))), F.lit(0)).cast("bigint").alias("minutes"),
    )
