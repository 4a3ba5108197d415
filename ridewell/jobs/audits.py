"""Runnable data-quality checks: ``job(spark, source_dir, **params) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewell.operators.resolve import resolved
from ridewell.plans import audits as A
from ridewell.sources.tables import Sources
from ridewell.sources.warehouse import Warehouse


def check_columns_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and driver rows breaking declared column constraints, written as a rejects table."""
    s = Sources(spark, source_dir)
    wh = Warehouse.create_new(spark, "quality")
    wh.create("people_violations", A.check_columns_people(s.riders, s.drivers))
    return wh.read("people_violations")


def check_columns_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides and vehicles breaking declared column constraints."""
    s = Sources(spark, source_dir)
    return A.check_columns_rides(s.rides, s.vehicles)


def duplicate_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails shared by several customers."""
    return A.duplicate_emails(Sources(spark, source_dir).riders)


def duplicate_license_plates(spark: SparkSession, source_dir: str) -> DataFrame:
    """License plates carried by several vehicles."""
    return A.duplicate_license_plates(Sources(spark, source_dir).vehicles)


def repeated_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys of each operational table: exact copies or conflicting versions."""
    s = Sources(spark, source_dir)
    parts = [A.repeated_keys(s.table(t), t) for t in ("riders", "drivers", "vehicles", "rides")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides whose customer or driver does not exist."""
    s = Sources(spark, source_dir)
    return A.orphan_rides(s.rides, s.riders, s.drivers)


def orphan_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles without a driver, or recorded before their driver."""
    s = Sources(spark, source_dir)
    return A.orphan_vehicles(s.vehicles, s.drivers)


def fare_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides whose fare breaks the pricing rule."""
    return A.fare_rule_violations(Sources(spark, source_dir).rides)


def ride_time_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides whose times break the recording rules."""
    return A.ride_time_anomalies(Sources(spark, source_dir).rides)


def normalize_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and driver phones cleaned as the staging models clean them."""
    s = Sources(spark, source_dir)
    return A.normalize_phones(s.riders, s.drivers)


def ride_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-minute duration of each ride."""
    return A.ride_durations(Sources(spark, source_dir).rides)


def ride_times_utc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ride timestamps as UTC instants and local text."""
    return A.ride_times_utc(Sources(spark, source_dir).rides)


def reprice_rides(spark: SparkSession, source_dir: str, rate: str = "1.00") -> DataFrame:
    """Fares and starts recomputed from the pricing rule at ``rate`` per km."""
    return A.reprice_rides(resolved(Sources(spark, source_dir).rides, "ride_id"), rate)


def email_name_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each customer's email is built from the name."""
    return A.email_name_consistency(Sources(spark, source_dir).riders)


def newest_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """The driver with the greatest id; no row for an empty table."""
    from ridewell.operators.marks import latest_key

    return latest_key(Sources(spark, source_dir).drivers, "driver_id")


def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest created_at of each operational table, null when empty."""
    s = Sources(spark, source_dir)
    parts = [s.table(t).agg(F.lit(t).alias("table_name"), F.max("created_at").alias("mark")) for t in ("riders", "drivers", "vehicles", "rides")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rides_above_mark(spark: SparkSession, source_dir: str, mark: str | None = "2024-06-01 12:00:00") -> DataFrame:
    """Distinct rides strictly newer than ``mark``; everything when it is None."""
    import datetime as dt

    from ridewell.operators.marks import above_mark

    value = dt.datetime.fromisoformat(mark) if isinstance(mark, str) else mark
    return above_mark(Sources(spark, source_dir).rides.distinct(), value)
