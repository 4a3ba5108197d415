"""Data-quality checks of the operational extracts, as pure DataFrame transforms.

The operational database declares NOT NULL, length, precision, unique and
foreign-key constraints; parquet landing tables enforce none of them.  These
checks find the rows that would break each one, so a load can reject them
with a reason instead of failing or silently keeping them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewell.config import MAX_EMAIL, MAX_NAME, MAX_PHONE, MAX_STATUS, MAX_VEHICLE_TYPE
from ridewell.functions.columns import (
    canonical_status,
    duration_minutes,
    format_local,
    local_to_utc,
    normalize_phone,
    priced_fare,
)

VIOLATION_COLUMNS = ("table_name", "row_key", "rule", "rows")


def _violations(df: DataFrame, table: str, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per key and broken rule with the number of raw rows breaking it."""
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull())
    return (
        df.select(F.col(key).alias("row_key"), F.explode(broken).alias("rule"))
        .groupBy("row_key", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "row_key", "rule", "rows")
    )


def _too_long(c: str, limit: int) -> Column:
    return F.coalesce(F.char_length(F.col(c)) > limit, F.lit(False))


def people_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    return _violations(
        df,
        table,
        key,
        [
            ("phone_null", F.col("phone_number").isNull()),
            ("created_null", F.col("created_at").isNull()),
            ("name_too_long", _too_long("name", MAX_NAME)),
            ("phone_too_long", _too_long("phone_number", MAX_PHONE)),
            ("email_too_long", _too_long("email", MAX_EMAIL)),
        ],
    )


def check_columns_people(riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Customer and driver rows breaking NOT NULL or length constraints."""
    return people_violations(riders, "riders", "cust_id").unionByName(people_violations(drivers, "drivers", "driver_id"))


def ride_rules() -> list[tuple[str, Column]]:
    required = ["cust_id", "driver_id", "start_time", "end_time", "ride_status", "created_at"]
    return [
        ("required_null", F.greatest(*[F.col(c).isNull() for c in required])),
        ("status_too_long", _too_long("ride_status", MAX_STATUS)),
        ("distance_overflow", F.coalesce(F.abs(F.col("distance_km")) >= 1000, F.lit(False))),
        ("fare_overflow", F.coalesce(F.col("fare") >= 100_000_000, F.lit(False))),
    ]


def check_columns_rides(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rides and vehicles breaking NOT NULL, length or declared precision."""
    vehicle_rules = [
        ("required_null", F.greatest(*[F.col(c).isNull() for c in ["driver_id", "license_plate", "created_at"]])),
        ("type_too_long", _too_long("vehicle_type", MAX_VEHICLE_TYPE)),
    ]
    return _violations(rides, "rides", "ride_id", ride_rules()).unionByName(
        _violations(vehicles, "vehicles", "vehicle_id", vehicle_rules)
    )


def duplicate_emails(riders: DataFrame) -> DataFrame:
    """Emails (compared exactly) held by two or more customers."""
    return (
        riders.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count_distinct("cust_id").alias("customers"), F.min("cust_id").alias("first_cust_id"))
        .where(F.col("customers") >= 2)
    )


def plate_identity(c: str = "license_plate") -> Column:
    """A plate upper-cased with all white space removed."""
    return F.upper(F.regexp_replace(F.col(c), r"(?U)\s", ""))


def duplicate_license_plates(vehicles: DataFrame) -> DataFrame:
    """Plates (ignoring case and white space) carried by two or more vehicles."""
    return (
        vehicles.where(F.col("license_plate").isNotNull())
        .groupBy(plate_identity().alias("plate"))
        .agg(F.count_distinct("vehicle_id").alias("vehicles"), F.array_sort(F.collect_set("vehicle_id")).alias("vehicle_ids"))
        .where(F.col("vehicles") >= 2)
    )


def repeated_keys(df: DataFrame, table: str) -> DataFrame:
    """Keys (first column) in two or more raw rows: copies, distinct versions, conflict."""
    key = df.columns[0]
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct(*df.columns)).alias("versions"))
        .where(F.col("copies") >= 2)
        .select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "copies", "versions", (F.col("versions") > 1).alias("conflict"))
    )


def orphan_rides(rides: DataFrame, riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Ride ids with a row whose customer or driver is missing."""
    cust = riders.select("cust_id").distinct().withColumn("_has_c", F.lit(True))
    drv = drivers.select("driver_id").distinct().withColumn("_has_d", F.lit(True))
    flagged = rides.select("ride_id", "cust_id", "driver_id").join(cust, "cust_id", "left").join(drv, "driver_id", "left")
    no_customer, no_driver = F.col("_has_c").isNull(), F.col("_has_d").isNull()
    # Only rows that lack a parent are grouped, so memory grows with the orphans rather than with all rides.
    return flagged.where(no_customer | no_driver).groupBy("ride_id").agg(
        F.bool_or(no_customer).alias("missing_customer"), F.bool_or(no_driver).alias("missing_driver")
    )


def orphan_vehicles(vehicles: DataFrame, drivers: DataFrame) -> DataFrame:
    """Vehicles whose driver is missing, or recorded before their driver's earliest row."""
    first = drivers.groupBy("driver_id").agg(F.min("created_at").alias("_driver_at"))
    v = vehicles.select("vehicle_id", "driver_id", "created_at").distinct().join(first, "driver_id", "left")
    problem = (
        F.when(F.col("_driver_at").isNull(), "no_driver")
        .when(F.col("created_at") < F.col("_driver_at"), "before_driver")
    )
    return v.select("vehicle_id", "driver_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def fare_rule_violations(rides: DataFrame) -> DataFrame:
    """Distinct ride rows whose fare breaks the rule: distance when completed, zero when cancelled."""
    d = rides.distinct()
    status = canonical_status("ride_status")
    expected = F.when(status == "Completed", F.col("distance_km").cast("decimal(10,2)")).when(
        status == "Cancelled", F.lit(0).cast("decimal(10,2)")
    )
    issue = (
        F.when(F.col("fare").isNull(), "fare_null")
        .when((status == "Completed") & F.col("distance_km").isNull(), "distance_null")
        .when(status.isNull(), "status_unknown")
        .when(F.col("fare") != expected, "mismatch")
    )
    out = d.select("ride_id", "ride_status", "distance_km", "fare", expected.alias("expected_fare"), issue.alias("issue"))
    return out.where(F.col("issue").isNotNull())


def ride_time_anomalies(rides: DataFrame, longest_minutes: int = 180) -> DataFrame:
    """Distinct ride rows failing a timing rule, one row per failed check."""
    d = rides.distinct()
    status = canonical_status("ride_status")
    minutes = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")) / F.lit(60_000_000.0)
    checks = F.array(
        F.when(F.col("start_time") > F.col("end_time"), F.lit("start_after_end")),
        F.when(F.col("end_time") != F.col("created_at"), F.lit("end_not_created")),
        F.when((status == "Cancelled") & (F.col("start_time") != F.col("end_time")), F.lit("cancelled_with_duration")),
        F.when((status == "Completed") & (minutes > longest_minutes), F.lit("too_long")),
    )
    return d.select(
        "ride_id", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check_name"), minutes.alias("minutes")
    )


def normalize_phones(riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each distinct stored phone of riders and drivers with its cleaned form."""
    def one(df, table, key):
        return df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), F.col("phone_number").alias("raw")).distinct()

    both = one(riders, "riders", "cust_id").unionByName(one(drivers, "drivers", "driver_id"))
    return both.withColumn("phone", normalize_phone("raw"))


def ride_durations(rides: DataFrame) -> DataFrame:
    """Whole-minute duration of each distinct ride row, truncated toward zero."""
    return rides.distinct().select("ride_id", "start_time", "end_time", duration_minutes("start_time", "end_time").alias("minutes"))


def ride_times_utc(rides: DataFrame) -> DataFrame:
    """UTC instant, local text and UTC date of each distinct ride row's created_at."""
    d = rides.distinct().select("ride_id", "created_at")
    utc = local_to_utc("created_at")
    return d.select("ride_id", utc.alias("created_utc"), format_local("created_at").alias("created_local_text"), F.to_date(utc).alias("utc_date"))


def reprice_rides(rides: DataFrame, rate: float | str = "1.00") -> DataFrame:
    """Each resolved ride's fare and start recomputed from the pricing rule at ``rate`` per km."""
    status = canonical_status("ride_status")
    cancelled = status == "Cancelled"
    new_fare = F.when(status.isNull(), F.lit(None).cast("decimal(10,2)")).otherwise(priced_fare("distance_km", cancelled, rate))
    return rides.select(
        "ride_id",
        status.alias("status"),
        new_fare.alias("new_fare"),
        F.when(cancelled, F.col("end_time")).otherwise(F.col("start_time")).alias("new_start"),
        (~new_fare.eqNullSafe(F.col("fare"))).alias("changed"),
    )


def email_name_consistency(riders: DataFrame) -> DataFrame:
    """Whether each email's local part is the name as 'first.last', ignoring case."""
    d = riders.distinct().select("cust_id", "name", "email").where(F.col("name").isNotNull() & F.col("email").isNotNull())
    trimmed = F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", "")
    expected = F.lower(F.regexp_replace(trimmed, r"(?U)\s+", "."))
    local = F.when(
        F.locate("@", F.col("email")) > 0,
        F.expr("substring(email, 1, char_length(email) - locate('@', reverse(email)))"),
    ).otherwise(F.col("email"))
    return d.select("cust_id", "name", "email", (F.lower(local) == expected).alias("matches"))
