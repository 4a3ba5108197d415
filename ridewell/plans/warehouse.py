"""The nine warehouse models as pure functions of DataFrames.

Staging cleans and resolves each source table; the customer and driver
dimensions and the wide ride fact join them; two marts aggregate the fact.
Each function returns a lazy plan, so a chain of models is one Catalyst plan
until a job writes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewell.functions.columns import duration_minutes, normalize_phone, ride_date
from ridewell.operators.resolve import resolved

MEASURES = ("no_of_rides", "total_ride_duration_min", "total_fare", "total_distance_km", "rev_opportunity_loss")
#: Into how many parts a day's customers are dealt at most.
DAY_SHARES = 16


# -- staging ---------------------------------------------------------------
def cleaned(rows: DataFrame) -> DataFrame:
    """What staging makes of rows that already have one row per key, such as those of a landing table."""
    return rows.withColumn("phone_number", normalize_phone("phone_number")) if "phone_number" in rows.columns else rows


def stg_customer(riders: DataFrame) -> DataFrame:
    """Resolved riders with normalized phone numbers, source columns and order."""
    return cleaned(resolved(riders, "cust_id"))


def stg_driver(drivers: DataFrame) -> DataFrame:
    """Resolved drivers with normalized phone numbers (email precedes phone)."""
    return cleaned(resolved(drivers, "driver_id"))


def stg_vehicle(vehicles: DataFrame) -> DataFrame:
    """Resolved vehicles, values unchanged."""
    return resolved(vehicles, "vehicle_id")


def stg_ride(rides: DataFrame) -> DataFrame:
    """Resolved rides, values unchanged."""
    return resolved(rides, "ride_id")


# -- dimensions and fact -----------------------------------------------------
def known_to(row: str, version: str) -> Column:
    """Whether ``version`` was in place on the day that ``row`` was loaded."""
    day = F.col(f"{row}.loaded_on")
    return (F.col(f"{version}.loaded_on") <= day) & (day < F.col(f"{version}.replaced_on"))


def dim_customer(stg_customer_df: DataFrame) -> DataFrame:
    """The staged customers; no history, one current row per customer."""
    return stg_customer_df.select("cust_id", "name", "phone_number", "email", "created_at")


def dim_driver(stg_driver_df: DataFrame, stg_vehicle_df: DataFrame, as_of: bool = False) -> DataFrame:
    """One row per (driver, vehicle); a driver without a vehicle appears once.

    A driver with k vehicles gives k rows, although the dimension is keyed by
    driver: rides of that driver fan out k times in the fact.  With ``as_of`` both inputs
    have ``loaded_on`` and ``replaced_on``, and a driver gets the vehicles known on its day.
    """
    d, v = stg_driver_df.alias("d"), stg_vehicle_df.alias("v")
    same = F.col("d.driver_id") == F.col("v.driver_id")
    return d.join(v, same & known_to("d", "v") if as_of else same, "left").select(
        F.col("d.driver_id").alias("driver_id"),
        F.col("v.vehicle_id").alias("vehicle_id"),
        F.col("d.name").alias("driver_name"),
        F.col("d.phone_number").alias("phone_number"),
        F.col("d.email").alias("email"),
        F.col("v.vehicle_type").alias("vehicle_type"),
        F.col("v.brand").alias("vehicle_brand"),
        F.col("v.year").alias("vehicle_production_year"),
        F.col("v.license_plate").alias("license_plate"),
        F.col("d.created_at").alias("created_at"),
        *(["d.loaded_on", "d.replaced_on"] if as_of else []),
    )


def fact_rides(stg_ride_df: DataFrame, dim_customer_df: DataFrame, dim_driver_df: DataFrame, as_of: bool = False) -> DataFrame:
    """Each ride with its customer, driver and vehicle attributes.

    Customer and driver ids are taken from the dimensions, so a ride whose
    parent is unknown keeps its row with null ids.  Both joins are left outer
    equi-joins; a driver holding a large share of rides is split by adaptive
    skew-join handling rather than sent to one task, if the dimensions are written
    tables.  With ``as_of`` all inputs have ``loaded_on`` and ``replaced_on``, and a ride
    gets the attributes known on its day.
    """
    r = stg_ride_df.alias("r")
    c = dim_customer_df.alias("c")
    d = dim_driver_df.alias("d")
    of_customer, of_driver = F.col("r.cust_id") == F.col("c.cust_id"), F.col("r.driver_id") == F.col("d.driver_id")
    if as_of:
        of_customer, of_driver = of_customer & known_to("r", "c"), of_driver & known_to("r", "d")
    return (
        r.join(c, of_customer, "left")
        .join(d, of_driver, "left")
        .select(
            F.col("r.ride_id").alias("ride_id"),
            F.col("r.start_time").alias("ride_start_time"),
            F.col("r.end_time").alias("ride_end_time"),
            F.col("r.distance_km").alias("distance_km"),
            F.col("r.fare").alias("fare"),
            F.col("r.ride_status").alias("ride_status"),
            F.col("c.cust_id").alias("cust_id"),
            F.col("c.name").alias("cust_name"),
            F.col("c.phone_number").alias("cust_phone_number"),
            F.col("c.email").alias("cust_email"),
            F.col("d.driver_id").alias("driver_id"),
            F.col("d.driver_name").alias("driver_name"),
            F.col("d.phone_number").alias("driver_phone_number"),
            F.col("d.email").alias("driver_email"),
            F.col("d.vehicle_id").alias("vehicle_id"),
            F.col("d.vehicle_type").alias("vehicle_type"),
            F.col("d.vehicle_brand").alias("vehicle_brand"),
            F.col("d.vehicle_production_year").alias("vehicle_production_year"),
            F.col("d.license_plate").alias("license_plate"),
            F.col("r.created_at").alias("created_at"),
            *(["r.loaded_on", "r.replaced_on"] if as_of else []),
        )
    )


# -- marts -------------------------------------------------------------------
def _loss(distance: str = "total_distance_km", fare: str = "total_fare"):
    return (F.col(distance) - F.col(fare)).alias("rev_opportunity_loss")


def mart_customer_daily(fact: DataFrame, *also: str) -> DataFrame:
    """Rides, minutes, fare, distance and lost revenue per customer and day, and per columns ``also``.

    Nulls form groups, so rides with no known customer give one row per day.
    Cancelled rides count.  Partial aggregation runs before the shuffle.  Rows may carry their
    ``minutes`` instead of start and end.
    """
    minutes = F.col("minutes") if "minutes" in fact.columns else duration_minutes("ride_start_time", "ride_end_time")
    g = fact.groupBy(
        "cust_id",
        "ride_date" if "ride_date" in fact.columns else ride_date("created_at").alias("ride_date"),
        "cust_name",
        "cust_email",
        "cust_phone_number",
        *also,
    ).agg(
        F.count("ride_id").alias("no_of_rides"),
        F.sum(minutes).alias("total_ride_duration_min"),
        F.sum("fare").alias("total_fare"),
        F.sum("distance_km").alias("total_distance_km"),
    )
    return g.select("*", _loss())


def customer_daily_by_day(fact: DataFrame) -> DataFrame:
    """:func:`mart_customer_daily` with its rows arranged by day, ready to be written so.

    One shuffle serves both the groups and the layout.  A day is dealt to up to ``DAY_SHARES``
    tasks, by customer.
    """
    share = F.pmod(F.xxhash64("cust_id"), F.lit(DAY_SHARES)).alias("share")
    minutes = duration_minutes("ride_start_time", "ride_end_time").alias("minutes")
    customer = ("cust_id", "cust_name", "cust_email", "cust_phone_number")
    rows = fact.select(*customer, "ride_id", "fare", "distance_km", minutes, ride_date("created_at").alias("ride_date"), share)
    rows = rows.repartition("ride_date", "share")
    return mart_customer_daily(rows, "share").drop("share")


def driver_totals(fact: DataFrame, *also: str) -> DataFrame:
    """Rides, minutes, fare and distance per known driver, and per columns ``also``; sums without values are null."""
    return fact.where(F.col("driver_id").isNotNull()).groupBy("driver_id", *also).agg(
        F.count("ride_id").alias("rides"),
        F.sum(duration_minutes("ride_start_time", "ride_end_time")).alias("minutes"),
        F.sum("fare").alias("fare"),
        F.sum("distance_km").alias("distance_km"),
    )


def mart_driver_loyalty(dim_driver_df: DataFrame, fact: DataFrame) -> DataFrame:
    """Rides, minutes, fare, distance and lost revenue per driver over all time; see :func:`loyalty_of_totals`."""
    return loyalty_of_totals(dim_driver_df, driver_totals(fact))


def loyalty_of_totals(dim_driver_df: DataFrame, totals: DataFrame) -> DataFrame:
    """The loyalty mart from :func:`driver_totals`, of which a driver may have several rows.

    Every dimension row (one per vehicle) is paired with every fact row of its
    driver, so a driver with k vehicles counts each ride k*k times.  Rather
    than materialising that join, the fact is aggregated per driver first
    (map-side combined, so a hot driver costs nothing extra) and
    each dimension row then adds its driver's totals: the same sums, without a
    fan-out or a skewed join.  Drivers with no ride keep count 0 and null sums.
    """
    per_driver = totals.groupBy("driver_id").agg(
        F.sum("rides").alias("_n"), F.sum("minutes").alias("_m"), F.sum("fare").alias("_f"), F.sum("distance_km").alias("_d")
    )
    dims = dim_driver_df.select("driver_id", "driver_name", "phone_number", "email", "vehicle_type")
    g = (
        dims.join(per_driver, "driver_id", "left")
        .groupBy("driver_id", "driver_name", "phone_number", "email", "vehicle_type")
        .agg(
            F.sum(F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("no_of_rides"),
            F.sum("_m").cast("bigint").alias("total_ride_duration_min"),
            F.sum("_f").cast("decimal(20,2)").alias("total_fare"),
            F.sum("_d").cast("decimal(15,2)").alias("total_distance_km"),
        )
    )
    return g.select("*", _loss())


def build_all(riders: DataFrame, drivers: DataFrame, vehicles: DataFrame, rides: DataFrame) -> dict[str, DataFrame]:
    """All nine models as lazy plans over the four source tables."""
    sc, sd, sv, sr = stg_customer(riders), stg_driver(drivers), stg_vehicle(vehicles), stg_ride(rides)
    dc, dd = dim_customer(sc), dim_driver(sd, sv)
    fr = fact_rides(sr, dc, dd)
    return {
        "stg_customer": sc,
        "stg_driver": sd,
        "stg_vehicle": sv,
        "stg_ride": sr,
        "dim_customer": dc,
        "dim_driver": dd,
        "fact_rides": fr,
        "mart_customer_daily": mart_customer_daily(fr),
        "mart_driver_loyalty": mart_driver_loyalty(dd, fr),
    }
