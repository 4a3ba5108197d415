"""The warehouse that a span of daily loads leaves, worked out at once.

A daily load resolves the keys of its day, puts its rows in place of earlier ones with their
keys, and joins them to what the warehouse holds that evening.  So every row that was ever
landed is a version with the day it came and the day another took its place, and a ride
joins the versions that were in place when it was loaded.  One such as-of join gives what one
refresh after the other builds up, without running them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewell.functions.columns import normalize_phone
from ridewell.operators.resolve import Resolved, key_versions, resolve
from ridewell.plans import warehouse as W
from ridewell.sources.tables import as_timestamp

#: ``replaced_on`` of versions that are still in place.
NEVER = dt.date(9999, 12, 31)
LOADED = ("loaded_on", "replaced_on")


def daily_loads(rows: DataFrame, key: str, first: dt.date, last: dt.date, write: Callable[[DataFrame], DataFrame]) -> Resolved:
    """Rows created up to ``last``, resolved on key and day of load; older ones all came before ``first``.

    ``write`` stores a DataFrame and returns it as read back, so that loaded and quarantined rows
    come from one pass.
    """
    day = F.greatest(F.to_date("created_at"), F.lit(first - dt.timedelta(days=1)))
    loaded = rows.where(F.col("created_at") < as_timestamp(last + dt.timedelta(days=1))).withColumn("loaded_on", day)
    keys = [key, "loaded_on"]
    return resolve(loaded, keys, write(key_versions(loaded, keys)))


def versions(loads: DataFrame, key: str) -> DataFrame:
    """Each load's rows with the day on which the next version of their key replaced them."""
    after = F.lead("loaded_on").over(Window.partitionBy(key).orderBy("loaded_on"))
    return loads.withColumn("replaced_on", F.coalesce(after, F.lit(NEVER)))


def in_place(history: DataFrame) -> DataFrame:
    """What is left of a history in the end."""
    return history.where(F.col("replaced_on") == F.lit(NEVER)).drop(*LOADED)


def replayed_customer_daily(fact: DataFrame) -> DataFrame:
    """The customer-day mart after all loads.

    Merges never remove a group.  One whose last ride moved to another day stays as it was
    before, so each group counts the rides that were replaced last, or never.
    """
    keys = ("cust_id", "ride_date")
    grouped = W.mart_customer_daily(fact, "replaced_on")
    rest = [c for c in grouped.columns if c not in (*keys, "replaced_on")]
    return grouped.groupBy(*keys).agg(F.max_by(F.struct(*rest), "replaced_on").alias("left")).select(*keys, "left.*")


def replayed_models(
    riders: DataFrame, drivers: DataFrame, vehicles: DataFrame, rides: DataFrame, written: Callable[[str], DataFrame]
) -> Iterator[tuple[str, DataFrame]]:
    """All nine models, one by one, after the loads whose :func:`versions` are given.

    ``written`` reads back a model that came before: the marts are worked out from the written fact, to
    which the customer-day mart adds only the rides that were replaced, rather than joining all rides again.
    """
    customers, staff = (people.withColumn("phone_number", normalize_phone("phone_number")) for people in (riders, drivers))
    dim_driver = W.dim_driver(staff, vehicles, as_of=True)
    yield "stg_customer", in_place(customers)
    yield "stg_driver", in_place(staff)
    yield "stg_vehicle", in_place(vehicles)
    yield "stg_ride", in_place(rides)
    yield "dim_customer", W.dim_customer(in_place(customers))
    yield "dim_driver", in_place(dim_driver)
    yield "fact_rides", in_place(W.fact_rides(rides, customers, dim_driver, as_of=True))
    replaced = W.fact_rides(rides.where(F.col("replaced_on") != F.lit(NEVER)), customers, dim_driver, as_of=True).drop("loaded_on")
    fact = written("fact_rides").withColumn("replaced_on", F.lit(NEVER)).unionByName(replaced)
    yield "mart_customer_daily", replayed_customer_daily(fact)
    yield "mart_driver_loyalty", W.mart_driver_loyalty(written("dim_driver"), written("fact_rides"))
