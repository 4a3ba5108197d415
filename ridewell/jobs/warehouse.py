"""Runnable warehouse jobs: ``job(spark, source_dir, **params) -> DataFrame``.

Each job reads the operational extracts in ``source_dir``, writes its tables
into a new warehouse under the session's shared workspace folder, and returns
what it wrote, read back.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewell.config import PARTITION_COLUMN, SPEC_BY_NAME
from ridewell.jobs import refresh as R
from ridewell.jobs.replication import full_load, land_before, landing_name, quarantine_name, replicate_day
from ridewell.operators.merge import upsert
from ridewell.operators.resolve import resolved
from ridewell.plans import warehouse as W
from ridewell.plans.replay import daily_loads, in_place, replayed_models, versions
from ridewell.sources.tables import Sources, as_date
from ridewell.sources.warehouse import Warehouse, with_created_date

SOURCE_TABLES = ("riders", "drivers", "vehicles", "rides")


def _models(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    s = Sources(spark, source_dir)
    return W.build_all(s.riders, s.drivers, s.vehicles, s.rides)


@contextlib.contextmanager
def _fact(wh: Warehouse, source_dir: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """The driver dimension and the fact over it, for the length of a ``with`` block.

    Both dimensions are written first, so that the joins shuffle both sides and a driver or
    customer with a large share of the rides can be split.
    """
    s = Sources(wh.spark, source_dir)
    with (
        wh.staged(W.dim_customer(W.stg_customer(s.riders)), "customers") as customers,
        wh.staged(W.dim_driver(W.stg_driver(s.drivers), W.stg_vehicle(s.vehicles)), "drivers") as drivers,
    ):
        yield drivers, W.fact_rides(W.stg_ride(s.rides), customers, drivers)


def _write_and_read(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    wh = Warehouse.create_new(spark, name)
    R.write_model(wh, name, df)
    return R.model_frame(wh, name)


def stg_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging customers: resolved riders with clean phones, written partitioned by day."""
    return _write_and_read(spark, "stg_customer", W.stg_customer(Sources(spark, source_dir).riders))


def stg_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging drivers: resolved drivers with clean phones, written partitioned by day."""
    return _write_and_read(spark, "stg_driver", W.stg_driver(Sources(spark, source_dir).drivers))


def stg_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging vehicles: resolved vehicles, written partitioned by day."""
    return _write_and_read(spark, "stg_vehicle", W.stg_vehicle(Sources(spark, source_dir).vehicles))


def stg_ride(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging rides: resolved rides, written partitioned by day."""
    return _write_and_read(spark, "stg_ride", W.stg_ride(Sources(spark, source_dir).rides))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension, written partitioned by signup day."""
    return _write_and_read(spark, "dim_customer", _models(spark, source_dir)["dim_customer"])


def dim_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver dimension (one row per driver and vehicle), partitioned by the driver's day."""
    return _write_and_read(spark, "dim_driver", _models(spark, source_dir)["dim_driver"])


def fact_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide ride fact, written partitioned by the ride's day."""
    wh = Warehouse.create_new(spark, "fact_rides")
    with _fact(wh, source_dir) as (_, fact):
        R.write_model(wh, "fact_rides", fact)
    return R.model_frame(wh, "fact_rides")


def mart_customer_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-day mart, merged null-safely on (cust_id, ride_date) into a table partitioned by ride_date."""
    wh = Warehouse.create_new(spark, "mart_customer_daily")
    with _fact(wh, source_dir) as (_, fact):
        R.merge_model(wh, "mart_customer_daily", W.mart_customer_daily(fact))
    return R.model_frame(wh, "mart_customer_daily")


def mart_driver_loyalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver loyalty mart, merged by driver into its table."""
    wh = Warehouse.create_new(spark, "mart_driver_loyalty")
    with _fact(wh, source_dir) as (drivers, fact):
        R.merge_model(wh, "mart_driver_loyalty", W.mart_driver_loyalty(drivers, fact))
    return wh.read("mart_driver_loyalty")


def customer_daily_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer-day mart as one lazy plan over the extracts, with no writes."""
    return _models(spark, source_dir)["mart_customer_daily"]


def refresh_warehouse_full(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the nine models layer by layer from the landing tables, report row counts.

    The landing tables are those of ``warehouse``; by default all four extracts are landed
    in a new one first.
    """
    wh = warehouse or Warehouse.create_new(spark, "warehouse")
    if warehouse is None:
        s = Sources(spark, source_dir)
        for t in SOURCE_TABLES:
            full_load(wh, s.table(t), t)
    counts = R.refresh_full(wh)
    return R.row_counts_frame(wh, counts)


def refresh_warehouse_incremental(spark: SparkSession, source_dir: str, run_date: str | dt.date = "2024-04-15") -> DataFrame:
    """One daily incremental refresh on top of a warehouse built from earlier days.

    The warehouse first holds a full refresh over rows created before
    ``run_date``; the day's rows are then replicated into the landing tables
    and each incremental model merges only rows newer than its own mark.
    Returns the fact rows of ``run_date`` after the run.
    """
    day = as_date(run_date)
    wh = Warehouse.create_new(spark, "warehouse")
    s = Sources(spark, source_dir)
    for t in SOURCE_TABLES:
        land_before(wh, s.table(t), t, day)
    R.refresh_full(wh, count=False)
    for t in SOURCE_TABLES:
        replicate_day(wh, s.table(t), t, day)
    R.refresh_incremental(wh)
    fact = wh.read("fact_rides").where(F.col(PARTITION_COLUMN) == F.lit(day))
    return fact.select("ride_id", "created_at", "cust_id", "driver_id", "vehicle_id", "fare")


FIRST_DAY, LAST_DAY = dt.date(2024, 3, 1), dt.date(2024, 6, 28)


def backfill(wh: Warehouse, sources: dict[str, DataFrame], first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> None:
    """Fill an empty warehouse as daily loads from ``first`` to ``last`` would have done.

    Older rows are loaded together beforehand.  Landing tables, quarantined rows and all nine
    models end as if each day had been copied and refreshed in its turn.
    """
    history = {}
    for table, source in sources.items():
        key = SPEC_BY_NAME[table].key
        with contextlib.ExitStack() as scratch:
            loads = daily_loads(source, key, first, last, lambda found: scratch.enter_context(wh.staged(found, "versions")))
            wh.create(f"history_{table}", versions(loads.rows, key))
            held = loads.quarantined_rows().withColumn("run_label", F.concat(F.lit("day "), F.col("loaded_on").cast("string"))).drop("loaded_on")
            wh.create(quarantine_name(table), held, "run_label")
        history[table] = wh.read(f"history_{table}")
        wh.create(landing_name(table), with_created_date(in_place(history[table])), PARTITION_COLUMN)
    for name, rows in replayed_models(**history, written=lambda name: R.model_frame(wh, name)):
        R.write_model(wh, name, rows)
    for table in sources:
        wh.drop(f"history_{table}")


def backfill_warehouse_days(
    spark: SparkSession,
    source_dir: str,
    start_date: str | dt.date = FIRST_DAY,
    end_date: str | dt.date = LAST_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the warehouse that daily loads over a span would leave; report the marts' totals."""
    wh = warehouse or Warehouse.create_new(spark, "warehouse")
    s = Sources(spark, source_dir)
    backfill(wh, {t: s.table(t) for t in SOURCE_TABLES}, as_date(start_date), as_date(end_date))
    return R.mart_totals(wh)


def merge_customer_daily_rerun(spark: SparkSession, source_dir: str, split_date: str | dt.date = "2024-05-01") -> DataFrame:
    """Merge a recomputed customer-day mart into an earlier one, twice; the second run changes nothing.

    The target is the mart over rides created before ``split_date``; the batch
    is the mart over all rides.  Only ride_date partitions the batch carries
    are rewritten; groups missing from the batch stay.
    """
    s = Sources(spark, source_dir)
    cut = as_date(split_date)
    early = W.build_all(s.riders, s.drivers, s.vehicles, s.rides.where(F.col("created_at") < F.lit(cut).cast("timestamp_ntz")))
    wh = Warehouse.create_new(spark, "mart_rerun")
    R.merge_model(wh, "mart_customer_daily", early["mart_customer_daily"])
    with wh.staged(_models(spark, source_dir)["mart_customer_daily"], "recomputed") as full:
        R.merge_model(wh, "mart_customer_daily", full, staged=True)
        R.merge_model(wh, "mart_customer_daily", full, staged=True)
    return wh.read("mart_customer_daily").select("cust_id", "ride_date", "no_of_rides", "total_fare", "rev_opportunity_loss")


def upsert_rides_batch(spark: SparkSession, source_dir: str, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` by ride_id into the resolved rides, partitioned by day; returns the table.

    Only the batch's days and the days of the rows it matches are rewritten;
    a ride whose day changes ends up in its new partition only, and a
    partition the move empties is dropped.
    """
    rides = resolved(Sources(spark, source_dir).rides, "ride_id")
    wh = Warehouse.create_new(spark, "landing")
    wh.create("rides", with_created_date(rides), PARTITION_COLUMN)
    upsert(wh, "rides", with_created_date(batch), ["ride_id"], partition_column=PARTITION_COLUMN)
    return wh.read("rides")
