"""Jobs on customers as persons: who holds several accounts, and whose contacts may go."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewell.config import PARTITION_COLUMN
from ridewell.functions.columns import normalize_phone
from ridewell.jobs import refresh as R
from ridewell.jobs.replication import full_load, landing_name, quarantine_name
from ridewell.operators.components import connected_components
from ridewell.sources.tables import Sources, as_timestamp
from ridewell.sources.warehouse import Warehouse

#: For each table with customers its partition column and its name, phone and email columns.
CONTACTS = {
    "riders": (PARTITION_COLUMN, ("name", "phone_number", "email")),
    "stg_customer": (PARTITION_COLUMN, ("name", "phone_number", "email")),
    "dim_customer": (PARTITION_COLUMN, ("name", "phone_number", "email")),
    "fact_rides": (PARTITION_COLUMN, ("cust_name", "cust_phone_number", "cust_email")),
    "mart_customer_daily": ("ride_date", ("cust_name", "cust_phone_number", "cust_email")),
}


def account_links(riders: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A link from each account to the smallest one with its email, and to the smallest with its phone number.

    So there are at most two links a row, however many accounts share a value, and they hold ids
    alone: the texts are not carried through the search for groups.  ``write`` stores a DataFrame and
    returns it as read back.
    """
    values = [(1, F.lower("email")), (2, normalize_phone("phone_number"))]
    held = F.explode(F.array(*(F.when(value != "", F.struct(F.lit(kind).alias("kind"), value.alias("text"))) for kind, value in values)))
    holders = riders.select(F.col("cust_id").cast("long").alias("cust_id"), held.alias("value")).select("cust_id", "value.*").where("kind IS NOT NULL")
    # Only shared values link.  They are written first, so that the holders of a very common one can be split in the join.
    shared = holders.groupBy("kind", "text").agg(F.min("cust_id").alias("first"), F.max("cust_id").alias("last")).where("first < last")
    first = write(shared.drop("last"))
    return holders.join(first, ["kind", "text"]).where("cust_id > first").select("cust_id", "first")


def group_accounts(wh: Warehouse, riders: DataFrame) -> DataFrame:
    """Each distinct ``cust_id`` with the smallest of its group and the number of accounts in it.

    Accounts belong together if any of their rows share an email, in any case, or a phone number
    without its punctuation, directly or through other accounts.  Null and empty values link nothing.
    """
    scratch = []

    def write(df: DataFrame) -> DataFrame:
        scratch.append(wh.stage(df, "links"))
        return wh.read(scratch[-1])

    groups = connected_components(account_links(riders, write), write).withColumnRenamed("node", "cust_id")
    accounts = riders.select("cust_id").distinct().join(groups, "cust_id", "left").select("cust_id", F.coalesce("low", "cust_id").alias("group_id"))
    accounts = write(accounts)
    # Written first, so that the accounts of a very large group can be split in the join.
    sizes = write(accounts.groupBy("group_id").agg(F.count("cust_id").alias("accounts")))
    wh.replace("customer_groups", accounts.join(sizes, "group_id").select("cust_id", "group_id", "accounts"))
    for name in scratch:
        wh.drop(name)
    return wh.read("customer_groups")


def link_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who hold several accounts, by emails and phone numbers that these share."""
    return group_accounts(Warehouse.create_new(spark, "customers"), Sources(spark, source_dir).riders)


def inactive_customers(riders: DataFrame, rides: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """The ``cust_id`` of customers whose account and rides are all older than ``cutoff``."""
    seen = riders.select("cust_id", "created_at").union(rides.select("cust_id", "created_at"))
    return seen.groupBy("cust_id").agg(F.max("created_at").alias("last")).where(F.col("last") < as_timestamp(cutoff)).select("cust_id")


def blank_columns(wh: Warehouse, table: str, keys: DataFrame, columns: tuple[str, ...], partition_column: str) -> list:
    """Set ``columns`` to null in the rows of ``table`` whose key is in ``keys``; all else stays.

    ``keys`` has one column, with distinct values.  Only partitions that hold such a row with a
    value left are rewritten; returns these.
    """
    (key,) = keys.columns
    rows = wh.read(table)
    filled = F.coalesce(*(F.col(c).cast("string") for c in columns)).isNotNull()
    parts = sorted(r[0] for r in rows.where(filled).join(keys, key, "left_semi").select(partition_column).distinct().collect())
    flagged = rows.where(F.col(partition_column).isin(parts)).join(keys.withColumn("_blank", F.lit(True)), key, "left")
    blanked = [F.when(F.col("_blank").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns]
    if parts:
        # Every row stays in its partition.  Spark writes the new files in full before they replace those that it reads.
        wh.overwrite_partitions(table, flagged.select(*blanked))
    return parts


def strip_contacts(wh: Warehouse, riders: DataFrame, rides: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """Remove name, phone and email of inactive customers from all tables of ``wh``, held-back rows included.

    Returns for each table its rows, those of inactive customers, and those with a contact left.
    """
    report = None
    with wh.staged(inactive_customers(riders, rides, cutoff), "inactive") as inactive:
        held = quarantine_name("riders")
        if wh.exists(held):
            blank_columns(wh, held, inactive, CONTACTS["riders"][1], "run_label")
        for name, (partition_column, columns) in CONTACTS.items():
            table = landing_name(name) if name == "riders" else name
            blank_columns(wh, table, inactive, columns, partition_column)
            rows = wh.read(table).join(inactive.withColumn("_inactive", F.lit(True)), "cust_id", "left")
            counts = rows.agg(
                F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.count("_inactive").alias("stripped_rows"),
                F.count(F.coalesce(*columns)).alias("contact_rows"),
            )
            report = counts if report is None else report.union(counts)
        wh.replace("stripped_contacts", report)
    return wh.read("stripped_contacts")


def strip_inactive_customers(
    spark: SparkSession, source_dir: str, cutoff: str = "2024-06-01 00:00:00", warehouse: Warehouse | None = None
) -> DataFrame:
    """Remove the contacts of customers not seen since ``cutoff``; their rides and totals stay.

    Works on ``warehouse``, by default a new one with all tables loaded and refreshed in full.
    """
    s, wh = Sources(spark, source_dir), warehouse
    if wh is None:
        wh = Warehouse.create_new(spark, "warehouse")
        for table in ("riders", "drivers", "vehicles", "rides"):
            full_load(wh, s.table(table), table)
        R.refresh_full(wh, count=False)
    return strip_contacts(wh, s.riders, s.rides, cutoff)
