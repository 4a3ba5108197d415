"""Reading operational extracts.

A source folder holds one parquet dataset per table (``<folder>/<name>.parquet``).
Reads project to the declared schema, so types are fixed by declaration and
never re-inferred, and Catalyst prunes every column a job does not use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewell.config import SOURCE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``folder`` in its declared column order and types."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SOURCE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Sources:
    """Lazy access to the source tables of one folder: ``Sources(spark, folder).rides``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_source(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)


def as_timestamp(value: str | dt.date | dt.datetime) -> Column:
    """A timestamp_ntz literal from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])


def day_window(column: str, run_date: str | dt.date) -> Column:
    """``column`` on or after the day's midnight and before the next one.

    A plain range on the raw column, so parquet row-group statistics and JDBC
    sources can both use it as a pushed filter.
    """
    day = as_date(run_date)
    return (F.col(column) >= as_timestamp(day)) & (F.col(column) < as_timestamp(day + dt.timedelta(days=1)))


def extract_day(df: DataFrame, column: str, run_date: str | dt.date) -> DataFrame:
    """Rows whose ``column`` falls on ``run_date``; repeated rows are kept."""
    return df.where(day_window(column, run_date))


def extract_full(df: DataFrame) -> DataFrame:
    """Every row: the extract of a table without an incremental column."""
    return df


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read an operational table over JDBC, split into parallel range reads.

    With a numeric ``partition_column`` and bounds, Spark issues
    ``num_partitions`` range queries in parallel instead of one.  Timestamps
    without zone are read as timestamp_ntz, so wall-clock values are never
    shifted by the session time zone.  Filters applied afterwards
    (:func:`day_window`) are pushed into the queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true")
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
