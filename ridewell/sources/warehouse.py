"""Warehouse tables: one Spark database of managed parquet tables.

Tables are catalog tables so that partition-level operations are table
operations: a dynamic ``INSERT OVERWRITE`` replaces only the partitions its
rows carry, and ``ALTER TABLE ... DROP PARTITION`` removes a partition a merge
left empty.  Spark, not this library, decides which files that touches.

A warehouse made with :meth:`Warehouse.create_new` lives in a fresh database
under the session's shared workspace folder; the scratch tables a merge creates
are dropped by the same run that made them.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewell.session import ensure_checkpoint_dir, session_conf, unique_name, workspace_root

#: How tables are compressed.  A table keeps this for all later writes; names and emails take a quarter less than with snappy.
CODEC = "zstd"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _partition_literal(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        text = value.isoformat()
    else:
        text = str(value)
    return "'" + text.replace("'", "\\'") + "'"


class Warehouse:
    """A database of warehouse tables, addressed by short names."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
        ensure_checkpoint_dir(spark)

    @classmethod
    def create_new(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in its own database under the shared workspace."""
        name = unique_name(label)
        return cls(spark, name, f"{workspace_root(spark)}/{name}.db")

    # -- names and reads -------------------------------------------------
    def fqn(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.fqn(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.fqn(table))

    def partition_columns(self, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(self.fqn(table)) if c.isPartition]

    # -- writes ------------------------------------------------------------
    def create(self, table: str, df: DataFrame, partition_by: str | None = None, arranged: bool = False) -> None:
        """Create ``table`` from ``df`` (its first load).

        Rows that are read from a table with the same partitions are ``arranged``: each task
        holds few partitions already, so they are written without another shuffle.  Rows that
        would cost much to shuffle may count as arranged too, at the price of more files.
        """
        if partition_by and not arranged:
            df = rebalanced(df, partition_by)
        writer = df.write.format("parquet").option("compression", CODEC).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.saveAsTable(self.fqn(table))

    def create_empty(self, table: str, schema: T.StructType, partition_by: str | None = None) -> None:
        """Create ``table`` with a declared schema if it is absent; leave an existing one alone."""
        if self.exists(table):
            return
        empty = self.spark.createDataFrame([], schema)
        writer = empty.write.format("parquet").option("compression", CODEC).mode("ignore")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.saveAsTable(self.fqn(table))

    def replace(self, table: str, df: DataFrame, partition_by: str | None = None, arranged: bool = False) -> None:
        """Replace the whole table with ``df`` (a model's full refresh or a truncate-load).

        The new rows are written whole before the old ones go, so ``df`` may read ``table``
        and a failed write leaves the table as it was.  For ``arranged`` see :meth:`create`.
        """
        if not self.exists(table):
            self.create(table, df, partition_by, arranged)
            return
        fresh = self.stage(df, table, partition_by, arranged)
        if not partition_by:
            self.swap_in(fresh, table)
            return
        try:
            self.overwrite_partitions(table, self.read(fresh), arranged=True)
            gone = set(self.partition_values(table, partition_by)) - set(self.partition_values(fresh, partition_by))
            self.drop_partitions(table, partition_by, sorted(gone))
        finally:
            self.drop(fresh)

    def add_columns(self, table: str, columns: dict[str, T.DataType]) -> None:
        """Add columns, which are null in all existing rows; no file is rewritten."""
        if columns:
            added = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in columns.items())
            self.spark.sql(f"ALTER TABLE {_quote(self.fqn(table))} ADD COLUMNS ({added})")

    def change_types(self, table: str, types: dict[str, T.DataType]) -> None:
        """Give columns other types in all partitions.

        The converted rows are written in full before the old table goes; if the run stops
        after that, they are still in its scratch table.
        """
        part = next(iter(self.partition_columns(table)), None)
        fresh = self.stage(self.read(table).withColumns({c: F.col(c).cast(kind) for c, kind in types.items()}), table, part, arranged=True)
        self.drop(table)
        self.create(table, self.read(fresh), part, arranged=True)
        self.drop(fresh)

    def swap_in(self, fresh: str, table: str) -> None:
        """Put the written table ``fresh`` in the place of ``table``, whose rows go last."""
        old = unique_name(f"replaced_{table}")
        self._rename(table, old)
        try:
            self._rename(fresh, table)
        except Exception:
            self._rename(old, table)
            raise
        self.drop(old)

    def _rename(self, table: str, name: str) -> None:
        self.spark.sql(f"ALTER TABLE {_quote(self.fqn(table))} RENAME TO {_quote(self.fqn(name))}")
        if self.partition_columns(name):
            # Not every catalog notes that the partitions moved along with their table.
            self.spark.sql(f"MSCK REPAIR TABLE {_quote(self.fqn(name))} SYNC PARTITIONS")
            self.spark.catalog.refreshTable(self.fqn(name))

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows; on a partitioned table they land in the partitions they carry."""
        parts = self.partition_columns(table)
        df = df.select(*self.read(table).columns)
        if parts:
            df = rebalanced(df, parts[0])
        df.write.insertInto(self.fqn(table))
        self.spark.catalog.refreshTable(self.fqn(table))

    def append_partition(self, table: str, rows: DataFrame, column: str, value) -> None:
        """Add the ``rows`` of one partition, as they are spread in the table that they are read from."""
        rows.where(F.col(column) == F.lit(value)).select(*self.read(table).columns).write.insertInto(self.fqn(table))
        self.spark.catalog.refreshTable(self.fqn(table))

    def overwrite_partitions(self, table: str, df: DataFrame, arranged: bool = False) -> None:
        """Replace exactly the partitions that rows of ``df`` carry; others keep their files.

        For ``arranged`` see :meth:`create`.
        """
        cols = self.read(table).columns
        parts = [] if arranged else self.partition_columns(table)
        df = rebalanced(df, parts[0]) if parts else df
        with session_conf(self.spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
            df.select(*cols).write.insertInto(self.fqn(table), overwrite=True)
        self.spark.catalog.refreshTable(self.fqn(table))

    def drop_partitions(self, table: str, column: str, values) -> None:
        for v in values:
            self.spark.sql(
                f"ALTER TABLE {_quote(self.fqn(table))} DROP IF EXISTS PARTITION ({column} = {_partition_literal(v)})"
            )
        self.spark.catalog.refreshTable(self.fqn(table))

    def stage(self, df: DataFrame, label: str = "scratch", partition_by: str | None = None, arranged: bool = False) -> str:
        """Write ``df`` to a new scratch table of this run and return its name.

        Staging fixes rows once and cuts lineage before a table is overwritten
        from rows that were read from it.
        """
        name = unique_name(f"scratch_{label}")
        self.create(name, df, partition_by, arranged)
        return name

    @contextlib.contextmanager
    def staged(self, df: DataFrame, label: str = "scratch", partition_by: str | None = None, arranged: bool = False) -> Iterator[DataFrame]:
        """``df`` written once and read back, for the length of a ``with`` block."""
        name = self.stage(df, label, partition_by, arranged)
        try:
            yield self.read(name)
        finally:
            self.drop(name)

    def partitions(self, table: str) -> set[str]:
        """The table's partitions as the catalog names them (``day=2024-01-01``)."""
        return {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {_quote(self.fqn(table))}").collect()}

    def partition_values(self, table: str, column: str) -> list:
        """Values of ``column`` among the table's partitions, from the catalog (no data scan)."""
        field = self.read(table).schema[column].dataType
        out = []
        for (spec,) in self.spark.sql(f"SHOW PARTITIONS {_quote(self.fqn(table))}").collect():
            for part in spec.split("/"):
                name, _, value = part.partition("=")
                if name == column:
                    out.append(value)
        if isinstance(field, T.DateType):
            return [dt.date.fromisoformat(v) for v in out]
        return out

    def measure(self, *tables: str) -> None:
        """Record how large tables are, without reading them.

        Spark takes a partitioned table of unknown size for a huge one, and shuffles all that it is joined
        with.  Later writes to the table discard the size.
        """
        for table in tables:
            self.spark.sql(f"ANALYZE TABLE {_quote(self.fqn(table))} COMPUTE STATISTICS NOSCAN")

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {_quote(self.fqn(table))}")

    def row_count(self, table: str) -> int:
        return self.read(table).count()


def rebalanced(df: DataFrame, partition_by: str) -> DataFrame:
    """Group rows by the partition column before a partitioned write.

    The REBALANCE hint lets adaptive execution size the write tasks: small days
    share a task (one file per day instead of one per task and day) and a day
    with a large share of the rows is split over several tasks.
    """
    return df.hint("rebalance", partition_by)


def with_created_date(df: DataFrame, column: str = "created_at", name: str = "created_date") -> DataFrame:
    """Add the day-partition column: the date of ``column``."""
    return df.withColumn(name, F.to_date(F.col(column)))
