"""Replication of operational tables into day-partitioned landing tables.

For each table spec: extract (one day, or everything), resolve keys (copies
once, conflicting keys quarantined with a reason), add the ``created_date``
partition column and upsert by key.  The landing table is created if absent,
an empty batch leaves it untouched, and a rerun of the same day changes
nothing because the merge replaces rows by key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewell.config import PARTITION_COLUMN, SOURCE_SCHEMAS, SPEC_BY_NAME, TableSpec, holds, load_specs, warehouse_type
from ridewell.operators.merge import upsert
from ridewell.operators.resolve import key_versions, resolve
from ridewell.sources.tables import Sources, as_date, as_timestamp, extract_day, extract_full
from ridewell.sources.warehouse import Warehouse, with_created_date



@dataclass
class ReplicationReport:
    table_name: str
    batch_rows: int
    inserted: int
    updated: int
    quarantined: int
    keys_quarantined: int
    partitions: int


def landing_name(table: str) -> str:
    return f"src_{table}"


def quarantine_name(table: str) -> str:
    return f"quarantine_{table}"


def ensure_landing(wh: Warehouse, table: str, schema: T.StructType | None = None, by_day: bool = True) -> None:
    """Create the landing table if it is absent; ``by_day`` partitions it by ``created_date``."""
    schema = schema or SOURCE_SCHEMAS[table]
    if not by_day:
        wh.create_empty(landing_name(table), schema)
        return
    full = T.StructType(list(schema.fields) + [T.StructField(PARTITION_COLUMN, T.DateType(), True)])
    wh.create_empty(landing_name(table), full, PARTITION_COLUMN)


def _write_quarantine(wh: Warehouse, table: str, rows: DataFrame, label: str) -> None:
    """Keep the rows held back by this run in place of those of an earlier run with the same label."""
    out = rows.withColumn("run_label", F.lit(label))
    name = quarantine_name(table)
    if wh.exists(name):
        wh.overwrite_partitions(name, out)
    else:
        wh.create(name, out, "run_label")


def load_batch(
    wh: Warehouse, raw: DataFrame, spec: TableSpec, label: str
) -> ReplicationReport:
    """Resolve ``raw`` on the spec's key, quarantine conflicts, upsert the rest."""
    day_of = spec.partition_column
    ensure_landing(wh, spec.name, raw.schema, by_day=day_of is not None)
    with wh.staged(key_versions(raw, spec.keys), "versions") as versions:
        res = resolve(raw, spec.keys, versions)
        amb = res.ambiguous.agg(F.count(F.lit(1)), F.sum("raw_rows")).first()
        keys_q, rows_q = int(amb[0] or 0), int(amb[1] or 0)
        if keys_q:
            _write_quarantine(wh, spec.name, res.quarantined_rows(), label)
        elif wh.exists(quarantine_name(spec.name)):
            wh.drop_partitions(quarantine_name(spec.name), "run_label", [label])
        merged = upsert(
            wh,
            landing_name(spec.name),
            with_created_date(res.rows, day_of) if day_of else res.rows,
            list(spec.keys),
            partition_column=PARTITION_COLUMN if day_of else None,
            check_unique=False,
            staged=True,
        )
    return ReplicationReport(
        spec.name, merged.batch_rows, merged.inserted, merged.updated, rows_q, keys_q, len(merged.partitions_rewritten)
    )


def replicate_day(
    wh: Warehouse, source: DataFrame, table: str, run_date: str | dt.date, spec: TableSpec | None = None
) -> ReplicationReport:
    """Copy the rows of ``run_date`` into the landing table.

    The day is that of the spec's incremental column; a table without one is copied whole.
    """
    spec = spec or SPEC_BY_NAME[table]
    batch = extract_day(source, spec.incremental_column, run_date) if spec.incremental_column else extract_full(source)
    return load_batch(wh, batch, spec, f"day {as_date(run_date).isoformat()}")


def land_before(wh: Warehouse, source: DataFrame, table: str, run_date: str | dt.date) -> ReplicationReport:
    """Land every row created before ``run_date``: the state earlier runs left."""
    spec = SPEC_BY_NAME[table]
    batch = source.where(F.col(spec.incremental_column) < as_timestamp(as_date(run_date)))
    return load_batch(wh, batch, spec, f"before {as_date(run_date).isoformat()}")


def full_load(wh: Warehouse, source: DataFrame, table: str, spec: TableSpec | None = None) -> ReplicationReport:
    """Initial full extract of one table into its landing table."""
    spec = spec or SPEC_BY_NAME[table]
    return load_batch(wh, source, spec, "full")


# -- runnable jobs ----------------------------------------------------------------
def _report_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _replicate_one(spark: SparkSession, source_dir: str, table: str, run_date, warehouse: Warehouse | None) -> DataFrame:
    wh = warehouse or Warehouse.create_new(spark, "landing")
    replicate_day(wh, Sources(spark, source_dir).table(table), table, run_date)
    return wh.read(landing_name(table))


def replicate_rides_day(
    spark: SparkSession, source_dir: str, run_date: str | dt.date = "2024-04-15", warehouse: Warehouse | None = None
) -> DataFrame:
    """One day of rides into the landing table of ``warehouse``, by default a new one; returns that table."""
    return _replicate_one(spark, source_dir, "rides", run_date, warehouse)


def replicate_riders_day(
    spark: SparkSession, source_dir: str, run_date: str | dt.date = "2024-04-15", warehouse: Warehouse | None = None
) -> DataFrame:
    """One day of riders into the landing table of ``warehouse``, by default a new one; returns that table."""
    return _replicate_one(spark, source_dir, "riders", run_date, warehouse)


def replicate_drivers_day(
    spark: SparkSession, source_dir: str, run_date: str | dt.date = "2024-04-15", warehouse: Warehouse | None = None
) -> DataFrame:
    """One day of drivers into the landing table of ``warehouse``, by default a new one; returns that table."""
    return _replicate_one(spark, source_dir, "drivers", run_date, warehouse)


def replicate_vehicles_day(
    spark: SparkSession, source_dir: str, run_date: str | dt.date = "2024-04-15", warehouse: Warehouse | None = None
) -> DataFrame:
    """One day of vehicles into the landing table of ``warehouse``, by default a new one; returns that table."""
    return _replicate_one(spark, source_dir, "vehicles", run_date, warehouse)


def replicate_all_tables_day(
    spark: SparkSession, source_dir: str, run_date: str | dt.date = "2024-04-15", specs=None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replicate one day of every table spec into targets holding the earlier rows.

    Each table first gets its resolved rows created before ``run_date`` (the
    state earlier runs left), then the day is merged.  Tables load
    independently: a failure of one is reported after the others finished.
    """
    from ridewell.config import OPERATIONAL_SPECS

    specs = specs or OPERATIONAL_SPECS
    wh = warehouse or Warehouse.create_new(spark, "landing")
    src = Sources(spark, source_dir)

    def load(spec: TableSpec) -> tuple:
        source = src.table(spec.name)
        land_before(wh, source, spec.name, run_date)
        r = replicate_day(wh, source, spec.name, run_date, spec)
        return spec.name, r.batch_rows, r.inserted, r.updated, r.quarantined

    rows = _each_table(specs, load)
    return _report_frame(
        spark, rows, "table_name string, batch_rows bigint, inserted bigint, updated bigint, quarantined bigint"
    )


def _each_table(specs, load) -> list[tuple]:
    """What ``load`` returns for each spec; a failure is raised only once all other tables are loaded."""
    rows, failures = [], {}
    for spec in specs:
        try:
            rows.append(load(spec))
        except Exception as exc:
            failures[spec.name] = exc
    if failures:
        raise RuntimeError(f"replication failed for {sorted(failures)}: {failures}")
    return rows


def replicate_listed_tables(
    spark: SparkSession, source_dir: str, list_path: str, run_date: str | dt.date, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replicate one day of every table that the YAML file ``list_path`` names.

    A new table needs only a new entry.  Landing tables are created when absent, by day
    where the entry has a ``partition_field``; further runs go on in the same ``warehouse``.
    Reports merged, new and replaced rows of each table and how many it then holds.
    """
    with open(list_path) as file:
        specs = load_specs(file.read())
    wh = warehouse or Warehouse.create_new(spark, "landing")
    src = Sources(spark, source_dir)

    def load(spec: TableSpec) -> tuple:
        r = replicate_day(wh, src.table(spec.name), spec.name, run_date, spec)
        return as_date(run_date), spec.name, r.batch_rows, r.inserted, r.updated, wh.row_count(landing_name(spec.name))

    return _report_frame(
        spark, _each_table(specs, load),
        "run_date date, table_name string, batch_rows bigint, inserted bigint, updated bigint, landed_rows bigint",
    )


def full_load_all_tables(spark: SparkSession, source_dir: str, specs=None) -> DataFrame:
    """Initial full load of every table; reports rows, partitions and quarantined keys."""
    from ridewell.config import OPERATIONAL_SPECS

    specs = specs or OPERATIONAL_SPECS
    wh = Warehouse.create_new(spark, "landing")
    src = Sources(spark, source_dir)
    rows = []
    for spec in specs:
        r = full_load(wh, src.table(spec.name), spec.name, spec)
        parts = len(wh.partition_values(landing_name(spec.name), PARTITION_COLUMN))
        rows.append((spec.name, wh.row_count(landing_name(spec.name)), parts, r.keys_quarantined))
    return _report_frame(spark, rows, "table_name string, rows bigint, partitions bigint, keys_quarantined bigint")


def extract_rides_day(spark: SparkSession, source_dir: str, run_date: str | dt.date = "2024-04-15") -> DataFrame:
    """The daily extract: rides created on ``run_date``, repeats kept, nothing cleaned."""
    return extract_day(Sources(spark, source_dir).rides, "created_at", run_date)


# -- day-by-day loads ------------------------------------------------------------
LOG_TABLE = "replication_log"


def committed_days(wh: Warehouse, table: str) -> set:
    if not wh.exists(LOG_TABLE):
        return set()
    return {r[0] for r in wh.read(LOG_TABLE).where(F.col("table_name") == table).select("run_date").collect()}


def replicate_range(
    wh: Warehouse, source: DataFrame, table: str, start_date, end_date, stop_after: int | None = None
) -> list:
    """Replicate each day of [start_date, end_date] in order, skipping days already committed.

    A key whose rows differ, on one day or between days, is ambiguous: it is kept out of the
    landing table, and removed if an earlier run landed it, so the result equals one load of the
    whole range.  This is settled once for all days that are due; then each day is one write.

    A day is recorded in the replication log only after its write succeeded,
    so a restart resumes at the first uncommitted day; redoing a half-written
    day adds only the rows that are missing.  ``stop_after`` ends the run after that
    many days (a planned stop).  Returns the days done in this run.
    """
    from ridewell.streaming.rides import RideLanding

    spec, name = SPEC_BY_NAME[table], landing_name(table)
    done, first, last = committed_days(wh, table), as_date(start_date), as_date(end_date)
    span = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    due = [day for day in span if day not in done][:stop_after]
    ensure_landing(wh, table, source.schema)
    wh.create_empty(LOG_TABLE, T.StructType([T.StructField("table_name", T.StringType()), T.StructField("run_date", T.DateType())]))
    if not due:
        return []
    created = F.col(spec.incremental_column)
    batch = source.where((created >= as_timestamp(due[0])) & (created < as_timestamp(due[-1] + dt.timedelta(days=1))) & F.to_date(created).isin(due))
    settled = RideLanding(wh, name, spec.keys).settle(batch)
    try:
        filled = set(wh.partition_values(settled, PARTITION_COLUMN))
        for day in due:
            if day in filled:
                wh.append_partition(name, wh.read(settled), PARTITION_COLUMN, day)
            wh.append(LOG_TABLE, wh.spark.range(1, numPartitions=1).select(F.lit(table).alias("table_name"), F.lit(day).alias("run_date")))
    finally:
        wh.drop(settled)
    return due


def replicate_days_resumable(
    spark: SparkSession, source_dir: str, start_date: str = "2024-03-01", end_date: str = "2024-06-28", warehouse: Warehouse | None = None
) -> DataFrame:
    """Rides replicated day by day over a date range into the landing table.

    With an existing ``warehouse`` the load goes on at its first day that is not committed.
    """
    wh = warehouse or Warehouse.create_new(spark, "landing")
    replicate_range(wh, Sources(spark, source_dir).rides, "rides", start_date, end_date)
    return wh.read(landing_name("rides"))


def append_validated_rides(spark: SparkSession, source_dir: str, run_date: str = "2024-04-15") -> DataFrame:
    """Append a day of rides to the ride table, accepting only rows that keep its constraints.

    The ride table holds the distinct rides created before ``run_date``.
    Accepted rows are appended; rejected rows are written with their reasons.
    Returns every distinct batch row with ``accepted`` and ``reasons``.
    """
    from ridewell.operators.quality import validate_rides

    s = Sources(spark, source_dir)
    day = as_date(run_date)
    wh = Warehouse.create_new(spark, "rides")
    existing = s.rides.where(F.col("created_at") < as_timestamp(day)).distinct()
    wh.create("rides", with_created_date(existing), PARTITION_COLUMN)
    checked = validate_rides(extract_day(s.rides, "created_at", day), wh.read("rides"), s.riders, s.drivers)
    name = wh.stage(checked, "validated")
    out = wh.read(name)
    wh.append("rides", with_created_date(out.where("accepted").drop("accepted", "reasons")))
    wh.create("rides_rejected", out.where(~F.col("accepted")))
    return out


# Warehouse types of columns by name, for batches that arrive as text.
DECLARED_TYPES = {
    "ride_id": "bigint", "cust_id": "bigint", "driver_id": "bigint", "vehicle_id": "bigint",
    "distance_km": "decimal(5,2)", "fare": "decimal(10,2)",
    "start_time": "timestamp_ntz", "end_time": "timestamp_ntz", "created_at": "timestamp_ntz",
    "fetched_at": "timestamp_ntz", "updated_at": "timestamp_ntz",
    "year": "string",
}


def conform_extract(spark: SparkSession, text: DataFrame, table: str, extra: dict | None = None) -> DataFrame:
    """Convert text-typed extracts to the declared types by column name.

    Values that do not convert become null; their rows are written to a
    failures table with the failing columns.  Returns the conformed ``table``.
    """
    from ridewell.operators.quality import conform_by_name

    wh = Warehouse.create_new(spark, "conform")
    result = None
    for name, df in {table: text, **(extra or {})}.items():
        conformed, failures = conform_by_name(df, DECLARED_TYPES)
        wh.create(f"{name}_conform_failures", failures)
        if name == table:
            result = conformed
    return result


REFUSED = "refused_batches"


def land_changing(wh: Warehouse, batch: DataFrame, spec: TableSpec, label: str) -> bool:
    """Merge a batch whose columns may differ from the landing table's; returns whether it was taken.

    A new column is added, null in rows landed earlier.  A wider type replaces the landed one in
    all rows.  A type that cannot hold every landed value refuses the batch as a whole: the table
    stays, and ``refused_batches`` gets each such column with the reason.  Landed columns that
    the batch lacks stay as they are in rows it replaces.  ``label`` names the batch among the
    rows that are held back for conflicting keys.
    """
    name = landing_name(spec.name)
    if wh.exists(name):
        landed = {f.name: f.dataType for f in wh.read(name).schema}
        arriving = {f.name: f.dataType for f in batch.schema}
        narrow = [c for c, kind in arriving.items() if c in landed and not holds(kind, landed[c])]
        if narrow:
            reasons = [(spec.name, c, f"{arriving[c].simpleString()} cannot hold every {landed[c].simpleString()}") for c in narrow]
            rows = wh.spark.createDataFrame(reasons, "table_name string, column_name string, reason string")
            wh.create_empty(REFUSED, rows.schema)
            wh.append(REFUSED, rows)
            return False
        wider = {c: kind for c, kind in arriving.items() if c in landed and kind != landed[c]}
        if wider:
            wh.change_types(name, wider)
        wh.add_columns(name, {c: kind for c, kind in arriving.items() if c not in landed})
    load_batch(wh, batch, spec, label)
    return True


def land_declared(spark: SparkSession, text: DataFrame, table: str, declared: dict[str, str], warehouse: Warehouse | None = None) -> DataFrame:
    """Create a landing table from the column types a source declares and load its text extract.

    ``declared`` maps each column to the source's name of its type.  A value that does not
    convert becomes null; its row is kept as text, with the failing columns, in
    ``<table>_conform_failures``.  Returns the landing table.
    """
    from ridewell.operators.quality import conform_by_name

    wh = warehouse or Warehouse.create_new(spark, "landing")
    types = {column: warehouse_type(name) for column, name in declared.items()}
    conformed, failures = conform_by_name(text.select(*declared), types)
    wh.create_empty(landing_name(table), conformed.schema)
    wh.append(landing_name(table), conformed)
    wh.replace(f"{table}_conform_failures", failures)
    return wh.read(landing_name(table))
