"""Materializing models into a warehouse: full refresh and incremental refresh.

A model's first run writes its full result.  Later runs of an incremental model
take only input rows strictly newer than the model's own newest ``created_at``
and merge them by key.  Marts are recomputed where their inputs changed and
merged.  Layers run in
order: staging, then dimensions and fact, then marts; a failure leaves earlier
tables written and later ones untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewell.config import PARTITION_COLUMN, SPEC_BY_NAME
from ridewell.operators.marks import above_mark, high_water_mark
from ridewell.operators.merge import MergeResult, upsert
from ridewell.operators.resolve import resolved_apart
from ridewell.operators.sync import put_partitions
from ridewell.plans import warehouse as W
from ridewell.sources.warehouse import Warehouse, with_created_date


@dataclass(frozen=True)
class ModelSpec:
    name: str
    keys: tuple[str, ...]         # a merge replaces all rows of a key (a driver may have several vehicles)
    partition_column: str | None  # None: unpartitioned
    derive_partition: bool        # partition column is the date of created_at
    null_safe: bool = False
    incremental: bool = True


MODELS: tuple[ModelSpec, ...] = (
    ModelSpec("stg_customer", ("cust_id",), PARTITION_COLUMN, True),
    ModelSpec("stg_driver", ("driver_id",), PARTITION_COLUMN, True),
    ModelSpec("stg_vehicle", ("vehicle_id",), PARTITION_COLUMN, True),
    ModelSpec("stg_ride", ("ride_id",), PARTITION_COLUMN, True),
    ModelSpec("dim_customer", ("cust_id",), PARTITION_COLUMN, True),
    ModelSpec("dim_driver", ("driver_id",), PARTITION_COLUMN, True),
    ModelSpec("fact_rides", ("ride_id",), PARTITION_COLUMN, True),
    ModelSpec("mart_customer_daily", ("cust_id", "ride_date"), "ride_date", False, null_safe=True, incremental=False),
    ModelSpec("mart_driver_loyalty", ("driver_id",), None, False, null_safe=True, incremental=False),
)
MARTS_DUE = "marts_due"
DRIVER_MONTHS = "driver_months"
MODEL_BY_NAME = {m.name: m for m in MODELS}
#: Source table of each staging table.
STAGING = {"stg_customer": "riders", "stg_driver": "drivers", "stg_vehicle": "vehicles", "stg_ride": "rides"}
#: Staging tables too large to be shuffled by day: each task writes its part of every day that it reads.
AS_READ = {"stg_ride"}
LAYERS = (
    ("stg_customer", "stg_driver", "stg_vehicle", "stg_ride"),
    ("dim_customer", "dim_driver", "fact_rides"),
    ("mart_customer_daily", "mart_driver_loyalty"),
)


# Column order of the customer-day mart; its partition column is a model column.
CUSTOMER_DAILY_COLUMNS = ("cust_id", "ride_date", "cust_name", "cust_email", "cust_phone_number", *W.MEASURES)


def model_frame(wh: Warehouse, name: str) -> DataFrame:
    """A written model in its own column order, without a helper partition column."""
    spec = MODEL_BY_NAME[name]
    df = wh.read(name)
    if spec.derive_partition:
        return df.drop(spec.partition_column)
    if name == "mart_customer_daily":
        return df.select(*CUSTOMER_DAILY_COLUMNS)
    return df


def _with_partition(spec: ModelSpec, df: DataFrame) -> DataFrame:
    return with_created_date(df, "created_at", spec.partition_column) if spec.derive_partition else df


def write_model(wh: Warehouse, name: str, df: DataFrame, arranged: bool = False) -> None:
    """Full refresh of one model: replace its table.  Rows read from a table by the same days are ``arranged``."""
    spec = MODEL_BY_NAME[name]
    wh.replace(name, _with_partition(spec, df), spec.partition_column, arranged)


def merge_model(wh: Warehouse, name: str, df: DataFrame, staged: bool = False, arranged: bool = False) -> MergeResult:
    """Merge rows into one model by its key (creating it on the first run); ``staged`` rows are read from a table.

    If the model is new, rows that are ``arranged`` by its partitions are written as they are.
    """
    spec = MODEL_BY_NAME[name]
    return upsert(
        wh,
        name,
        _with_partition(spec, df),
        list(spec.keys),
        partition_column=spec.partition_column,
        null_safe=spec.null_safe,
        check_unique=False,
        staged=staged,
        arranged=arranged,
    )


def refresh_driver_months(wh: Warehouse, days: list | None = None) -> DataFrame:
    """Each driver's rides, minutes, fare and distance by month, of which the loyalty mart is the sum.

    Of the fact only the months of ``days`` are read again, or all if ``days`` is None or there are no
    totals yet.  So a daily run never reads the whole fact for the loyalty mart.
    """
    month = F.trunc(PARTITION_COLUMN, "month").alias("month")
    totals = W.driver_totals(wh.read("fact_rides").select("*", month), "month")
    if days is None or not wh.exists(DRIVER_MONTHS):
        wh.replace(DRIVER_MONTHS, totals, "month")
    else:
        put_partitions(wh, DRIVER_MONTHS, totals, "month", sorted({day.replace(day=1) for day in days}))
    return wh.read(DRIVER_MONTHS)


def fact_of_staged(wh: Warehouse) -> DataFrame:
    """The fact of all staged rides and both dimensions, to be written as it is spread.

    If the dimensions are small, the rides stay laid out by day.  Otherwise each task of the last join
    writes its part of every day: more files, but the widest rows of all are not shuffled again.
    """
    wh.measure("dim_customer", "dim_driver")
    return W.fact_rides(model_frame(wh, "stg_ride"), model_frame(wh, "dim_customer"), model_frame(wh, "dim_driver"))


def refresh_full(wh: Warehouse, sources: dict[str, DataFrame] | None = None, count: bool = True) -> dict[str, int]:
    """Rebuild all nine models layer by layer; returns each model's row count (if ``count``).

    Sources default to the warehouse's landing tables (``src_riders`` ...), which hold one row
    per key.  Each layer reads the tables the layer before it wrote.
    """
    for name, table in STAGING.items():
        if sources:
            with resolved_apart(wh, sources[table], SPEC_BY_NAME[table].key) as rows:
                write_model(wh, name, W.cleaned(rows), arranged=name in AS_READ)
        else:
            write_model(wh, name, W.cleaned(wh.read(f"src_{table}").drop(PARTITION_COLUMN)), arranged=True)
    write_model(wh, "dim_customer", W.dim_customer(model_frame(wh, "stg_customer")), arranged=True)
    write_model(wh, "dim_driver", W.dim_driver(model_frame(wh, "stg_driver"), model_frame(wh, "stg_vehicle")))
    write_model(wh, "fact_rides", fact_of_staged(wh), arranged=True)
    merge_model(wh, "mart_customer_daily", W.customer_daily_by_day(model_frame(wh, "fact_rides")), arranged=True)
    merge_model(wh, "mart_driver_loyalty", W.loyalty_of_totals(model_frame(wh, "dim_driver"), refresh_driver_months(wh)))
    return {m.name: wh.row_count(m.name) for m in MODELS} if count else {}


def _mark(wh: Warehouse, name: str):
    """Newest created_at of a model, read from its newest day partition only.

    The partition column is the date of created_at, so the newest value lies in
    the newest partition; the partition list comes from the catalog.
    """
    if not wh.exists(name):
        return None
    spec = MODEL_BY_NAME[name]
    if not spec.derive_partition:
        return high_water_mark(wh.read(name))
    days = wh.partition_values(name, spec.partition_column)
    if not days:
        return None
    return high_water_mark(wh.read(name).where(F.col(spec.partition_column) == F.lit(max(days))))


def _changed(result: MergeResult) -> bool:
    return not result.skipped_empty and bool(result.partitions_rewritten or result.partitions_dropped)


def refresh_incremental(wh: Warehouse) -> dict[str, MergeResult]:
    """One incremental run over the landing tables.

    Each staging, dimension and fact model resolves its mark first, then merges
    only newer input rows; a model with no newer rows is left untouched.  The
    customer-day mart is recomputed for the days the fact changed, the loyalty
    mart whenever the fact or the driver dimension changed.
    ``dim_driver`` compares the driver's ``created_at``, so a vehicle recorded
    after its driver was loaded never reaches the dimension.
    """
    results: dict[str, MergeResult] = {}
    marks = {m.name: _mark(wh, m.name) for m in MODELS if m.incremental}

    def newer(source: str, name: str) -> DataFrame:
        # Rows of an upstream model newer than ``name``'s mark, days before it pruned.
        df = wh.read(source)
        return above_mark(df, marks[name], partition_column=PARTITION_COLUMN).drop(PARTITION_COLUMN)

    for name, table in STAGING.items():
        results[name] = merge_model(wh, name, W.cleaned(newer(f"src_{table}", name)))
    results["dim_customer"] = merge_model(wh, "dim_customer", W.dim_customer(newer("stg_customer", "dim_customer")))
    # The marts are due from here until both are merged.  If a run stops in between, the next
    # one finds this table and recomputes them whole, though it sees no new fact rows.
    overdue = wh.exists(MARTS_DUE)
    wh.create_empty(MARTS_DUE, T.StructType([T.StructField("due", T.BooleanType())]))
    results["dim_driver"] = merge_model(
        wh, "dim_driver", W.dim_driver(newer("stg_driver", "dim_driver"), model_frame(wh, "stg_vehicle"))
    )
    results["fact_rides"] = merge_model(
        wh,
        "fact_rides",
        W.fact_rides(newer("stg_ride", "fact_rides"), model_frame(wh, "dim_customer"), model_frame(wh, "dim_driver")),
    )
    # A customer-day group depends only on the fact rows of its day, and the
    # fact changed only in the days its merge rewrote: recomputing those days
    # gives exactly the rows a recompute over the whole fact would merge.
    days = sorted(set(results["fact_rides"].partitions_rewritten) | set(results["fact_rides"].partitions_dropped))
    if days or overdue:
        fact = wh.read("fact_rides")
        touched = (fact if overdue else fact.where(F.col(PARTITION_COLUMN).isin(days))).drop(PARTITION_COLUMN)
        results["mart_customer_daily"] = merge_model(wh, "mart_customer_daily", W.mart_customer_daily(touched))
    else:
        results["mart_customer_daily"] = MergeResult("mart_customer_daily", skipped_empty=True)
    if overdue or _changed(results["fact_rides"]) or _changed(results["dim_driver"]):
        results["mart_driver_loyalty"] = merge_model(
            wh, "mart_driver_loyalty", W.loyalty_of_totals(model_frame(wh, "dim_driver"), refresh_driver_months(wh, None if overdue else days))
        )
    else:
        results["mart_driver_loyalty"] = MergeResult("mart_driver_loyalty", skipped_empty=True)
    wh.drop(MARTS_DUE)
    return results


def row_counts_frame(wh: Warehouse, counts: dict[str, int]) -> DataFrame:
    rows = [(name, int(n)) for name, n in counts.items()]
    return wh.spark.createDataFrame(rows, "model string, row_count bigint")


def model_names() -> list[str]:
    return [m.name for m in MODELS]


def mart_totals(wh: Warehouse) -> DataFrame:
    """Grand totals of both marts, one row per mart."""
    def totals(name: str) -> DataFrame:
        return wh.read(name).agg(
            F.lit(name).alias("mart"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("no_of_rides").cast("bigint").alias("no_of_rides"),
            F.sum("total_ride_duration_min").cast("bigint").alias("total_ride_duration_min"),
            F.sum("total_fare").cast("decimal(38,2)").alias("total_fare"),
            F.sum("total_distance_km").cast("decimal(38,2)").alias("total_distance_km"),
        )
    return totals("mart_customer_daily").unionByName(totals("mart_driver_loyalty"))
