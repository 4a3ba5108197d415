"""Loading raw extracts into operational tables that keep their declared constraints."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewell.config import MAX_EMAIL, MAX_NAME, MAX_PHONE, MAX_STATUS, MAX_VEHICLE_TYPE, PARTITION_COLUMN
from ridewell.operators.constraints import accepted_values, slot
from ridewell.sources.tables import Sources
from ridewell.sources.warehouse import Warehouse, with_created_date


@dataclass(frozen=True)
class Constraints:
    """What a table declares: required columns, greatest lengths, unique columns and parents with their reasons."""

    unique: dict[str, str]
    lengths: dict[str, int]
    required: tuple[str, ...] = ()
    parents: dict[str, tuple[str, str]] = field(default_factory=dict)


PERSON = {"name": MAX_NAME, "phone_number": MAX_PHONE, "email": MAX_EMAIL}
#: The tables in the order in which they are loaded, parents first.
CONSTRAINTS = {
    "riders": Constraints({"cust_id": "duplicate_key", "email": "duplicate_email"}, PERSON, ("phone_number",)),
    "drivers": Constraints({"driver_id": "duplicate_key", "email": "duplicate_email"}, PERSON, ("phone_number",)),
    "vehicles": Constraints(
        {"vehicle_id": "duplicate_key", "license_plate": "duplicate_plate"}, {"vehicle_type": MAX_VEHICLE_TYPE},
        parents={"driver_id": ("drivers", "missing_driver")},
    ),
    "rides": Constraints(
        {"ride_id": "duplicate_key"}, {"ride_status": MAX_STATUS},
        parents={"cust_id": ("riders", "missing_customer"), "driver_id": ("drivers", "missing_driver")},
    ),
}


def with_reasons(wh: Warehouse, rows: DataFrame, constraints: Constraints) -> DataFrame:
    """``rows`` with the ``reasons`` against each that do not depend on other rows of its table."""
    columns = rows.columns
    reasons = [F.when(F.col(c).isNull(), "null_required") for c in constraints.required]
    reasons += [F.when(F.char_length(c) > n, "too_long") for c, n in constraints.lengths.items()]
    for column, (parent, reason) in constraints.parents.items():
        known = wh.read(parent).select(F.col(column), F.lit(True).alias(f"has_{column}"))
        rows = rows.join(known, column, "left")
        reasons.append(F.when(F.col(f"has_{column}").isNull(), reason))
    return rows.select(*columns, F.array_compact(F.array(*reasons)).alias("reasons"))


def load_constrained(wh: Warehouse, source: DataFrame, table: str, constraints: Constraints) -> DataFrame:
    """Insert the distinct rows of ``source`` by created_at, key and all other columns, in that order.

    Accepted rows become ``table``, the others ``rejected_<table>`` with their reasons.  Parents
    must be loaded already.  Returns every row's key, version, verdict and reasons.
    """
    scratch = []

    def write(df: DataFrame) -> DataFrame:
        scratch.append(wh.stage(df, table))
        return wh.read(scratch[-1])

    key, *others = source.columns
    order = ["created_at", key, *(c for c in others if c != "created_at")]
    if list(constraints.unique) == [key]:
        # Rows compete only with those of their own key, so they need no order across the table.
        turn = Window.partitionBy(key).orderBy(*order)
        free = F.size("reasons") == 0
        taken = F.coalesce(F.max(free).over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
        rows = with_reasons(wh, source.distinct(), constraints).select("*", F.row_number().over(turn).cast("long").alias("version"), taken.alias("taken"))
        again = F.when(F.col("taken"), F.array(F.lit(constraints.unique[key]))).otherwise(F.array().cast("array<string>"))
        checked = write(rows.withColumn("reasons", F.array_sort(F.array_distinct(F.concat("reasons", again)))).drop("taken"))
        version = F.col("version")
    else:
        # Ranges of rows in order; the id holds the range above and the place in it below.
        rows = source.distinct().repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
        checked = write(with_reasons(wh, rows, constraints))
        unique = list(constraints.unique)
        taken = accepted_values(checked.where(F.size("reasons") == 0), unique, write)
        for i, (column, reason) in enumerate(constraints.unique.items()):
            held = taken.where(F.col("slot.column") == i).select(F.col("slot.value").alias("held"), F.col("place").alias("held_by"))
            again = F.when(F.col("held_by") < F.col("place"), F.array(F.lit(reason))).otherwise(F.array().cast("array<string>"))
            checked = checked.join(held, slot(i, column)["value"] == F.col("held"), "left")
            checked = checked.withColumn("reasons", F.concat("reasons", again)).drop("held", "held_by")
        checked = write(checked.withColumn("reasons", F.array_sort(F.array_distinct("reasons"))))
        version = F.row_number().over(Window.partitionBy(key).orderBy("place")).cast("long")

    wh.create(table, with_created_date(checked.where(F.size("reasons") == 0).select(*source.columns)), PARTITION_COLUMN)
    wh.create(f"rejected_{table}", checked.where(F.size("reasons") > 0).select(*source.columns, "reasons"))
    wh.create(f"checked_{table}", checked.select(
        F.lit(table).alias("table_name"), F.col(key).alias("row_key"), version.alias("version"), (F.size("reasons") == 0).alias("accepted"), "reasons"
    ))
    for name in scratch:
        wh.drop(name)
    return wh.read(f"checked_{table}")


def load_constrained_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all four extracts under their constraints; returns the verdict on every distinct row."""
    s, wh = Sources(spark, source_dir), Warehouse.create_new(spark, "operational")
    verdicts = [load_constrained(wh, s.table(table), table, constraints) for table, constraints in CONSTRAINTS.items()]
    found = verdicts[0]
    for more in verdicts[1:]:
        found = found.union(more)
    return found
