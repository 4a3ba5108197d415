"""Constraint checks that split a batch into accepted and rejected rows.

Each rejected row carries the sorted list of reasons.  Accepted plus rejected
rows always equal the (distinct) batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewell.config import MAX_STATUS

RIDE_REQUIRED = ("cust_id", "driver_id", "start_time", "end_time", "ride_status", "created_at")


def validate_rides(batch: DataFrame, existing: DataFrame, riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Distinct batch rides with ``accepted`` and sorted ``reasons``.

    Reasons: null_required, too_long (status over the declared length),
    duplicate_key (id already stored, or shared by different batch rows),
    missing_customer and missing_driver (parent absent).  Parent and key checks
    are semi/anti joins, which adaptive execution broadcasts when the other
    side measures small.
    """
    d = batch.distinct()
    cols = d.columns
    dup_in_batch = d.groupBy("ride_id").agg(F.count(F.lit(1)).alias("_v")).where(F.col("_v") > 1).select("ride_id")
    stored = existing.select("ride_id").distinct()
    custs = riders.select("cust_id").distinct().withColumn("_has_c", F.lit(True))
    drvs = drivers.select("driver_id").distinct().withColumn("_has_d", F.lit(True))
    flagged = (
        d.join(dup_in_batch.withColumn("_dup_b", F.lit(True)), "ride_id", "left")
        .join(stored.withColumn("_dup_s", F.lit(True)), "ride_id", "left")
        .join(custs, "cust_id", "left")
        .join(drvs, "driver_id", "left")
    )
    reasons: list[Column] = [
        F.when(F.greatest(*[F.col(c).isNull() for c in RIDE_REQUIRED]), F.lit("null_required")),
        F.when(F.coalesce(F.char_length("ride_status") > MAX_STATUS, F.lit(False)), F.lit("too_long")),
        F.when(F.col("_dup_b").isNotNull() | F.col("_dup_s").isNotNull(), F.lit("duplicate_key")),
        F.when(F.col("cust_id").isNotNull() & F.col("_has_c").isNull(), F.lit("missing_customer")),
        F.when(F.col("driver_id").isNotNull() & F.col("_has_d").isNull(), F.lit("missing_driver")),
    ]
    found = F.array_sort(F.filter(F.array(*reasons), lambda r: r.isNotNull()))
    return flagged.select(*cols, (F.size(found) == 0).alias("accepted"), found.alias("reasons"))


def conform_by_name(df: DataFrame, types: dict[str, str], default: str = "string") -> tuple[DataFrame, DataFrame]:
    """Cast each column to the type its name maps to; report rows where a value did not convert.

    Returns (conformed rows, failures) where failures lists the row's columns
    as text plus ``failed_columns``.  A value that does not convert becomes null.
    """
    casts = {c: F.col(c).try_cast(types.get(c, default)) for c in df.columns}
    failed = F.filter(
        F.array(*[F.when(F.col(c).isNotNull() & casts[c].isNull(), F.lit(c)) for c in df.columns]),
        lambda x: x.isNotNull(),
    )
    conformed = df.select(*[casts[c].alias(c) for c in df.columns])
    failures = df.withColumn("failed_columns", failed).where(F.size("failed_columns") > 0)
    return conformed, failures
