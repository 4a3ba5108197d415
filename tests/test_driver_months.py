"""The loyalty mart from totals by month, against a recompute over the whole fact."""

import datetime as dt

from pyspark.sql import functions as F

from ridewell.config import PARTITION_COLUMN
from ridewell.jobs import refresh as R
from ridewell.operators.merge import near_keys, upsert
from ridewell.plans import warehouse as W
from ridewell.sources.tables import Sources
from ridewell.sources.warehouse import Warehouse, with_created_date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_totals_follow_moved_changed_and_removed_rides(spark, odd):
    s = Sources(spark, odd)
    wh = Warehouse.create_new(spark, "t")
    R.refresh_full(wh, {t: s.table(t) for t in ("riders", "drivers", "vehicles", "rides")}, count=False)
    fact, drivers = wh.read("fact_rides"), R.model_frame(wh, "dim_driver")
    assert rows(wh.read("mart_driver_loyalty")) == rows(W.mart_driver_loyalty(drivers, fact))
    ids = [r.ride_id for r in fact.where("driver_id IS NOT NULL").select("ride_id").distinct().orderBy("ride_id").limit(40).collect()]
    changed = R.model_frame(wh, "fact_rides").where(F.col("ride_id").isin(ids)).dropDuplicates(["ride_id"])
    # Half of the rides lose their fare, the others move to another month.
    changed = changed.withColumn("fare", F.when(F.col("ride_id") % 2 == 0, F.col("fare"))).withColumn(
        "created_at", F.when(F.col("ride_id") % 2 == 0, F.lit(dt.datetime(2024, 8, 3)).cast("timestamp_ntz")).otherwise(F.col("created_at"))
    )
    found = upsert(wh, "fact_rides", with_created_date(changed), ["ride_id"], partition_column=PARTITION_COLUMN)
    totals = R.refresh_driver_months(wh, found.partitions_rewritten + found.partitions_dropped)
    assert dt.date(2024, 8, 1) in wh.partition_values(R.DRIVER_MONTHS, "month")
    assert rows(W.loyalty_of_totals(drivers, totals)) == rows(W.mart_driver_loyalty(drivers, wh.read("fact_rides")))


def test_only_the_months_of_changed_days_are_read(spark, odd):
    wh = Warehouse.create_new(spark, "t")
    wh.create("rides", with_created_date(Sources(spark, odd).rides), PARTITION_COLUMN)
    month = F.trunc(PARTITION_COLUMN, "month").alias("month")
    plan = wh.read("rides").select("*", month).groupBy("driver_id", "month").count().where(F.col("month").isin(dt.date(2024, 4, 1)))
    scan = next(line for line in plan._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "trunc(created_date" in scan.split("PartitionFilters")[1]


def test_merges_scan_the_range_of_their_keys(spark, tmp_path):
    table = spark.range(1000).withColumn("id", F.when(F.col("id") > 0, F.col("id")))
    table.write.parquet(f"{tmp_path}/t")
    near = near_keys(spark.read.parquet(f"{tmp_path}/t"), "id", 20, 29)
    assert sorted(r.id or 0 for r in near.collect()) == [0, *range(20, 30)]
    assert "GreaterThanOrEqual(id,20)" in near._jdf.queryExecution().executedPlan().toString()
    assert near_keys(table, "id", None, None).count() == 1000
