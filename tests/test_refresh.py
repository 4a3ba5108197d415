"""Incremental refresh: one day merged on top of earlier days equals a full build for in-order data."""

import datetime as dt

from pyspark.sql import functions as F

from ridewell.jobs import refresh as R
from ridewell.jobs.replication import land_before, replicate_day
from ridewell.operators.merge import upsert
from ridewell.plans import warehouse as W
from ridewell.sources import warehouse
from ridewell.sources.tables import Sources, as_timestamp
from ridewell.sources.warehouse import Warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_incremental_day_matches_rebuild_where_rows_arrive_in_order(spark, odd):
    s = Sources(spark, odd)
    day = dt.date(2024, 4, 15)
    # Without people and vehicles of the day itself, its rides see the dimensions that a full build sees.
    source = {t: s.table(t).where(F.col("created_at") < as_timestamp(day)) for t in ("riders", "drivers", "vehicles")}
    source["rides"] = s.rides.where(F.col("created_at") < as_timestamp(day + dt.timedelta(days=1)))
    wh = Warehouse.create_new(spark, "t")
    for t, rows in source.items():
        land_before(wh, rows, t, day)
    R.refresh_full(wh, count=False)
    for t, rows in source.items():
        replicate_day(wh, rows, t, day)
    results = R.refresh_incremental(wh)
    assert results["fact_rides"].partitions_rewritten == [day]
    full = W.build_all(*source.values())
    assert _rows(R.model_frame(wh, "fact_rides")) == _rows(full["fact_rides"])
    assert _rows(R.model_frame(wh, "mart_customer_daily")) == _rows(full["mart_customer_daily"])
    assert _rows(wh.read("mart_driver_loyalty")) == _rows(
        W.mart_driver_loyalty(R.model_frame(wh, "dim_driver"), R.model_frame(wh, "fact_rides"))
    )
    assert _rows(R.model_frame(wh, "mart_customer_daily")) == _rows(W.mart_customer_daily(R.model_frame(wh, "fact_rides")))


def test_rerun_changes_nothing(spark, odd):
    s = Sources(spark, odd)
    day = dt.date(2024, 5, 2)
    wh = Warehouse.create_new(spark, "t")
    for t in ("riders", "drivers", "vehicles", "rides"):
        land_before(wh, s.table(t), t, day)
    R.refresh_full(wh, count=False)
    for t in ("riders", "drivers", "vehicles", "rides"):
        replicate_day(wh, s.table(t), t, day)
    R.refresh_incremental(wh)
    before = {m: _rows(wh.read(m)) for m in R.model_names()}
    again = R.refresh_incremental(wh)
    assert all(r.skipped_empty for name, r in again.items() if name not in ("mart_customer_daily", "mart_driver_loyalty"))
    assert {m: _rows(wh.read(m)) for m in R.model_names()} == before


def test_merged_days_are_shuffled_once(spark, monkeypatch):
    wh, rows = Warehouse.create_new(spark, "t"), spark.range(20).selectExpr("id", "date_add(DATE'2024-04-01', int(id % 4)) AS day", "id AS v")
    upsert(wh, "held", rows, "id", partition_column="day", check_unique=False)
    spread, written = warehouse.rebalanced, []
    monkeypatch.setattr(warehouse, "rebalanced", lambda df, column: written.append(column) or spread(df, column))
    with wh.staged(rows.where("day < '2024-04-03'").withColumn("v", F.col("v") + 100), "batch") as batch:
        result = upsert(wh, "held", batch, "id", partition_column="day", check_unique=False, staged=True)
    assert written == ["day"]
    assert (result.updated, result.inserted) == (10, 0)
    assert sorted(r.v for r in wh.read("held").collect()) == sorted(i + 100 * (i % 4 < 2) for i in range(20))
