"""Stopped and repeated runs end in the same tables as one clean run; time zones change nothing."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from ridewell.functions.columns import duration_minutes, format_local
from ridewell.jobs import audits
from ridewell.jobs import refresh as R
from ridewell.jobs.replication import full_load, land_before, quarantine_name, replicate_day
from ridewell.operators.marks import above_mark
from ridewell.operators.merge import upsert
from ridewell.session import session_conf
from ridewell.sources.tables import Sources
from ridewell.sources.warehouse import Warehouse
from ridewell.streaming import rides as SR


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("partition", [None, "k"])
def test_failed_write_leaves_the_table(spark, partition):
    wh = Warehouse.create_new(spark, "t")
    wh.create("held", spark.range(5).selectExpr("id", "id % 2 AS k"), partition)
    before = rows(wh.read("held"))
    broken = spark.range(9).selectExpr("id", "CAST(IF(id = 7, raise_error('disk full'), id) AS BIGINT) AS k")
    with pytest.raises(Exception, match="disk full"):
        wh.replace("held", broken, partition)
    assert rows(wh.read("held")) == before
    wh.replace("held", wh.read("held").where("id > 2"), partition)
    assert rows(wh.read("held")) == [r for r in before if r[0] > 2]


def test_failed_swap_restores_the_table(spark, monkeypatch):
    wh = Warehouse.create_new(spark, "t")
    wh.create("held", spark.range(3).selectExpr("id", "id AS v"))
    rename = Warehouse._rename

    def fails_once(self, table, name):
        if table.startswith("scratch"):
            raise OSError("disk full")
        rename(self, table, name)

    monkeypatch.setattr(Warehouse, "_rename", fails_once)
    with pytest.raises(OSError):
        upsert(wh, "held", spark.range(1).selectExpr("id", "9L AS v"), ["id"])
    assert rows(wh.read("held")) == [(0, 0), (1, 1), (2, 2)]


def test_rerun_keeps_quarantined_rows_once(spark, odd):
    wh = Warehouse.create_new(spark, "t")
    source = Sources(spark, odd).rides
    full_load(wh, source, "rides")
    before = rows(wh.read(quarantine_name("rides")))
    full_load(wh, source, "rides")
    assert before and rows(wh.read(quarantine_name("rides"))) == before


def test_marts_catch_up_and_a_ride_keeps_one_fact_row(spark, odd, monkeypatch):
    s, wh, day = Sources(spark, odd), Warehouse.create_new(spark, "t"), dt.date(2024, 4, 15)
    for t in ("riders", "drivers", "vehicles", "rides"):
        land_before(wh, s.table(t), t, day)
    R.refresh_full(wh, count=False)
    for t in ("riders", "drivers", "vehicles", "rides"):
        replicate_day(wh, s.table(t), t, day)
    # A ride of that day lands again, later and with another driver.
    ride = wh.read("src_rides").where(F.col("created_date") == F.lit(day)).orderBy("ride_id").limit(1)
    other = wh.read("stg_driver").where("driver_id > 1").agg(F.min("driver_id")).first()[0]
    again = ride.withColumns({"driver_id": F.lit(other), "created_at": F.lit("2024-04-15 23:59:59").cast("timestamp_ntz")})
    merge = R.merge_model

    def stops(wh, name, df):
        if name.startswith("mart"):
            raise RuntimeError("stopped")
        return merge(wh, name, df)

    R.refresh_incremental(wh)
    upsert(wh, "src_rides", spark.createDataFrame(again.collect(), again.schema), ["ride_id"], partition_column="created_date")
    monkeypatch.setattr(R, "merge_model", stops)
    with pytest.raises(RuntimeError):
        R.refresh_incremental(wh)
    monkeypatch.setattr(R, "merge_model", merge)
    R.refresh_incremental(wh)
    fact = R.model_frame(wh, "fact_rides")
    assert {r.driver_id for r in fact.where(F.col("ride_id") == again.first().ride_id).collect()} == {other}
    assert rows(wh.read("mart_driver_loyalty")) == rows(R.W.mart_driver_loyalty(R.model_frame(wh, "dim_driver"), fact))


def test_replayed_batch_removes_a_ride_noted_as_ambiguous(spark, odd, monkeypatch):
    ride = Sources(spark, odd).rides.limit(1)
    one, two = ride.withColumn("fare", F.lit(1).cast("decimal(10,2)")), ride.withColumn("fare", F.lit(2).cast("decimal(10,2)"))
    wh = Warehouse.create_new(spark, "t")
    landing = SR.RideLanding(wh)
    days = landing.merge(one)

    def stops(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(SR, "delete_keys", stops)
        landing.merge(two)
    assert landing.merge(two) == days
    assert landing.merge(two) == days, "totals of the day are due again if the run stopped before them"
    assert wh.read("src_rides").count() == 0


def test_results_do_not_depend_on_time_zones(spark, monkeypatch):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 01:50:00' AS a, TIMESTAMP_NTZ'2024-03-10 02:30:00.5' AS b")
    with session_conf(spark, spark__sql__session__timeZone="America/New_York"), monkeypatch.context() as m:
        m.setenv("TZ", "America/New_York")
        time.tzset()
        got = df.select(duration_minutes("a", "b"), duration_minutes("b", "a"), format_local("b")).first()
        kept = above_mark(df, dt.datetime(2024, 3, 10, 1, 49, 59), "a").count(), above_mark(df, dt.datetime(2024, 3, 10, 1, 50), "a").count()
    time.tzset()
    assert tuple(got) == (40, -40, "2024-03-10 02:30:00") and kept == (1, 0)


def test_every_distinct_rider_is_compared(spark, odd):
    riders = Sources(spark, odd).riders.distinct().where("name IS NOT NULL AND email IS NOT NULL")
    assert audits.email_name_consistency(spark, odd).count() == riders.count()
