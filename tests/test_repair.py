"""Backfills against the daily loads they stand for, and repairs against a full refresh."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewell.jobs import refresh as R
from ridewell.jobs import warehouse
from ridewell.jobs.replication import  replicate_day
from ridewell.operators.resolve import resolved, resolved_apart
from ridewell.operators.sync import differing_partitions, sync_table
from ridewell.plans import warehouse as W
from ridewell.plans.replay import daily_loads
from ridewell.sources.warehouse import Warehouse, with_created_date


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=str)


def models_of(wh):
    return {name: rows_of(R.model_frame(wh, name)) for name in R.model_names()}


def test_a_new_vehicle_type_leaves_no_old_row(spark):
    wh = Warehouse.create_new(spark, "loyalty")
    columns = "driver_id long, driver_name string, phone_number string, email string, vehicle_type string"
    fact = spark.createDataFrame([], "ride_id long, driver_id long, ride_start_time timestamp_ntz, ride_end_time timestamp_ntz, fare decimal(10,2), distance_km decimal(5,2)")
    for kinds in ([None, "Motorcycle"], ["Car"]):
        drivers = spark.createDataFrame([(1, "A B", "1", "a@b", kind) for kind in kinds] + [(2, "C D", "2", "c@d", None)], columns)
        R.merge_model(wh, "mart_driver_loyalty", W.mart_driver_loyalty(drivers, fact))
    assert sorted((r.driver_id, r.vehicle_type) for r in wh.read("mart_driver_loyalty").collect()) == [(1, "Car"), (2, None)]


def test_only_days_that_differ_are_rewritten(spark):
    wh = Warehouse.create_new(spark, "sync")
    rows = [(1, None, "a", dt.datetime(2024, 1, 1)), (1, None, "a", dt.datetime(2024, 1, 1)), (2, "a", None, dt.datetime(2024, 1, 2)), (3, "b", "c", dt.datetime(2024, 1, 3))]

    def table(rows):
        return with_created_date(spark.createDataFrame(rows, "id long, x string, y string, created_at timestamp_ntz"))

    wh.create("t", table(rows), "created_date")
    assert sync_table(wh, "t", table(reversed(rows)), "created_date") == []
    wanted = [rows[0], (2, None, "a", dt.datetime(2024, 1, 2)), (4, None, None, dt.datetime(2024, 1, 4)), rows[1]]
    assert differing_partitions(wh.read("t"), table(wanted), "created_date") == [dt.date(2024, 1, d) for d in (2, 3, 4)]
    assert sync_table(wh, "t", table(wanted), "created_date") == [dt.date(2024, 1, d) for d in (2, 3, 4)]
    assert rows_of(wh.read("t")) == rows_of(table(wanted)) and len(wh.partition_values("t", "created_date")) == 3
    assert sync_table(wh, "t", table([]), "created_date") and wh.row_count("t") == 0


def test_loads_are_resolved_in_one_pass(spark):
    # Made-up customers: 1 is copied, 2 differs within a day, 3 comes again on another day.
    rows = [(1, "a", 1), (1, "a", 1), (2, "b", 1), (2, "c", 1), (3, "d", 1), (3, "e", 2)]
    text = ", ".join(f"({key}L, '{name}', timestamp_ntz'2024-03-0{day} 05:00:00')" for key, name, day in rows)
    passes = []
    loads = daily_loads(
        spark.sql(f"SELECT * FROM VALUES {text} AS t(cust_id, name, created_at)"), "cust_id", dt.date(2024, 3, 1), dt.date(2024, 3, 2),
        lambda found: passes.append(found) or found.localCheckpoint(),
    )
    assert sorted((r.cust_id, r.name) for r in loads.rows.collect()) == [(1, "a"), (3, "d"), (3, "e")]
    assert sorted((r.cust_id, r.name) for r in loads.quarantined_rows().collect()) == [(2, "b"), (2, "c")]
    assert len(passes) == 1


def test_sync_works_out_its_rows_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        worked_out.add(1)
        return value

    wh = Warehouse.create_new(spark, "once")
    days = spark.range(6).withColumn("day", F.expr("date '2024-01-01' + cast(id % 3 as int)"))
    wh.create("t", days.withColumn("id", F.col("id") + 1), "day")
    assert len(sync_table(wh, "t", days.withColumn("id", counted("id")), "day")) == 3
    assert worked_out.value == 6 and rows_of(wh.read("t")) == rows_of(days)


def test_tables_stay_well_compressed(spark):
    wh = Warehouse.create_new(spark, "codec")
    rows = spark.range(4).withColumn("day", F.lit("2024-01-01").cast("date"))
    wh.create("t", rows, "day")
    wh.overwrite_partitions("t", rows)
    wh.append("t", rows)
    assert all(".zstd." in file for file in wh.read("t").inputFiles()) and wh.row_count("t") == 8


def test_other_types_need_no_new_layout(spark, monkeypatch):
    wh = Warehouse.create_new(spark, "types")
    rows = spark.range(6).withColumn("day", F.expr("date '2024-01-01' + cast(id % 3 as int)"))
    wh.create("t", rows, "day")
    monkeypatch.setattr("ridewell.sources.warehouse.rebalanced", lambda *_: pytest.fail("rows are laid out by day already"))
    wh.change_types("t", {"id": T.StringType()})
    assert rows_of(wh.read("t")) == rows_of(rows.withColumn("id", F.col("id").cast("string")))


def test_rows_of_single_keys_are_not_shuffled(spark):
    # Made-up customers: 1 is copied, 2 has two versions, null is copied, the others come once.
    text = "(1L, 'a'), (1L, 'a'), (2L, 'b'), (2L, 'c'), (3L, null), (4L, 'd'), (null, 'e'), (null, 'e')"
    wh, rows = Warehouse.create_new(spark, "apart"), spark.sql(f"SELECT * FROM VALUES {text} AS t(cust_id, name)")
    with resolved_apart(wh, rows, "cust_id") as got:
        assert got.columns == rows.columns and rows_of(got) == rows_of(resolved(rows, "cust_id"))
    single = rows.where("cust_id > 2")
    with resolved_apart(wh, single, "cust_id") as got:
        assert rows_of(got) == rows_of(single)
        assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()


def test_a_table_that_changes_throughout_is_not_copied(spark, monkeypatch):
    wh = Warehouse.create_new(spark, "swap")
    days = spark.range(6).withColumn("day", F.expr("date '2024-01-01' + cast(id % 3 as int)"))
    wh.create("t", days, "day")
    moved = days.withColumns({"id": F.col("id") + 7, "day": F.date_add("day", 1)})
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "overwrite_partitions", lambda *_, **__: pytest.fail("all rows are written already"))
        assert len(sync_table(wh, "t", moved, "day")) == 4
    assert rows_of(wh.read("t")) == rows_of(moved) and len(wh.partitions("t")) == 3
    assert len(sync_table(wh, "t", moved.where("id > 7"), "day")) == 1
    assert rows_of(wh.read("t")) == rows_of(moved.where("id > 7"))
    assert [t.name for t in spark.catalog.listTables(wh.database)] == ["t"]
