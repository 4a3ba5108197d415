"""Replication and merges: DuckDB statements, golden merge cases and rerun properties."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewell.config import SPEC_BY_NAME, holds
from ridewell.jobs import replication as jobs
from ridewell.jobs import warehouse as wjobs
from ridewell.jobs.replication import land_changing, land_declared, replicate_listed_tables
from ridewell.operators.merge import MergeError, merge_frames, upsert
from ridewell.plans.sql import reference_sql
from ridewell.sources.tables import Sources
from ridewell.sources.warehouse import Warehouse


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            p = os.path.join(root, n)
            out[p] = os.path.getmtime(p)
    return out


def _location(wh, table):
    return wh.spark.sql(f"DESCRIBE TABLE EXTENDED {wh.fqn(table)}").where("col_name = 'Location'").first()[1].replace("file:", "")


def test_rerun_changes_nothing_and_other_days_keep_files(spark, odd):
    wh = Warehouse.create_new(spark, "t")
    rides = Sources(spark, odd).rides
    jobs.replicate_day(wh, rides, "rides", "2024-04-14")
    first = jobs.replicate_day(wh, rides, "rides", "2024-04-15")
    before = sorted(wh.read("src_rides").collect())
    files = _files(_location(wh, "src_rides") + "/created_date=2024-04-14")
    again = jobs.replicate_day(wh, rides, "rides", "2024-04-15")
    assert sorted(wh.read("src_rides").collect()) == before
    assert again.inserted == 0 and again.updated == first.batch_rows
    assert _files(_location(wh, "src_rides") + "/created_date=2024-04-14") == files
    assert wh.exists("quarantine_rides") == (first.quarantined > 0)


def test_empty_batch_leaves_target_untouched(spark, odd):
    wh = Warehouse.create_new(spark, "t")
    rides = Sources(spark, odd).rides
    jobs.replicate_day(wh, rides, "rides", "2024-04-15")
    files = _files(_location(wh, "src_rides"))
    r = jobs.replicate_day(wh, rides, "rides", "1999-01-01")
    assert r.batch_rows == 0
    assert _files(_location(wh, "src_rides")) == files


def _frame(spark, rows, schema="k long, v string"):
    return spark.createDataFrame(rows, schema)


def test_merge_golden_cases(spark):
    t = _frame(spark, [(1, "a"), (2, "b")])
    assert sorted(merge_frames(t, _frame(spark, [(2, "c"), (3, "d")]), ["k"]).collect()) == [(1, "a"), (2, "c"), (3, "d")]
    assert merge_frames(_frame(spark, [(1, "a")]), _frame(spark, [(1, None)]), ["k"]).collect() == [(1, None)]
    wide = _frame(spark, [(1, "a", "x")], "k long, v string, w string")
    got = sorted(merge_frames(wide, _frame(spark, [(1, "b"), (2, "c")]), ["k"]).collect(), key=lambda r: r[0])
    assert [tuple(r) for r in got] == [(1, "b", "x"), (2, "c", None)]
    nul = _frame(spark, [(None, dt.date(2024, 1, 1), 5)], "c long, d date, n long")
    got = merge_frames(nul, _frame(spark, [(None, dt.date(2024, 1, 1), 6)], "c long, d date, n long"), ["c", "d"], null_safe=True).collect()
    assert [tuple(r) for r in got] == [(None, dt.date(2024, 1, 1), 6)]
    act = _frame(spark, [("A", 1, False), ("A", 2, True)], "o string, v long, is_active boolean")
    got = merge_frames(act, _frame(spark, [("A", 3, True)], "o string, v long, is_active boolean"), ["o"], active_column="is_active")
    assert sorted(tuple(r) for r in got.collect()) == [("A", 1, False), ("A", 3, True)]
    none = _frame(spark, [("A", 1, False)], "o string, v long, is_active boolean")
    got = merge_frames(none, _frame(spark, [("A", 3, True)], "o string, v long, is_active boolean"), ["o"], active_column="is_active")
    assert sorted(tuple(r) for r in got.collect()) == [("A", 1, False), ("A", 3, True)]


def test_multiple_match_raises_and_keeps_target(spark):
    wh = Warehouse.create_new(spark, "t")
    upsert(wh, "t", _frame(spark, [(1, "a")]), ["k"])
    with pytest.raises(MergeError):
        upsert(wh, "t", _frame(spark, [(1, "b"), (1, "c")]), ["k"])
    assert [tuple(r) for r in wh.read("t").collect()] == [(1, "a")]


def test_key_changing_day_leaves_one_row_and_drops_empty_day(spark):
    wh = Warehouse.create_new(spark, "t")
    schema = "k long, v string, created_date date"
    upsert(wh, "t", _frame(spark, [(1, "a", dt.date(2024, 1, 1))], schema), ["k"], partition_column="created_date")
    r = upsert(wh, "t", _frame(spark, [(1, "a", dt.date(2024, 1, 3))], schema), ["k"], partition_column="created_date")
    assert [tuple(x) for x in wh.read("t").collect()] == [(1, "a", dt.date(2024, 1, 3))]
    assert r.partitions_dropped == [dt.date(2024, 1, 1)]
    assert wh.partition_values("t", "created_date") == [dt.date(2024, 1, 3)]


def test_mart_rerun_is_idempotent(spark, odd):
    df = wjobs.merge_customer_daily_rerun(spark, odd)
    keys = df.select("cust_id", "ride_date").distinct().count()
    assert keys == df.count()


def test_declared_types_make_the_landing_table(spark):
    text = spark.createDataFrame([("1", "2.5", "x", "true"), ("one", None, None, "maybe")], "id string, price string, note string, paid string")
    wh = Warehouse.create_new(spark, "t")
    declared = {"id": "BigSerial", "price": "NUMERIC", "note": "jsonb", "paid": "boolean"}
    landed = land_declared(spark, text, "orders", declared, wh)
    assert [t for _, t in landed.dtypes] == ["bigint", "decimal(38,9)", "string", "boolean"]
    assert sorted(map(tuple, landed.collect()), key=str) == [(1, Decimal("2.5"), "x", True), (None, None, None, None)]
    (failed,) = wh.read("orders_conform_failures").collect()
    assert (failed.id, failed.failed_columns) == ("one", ["id", "paid"])


def test_listed_table_that_fails_leaves_the_others(spark, odd, tmp_path):
    tables = tmp_path / "tables.yaml"
    tables.write_text("tables:\n- {name: absent, primary_key: id}\n- {name: riders, primary_key: cust_id, incremental_column: created_at}\n")
    wh = Warehouse.create_new(spark, "t")
    with pytest.raises(RuntimeError, match="absent"):
        replicate_listed_tables(spark, odd, str(tables), "2024-04-15", wh)
    assert wh.row_count("src_riders") > 0 and wh.partition_columns("src_riders") == []


def test_landing_table_follows_its_source(spark):
    # Made-up rides of one table whose columns change from batch to batch.
    wh, spec = Warehouse.create_new(spark, "changing"), SPEC_BY_NAME["rides"]

    def batch(day, *ids, **columns):
        rows = spark.createDataFrame([(i,) for i in ids], "ride_id long")
        return rows.select("ride_id", *(F.lit(v).cast(kind).alias(c) for c, (v, kind) in columns.items()), F.lit(f"2024-01-0{day} 05:00:00").cast("timestamp_ntz").alias("created_at"))

    assert land_changing(wh, batch(1, 1, 2, fare=("1.25", "decimal(10,2)")), spec, "a")
    assert land_changing(wh, batch(2, 3, fare=("2.50", "decimal(10,2)"), seats=(4, "int")), spec, "b")
    assert land_changing(wh, batch(3, 2, 4, fare=("3.1234", "decimal(14,4)"), seats=(5, "bigint")), spec, "c")
    before = wh.read("src_rides").schema, sorted(wh.read("src_rides").inputFiles())
    assert not land_changing(wh, batch(4, 5, fare=(3, "bigint"), seats=(5, "int"), extra=("x", "string")), spec, "d")
    assert before == (wh.read("src_rides").schema, sorted(wh.read("src_rides").inputFiles()))
    assert sorted((r.column_name, r.reason) for r in wh.read("refused_batches").collect()) == [
        ("fare", "bigint cannot hold every decimal(14,4)"), ("seats", "int cannot hold every bigint")
    ]
    rows = sorted((r.ride_id, str(r.fare), r.seats, r.created_date.day) for r in wh.read("src_rides").collect())
    assert rows == [(1, "1.2500", None, 1), (2, "3.1234", 5, 3), (3, "2.5000", 4, 2), (4, "3.1234", 5, 3)]


def test_types_that_hold_others():
    pairs = {("bigint", "int"): True, ("int", "bigint"): False, ("decimal(20,0)", "bigint"): True, ("decimal(18,0)", "bigint"): False,
             ("bigint", "decimal(18,0)"): True, ("bigint", "decimal(19,0)"): False, ("decimal(10,4)", "decimal(10,2)"): False,
             ("decimal(12,4)", "decimal(10,2)"): True, ("string", "int"): False, ("double", "float"): True, ("date", "date"): True}
    for (a, b), want in pairs.items():
        assert holds(parsed(a), parsed(b)) == want, (a, b)


def parsed(name):
    return T.StructType.fromDDL(f"x {name}")["x"].dataType
