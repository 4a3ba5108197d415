"""Linked accounts against a union-find, and stripped contacts against plain filters."""

import re

import pytest
from pyspark.sql import functions as F

from ridewell.jobs import customers
from ridewell.jobs import refresh as R
from ridewell.jobs.replication import full_load
from ridewell.sources.tables import Sources
from ridewell.sources.warehouse import Warehouse


def grouped(rows):
    """cust_id, smallest of its group and size of the group, by union-find."""
    top, seen = {}, {}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for cust_id, phone, email in rows:
        top.setdefault(cust_id, cust_id)
        for value in (("e", (email or "").lower()), ("p", re.sub(r"[ \t\n\f\r()\-]", "", phone or ""))):
            if value[1]:
                a, b = find(cust_id), find(seen.setdefault(value, cust_id))
                top[max(a, b)] = min(a, b)
    groups = {c: find(c) for c in top}
    sizes = list(groups.values())
    return {(c, g, sizes.count(g)) for c, g in groups.items()}


def test_accounts_of_the_tables(spark, odd):
    got = customers.link_customer_accounts(spark, odd)
    want = grouped(Sources(spark, odd).riders.select("cust_id", "phone_number", "email").collect())
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert any(n > 1 for _, _, n in want)


def test_long_chains_and_common_values(spark):
    # Made-up accounts: a chain in which each shares its email with one neighbour and its phone with the other,
    # three hundred with one phone number, and some with nothing to share.
    chain = [(1000 - i, f"{i // 2}-1", f"M{(i + 1) // 2}@x") for i in range(200)]
    common = [(5000 + i, "(08) 00", f"{i}@y") for i in range(300)]
    alone = [(7001, None, None), (7002, "", ""), (7003, " - ", None), (7004, "", ""), (7005, "1@x", None), (7006, None, "1@X"), (7005, "1@x", "own")]
    rows = chain + common + alone
    riders = spark.createDataFrame(rows, "cust_id long, phone_number string, email string")
    wh = Warehouse.create_new(spark, "accounts")
    assert {tuple(r) for r in customers.group_accounts(wh, riders).collect()} == grouped(rows)
    assert [t.name for t in spark.catalog.listTables(wh.database)] == ["customer_groups"]
    assert customers.group_accounts(wh, riders.limit(0)).count() == 0


def test_links_hold_ids_of_shared_values_only(spark):
    # Made-up accounts: three with one email, two with one phone number.
    rows = [(3, None, "a@x"), (1, "1", "A@x"), (2, "1", "a@X"), (4, "2", "b@x")]
    riders = spark.createDataFrame(rows, "cust_id long, phone_number string, email string")
    links = customers.account_links(riders, lambda df: df)
    assert sorted(map(tuple, links.collect())) == [(2, 1), (2, 1), (3, 1)]


def test_contacts_go_in_one_write(spark, monkeypatch):
    # Made-up customers on three days, of which the last holds none that is to go.
    wh = Warehouse.create_new(spark, "blank")
    rows = [(1, "A", "x", 1), (2, "B", "y", 1), (1, "A", None, 2), (None, "C", "z", 2), (3, "D", "v", 3)]
    wh.create("people", spark.createDataFrame(rows, "cust_id long, name string, note string, day int"), "day")
    monkeypatch.setattr(Warehouse, "stage", None)  # no scratch table is written
    gone = spark.createDataFrame([(1,), (9,)], "cust_id long")
    assert customers.blank_columns(wh, "people", gone, ("name",), "day") == [1, 2]
    want = [(1, None, "x", 1), (2, "B", "y", 1), (1, None, None, 2), (None, "C", "z", 2), (3, "D", "v", 3)]
    assert sorted(map(tuple, wh.read("people").collect()), key=str) == sorted(want, key=str)
    assert customers.blank_columns(wh, "people", gone, ("name",), "day") == []


@pytest.fixture(scope="module")
def loaded(spark, odd):
    wh = Warehouse.create_new(spark, "strip")
    for table in ("riders", "drivers", "vehicles", "rides"):
        full_load(wh, Sources(spark, odd).table(table), table)
    R.refresh_full(wh, count=False)
    return wh


def test_contacts_of_inactive_customers_go(spark, odd, loaded):
    s, cutoff = Sources(spark, odd), "2024-06-01 00:00:00"
    active = {r[0] for df in (s.riders, s.rides) for r in df.where(F.col("created_at") >= F.lit(cutoff).cast("timestamp_ntz")).select("cust_id").collect()}
    tables = {"src_riders": "riders"} | {name: name for name in customers.CONTACTS if name != "riders"} | {"quarantine_riders": None}
    before = {name: [r.asDict() for r in loaded.read(name).collect()] for name in tables}
    report = {r.table_name: tuple(r)[1:] for r in customers.strip_inactive_customers(spark, odd, cutoff, loaded).collect()}
    for name, reported in tables.items():
        columns = customers.CONTACTS[reported or "riders"][1]
        gone = [row["cust_id"] is not None and row["cust_id"] not in active for row in before[name]]
        want = [row | dict.fromkeys(columns) if out else row for row, out in zip(before[name], gone, strict=True)]
        assert sorted(map(str, want)) == sorted(str(r.asDict()) for r in loaded.read(name).collect()), name
        if reported:
            assert report[reported] == (len(want), sum(gone), sum(any(row[c] is not None for c in columns) for row in want))
    files = loaded.read("fact_rides").inputFiles()
    again = {r.table_name: tuple(r)[1:] for r in customers.strip_inactive_customers(spark, odd, cutoff, loaded).collect()}
    assert again == report and sorted(files) == sorted(loaded.read("fact_rides").inputFiles())
