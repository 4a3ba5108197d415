"""Constrained loads against inserting row after row, and seeded rows against the constraints."""

import datetime as dt
import random
from collections import Counter

from ridewell.config import SOURCE_SCHEMAS
from ridewell.jobs import loading
from ridewell.jobs.loading import CONSTRAINTS, load_constrained
from ridewell.sources.tables import Sources
from ridewell.sources.warehouse import Warehouse


def inserted(tables):
    """Verdict on every distinct row, by inserting them in order."""
    keys, found = {}, set()
    for table, rules in CONSTRAINTS.items():
        rows, columns = tables[table]
        key, *rest = columns
        order = ["created_at", key, *(c for c in rest if c != "created_at")]
        held, versions = {c: set() for c in rules.unique}, Counter()
        distinct = [dict(zip(columns, row, strict=True)) for row in {tuple(r) for r in rows}]
        for r in sorted(distinct, key=lambda r: [(False,) if r[c] is None else (True, r[c]) for c in order]):
            reasons = {"null_required" for c in rules.required if r[c] is None}
            reasons |= {"too_long" for c, n in rules.lengths.items() if len(r[c] or "") > n}
            reasons |= {reason for c, (parent, reason) in rules.parents.items() if r[c] not in keys[parent]}
            reasons |= {reason for c, reason in rules.unique.items() if r[c] in held[c]}
            if not reasons:
                for c in held:
                    held[c] |= {r[c]} - {None}
            versions[r[key]] += 1
            found.add((table, r[key], versions[r[key]], not reasons, tuple(sorted(reasons))))
        keys[table] = held[key]
    return found


def test_load_equals_inserting_one_by_one(spark, odd):
    s = Sources(spark, odd)
    got = [(*r[:4], tuple(r.reasons)) for r in loading.load_constrained_tables(spark, odd).collect()]
    want = inserted({t: (s.table(t).collect(), s.table(t).columns) for t in CONSTRAINTS})
    assert len(got) == len(want) and set(got) == want
    assert {r for row in want for r in row[4]} >= {"duplicate_key", "duplicate_email", "missing_driver", "missing_customer", "null_required", "too_long"}


def test_rejected_rows_free_their_values(spark):
    # Made-up customers of whom each shares its key or its email with the one before, so that every other one is accepted.
    rng, columns = random.Random(1), "cust_id long, name string, phone_number string, email string, created_at timestamp_ntz"
    chain = [(i // 2, "A", "1", f"{(i + 1) // 2}@x", dt.datetime(2024, 1, 1, i // 60, i % 60)) for i in range(12)]
    tangle = [(rng.randint(100, 130), "B", rng.choice(["2", "2", None]), rng.choice([None, *(f"{j}@y" for j in range(30))]), dt.datetime(2024, 1, 2, 0, rng.randint(0, 59))) for _ in range(200)]
    wh = Warehouse.create_new(spark, "load")
    got = load_constrained(wh, spark.createDataFrame(chain + tangle, columns), "riders", CONSTRAINTS["riders"])
    names = [c.split()[0] for c in columns.split(", ")]
    rows = {t: (chain + tangle if t == "riders" else [], names if t == "riders" else [*rules.unique, "created_at"]) for t, rules in CONSTRAINTS.items()}
    assert {(*r[:4], tuple(r.reasons)) for r in got.collect()} == inserted(rows)
    assert wh.row_count("riders") + wh.row_count("rejected_riders") == len({*chain, *tangle})


def test_rides_are_stored_once_while_they_are_checked(spark, monkeypatch):
    # Made-up rides: the first row of ride 1 has no known customer and so leaves its key to the second.
    def ride(key, customer, minute, status="Completed"):
        at = dt.datetime(2024, 1, 1, 0, minute)
        return key, customer, 1, at, at, None, None, status, at

    wh, staged = Warehouse.create_new(spark, "load"), []
    wh.create("riders", spark.createDataFrame([(1,)], "cust_id long"))
    wh.create("drivers", spark.createDataFrame([(1,)], "driver_id long"))
    rides = [ride(1, 9, 0), ride(1, 1, 1), ride(1, 1, 1), ride(1, 1, 2), ride(1, 9, 3), ride(2, 1, 0, "x" * 21), ride(3, 1, 5), ride(3, 1, 5, "Cancelled")]
    stage = Warehouse.stage
    monkeypatch.setattr(Warehouse, "stage", lambda *a, **b: staged.append(stage(*a, **b)) or staged[-1])
    got = load_constrained(wh, spark.createDataFrame(rides, SOURCE_SCHEMAS["rides"]), "rides", CONSTRAINTS["rides"])
    assert sorted((r.row_key, r.version, r.accepted, r.reasons) for r in got.collect()) == [
        (1, 1, False, ["missing_customer"]), (1, 2, True, []), (1, 3, False, ["duplicate_key"]), (1, 4, False, ["duplicate_key", "missing_customer"]),
        (2, 1, False, ["too_long"]), (3, 1, True, []), (3, 2, False, ["duplicate_key"]),
    ]
    assert len(staged) == 1
    assert wh.read("rides").where("ride_id = 3").first().ride_status == "Cancelled"


def test_plates_and_owners_of_vehicles(spark):
    # Made-up vehicles: the second has no accepted owner, which leaves its plate to the third.
    wh, when = Warehouse.create_new(spark, "load"), dt.datetime(2024, 1, 1)
    drivers = [(1, "A", "a@x", "1", when), (2, "B", "b@x", None, when)]
    load_constrained(wh, spark.createDataFrame(drivers, "driver_id long, name string, email string, phone_number string, created_at timestamp_ntz"), "drivers", CONSTRAINTS["drivers"])
    vehicles = [(1, 1, "Car", "B123", when), (2, 2, "Car", "C123", when), (3, 1, "Car", "C123", when), (4, 1, "x" * 256, "B123", when), (5, 1, None, "b123", when)]
    table = spark.createDataFrame(vehicles, "vehicle_id long, driver_id long, vehicle_type string, license_plate string, created_at timestamp_ntz")
    got = {r.row_key: r.reasons for r in load_constrained(wh, table, "vehicles", CONSTRAINTS["vehicles"]).collect()}
    assert got == {1: [], 2: ["missing_driver"], 3: [], 4: ["duplicate_plate", "too_long"], 5: []}
