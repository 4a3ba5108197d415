"""Properties of resolution, merges and validation over generated rows.

The rows are made up for the test: small keys so that repeats and conflicts
are frequent, and nulls in every nullable column.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridewell.operators.merge import merge_frames
from ridewell.operators.quality import validate_rides
from ridewell.operators.resolve import resolve

ROW = st.tuples(
    st.integers(1, 6),
    st.one_of(st.none(), st.sampled_from(["a", "b", " a", "A"])),
    st.one_of(st.none(), st.integers(0, 3)),
)
SCHEMA = "k long, s string, n long"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _key(r):
    return tuple((v is None, str(v)) for v in r)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


@SETTINGS
@given(st.lists(ROW, max_size=25))
def test_resolution_keeps_exactly_the_unambiguous_keys(spark, rows):
    res = resolve(spark.createDataFrame(rows, SCHEMA), "k")
    versions = {}
    for r in rows:
        versions.setdefault(r[0], set()).add(r)
    want = sorted((next(iter(v)) for v in versions.values() if len(v) == 1), key=_key)
    assert _rows(res.rows) == want
    assert sorted(r[0] for r in res.ambiguous.collect()) == sorted(k for k, v in versions.items() if len(v) > 1)
    assert _rows(resolve(spark.createDataFrame(rows, SCHEMA).repartition(5), "k").rows) == want


@SETTINGS
@given(st.lists(ROW, max_size=15), st.lists(ROW, max_size=15))
def test_merging_twice_equals_merging_once(spark, target_rows, batch_rows):
    target = resolve(spark.createDataFrame(target_rows, SCHEMA), "k").rows
    batch = resolve(spark.createDataFrame(batch_rows, SCHEMA), "k").rows
    once = merge_frames(target, batch, ["k"])
    twice = merge_frames(once, batch, ["k"])
    assert _rows(once) == _rows(twice)
    assert once.select("k").distinct().count() == once.count()
    got = {r[0]: tuple(r) for r in once.collect()}
    for r in batch.collect():
        assert got[r[0]] == tuple(r)


RIDE = st.tuples(
    st.integers(1, 5),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.integers(1, 4)),
    st.sampled_from(["Completed", "cancelled ", "Completed but very late indeed", None]),
)


@SETTINGS
@given(st.lists(RIDE, max_size=20))
def test_validation_splits_every_distinct_row(spark, rides):
    t = dt.datetime(2024, 4, 15, 10, 0, 0)
    rows = [(rid, c, d, t, t, None, None, s, t) for rid, c, d, s in rides]
    schema = ("ride_id long, cust_id long, driver_id long, start_time timestamp_ntz, end_time timestamp_ntz, "
              "distance_km decimal(5,2), fare decimal(10,2), ride_status string, created_at timestamp_ntz")
    batch = spark.createDataFrame(rows, schema)
    existing = spark.createDataFrame([(5,)], "ride_id long")
    riders = spark.createDataFrame([(1,), (2,)], "cust_id long")
    drivers = spark.createDataFrame([(1,), (3,)], "driver_id long")
    out = validate_rides(batch, existing, riders, drivers)
    assert out.count() == batch.distinct().count()
    assert out.where(F.col("accepted") != (F.size("reasons") == 0)).count() == 0
    for r in out.collect():
        reasons = set(r["reasons"])
        assert ("duplicate_key" in reasons) == (r["ride_id"] == 5 or sum(1 for x in set(rows) if x[0] == r["ride_id"]) > 1)
        assert ("missing_customer" in reasons) == (r["cust_id"] is not None and r["cust_id"] not in (1, 2))
        assert ("null_required" in reasons) == (r["cust_id"] is None or r["driver_id"] is None or r["ride_status"] is None)
