"""Generators, estimates, samples, keys, validated appends and resumable loads."""

import math

from pyspark.sql import functions as F

from ridewell.jobs import estimates, replication
from ridewell.jobs.replication import landing_name, replicate_range
from ridewell.operators.resolve import resolved
from ridewell.plans.sql import reference_sql
from ridewell.sources.tables import Sources
from ridewell.sources.warehouse import Warehouse


def test_approx_distinct_within_five_percent(spark, odd):
    got = {r[0]: r[1] for r in estimates.approx_distinct_customers_daily(spark, odd).collect()}
    exact = {r[0]: r[1] for r in Sources(spark, odd).rides.groupBy(F.to_date("created_at")).agg(F.count_distinct("cust_id")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_error(spark, odd):
    from ridewell.functions.columns import is_completed

    rides = resolved(Sources(spark, odd).rides, "ride_id").where(is_completed())
    mins = {}
    for r in rides.select("driver_id", F.timestamp_diff("MINUTE", "start_time", "end_time").alias("m")).collect():
        mins.setdefault(r[0], []).append(r[1])
    for r in estimates.approx_duration_quantiles(spark, odd).collect():
        vals = sorted(mins[r["driver_id"]])
        n = len(vals)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = vals[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo <= got <= hi


def test_heavy_hitters(spark, odd):
    rides = Sources(spark, odd).rides
    total = rides.count()
    exact = {r[0]: r[1] for r in rides.groupBy("driver_id").count().collect()}
    got = {r[0]: r[1] for r in estimates.heavy_hitter_drivers(spark, odd).collect()}
    assert {d for d, n in exact.items() if n > 0.01 * total} <= set(got)
    assert all(exact[d] > 0.009 * total and abs(got[d] - exact[d]) <= 0.001 * total for d in got)


def test_sample_is_reproducible_and_sized(spark, odd):
    a = estimates.sample_rides_by_day(spark, odd)
    b = estimates.sample_rides_by_day(spark, odd)
    assert sorted(a.select("ride_id").collect()) == sorted(b.select("ride_id").collect())
    n = resolved(Sources(spark, odd).rides, "ride_id").count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 3.3 * math.sqrt(n * 0.01 * 0.99) + 1


def test_validated_append_splits_batch(spark, odd):
    out = replication.append_validated_rides(spark, odd)
    batch = Sources(spark, odd).rides.where("created_at >= '2024-04-15' AND created_at < '2024-04-16'").distinct()
    assert out.count() == batch.count()
    assert out.where("accepted AND size(reasons) > 0").count() == 0
    assert out.where("NOT accepted AND size(reasons) = 0").count() == 0


def test_resumable_days_equal_one_load(spark, odd):
    wh = Warehouse.create_new(spark, "t")
    rides = Sources(spark, odd).rides
    first = replicate_range(wh, rides, "rides", "2024-04-01", "2024-04-06", stop_after=2)
    rest = replicate_range(wh, rides, "rides", "2024-04-01", "2024-04-06")
    assert len(first) == 2 and len(rest) == 4
    in_range = rides.where("created_at >= '2024-04-01' AND created_at < '2024-04-07'")
    want = resolved(in_range, "ride_id").withColumn("created_date", F.to_date("created_at"))
    assert sorted(wh.read(landing_name("rides")).collect()) == sorted(want.collect())


def test_resumed_days_settle_conflicts_with_few_jobs(spark):
    # Made-up rides: 1 changes on a later day, 2 is repeated, 3 differs within its day.
    rows = [(1, 1, 5), (1, 9, 6), (2, 2, 5), (2, 2, 5), (3, 3, 5), (3, 3, 6), *((10 + day, day, 1) for day in range(1, 11))]
    text = ", ".join(f"({ride}L, {fare}, timestamp_ntz'2024-04-{day:02} 05:00:00')" for ride, day, fare in rows)
    rides = spark.sql(f"SELECT * FROM VALUES {text} AS t(ride_id, fare, created_at)")
    wh = Warehouse.create_new(spark, "t")

    def landed():
        return sorted(r.ride_id for r in wh.read(landing_name("rides")).collect())

    replicate_range(wh, rides, "rides", "2024-04-01", "2024-04-10", stop_after=2)
    assert landed() == [1, 2, 11, 12]
    # A run that stopped within the third day: its rows are there, the day is not committed.
    half = rides.where("ride_id = 13").withColumn("created_date", F.to_date("created_at"))
    wh.append(landing_name("rides"), half)
    spark.sparkContext.setJobGroup("rest", "rest of the days")
    days = replicate_range(wh, rides, "rides", "2024-04-01", "2024-04-10")
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("rest"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(days) == 8 and landed() == [2, *range(11, 21)]
    assert sorted(r.ride_id for r in wh.read("quarantine_rows_src_rides").collect()) == [1, 1, 3, 3]
    assert jobs < 8 * 10, "conflicts are settled once, not every day"
