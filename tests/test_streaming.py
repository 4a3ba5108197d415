"""Streams replayed over the odd tables split into several files, compared with batch results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ridewell.jobs import lenders as lender_jobs
from ridewell.jobs import reports as report_jobs
from ridewell.operators.resolve import resolved
from ridewell.config import RIDES_SCHEMA
from ridewell.session import session_conf
from ridewell.sources.tables import Sources
from ridewell.sources.warehouse import Warehouse
from ridewell.streaming import lenders as SL
from ridewell.streaming import rides as SR


@pytest.fixture(scope="module")
def split_dir(spark, odd):
    """The odd tables with rides and pages split into files that stream as separate batches."""
    out = tempfile.mkdtemp(prefix="ridewell-split-")
    s = Sources(spark, odd)
    rides = s.rides
    rides.repartition(4, F.xxhash64(*rides.columns)).write.parquet(os.path.join(out, "rides.parquet"))
    pages = s.lender_pages
    pages.repartition(3, F.xxhash64("page_id")).write.parquet(os.path.join(out, "lender_pages.parquet"))
    s.lender_stats.write.parquet(os.path.join(out, "lender_stats.parquet"))
    return out


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_stream_upsert_equals_full_load(spark, odd, split_dir):
    got = SR.stream_upsert_rides(spark, split_dir, files_per_batch=1)
    want = resolved(Sources(spark, odd).rides, "ride_id").withColumn("created_date", F.to_date("created_at"))
    assert _rows(got, want.columns) == _rows(want)


def test_stream_daily_totals_equal_batch_summary(spark, odd, split_dir):
    got = SR.stream_daily_totals(spark, split_dir, files_per_batch=1)
    want = report_jobs.daily_ride_summary(spark, odd).select("ride_date", "rides", "cancelled", "total_fare")
    assert _rows(got) == _rows(want)


def test_stream_hourly_windows_equal_batch_counts(spark, odd, split_dir):
    got = SR.stream_driver_hourly_windows(spark, split_dir, files_per_batch=2)
    rides = resolved(Sources(spark, odd).rides, "ride_id")
    want = SR.hourly_windows(rides).drop("ride_date")
    assert _rows(got) == _rows(want)


def test_stream_lender_pages_matches_batch_refresh(spark, odd, split_dir):
    got = SL.stream_lender_pages(spark, split_dir, files_per_batch=1)
    want = lender_jobs.refresh_lender_stats(spark, odd).select("organization_name", "funding_disbursed_since_est_rp", "is_active")
    assert _rows(got) == _rows(want)


def test_watermark_stream_has_every_day_and_drops_only_late_rides(spark, tmp_path):
    """Made-up rides: one day after another, then a ride of the first day that comes too late."""
    wh = Warehouse.create_new(spark, "t")
    for day in ("2024-06-20", "2024-06-25", "2024-06-28", "2024-06-20"):
        at = F.lit(f"{day} 12:00:00").cast("timestamp_ntz")
        row = {f.name: F.lit(1).cast(f.dataType) if f.dataType.simpleString() != "timestamp_ntz" else at for f in RIDES_SCHEMA}
        rides = spark.range(1).select(*(c.alias(n) for n, c in (row | {"ride_status": F.lit("Completed")}).items()))
        rides.write.mode("append").parquet(f"{tmp_path}/rides.parquet")
        with session_conf(spark, spark__sql__session__timeZone="America/New_York"):
            got = SR.stream_rides_with_watermark(spark, str(tmp_path), warehouse=wh)
    assert [(str(r.ride_date), r.rides) for r in got.orderBy("ride_date").collect()] == [("2024-06-20", 1), ("2024-06-25", 1), ("2024-06-28", 1)]


def test_all_rows_of_conflicting_rides_are_kept(spark, odd, split_dir):
    wh = Warehouse.create_new(spark, "t")
    SR.stream_upsert_rides(spark, split_dir, files_per_batch=1, warehouse=wh)
    rides = Sources(spark, odd).rides.distinct()
    want = rides.join(rides.groupBy("ride_id").count().where("count > 1"), "ride_id", "left_semi")
    held = wh.read("quarantine_rows_src_rides").select(*want.columns)
    assert sorted(map(str, held.collect())) == sorted(map(str, want.collect())) and want.count() > 0


def test_lender_stream_resumes_in_its_warehouse(spark, odd, tmp_path):
    s, wh = Sources(spark, odd), Warehouse.create_new(spark, "t")
    s.lender_stats.write.parquet(f"{tmp_path}/lender_stats.parquet")
    for part in (1, 0):
        s.lender_pages.where(F.col("page_id") % 2 == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/lender_pages.parquet")
        got = SL.stream_lender_pages(spark, str(tmp_path), warehouse=wh)
    want = lender_jobs.refresh_lender_stats(spark, odd).select("organization_name", "funding_disbursed_since_est_rp", "is_active")
    assert _rows(got) == _rows(want)


def test_stream_resumes_in_its_warehouse(spark, odd, tmp_path):
    rides = Sources(spark, odd).rides
    wh = Warehouse.create_new(spark, "t")
    for part in range(2):
        rides.where(F.col("ride_id") % 2 == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/rides.parquet")
        got = SR.stream_daily_totals(spark, str(tmp_path), warehouse=wh)
    want = report_jobs.daily_ride_summary(spark, odd).select("ride_date", "rides", "cancelled", "total_fare")
    assert _rows(got) == _rows(want)
