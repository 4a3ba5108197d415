"""Data-quality checks and small lookups against DuckDB statements, on the odd tables."""

import pytest

from ridewell.jobs import audits as jobs
from ridewell.jobs import replication
from ridewell.plans.sql import reference_sql
from compare import assert_same, duck

CHECKS = [
    "check_columns_people", "check_columns_rides", "duplicate_emails", "duplicate_license_plates",
    "repeated_keys_report", "orphan_rides", "orphan_vehicles", "fare_rule_violations", "ride_time_anomalies",
    "normalize_phones", "ride_durations", "ride_times_utc", "reprice_rides", "email_name_consistency",
    "high_water_marks", "newest_driver", "rides_above_mark",
]


@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_reference(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), reference_sql(name))


def test_extract_day_keeps_repeats(spark, odd):
    assert_same(replication.extract_rides_day(spark, odd), duck(odd), reference_sql("extract_rides_day"))


def test_phone_cleaning_is_idempotent(spark, odd):
    from pyspark.sql import functions as F
    from ridewell.functions.columns import normalize_phone

    df = jobs.normalize_phones(spark, odd)
    assert df.where(~normalize_phone("phone").eqNullSafe(F.col("phone"))).count() == 0


def test_utc_conversion_ignores_session_zone(spark, odd):
    from ridewell.session import session_conf

    base = sorted(jobs.ride_times_utc(spark, odd).collect())
    with session_conf(spark, spark__sql__session__timeZone="Asia/Tokyo"):
        other = sorted(jobs.ride_times_utc(spark, odd).collect())
    assert base == other


def test_rides_with_both_parents_are_not_grouped(spark, odd):
    # In the plan, from the result down: the grouping of rides stands above the filter for missing parents.
    plan = jobs.orphan_rides(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [ride_id") < plan.index("Filter (isnull(_has_c")
