"""Column expressions used across models, reports and checks.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the staging models strip from phone numbers: space, tab, line
# feed, form feed, carriage return, parentheses and hyphen.  Vertical tab,
# '+', '.', letters and digits stay.
PHONE_STRIP_PATTERN = r"[ \t\n\f\r()\-]"

# Leading or trailing white space of a stored status.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"

# Local wall time of the operational database is UTC+7 with no daylight saving.
LOCAL_UTC_OFFSET_HOURS = 7


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_phone(c: str | Column) -> Column:
    """Phone number with spacing and punctuation removed; null stays null."""
    return F.regexp_replace(col(c), PHONE_STRIP_PATTERN, "")


def ride_date(c: str | Column = "created_at") -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(col(c))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from start to end, truncated toward zero (negative if start > end).

    The wall-clock values are subtracted as they are, so no time zone's clock change counts.
    """
    gap = col(end).cast("timestamp_ntz") - col(start).cast("timestamp_ntz")
    days, hours, minutes = (F.extract(F.lit(part), gap).cast("bigint") for part in ("DAY", "HOUR", "MINUTE"))
    return days * 1440 + hours * 60 + minutes


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Exact seconds from start to end on the clock on the wall."""
    gap = col(end).cast("timestamp_ntz") - col(start).cast("timestamp_ntz")
    days, hours, minutes = (F.extract(F.lit(part), gap).cast("bigint") for part in ("DAY", "HOUR", "MINUTE"))
    return (days * 86_400 + hours * 3_600 + minutes * 60 + F.extract(F.lit("SECOND"), gap)).cast("decimal(18,6)")


def status_key(c: str | Column = "ride_status") -> Column:
    """Stored status trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(col(c), EDGE_SPACE_PATTERN, ""))


def is_completed(c: str | Column = "ride_status") -> Column:
    return F.coalesce(status_key(c) == F.lit("completed"), F.lit(False))


def is_cancelled(c: str | Column = "ride_status") -> Column:
    return F.coalesce(status_key(c) == F.lit("cancelled"), F.lit(False))


def canonical_status(c: str | Column = "ride_status") -> Column:
    """'Completed' or 'Cancelled' for a recognised spelling, else null."""
    k = status_key(c)
    return (
        F.when(k == "completed", F.lit("Completed"))
        .when(k == "cancelled", F.lit("Cancelled"))
        .otherwise(F.lit(None).cast("string"))
    )


def local_to_utc(c: str | Column) -> Column:
    """UTC instant (as timestamp_ntz) of a UTC+7 wall-clock timestamp_ntz.

    Pure interval arithmetic on timestamp_ntz, so the session time zone never
    enters the result.
    """
    return col(c) - F.make_dt_interval(F.lit(0), F.lit(LOCAL_UTC_OFFSET_HOURS))


def format_local(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a wall-clock timestamp, fraction dropped."""
    return F.substring(col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def subtract_minutes(c: str | Column, minutes: str | Column) -> Column:
    """A timestamp some whole minutes earlier."""
    return F.timestamp_add("MINUTE", -col(minutes), col(c))


def compose_email(name: str | Column, number: str | Column, domain: str) -> Column:
    """Lower-case 'first.last<number>@domain' from a 'First Last' name."""
    local = F.lower(F.regexp_replace(F.trim(col(name)), r"\s+", "."))
    return F.concat(local, col(number).cast("string"), F.lit(f"@{domain}"))


def round_distance(c: str | Column) -> Column:
    """Distance rounded half-up to two places, as the declared decimal(5,2)."""
    return F.round(col(c).cast("decimal(12,4)"), 2).cast("decimal(5,2)")


def priced_fare(distance_km: str | Column, cancelled: Column, rate: float | str = 1.0) -> Column:
    """Fare rule: rate per kilometre, rounded half-up to cents; 0.00 when cancelled."""
    fare = F.round(col(distance_km).cast("decimal(12,4)") * F.lit(rate).cast("decimal(12,4)"), 2)
    return F.when(cancelled, F.lit(0).cast("decimal(10,2)")).otherwise(fare.cast("decimal(10,2)"))


def hour_start(c: str | Column = "created_at") -> Column:
    """Wall-clock timestamp_ntz truncated to the hour, without passing through a time zone."""
    t = col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def week_start(c: str | Column = "created_at") -> Column:
    """Monday of the week of a wall-clock timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "week")
