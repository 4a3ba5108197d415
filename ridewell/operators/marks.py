"""High-water marks: the progress marker of incremental loads.

An incremental model loads only input rows strictly newer than the newest
``created_at`` it already holds.  The mark is resolved to a value before the
target changes, then applied as a plain filter, plus a filter on the day
partition column so only partitions on or after the mark's day are scanned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewell.sources.tables import as_timestamp


def high_water_mark(df: DataFrame, column: str = "created_at") -> dt.datetime | None:
    """Newest value of ``column``; None for an empty table.

    A single global max: every task reduces its rows to one value first.
    """
    return df.agg(F.max(column)).first()[0]


def above_mark(
    df: DataFrame,
    mark: dt.datetime | None,
    column: str = "created_at",
    *,
    partition_column: str | None = None,
    lookback: dt.timedelta | None = None,
) -> DataFrame:
    """Rows strictly newer than ``mark``; everything when ``mark`` is None.

    ``lookback`` widens the window to re-read rows up to that much older than
    the mark (a merge by key makes the re-read harmless).  With
    ``partition_column`` the filter also prunes day partitions before the mark.
    """
    if mark is None:
        return df
    if lookback is not None:
        mark = mark - lookback
        cond = F.col(column) >= as_timestamp(mark)
    else:
        cond = F.col(column) > as_timestamp(mark)
    if partition_column is not None:
        cond = cond & (F.col(partition_column) >= F.lit(mark.date()))
    return df.where(cond)


def latest_key(df: DataFrame, key: str) -> DataFrame:
    """One row with the greatest non-null ``key``, or no row for an empty table."""
    return df.agg(F.max(key).alias(key)).where(F.col(key).isNotNull())
