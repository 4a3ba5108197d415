"""Bringing a table to given rows by rewriting only the partitions that differ.

Two states of a table are compared by one digest per partition: the number of rows and two
sums over their hashes, which do not depend on the order of rows and combine before the
shuffle.  So no row moves to be compared, and only partitions that differ are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewell.sources.warehouse import Warehouse


def digest(columns: list[str]) -> Column:
    """An aggregate that is equal for equal multisets of rows; nulls count as values."""
    values = [*(F.col(c) for c in columns), *(F.col(c).isNull() for c in columns)]
    total = F.sum(F.xxhash64(*values).cast("decimal(38,0)"))
    return F.struct(F.count(F.lit(1)).alias("rows"), total.alias("total"), F.bit_xor(F.xxhash64(F.lit(1), *values)).alias("mix"))


def differing_partitions(current: DataFrame, wanted: DataFrame, column: str | None) -> list:
    """Values of ``column`` whose rows differ; ``[None]`` if whole tables without partitions do."""
    part = F.col(column) if column else F.lit(0)
    sides = [df.groupBy(part.alias("part")).agg(digest(current.columns).alias(side)) for df, side in ((current, "old"), (wanted, "new"))]
    found = sides[0].join(sides[1], "part", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("part").collect()
    return sorted(r.part for r in found) if column else [None] * bool(found)


def put_partitions(wh: Warehouse, table: str, rows: DataFrame, column: str | None, parts: list) -> None:
    """Let ``rows`` take the place of the partitions ``parts``, of which those without rows go.

    The rows are written in full before the table changes, so they may come from it.
    """
    if not parts:
        return
    if not column:
        wh.replace(table, rows)
        return
    with wh.staged(rows.where(F.col(column).isin(parts)), "synced", column) as staged:
        put_staged(wh, table, staged, column, parts)


def put_staged(wh: Warehouse, table: str, staged: DataFrame, column: str | None, parts: list) -> None:
    """:func:`put_partitions` for rows read from a scratch table that has the same partitions."""
    if not parts:
        return
    if not column:
        wh.replace(table, staged)
        return
    rows = staged.where(F.col(column).isin(parts))
    written = {r[0] for r in rows.select(column).distinct().collect()}
    wh.overwrite_partitions(table, rows, arranged=True)
    wh.drop_partitions(table, column, [part for part in parts if part not in written])


def take_staged(wh: Warehouse, table: str, scratch: str, column: str | None, parts: list) -> None:
    """:func:`put_staged` for a scratch table that is not read afterwards.

    If no partition of ``table`` stays, the scratch table takes its place and no row is copied.
    """
    staged = wh.read(scratch)
    if parts and column and staged.dtypes == wh.read(table).dtypes and len(parts) == len(wh.partitions(table) | wh.partitions(scratch)):
        wh.swap_in(scratch, table)
    else:
        put_staged(wh, table, staged, column, parts)


def sync_table(wh: Warehouse, table: str, wanted: DataFrame, column: str | None, arranged: bool = False) -> list:
    """Make ``table`` hold exactly the rows of ``wanted``; returns the partitions that were rewritten.

    ``wanted`` is worked out and laid out by partition once; comparing and replacing read it back.
    For ``arranged`` see :meth:`Warehouse.create`.
    """
    scratch = wh.stage(wanted.select(*wh.read(table).columns), "wanted", column, arranged)
    try:
        parts = differing_partitions(wh.read(table), wh.read(scratch), column)
        take_staged(wh, table, scratch, column, parts)
    finally:
        wh.drop(scratch)
    return parts
