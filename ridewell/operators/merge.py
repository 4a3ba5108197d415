"""Upserts (MERGE by key) on DataFrames and on day-partitioned warehouse tables.

Three flavours share one implementation:

* plain upsert: a batch row replaces the target row with its key, every column
  it carries, nulls included; unmatched batch rows are inserted; nothing is
  deleted;
* null-safe composite keys, where a null key equals a null key, so reruns of an
  aggregate that has a null group are idempotent;
* active-row upsert, where only target rows flagged active can match, and
  inactive history rows are never touched.

On a partitioned table the merge rewrites only the partitions the batch carries
plus those holding target rows it matches (a key can move to another day), then
drops any partition the move left empty.  Partition lists are collected to the
driver: they are bounded by the number of days, not by the data.
"""

from __future__ import annotations

import contextlib
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewell.sources.warehouse import Warehouse


class MergeError(ValueError):
    """The batch holds several rows for one key, so a target row would match twice."""


@dataclass
class MergeResult:
    table: str
    batch_rows: int = 0
    inserted: int = 0
    updated: int = 0
    partitions_rewritten: list = field(default_factory=list)
    partitions_dropped: list = field(default_factory=list)
    skipped_empty: bool = False


def key_condition(left: str, right: str, keys, null_safe: bool = False) -> Column:
    """Join condition between aliased frames ``left`` and ``right`` on ``keys``."""
    parts = []
    for k in keys:
        lc, rc = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        parts.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    return reduce(lambda a, b: a & b, parts)


def near_keys(target: DataFrame, key: str, least, most) -> DataFrame:
    """The rows of ``target`` whose ``key`` lies from ``least`` to ``most``, or is null.

    The range reaches the scan, which skips files and row groups outside it by their statistics.
    Keys mostly rise with time, so a day's batch reads few of a large table's keys.
    """
    if not isinstance(least, (int, str)):
        return target
    return target.where(F.col(key).between(least, most) | F.col(key).isNull())


def merge_frames(
    target: DataFrame,
    batch: DataFrame,
    keys,
    *,
    null_safe: bool = False,
    active_column: str | None = None,
) -> DataFrame:
    """What ``target`` holds after upserting ``batch`` on ``keys`` (a pure function)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    tcols = target.columns
    full = all(c in batch.columns for c in tcols) and active_column is None
    t, b = target.alias("_t"), batch.alias("_b")
    cond = key_condition("_t", "_b", keys, null_safe)
    if full:
        # Replace matched rows wholesale: anti-join the target, add the batch.
        kept = t.join(batch.select(*keys).alias("_b"), cond, "left_anti")
        return kept.unionByName(batch.select(*tcols))
    match = cond if active_column is None else cond & F.col(f"_t.{active_column}")
    flagged = batch.withColumn("_in_batch", F.lit(True)).alias("_b")
    joined = t.join(flagged, match, "left")
    updated = joined.select(
        *[
            (F.when(F.col("_b._in_batch"), F.col(f"_b.{c}")).otherwise(F.col(f"_t.{c}")) if c in batch.columns else F.col(f"_t.{c}")).alias(c)
            for c in tcols
        ]
    )
    live = target if active_column is None else target.where(F.col(active_column))
    inserts = b.join(live.alias("_t"), match, "left_anti")
    inserts = inserts.select(*[(F.col(c) if c in batch.columns else F.lit(None).cast(target.schema[c].dataType)).alias(c) for c in tcols])
    return updated.unionByName(inserts)


def _assert_unique(batch: DataFrame, keys) -> None:
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1)
    if not dup.isEmpty():
        raise MergeError(f"batch has several rows for key {dup.first().asDict()}")


def upsert(
    wh: Warehouse,
    table: str,
    batch: DataFrame,
    keys,
    *,
    partition_column: str | None = None,
    null_safe: bool = False,
    active_column: str | None = None,
    check_unique: bool = True,
    staged: bool = False,
    arranged: bool = False,
) -> MergeResult:
    """Merge ``batch`` into warehouse table ``table`` by ``keys``.

    Creates the table from the batch when it is absent (for ``arranged`` see
    :meth:`Warehouse.create`).  An empty batch leaves
    the table untouched.  Raises :class:`MergeError`, before writing anything,
    when the batch repeats a key.

    Jobs run: the batch is written once to a scratch table, unless the caller
    read it from a table already (``staged``) or it makes the table; one job counts
    it per partition; one finds the partitions of matched target rows (a scan
    of the key and partition columns only, within the range of the batch's keys, joined to
    these, which adaptive execution broadcasts once it has measured them).  When nothing
    matches and every batch day is new, the batch is appended as new
    partitions.  Otherwise one job stages the merged rows of the affected
    partitions and one overwrites those partitions.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    result = MergeResult(table)
    if not staged and not check_unique and not wh.exists(table):
        wh.create(table, batch, partition_column, arranged)
        parts = [partition_column] if partition_column else []
        counts = wh.read(table).groupBy(*parts).count().collect()
        result.batch_rows = result.inserted = sum(r[-1] for r in counts)
        result.partitions_rewritten = sorted(r[0] for r in counts) if partition_column else []
        if not result.batch_rows:
            wh.drop(table)
            result.skipped_empty = True
        return result
    with contextlib.nullcontext(batch) if staged else wh.staged(batch, "batch") as b:
        cols = [partition_column] if partition_column else []
        counts = b.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), F.min(keys[0]).alias("least"), F.max(keys[0]).alias("most")).collect()
        per_part = {r[0]: r.n for r in counts} if partition_column else {}
        result.batch_rows = sum(r.n for r in counts)
        if result.batch_rows == 0:
            result.skipped_empty = True
            return result
        if check_unique:
            _assert_unique(b, keys)
        if not wh.exists(table):
            wh.create(table, b, partition_column)
            result.inserted = result.batch_rows
            result.partitions_rewritten = sorted(per_part)
            return result

        target = wh.read(table)
        least, most = (pick((r[end] for r in counts if r[end] is not None), default=None) for pick, end in ((min, "least"), (max, "most")))
        live = near_keys(target.where(F.col(active_column)) if active_column else target, keys[0], least, most)
        cond = key_condition("_t", "_b", keys, null_safe)
        bk = b.select(*keys).alias("_b")
        matched = {
            (r[0] if partition_column else None): r[-1]
            for r in live.alias("_t").join(bk, cond, "left_semi").groupBy(*cols).count().collect()
        }
        result.updated = sum(matched.values())
        if active_column is None:
            found = result.updated  # target keys are unique after every merge
        else:
            found = b.alias("_b").join(live.select(*keys).alias("_t"), key_condition("_b", "_t", keys, null_safe), "left_semi").count()
        result.inserted = max(result.batch_rows - found, 0)

        if partition_column and not matched and not set(per_part) & set(wh.partition_values(table, partition_column)):
            # Nothing to replace: only new keys, only new days.  The merged rows
            # are the batch itself, appended as new partitions in one write.
            wh.append(table, b)
            result.partitions_rewritten = sorted(per_part)
            return result
        if partition_column:
            affected = sorted(set(per_part) | set(matched))
            scope = target.where(F.col(partition_column).isin(affected))
            merged = merge_frames(scope, b, keys, null_safe=null_safe, active_column=active_column)
            scratch = wh.stage(merged, "merged", partition_column)
            try:
                written = set(wh.partition_values(scratch, partition_column))
                wh.overwrite_partitions(table, wh.read(scratch), arranged=True)
                emptied = sorted(set(affected) - written)
                wh.drop_partitions(table, partition_column, emptied)
                result.partitions_rewritten = sorted(written)
                result.partitions_dropped = emptied
            finally:
                wh.drop(scratch)
        else:
            merged = merge_frames(target, b, keys, null_safe=null_safe, active_column=active_column)
            wh.swap_in(wh.stage(merged, "merged"), table)
        return result


def delete_keys(wh: Warehouse, table: str, keys_df: DataFrame, keys, partition_column: str) -> list:
    """Remove every row whose key is in ``keys_df``; only partitions holding such rows are rewritten.

    Returns the partitions that held them (emptied ones are dropped).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    target = wh.read(table)
    affected = sorted(r[0] for r in target.join(keys_df.select(*keys), keys, "left_semi").select(partition_column).distinct().collect())
    if not affected:
        return []
    kept = target.where(F.col(partition_column).isin(affected)).join(keys_df.select(*keys), keys, "left_anti")
    scratch = wh.stage(kept, "kept", partition_column)
    try:
        written = set(wh.partition_values(scratch, partition_column))
        wh.overwrite_partitions(table, wh.read(scratch), arranged=True)
        wh.drop_partitions(table, partition_column, sorted(set(affected) - written))
    finally:
        wh.drop(scratch)
    return affected
