"""Key resolution of replayed extracts.

Extracts are replayed, so a key can arrive as exact copies (harmless) or as
several different versions with nothing to order them (ambiguous).  Resolution
keeps one row per key whose rows are all equal and quarantines every raw row
of an ambiguous key.

It is one aggregation on the key: per key the smallest and greatest row (as a
struct of the other columns) and the raw row count.  Smallest equal to greatest,
null-safely, means every row of the key is the same.  Partial aggregation runs
before the shuffle, so exact copies and a hot key collapse map-side.

Where a warehouse is at hand, :func:`resolved_apart` counts the keys first and groups whole
rows only of those that repeat.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewell.sources.warehouse import Warehouse

#: How many repeated keys are sent to every task at most.
FEW_KEYS = 4_000_000


@dataclass
class Resolved:
    """Result of resolving a table on its key."""

    rows: DataFrame          # one row per unambiguous key, original columns and order
    ambiguous: DataFrame     # key columns and raw_rows of the quarantined keys
    source: DataFrame        # the raw input
    keys: tuple[str, ...]

    def quarantined_rows(self, reason: str = "ambiguous_key") -> DataFrame:
        """Raw rows of ambiguous keys, with the reason they were held back."""
        amb = self.ambiguous.select(*self.keys)
        return self.source.join(amb, list(self.keys), "left_semi").withColumn("reason", F.lit(reason))


def key_versions(df: DataFrame, keys: str | list[str] | tuple[str, ...]) -> DataFrame:
    """Per key one of its rows (``_row``), whether all its rows are equal (``_same``) and their number."""
    keys = (keys,) if isinstance(keys, str) else tuple(keys)
    row = F.struct(*[c for c in df.columns if c not in keys] or [F.lit(True)])
    grouped = df.groupBy(*keys).agg(F.min(row).alias("_row"), F.max(row).alias("_hi"), F.count(F.lit(1)).alias("raw_rows"))
    return grouped.select(*keys, "_row", F.col("_row").eqNullSafe(F.col("_hi")).alias("_same"), "raw_rows")


def resolve(df: DataFrame, keys: str | list[str] | tuple[str, ...], versions: DataFrame | None = None) -> Resolved:
    """Resolve ``df`` on ``keys``: copies count once, conflicting keys are quarantined.

    A caller that needs both the rows and the quarantined keys writes
    :func:`key_versions` to a table and passes it as ``versions``, so that
    both come from one pass over the input.
    """
    keys = (keys,) if isinstance(keys, str) else tuple(keys)
    versions = key_versions(df, keys) if versions is None else versions
    rows = versions.where("_same").select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])
    return Resolved(rows, versions.where("NOT _same").select(*keys, "raw_rows"), df, keys)


def resolved(df: DataFrame, keys: str | list[str] | tuple[str, ...]) -> DataFrame:
    """Only the resolved rows of :func:`resolve`."""
    return resolve(df, keys).rows


@contextlib.contextmanager
def resolved_apart(wh: Warehouse, df: DataFrame, key: str) -> Iterator[DataFrame]:
    """The rows of :func:`resolved`, for the length of a ``with`` block, without shuffling most of them.

    Only keys are shuffled to find those that repeat.  Rows of other keys pass as they are.  If
    more than ``FEW_KEYS`` keys repeat, all rows are grouped.
    """
    with wh.staged(df.groupBy(key).count().where("count > 1").select(key), "repeated") as repeated:
        n = repeated.count()
        if n > FEW_KEYS:
            yield resolved(df, key)
        elif n:
            few = F.broadcast(repeated)
            again = df.join(few, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
            once = df.where(F.col(key).isNotNull()).join(few, key, "left_anti")
            yield once.unionByName(resolved(again, key)).select(*df.columns)
        else:
            yield df
