"""Unique constraints on several columns at once, as if rows were inserted one after the other.

A row is accepted if no row accepted earlier holds one of its values.  A rejected row frees
its values for later ones, so whether a row counts can hang on a chain of others.  Rounds
settle this without a sequence: a row that comes first for all its values is certain to be
accepted, and all others with one of these values to be rejected.  What is left goes through
the next round; there are as many as the longest such chain has accepted rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accepted_values(rows: DataFrame, unique: list[str], write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The values that accepted rows hold: ``slot`` (column number and value) and the row's ``place``.

    ``rows`` has a distinct ``place`` in the order of insertion, and ``unique`` columns, of which
    the first is never null; nulls in the others are equal to nothing.  ``write`` stores a
    DataFrame and returns it as read back.
    """
    slots = F.filter(F.array(*(slot(i, c) for i, c in enumerate(unique))), lambda s: s["value"].isNotNull())
    claims = write(rows.select("place", F.size(slots).alias("n"), F.explode(slots).alias("slot")))
    taken = None
    while True:
        # Minima combine before the shuffle, so that a very common value costs no more than others.
        first = claims.groupBy("slot").agg(F.min(F.struct("place", "n")).alias("row")).select("slot", "row.*")
        sure = first.groupBy("place").agg(F.first("n").alias("n"), F.collect_list("slot").alias("slots")).where(F.size("slots") == F.col("n"))
        found = write(sure.select(F.explode("slots").alias("slot"), "place"))
        taken = found if taken is None else taken.union(found)
        settled = claims.join(found.select("slot"), "slot").select("place").distinct()
        claims = write(claims.join(settled, "place", "left_anti"))
        if claims.isEmpty():
            return write(taken)


def slot(number: int, column: str):
    return F.struct(F.lit(number).alias("column"), F.col(column).cast("string").alias("value"))
