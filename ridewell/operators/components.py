"""Groups of rows that are linked directly or through others.

Connected components by alternating large-star and small-star steps: each step points nodes
to smaller neighbours, until all of a component point to its smallest.  The number of steps
grows with the logarithm of the longest chain.  Each step's minima are written before they are
joined back, so both sides of the join are shuffled and a node with very many links is split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Write = Callable[[DataFrame], DataFrame]


def _large_star(links: DataFrame, write: Write) -> DataFrame:
    """Point all larger neighbours of a node to the smallest of it and its neighbours."""
    both = links.union(links.select("low", "node")).toDF("node", "other")
    least = write(both.groupBy("node").agg(F.least("node", F.min("other")).alias("low")))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "low")


def _small_star(links: DataFrame, write: Write) -> DataFrame:
    """Point a node and its smaller neighbours to the smallest of them."""
    least = write(links.groupBy("node").agg(F.min("low").alias("least")))
    moved = links.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least.toDF("node", "low")).distinct()


def _is_stars(links: DataFrame) -> bool:
    """Whether every node has one link and none links on."""
    ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(links: DataFrame, write: Write) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has two columns of comparable values, in any order and repeated at will; links of a
    node with itself and links with null count for nothing.  ``write`` stores a DataFrame and
    returns it as read back.  Returns ``node`` and ``low`` for every node but the smallest ones.
    """
    a, b = (F.col(c) for c in links.columns)
    links = write(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    while not _is_stars(links):
        links = write(_small_star(write(_large_star(links, write).distinct()), write))
    return links
