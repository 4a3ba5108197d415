"""Removal of lines that many of a site's pages repeat beside text of their own.

A line is boilerplate if the pages that count for it are more than a given part of its host's
pages.  Near copies of a page repeat its own content too, so a page counts only if most of its
text stands in lines that few other pages have.  Some pages are added to every host's number,
so that a line needs a few pages to stand out on a small host as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewell.llm.staging import Staging

WORD = r"[^\x20\x09-\x0D]"


def repeated_lines(docs: DataFrame, host: Column, ratio: float, added_pages: int) -> DataFrame:
    """Hashes of the lines that many of a host's pages hold, one row per host that has any.

    ``least`` is the number of pages that a line of the host must exceed.  Pages of one host with
    equal texts count once.  A host cannot have more such lines than its mean number of lines
    a page divided by ``ratio``.
    """
    lines = F.transform(F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)), lambda line: F.xxhash64(line))
    # Each page also brings one empty entry, which counts the pages of its host.
    found = docs.where("text IS NOT NULL").select(
        F.xxhash64(host).alias("host"), F.xxhash64("text").alias("page"), F.explode(F.concat(F.array(F.lit(None).cast("long")), lines)).alias("line")
    )
    pages = found.distinct().groupBy("host", "line").agg(F.count("page").alias("pages"))
    totals = pages.where("line IS NULL").select("host", (ratio * (F.col("pages") + added_pages)).alias("least"))
    # No host's limit is lower than that of an empty one, so that most lines go before the join.
    often = pages.where((F.col("pages") > ratio * added_pages) & F.col("line").isNotNull()).join(totals, "host")
    return often.where("pages > least").groupBy("host").agg(F.collect_list("line").alias("lines"), F.first("least").alias("least"))


def boilerplate_lines(docs: DataFrame, host: Column, repeated: DataFrame) -> DataFrame:
    """Hashes of each host's boilerplate lines, one row per host that has any.

    Only pages with more text in other lines than in ``repeated`` ones count.
    """
    texts = docs.where("text IS NOT NULL").select(F.xxhash64(host).alias("host"), F.xxhash64("text").alias("page"), F.split("text", "\n").alias("all"))
    size = F.aggregate("all", F.lit(0), lambda n, line: n + F.length(line))
    shared = F.filter("all", lambda line: F.array_contains("lines", F.xxhash64(line)))
    known = texts.join(repeated, "host").select("host", "page", "least", size.alias("size"), shared.alias("shared")).where(F.size("shared") > 0)
    own = known.where(2 * F.aggregate("shared", F.lit(0), lambda n, line: n + F.length(line)) < F.col("size"))
    held = own.select("host", "page", "least", F.explode(F.transform("shared", lambda line: F.xxhash64(line))).alias("line")).distinct()
    kept = held.groupBy("host", "line", "least").agg(F.count("page").alias("pages")).where("pages > least")
    return kept.groupBy("host").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def drop_boilerplate(docs: DataFrame, host: Column | str = "source", ratio: float = 0.005, added_pages: int = 1800) -> DataFrame:
    """Drop from each ``text`` the lines found on more than ``ratio`` of its host's pages.

    Pages with mostly repeated text do not count for their lines, so that the own text of near
    copies stays.  ``added_pages`` is added to the number of each host's pages: with the
    defaults a line needs more than 9 pages and half a percent of its host's.

    Lines without a word always stay.
    Rows with a null host form one host of their own.  Returns all rows and columns of
    ``docs`` with the new ``text``, and ``n_dropped_lines`` last (replacing a column of that
    name); a null text stays null, and one that only held boilerplate becomes empty.
    """
    host = F.col(host) if isinstance(host, str) else host
    staging = Staging(docs.sparkSession, "boilerplate")
    repeated = staging.write(repeated_lines(docs, host, ratio, added_pages))
    known = staging.write(boilerplate_lines(docs, host, repeated))
    lines = F.split("row.text", "\n")
    left = F.when(F.col("lines").isNull(), lines).otherwise(F.filter(lines, lambda line: ~F.array_contains("lines", F.xxhash64(line))))
    kept = (
        docs.select(F.struct("*").alias("row"), F.xxhash64(host).alias("host")).join(known, "host", "left")
        .select("row", left.alias("left"), lines.alias("all"))
    )
    names = [name for name in docs.columns if name != "n_dropped_lines"]
    columns = [F.array_join("left", "\n").alias(name) if name == "text" else F.col("row").getField(name).alias(name) for name in names]
    return kept.select(*columns, F.coalesce(F.size("all") - F.size("left"), F.lit(0)).alias("n_dropped_lines"))
