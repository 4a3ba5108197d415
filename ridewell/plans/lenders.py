"""Lender statistics from saved pages, as pure DataFrame transforms.

A page is accepted when its marked block yields exactly nine amounts; they are
named by position.  Other pages go to a rejects table with a reason and never
touch the statistics table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewell.config import METRIC_COLUMNS
from ridewell.functions.pages import amounts, block_headings, token_numbers, token_units
from ridewell.operators.merge import merge_frames
from ridewell.operators.sequences import next_value, previous_value

STATS_COLUMNS = ("organization_name", *METRIC_COLUMNS, "created_at", "updated_at", "is_active")


def distinct_pages(parsed: DataFrame) -> DataFrame:
    """One row per page_id (rows sharing a page_id are copies).

    Copies go after parsing, so the shuffle carries what was found and no whole page.
    """
    return parsed.dropDuplicates(["page_id"])


def page_headings(pages: DataFrame) -> DataFrame:
    """page_id, headings of the marked block, and whether the page has the block."""
    parsed = pages.select("page_id", block_headings("html").alias("_p"))
    return distinct_pages(parsed.select("page_id", F.col("_p.headings").alias("headings"), F.col("_p.has_block").alias("has_block")))


def page_number_tokens(pages: DataFrame) -> DataFrame:
    """One row per page and token: position, number as written, unit or null."""
    h = page_headings(pages)
    zipped = h.select("page_id", F.arrays_zip(token_numbers(F.col("headings")).alias("number"), token_units(F.col("headings")).alias("unit")).alias("t"))
    return zipped.select("page_id", F.posexplode("t").alias("position", "tok")).select(
        "page_id", F.col("position").cast("int").alias("position"), F.col("tok.number").alias("number"), F.col("tok.unit").alias("unit")
    )


def page_amounts(pages: DataFrame) -> DataFrame:
    """page_id and the page's amounts, in token order."""
    return page_headings(pages).select("page_id", amounts(F.col("headings")).alias("amounts"))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages with organization, fetch time, block flag and amounts."""
    d = distinct_pages(pages.select("page_id", "organization_name", "fetched_at", block_headings("html").alias("_p")))
    return d.select(
        "page_id", "organization_name", "fetched_at",
        F.col("_p.has_block").alias("has_block"),
        amounts(F.col("_p.headings")).alias("amounts"),
    )


def accepted_metrics(parsed: DataFrame) -> DataFrame:
    """Pages with exactly nine amounts, the amounts named by position."""
    ok = parsed.where(F.size("amounts") == len(METRIC_COLUMNS))
    return ok.select(
        "page_id", "organization_name", "fetched_at",
        *[F.get(F.col("amounts"), i).alias(name) for i, name in enumerate(METRIC_COLUMNS)],
    )


def rejected_pages(parsed: DataFrame) -> DataFrame:
    """Pages that cannot yield the nine statistics, with the reason."""
    bad = parsed.where(F.size("amounts") != len(METRIC_COLUMNS))
    return bad.select(
        "page_id", "organization_name",
        F.when(F.col("has_block"), "wrong_count").otherwise("no_block").alias("reason"),
        F.size("amounts").cast("int").alias("amounts_found"),
    )


def page_metrics(pages: DataFrame) -> DataFrame:
    return accepted_metrics(parsed_pages(pages))


def page_rejects(pages: DataFrame) -> DataFrame:
    return rejected_pages(parsed_pages(pages))


def newest_per_organization(metrics: DataFrame) -> DataFrame:
    """Each organization's newest accepted page (by fetch time, then page id) as a statistics row."""
    newest = metrics.groupBy("organization_name").agg(
        F.max_by(F.struct(*METRIC_COLUMNS, "fetched_at"), F.struct("fetched_at", "page_id")).alias("_n")
    )
    return newest.select(
        "organization_name",
        *[F.col(f"_n.{m}").alias(m) for m in METRIC_COLUMNS],
        F.col("_n.fetched_at").alias("created_at"),
        F.col("_n.fetched_at").alias("updated_at"),
        F.lit(True).alias("is_active"),
    )


def refreshed_stats(stats: DataFrame, metrics: DataFrame) -> DataFrame:
    """The statistics table after merging each organization's newest page into its active row."""
    return merge_frames(stats.select(*STATS_COLUMNS), newest_per_organization(metrics), ["organization_name"], active_column="is_active")


def stats_history(stats: DataFrame, metrics: DataFrame) -> DataFrame:
    """Type 2 history: a page whose metrics differ from the active row closes it and appends a new one.

    After any page the active metrics equal that page's metrics, so a page
    changes the table exactly when it differs from the previous page of its
    organization (the first page compares with the current active row).  Both
    comparisons are ordered window steps, bucketed by fetch day.
    """
    stats = stats.select(*STATS_COLUMNS)
    metric_struct = F.struct(*METRIC_COLUMNS)
    current = stats.where(F.col("is_active")).groupBy("organization_name").agg(
        F.max_by(metric_struct, "created_at").alias("_active")
    )
    seq = metrics.select(
        "organization_name", "page_id", "fetched_at", metric_struct.alias("_m"), F.to_date("fetched_at").alias("_day")
    )
    order = ["fetched_at", "page_id"]
    seq = previous_value(seq, "organization_name", "_day", order, "_m", "_prev_m")
    seq = seq.join(current, "organization_name", "left").withColumn(
        "_before", F.coalesce(F.col("_prev_m"), F.col("_active"))
    )
    changes = seq.where(F.col("_before").isNull() | ~F.col("_m").eqNullSafe(F.col("_before")))
    changes = next_value(changes.drop("_prev_m", "_before"), "organization_name", "_day", order, "fetched_at", "_next_at")
    first_change = changes.groupBy("organization_name").agg(F.min("fetched_at").alias("_closed_at"))

    appended = changes.select(
        "organization_name",
        *[F.col(f"_m.{m}").alias(m) for m in METRIC_COLUMNS],
        F.col("fetched_at").alias("created_at"),
        F.coalesce("_next_at", "fetched_at").alias("updated_at"),
        F.col("_next_at").isNull().alias("is_active"),
    )
    old = stats.join(first_change, "organization_name", "left")
    closing = F.col("is_active") & F.col("_closed_at").isNotNull()
    kept = old.select(
        "organization_name",
        *METRIC_COLUMNS,
        "created_at",
        F.when(closing, F.col("_closed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
    )
    return kept.unionByName(appended)


def metric_changes(metrics: DataFrame) -> DataFrame:
    """Day-over-day change of each lender's disbursed total, newest accepted page per day."""
    daily = metrics.groupBy("organization_name", F.to_date("fetched_at").alias("fetch_date")).agg(
        F.max_by("funding_disbursed_since_est_rp", F.struct("fetched_at", "page_id")).alias("disbursed")
    )
    w = Window.partitionBy("organization_name").orderBy("fetch_date")
    return daily.withColumn("previous_disbursed", F.lag("disbursed").over(w)).select(
        "organization_name", "fetch_date", "disbursed", "previous_disbursed",
        (F.col("disbursed") - F.col("previous_disbursed")).alias("change"),
    )


def fetch_coverage(parsed: DataFrame) -> DataFrame:
    """Per lender: pages saved, accepted, rejected by reason, fetch span and distinct days."""
    n = len(METRIC_COLUMNS)
    return parsed.groupBy("organization_name").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.size("amounts") == n).cast("bigint").alias("accepted"),
        F.count_if(~F.col("has_block")).cast("bigint").alias("no_block"),
        F.count_if(F.col("has_block") & (F.size("amounts") != n)).cast("bigint").alias("wrong_count"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.count_distinct(F.to_date("fetched_at")).alias("days"),
    )


def market_daily(metrics: DataFrame) -> DataFrame:
    """Per day, without gaps, the totals over all lenders' newest statistics known by then.

    A lender's page of a day changes the totals by its difference from the lender's
    page before it, so only one row per day meets in the running sums.
    """
    totals = {
        "fund_recipients": "fund_recipients_since_est_no",
        "fund_providers": "fund_providers_since_est",
        "funding_disbursed_rp": "funding_disbursed_since_est_rp",
    }
    known = F.struct(*[F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,0)").alias(name) for name, c in totals.items()])
    newest = metrics.groupBy("organization_name", F.to_date("fetched_at").alias("day")).agg(
        F.max_by(known, F.struct("fetched_at", "page_id")).alias("now")
    )
    steps = newest.withColumn("before", F.lag("now").over(Window.partitionBy("organization_name").orderBy("day")))
    daily = steps.groupBy("day").agg(
        F.count_if(F.col("before").isNull()).alias("lenders"),
        F.count("now").alias("updated"),
        *[F.sum(F.col("now")[name] - F.coalesce(F.col("before")[name], F.lit(0))).alias(name) for name in totals],
    )
    days = Window.orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(
        "day", "updated", F.sum("lenders").over(so_far).alias("lenders"),
        *[F.sum(name).over(so_far).cast("decimal(38,0)").alias(name) for name in totals],
        F.coalesce(F.date_sub(F.lead("day").over(days), 1), "day").alias("until"),
    )
    return running.withColumn("stat_date", F.explode(F.sequence("day", "until"))).select(
        "stat_date", "lenders", F.when(F.col("stat_date") == F.col("day"), F.col("updated")).otherwise(0).alias("updated"), *totals
    )
