"""Runnable lender-statistics jobs over saved pages: ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewell.config import LENDER_STATS_SCHEMA
from ridewell.operators.merge import upsert
from ridewell.plans import lenders as L
from ridewell.sources.tables import Sources
from ridewell.sources.warehouse import Warehouse


def page_headings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistic headings of each saved page and whether it has the marked block."""
    return L.page_headings(Sources(spark, source_dir).lender_pages)


def page_number_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every number and optional unit in each page's headings, in order."""
    return L.page_number_tokens(Sources(spark, source_dir).lender_pages)


def page_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each page's abbreviated amounts as whole numbers."""
    return L.page_amounts(Sources(spark, source_dir).lender_pages)


def page_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nine named amounts of each well-formed page; other pages are written to a rejects table."""
    wh = Warehouse.create_new(spark, "lenders")
    wh.create("parsed_pages", L.parsed_pages(Sources(spark, source_dir).lender_pages))
    parsed = wh.read("parsed_pages")
    wh.create("page_rejects", L.rejected_pages(parsed))
    return L.accepted_metrics(parsed)


def page_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages that cannot yield the nine statistics, with the reason."""
    return L.page_rejects(Sources(spark, source_dir).lender_pages)


def refresh_lender_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert each lender's newest accepted page into its active statistics row.

    The statistics table is created if absent (here: from the existing table
    in ``source_dir``); rejected pages are written with reasons and leave the
    table alone.  Returns the whole table after the merge.
    """
    s = Sources(spark, source_dir)
    wh = Warehouse.create_new(spark, "lenders")
    wh.create_empty("lender_stats", LENDER_STATS_SCHEMA)
    wh.append("lender_stats", s.lender_stats)
    wh.create("parsed_pages", L.parsed_pages(s.lender_pages))
    parsed = wh.read("parsed_pages")
    wh.create("page_rejects", L.rejected_pages(parsed))
    batch = L.newest_per_organization(L.accepted_metrics(parsed))
    upsert(wh, "lender_stats", batch, ["organization_name"], active_column="is_active")
    return wh.read("lender_stats")


def lender_stats_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full history: a changed page closes the active row and appends a new active one."""
    s = Sources(spark, source_dir)
    wh = Warehouse.create_new(spark, "lenders")
    wh.create("page_metrics", L.page_metrics(s.lender_pages))
    wh.create("lender_stats_history", L.stats_history(s.lender_stats, wh.read("page_metrics")))
    return wh.read("lender_stats_history")


def lender_metric_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-over-day change of each lender's disbursed total."""
    return L.metric_changes(L.page_metrics(Sources(spark, source_dir).lender_pages))


def page_fetch_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lender: pages saved, accepted, rejected by reason, fetch span and days."""
    return L.fetch_coverage(L.parsed_pages(Sources(spark, source_dir).lender_pages))


def lender_market_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals over all lenders, each with its newest statistics known by that day."""
    return L.market_daily(L.page_metrics(Sources(spark, source_dir).lender_pages))
