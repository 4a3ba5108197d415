"""Keeping the lender statistics table current from a stream of saved pages.

Each micro-batch is parsed like the batch job; rejected pages are merged into
a rejects table by page id, and each organization's newest accepted page
overwrites its active statistics row, unless a page already applied is newer
(pages may arrive in any order).  The newest applied page per organization is
kept in a small marks table, merged in the same batch, so a re-run batch
writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewell.config import LENDER_PAGES_SCHEMA, METRIC_COLUMNS
from ridewell.operators.merge import upsert
from ridewell.plans import lenders as L
from ridewell.sources.tables import Sources
from ridewell.sources.warehouse import Warehouse
from ridewell.streaming.rides import read_stream, run_available


def apply_pages(wh: Warehouse, pages: DataFrame) -> None:
    """Merge one batch of pages into ``lender_stats``, ``page_rejects`` and ``lender_marks``."""
    parsed = L.parsed_pages(pages).persist()
    try:
        upsert(wh, "page_rejects", L.rejected_pages(parsed), ["page_id"], check_unique=False)
        metrics = L.accepted_metrics(parsed)
        newest = metrics.groupBy("organization_name").agg(
            F.max_by(F.struct(*METRIC_COLUMNS, "fetched_at", "page_id"), F.struct("fetched_at", "page_id")).alias("n")
        ).select("organization_name", "n.*")
        if wh.exists("lender_marks"):
            marks = wh.read("lender_marks").select(
                "organization_name", F.col("fetched_at").alias("_mf"), F.col("page_id").alias("_mp")
            )
            newest = newest.join(marks, "organization_name", "left").where(
                F.col("_mf").isNull() | (F.struct("fetched_at", "page_id") > F.struct("_mf", "_mp"))
            ).drop("_mf", "_mp")
        newest = newest.persist()
        try:
            rows = newest.select(
                "organization_name", *METRIC_COLUMNS,
                F.col("fetched_at").alias("created_at"), F.col("fetched_at").alias("updated_at"), F.lit(True).alias("is_active"),
            )
            upsert(wh, "lender_stats", rows, ["organization_name"], active_column="is_active")
            upsert(wh, "lender_marks", newest.select("organization_name", "fetched_at", "page_id"), ["organization_name"])
        finally:
            newest.unpersist()
    finally:
        parsed.unpersist()


def stream_lender_pages(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream saved pages and keep each lender's active statistics row current.

    Table and checkpoint stay in ``warehouse``, by default a new one that starts from the existing
    statistics; a later call with the same warehouse resumes where the last one stopped.
    """
    wh = warehouse or Warehouse.create_new(spark, "lenders_stream")
    if not wh.exists("lender_stats"):
        wh.create("lender_stats", Sources(spark, source_dir).lender_stats)
    run_available(
        read_stream(spark, source_dir, "lender_pages", LENDER_PAGES_SCHEMA, files_per_batch),
        lambda df, epoch: apply_pages(wh, df),
        f"{wh.location}/_checkpoints/pages",
    )
    return wh.read("lender_stats").select("organization_name", "funding_disbursed_since_est_rp", "is_active")
