"""Structured Streaming forms of the ride loads and running totals.

Each micro-batch goes through ``foreachBatch`` into warehouse tables with the
same merges the batch jobs use, so the sink is idempotent: if a batch is
re-run after a failure (the checkpoint records only committed batches), the
merge by key writes the same rows again.  Conflicting versions of a key are
recognised across batches: a key whose new row differs from the landed one is
removed from the landing table and remembered as quarantined, so later copies
of it stay out too.  All its rows are kept in a quarantine table.  The result after the whole stream equals one full load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewell.config import PARTITION_COLUMN, RIDES_SCHEMA
from ridewell.functions.columns import hour_start, is_cancelled, is_completed, ride_date
from ridewell.operators.merge import delete_keys, upsert
from ridewell.operators.resolve import key_versions, resolve
from ridewell.sources.tables import table_path
from ridewell.sources.warehouse import Warehouse, with_created_date


def read_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of source table ``name`` in ``folder`` (a dataset folder or a single file)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, name)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


class RideLanding:
    """Idempotent per-batch merge of rides into a day-partitioned landing table."""

    def __init__(self, wh: Warehouse, table: str = "src_rides", keys=("ride_id",)):
        self.wh, self.table, self.keys = wh, table, list(keys)
        self.quarantine = f"quarantine_keys_{table}"
        self.held = f"quarantine_rows_{table}"

    def _known_conflicts(self) -> DataFrame | None:
        return self.wh.read(self.quarantine) if self.wh.exists(self.quarantine) else None

    def _hold(self, batch: DataFrame, conflicts: DataFrame) -> None:
        """Keep every different row of the conflicting keys, those landed before included."""
        rows = batch.join(conflicts.select(*self.keys), self.keys, "left_semi")
        if self.wh.exists(self.table):
            landed = self.wh.read(self.table).join(conflicts.select(*self.keys), self.keys, "left_semi")
            rows = rows.unionByName(landed.drop(PARTITION_COLUMN))
        if self.wh.exists(self.held):
            name = self.wh.stage(rows.subtract(self.wh.read(self.held)), "held_rows")
            self.wh.append(self.held, self.wh.read(name))
            self.wh.drop(name)
        else:
            self.wh.create(self.held, rows.distinct())

    def merge(self, batch: DataFrame) -> list:
        """Merge one batch; returns the day partitions it touched."""
        res = resolve(batch, self.keys)
        rows = res.rows
        known = self._known_conflicts()
        if known is not None:
            rows = rows.join(known.select(*self.keys), self.keys, "left_anti")
        conflicts = res.ambiguous.select(*self.keys, F.lit(None).cast("date").alias("landed_on"))
        earlier: list = []
        if known is not None:
            # A stopped run may have noted a key without removing its landed row or updating
            # that row's day, so keys noted before are removed again and their days reported.
            carried = known.join(batch.select(*self.keys).distinct(), self.keys, "left_semi").select(*self.keys, "landed_on")
            earlier = [r[0] for r in carried.select("landed_on").distinct().collect()]
            conflicts = conflicts.unionByName(carried)
        if self.wh.exists(self.table):
            # Find the days holding the batch's keys from the key and day
            # columns alone, then compare whole rows within those days only.
            target = self.wh.read(self.table)
            days = sorted(
                r[0]
                for r in target.select(*self.keys, PARTITION_COLUMN)
                .join(rows.select(*self.keys), self.keys, "left_semi")
                .select(PARTITION_COLUMN)
                .distinct()
                .collect()
            )
            if days:
                landed = target.where(F.col(PARTITION_COLUMN).isin(days))
                cols = [c for c in landed.columns if c not in (*self.keys, PARTITION_COLUMN)]
                differ = (
                    rows.alias("b")
                    .join(landed.alias("t"), self.keys)
                    .where(~F.struct(*[F.col(f"b.{c}") for c in cols]).eqNullSafe(F.struct(*[F.col(f"t.{c}") for c in cols])))
                    .select(*self.keys, F.col(f"t.{PARTITION_COLUMN}").alias("landed_on"))
                )
                conflicts = conflicts.unionByName(differ)
                ambiguous = target.join(res.ambiguous.select(*self.keys), self.keys, "left_semi")
                conflicts = conflicts.unionByName(ambiguous.select(*self.keys, F.col(PARTITION_COLUMN).alias("landed_on")))
        conflicts = conflicts.groupBy(*self.keys).agg(F.max("landed_on").alias("landed_on")).persist()
        try:
            if conflicts.isEmpty():
                # The rows read only the batch and the quarantine list, neither of
                # which the merge below changes, so they need no staging.
                result = upsert(self.wh, self.table, with_created_date(rows), self.keys, partition_column=PARTITION_COLUMN, check_unique=False)
                return sorted(set(result.partitions_rewritten) | set(result.partitions_dropped))
            # Fix the batch's rows and new conflicts before the tables they were read from change.
            staged_rows = self.wh.stage(rows, "stream_rows")
            staged_conflicts = self.wh.stage(conflicts, "stream_conflicts")
        finally:
            conflicts.unpersist()
        try:
            rows, conflicts = self.wh.read(staged_rows), self.wh.read(staged_conflicts)
            self._hold(batch, conflicts)
            upsert(self.wh, self.quarantine, conflicts.withColumn("reason", F.lit("ambiguous_key")), self.keys, check_unique=False)
            days = delete_keys(self.wh, self.table, conflicts, self.keys, PARTITION_COLUMN) if self.wh.exists(self.table) else []
            rows = rows.join(conflicts, self.keys, "left_anti")
            result = upsert(self.wh, self.table, with_created_date(rows), self.keys, partition_column=PARTITION_COLUMN, check_unique=False)
            return sorted({*days, *earlier, *result.partitions_rewritten, *result.partitions_dropped} - {None})
        finally:
            self.wh.drop(staged_rows)
            self.wh.drop(staged_conflicts)

    def settle(self, batch: DataFrame) -> str:
        """Find what of ``batch`` is to be landed, and write it to a new scratch table by day.

        Keys with several different rows, landed and held ones included, are held back and removed
        from the landing table, as :meth:`merge` does.  Rows that are landed already are left out.
        All copies of a row have its ``created_at``, so no key of the result is on two days.
        """
        seen, landed = batch, None
        if self.wh.exists(self.held):
            # A stopped run may have noted a key without removing its landed row.
            seen = seen.unionByName(self.wh.read(self.held))
        if self.wh.exists(self.table):
            landed = self.wh.read(self.table).join(seen.select(*self.keys), self.keys, "left_semi")
            seen = seen.unionByName(landed.drop(PARTITION_COLUMN))
        with self.wh.staged(key_versions(seen, self.keys), "versions") as versions:
            res = resolve(seen, self.keys, versions)
            if not res.ambiguous.isEmpty():
                conflicts = res.ambiguous.select(*self.keys, F.lit(None).cast("date").alias("landed_on"), F.lit("ambiguous_key").alias("reason"))
                known = self._known_conflicts()
                self._hold(batch, conflicts)
                upsert(self.wh, self.quarantine, conflicts if known is None else conflicts.join(known, self.keys, "left_anti"), self.keys, check_unique=False)
                if landed is not None:
                    delete_keys(self.wh, self.table, conflicts, self.keys, PARTITION_COLUMN)
            rows = res.rows
            if landed is not None:
                rows = rows.join(self.wh.read(self.table).select(*self.keys), self.keys, "left_anti")
            return self.wh.stage(with_created_date(rows), "days", PARTITION_COLUMN)


def stream_upsert_rides(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream rides and upsert each micro-batch by ride_id into the landing table.

    This and the other streams keep tables and checkpoint in ``warehouse``, by default a new
    one; a later call with the same warehouse resumes where the last one stopped.
    """
    wh = warehouse or Warehouse.create_new(spark, "stream")
    landing = RideLanding(wh)
    run_available(
        read_stream(spark, source_dir, "rides", RIDES_SCHEMA, files_per_batch),
        lambda df, epoch: landing.merge(df),
        f"{wh.location}/_checkpoints/rides",
    )
    return wh.read("src_rides")


def _recompute_days(wh: Warehouse, table: str, days: list, build) -> None:
    """Recompute the rows of ``days`` from the landing table and merge them by day partition."""
    if not days:
        return
    rides = wh.read("src_rides").where(F.col(PARTITION_COLUMN).isin(days)).drop(PARTITION_COLUMN)
    fresh = build(rides)
    if wh.exists(table):
        wh.overwrite_partitions(table, fresh)
        present = set(wh.partition_values(table, "ride_date"))
        held = {r[0] for r in fresh.select("ride_date").distinct().collect()}
        wh.drop_partitions(table, "ride_date", [d for d in days if d in present and d not in held])
    else:
        wh.create(table, fresh, "ride_date")


def daily_totals(rides: DataFrame) -> DataFrame:
    return rides.groupBy(ride_date("created_at").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(is_cancelled()).cast("bigint").alias("cancelled"),
        F.sum("fare").alias("total_fare"),
    )


def hourly_windows(rides: DataFrame) -> DataFrame:
    start = hour_start("created_at")
    return rides.groupBy("driver_id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(is_completed()).cast("bigint").alias("completed")
    ).select(
        "driver_id", "window_start", (F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(1))).alias("window_end"),
        "rides", "completed", F.to_date("window_start").alias("ride_date"),
    )


def _stream_with_days(spark, source_dir, table, build, files_per_batch, warehouse):
    wh = warehouse or Warehouse.create_new(spark, "stream")
    landing = RideLanding(wh)

    def handle(df, epoch):
        _recompute_days(wh, table, landing.merge(df), build)

    run_available(read_stream(spark, source_dir, "rides", RIDES_SCHEMA, files_per_batch), handle, f"{wh.location}/_checkpoints/{table}")
    return wh.read(table)


def stream_daily_totals(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Per-day ride totals kept current as rides stream in; late rides update their own day."""
    return _stream_with_days(spark, source_dir, "daily_totals", daily_totals, files_per_batch, warehouse).select(
        "ride_date", "rides", "cancelled", "total_fare"
    )


def stream_driver_hourly_windows(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Each driver's rides in tumbling one-hour windows of created_at over a ride stream."""
    return _stream_with_days(spark, source_dir, "driver_hours", hourly_windows, files_per_batch, warehouse).drop("ride_date")


def stream_rides_with_watermark(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Per-day totals that drop rides more than two days behind the newest event time seen.

    Event time is the wall-clock ``created_at`` read as a UTC instant, so the
    session time zone never shifts it.  Each batch replaces the totals of the days it
    changed, the newest included; rows behind the watermark are dropped by the aggregation.
    """
    wh = warehouse or Warehouse.create_new(spark, "stream")
    c = F.col("created_at")
    event = F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), F.lit("UTC"))
    stream = read_stream(spark, source_dir, "rides", RIDES_SCHEMA, files_per_batch).withColumn("event_time", event)
    totals = (
        stream.withWatermark("event_time", "2 days")
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("rides"), F.count_if(is_cancelled()).cast("bigint").alias("cancelled"), F.sum("fare").alias("total_fare"))
        .select(F.date_from_unix_date(F.floor(F.unix_seconds("window.start") / 86400).cast("int")).alias("ride_date"), "rides", "cancelled", "total_fare")
    )

    def handle(df, epoch):
        upsert(wh, "watermarked_totals", df, ["ride_date"], check_unique=False)

    q = (
        totals.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", f"{wh.location}/_checkpoints/watermark")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if not wh.exists("watermarked_totals"):
        return spark.createDataFrame([], "ride_date date, rides bigint, cancelled bigint, total_fare decimal(20,2)")
    return wh.read("watermarked_totals")
