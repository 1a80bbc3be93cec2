"""Structured Streaming versions of the raw upserts and of the extreme-move alerts.

Landed files are read with ``readStream`` (declared schema, any arrival order
and batching). Each micro-batch is applied with ``foreachBatch`` through the
same idempotent upsert as the batch jobs, so:

* progress lives in the query's checkpoint folder; a restart replays at most the
  last uncommitted micro-batch, and replaying it changes nothing;
* a row older than the stored row of its key never overwrites it, because the
  merge keeps the greatest (ingested_at, batch id) per key whatever the order;
* the stored table is rewritten partition by partition and stays readable
  between micro-batches.

No streaming state store is needed: the table itself is the state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from quotewise import schemas
from quotewise.operators import upsert as U
from quotewise.plans import fx_ingest, jobs, models, price_ingest


def _start(stream: DataFrame, fn, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_bar_stream(spark: SparkSession, landing: str, pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """Landed bar files under ``landing`` as a stream (optionally only files matching ``pattern``)."""
    reader = spark.readStream.schema(schemas.BAR_FEED)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def read_payload_stream(
    spark: SparkSession, landing: str, pattern: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Landed rate payload files under ``landing`` as a stream."""
    reader = spark.readStream.schema(schemas.FX_PAYLOADS)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def price_batch_applier(spark: SparkSession, fetch_log: DataFrame, root: str):
    """``foreachBatch`` function merging landed bars into the raw price table under ``root``."""
    U.ensure_checkpoint_dir(spark)
    table = jobs.raw_prices_table(root)
    failed = price_ingest.stored_failures(fetch_log)

    def apply(bars: DataFrame, batch_id: int) -> None:
        batch = price_ingest.kept_bars(bars, fetch_log, failed)  # the merge drops copies
        U.upsert(spark, table, batch.select(*schemas.RAW_PRICE_COLUMNS, "load_id"), record=False)

    return apply


def stream_price_upsert(
    spark: SparkSession,
    bars: DataFrame,
    fetch_log: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying the bar stream ``bars`` to the raw price table under ``root``."""
    return _start(bars, price_batch_applier(spark, fetch_log, root), checkpoint, "stream_price_upsert", available_now)


def payload_batch_applier(spark: SparkSession, root: str):
    """``foreachBatch`` function merging landed payloads into the raw rate table under ``root``."""
    table = jobs.raw_rates_table(root)
    quarantine = os.path.join(root, "logs", "rejected_payloads_stream")

    def apply(payloads: DataFrame, batch_id: int) -> None:
        classified = fx_ingest.classify_payloads(payloads).persist()
        try:
            rejected = classified.filter(F.col("verdict") != "ok").select(
                "payload_id", "requested_at", "verdict", "dates", "entries"
            )
            # Keyed by the micro-batch, so a replayed batch replaces its own rows.
            rejected.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch").parquet(quarantine)
            rows = fx_ingest.flatten_usable(classified)
            U.upsert(spark, table, rows.select(*schemas.RAW_RATE_COLUMNS, "payload_id"), record=False)
        finally:
            classified.unpersist()

    return apply


def stream_fx_upsert(
    spark: SparkSession, payloads: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start applying the payload stream to the raw rate table under ``root``."""
    return _start(payloads, payload_batch_applier(spark, root), checkpoint, "stream_fx_upsert", available_now)


def alerts_path(root: str) -> str:
    return os.path.join(root, "extreme_moves")


def alert_batch_applier(spark: SparkSession, fetch_log: DataFrame, root: str, threshold_pct: float):
    """``foreachBatch`` function: merge bars, then recompute the alerts of the tickers they touch.

    A bar's return depends on the previous valid bar of its ticker, so a late or
    corrected bar can change the alerts of later days. The raw rows of the
    touched tickers are found by a join, and their alerts are recomputed over their whole history, one row per trading
    day. Alerts live in hash buckets of the ticker; a touched bucket is
    rewritten as its untouched tickers' alerts plus the recomputed ones, after
    a checkpoint that cuts the lineage to the bucket being replaced.
    """
    prices = price_batch_applier(spark, fetch_log, root)
    path = alerts_path(root)
    bucket = F.pmod(F.xxhash64("ticker"), F.lit(ALERT_BUCKETS))

    def apply(bars: DataFrame, batch_id: int) -> None:
        prices(bars, batch_id)
        tickers = bars.filter(F.col("ticker").isNotNull()).select("ticker").distinct().checkpoint(eager=True)
        if tickers.isEmpty():
            return
        raw = jobs.raw_prices_view(spark, root).join(tickers, "ticker", "left_semi")
        fresh = models.extreme_moves(models.stg_stock_prices(raw), threshold_pct).withColumn("bucket", bucket)
        touched = tickers.select("ticker", bucket.alias("bucket"))
        kept = read_alerts_with_markers(spark, root).join(
            touched.select("bucket").distinct(), "bucket", "left_semi"
        ).join(tickers, "ticker", "left_anti")
        # One marker row (NULL ticker) per touched bucket, so a bucket whose
        # alerts all disappeared is still replaced; readers drop the markers.
        markers = touched.select("bucket").distinct().select(
            F.lit(None).cast("string").alias("ticker"),
            F.lit(None).cast("date").alias("trade_date"),
            F.lit(None).cast("double").alias("close_price"),
            F.lit(None).cast("double").alias("daily_return_pct"),
            "bucket",
        )
        out = kept.filter(F.col("ticker").isNotNull()).unionByName(fresh).unionByName(markers)
        out = out.checkpoint(eager=True)
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)

    return apply


def stream_extreme_moves(
    spark: SparkSession,
    bars: DataFrame,
    fetch_log: DataFrame,
    root: str,
    checkpoint: str,
    threshold_pct: float = models.EXTREME_MOVE_PCT,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the alert table of extreme daily moves current as bars stream in."""
    fn = alert_batch_applier(spark, fetch_log, root, threshold_pct)
    return _start(bars, fn, checkpoint, "stream_extreme_moves", available_now)


ALERT_SCHEMA = "ticker string, trade_date date, close_price double, daily_return_pct double, bucket long"
ALERT_BUCKETS = 64


def read_alerts_with_markers(spark: SparkSession, root: str) -> DataFrame:
    """The stored alert rows with their bucket, marker rows included; empty before the first write."""
    try:
        return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path(root))
    except AnalysisException:
        return spark.createDataFrame([], ALERT_SCHEMA)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The current alert table: ticker, trade_date, close_price, daily_return_pct."""
    cols = ["ticker", "trade_date", "close_price", "daily_return_pct"]
    try:
        return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path(root)).filter(F.col("ticker").isNotNull()).select(*cols)
    except AnalysisException:
        return spark.createDataFrame([], "ticker string, trade_date date, close_price double, daily_return_pct double")
