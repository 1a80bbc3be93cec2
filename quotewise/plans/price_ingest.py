"""From landed vendor bars to raw price batches, with the load's audit trail.

A price load asks the vendor for every ticker on its list and lands what comes
back in ``bar_feed``; ``fetch_log`` records each request and its error, if any.
This module turns that into:

* ``ingest_prices``   normalised batch rows, one per landed bar and load;
* ``ingest_audit``    per request: ERROR, WARNING (nothing returned) or OK;
* ``price_load_guard`` per load: may it be written at all;
* ``load_summary``    per load: counts of the above;
* ``duplicate_feed_rows`` and ``bar_revisions``, two views of feed quality;
* ``merge_history``   what each load did to the raw table when replayed in order.

Every step is one or two aggregations keyed on the bar's identity. Each one
combines map-side before its shuffle, so copies of a bar, or a ticker that is
refetched by every load, are collapsed inside the map tasks instead of being
sent whole to one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise import schemas
from quotewise.functions.numeric import round_half_away, round_half_even
from quotewise.operators.latest import first_and_last

PRICE_PLACES = 4
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_KEY = ("ticker", "trade_date")
LOAD_BAR_KEY = ("load_id", "ticker", "trade_date")
FEW_FAILURES = 500_000  # so many failed requests fit into every task


def failed_requests(fetch_log: DataFrame) -> DataFrame:
    """(load_id, ticker) pairs whose fetch reported an error."""
    return fetch_log.filter(F.col("error_text").isNotNull()).select("load_id", "ticker").distinct()


def stored_failures(fetch_log: DataFrame) -> DataFrame:
    """``failed_requests``, found once for all steps that drop their bars."""
    return sent_if_few(failed_requests(fetch_log))


def sent_if_few(failed: DataFrame) -> DataFrame:
    """Failed requests, stored and counted.

    Spark can't tell from the size of the log how few they are, and would shuffle the whole feed to drop their
    bars; counted, they are sent to the bars instead.
    """
    failed = failed.checkpoint(eager=True)
    return F.broadcast(failed) if failed.count() <= FEW_FAILURES else failed


def _has_close(df: DataFrame) -> F.Column:
    return F.col("close_price").isNotNull() & ~F.isnan("close_price")


def normalise_bars(bars: DataFrame) -> DataFrame:
    """Vendor bar columns as raw batch columns: prices rounded, volume made whole."""
    vol = F.col("volume")
    return bars.select(
        "load_id",
        "ticker",
        "trade_date",
        *[round_half_even(F.col(c), PRICE_PLACES).alias(c) for c in PRICE_COLUMNS],
        F.when(vol.isNull() | F.isnan(vol), F.lit(0).cast("long"))
        .otherwise(vol.try_cast("long"))
        .alias("volume"),
        "ingested_at",
    )


def kept_bars(bar_feed: DataFrame, fetch_log: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """Normalised landed bars that survive ingestion, copies not yet removed.

    Bars of a failed (load, ticker) fetch are dropped whole, even when some
    landed; bars without a close are dropped. Nothing else is filtered.
    ``failed`` may pass in the ``stored_failures(fetch_log)``.
    """
    failed = failed_requests(fetch_log) if failed is None else failed
    kept = bar_feed.filter(_has_close(bar_feed)).join(failed, ["load_id", "ticker"], "left_anti")
    return normalise_bars(kept).select(*schemas.PRICE_BATCH_COLUMNS)


def ingest_prices(bar_feed: DataFrame, fetch_log: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """Raw price batch rows of every landed load, copies of a landed row counted once.

    The de-duplication aggregates map-side before its shuffle, so a bar landed
    many times never reaches one task as a crowd of copies.
    """
    return (
        kept_bars(bar_feed, fetch_log, failed)
        .dropDuplicates(list(LOAD_BAR_KEY))
        .select(*schemas.PRICE_BATCH_COLUMNS)
    )


def pair_counts(bar_feed: DataFrame) -> DataFrame:
    """Per landed (load_id, ticker): bars landed and bars with a close, copies counted once.

    Copies are collapsed by an aggregation on the bar key first, which
    combines map-side: however many copies of one bar land, each map task
    sends at most one row per bar. Only then are bars counted per pair.
    """
    bars = bar_feed.groupBy(*LOAD_BAR_KEY).agg(
        F.max(_has_close(bar_feed)).alias("_close"), F.min("ingested_at").alias("_ingested")
    )
    return bars.groupBy("load_id", "ticker").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if("_close").alias("with_close"),
        F.min("_ingested").alias("first_ingested_at"),
    )


def ingest_audit(fetch_log: DataFrame, bar_feed: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """One row per fetch request: ERROR, WARNING (no bars landed) or OK, and rows loaded.

    ``row_count`` equals the number of ``ingest_prices`` rows of the pair.
    ``pairs`` may pass in an already computed ``pair_counts(bar_feed)``.
    """
    pairs = pair_counts(bar_feed) if pairs is None else pairs
    j = fetch_log.select("request_id", "load_id", "ticker", "error_text").join(
        pairs.select("load_id", "ticker", "landed", "with_close"), ["load_id", "ticker"], "left"
    )
    failed = F.col("error_text").isNotNull()
    status = (
        F.when(failed, "ERROR")
        .when(F.coalesce(F.col("landed"), F.lit(0)) == 0, "WARNING")
        .otherwise("OK")
    )
    rows = F.when(failed, F.lit(0)).otherwise(F.coalesce(F.col("with_close"), F.lit(0)))
    return j.select(
        "request_id",
        "load_id",
        "ticker",
        status.alias("status"),
        rows.cast("long").alias("row_count"),
    )


def loaded_pairs(fetch_log: DataFrame, pairs: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """(load_id, ticker) pairs that yield ``ingest_prices`` rows: not failed, some bar with a close."""
    failed = failed_requests(fetch_log) if failed is None else failed
    return pairs.filter(F.col("with_close") > 0).join(failed, ["load_id", "ticker"], "left_anti")


def loads_with_rows(fetch_log: DataFrame, pairs: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """Loads that yield ``ingest_prices`` rows, with their earliest ``ingested_at``."""
    return (
        loaded_pairs(fetch_log, pairs, failed)
        .groupBy("load_id")
        .agg(F.min("first_ingested_at").alias("load_start"))
    )


def price_load_guard(
    fetch_log: DataFrame, bar_feed: DataFrame, pairs: DataFrame | None = None, failed: DataFrame | None = None
) -> DataFrame:
    """Per requested load: tickers requested, tickers loaded, and whether it may be written.

    A ticker is loaded when its fetch did not fail and at least one of its
    bars has a close, i.e. when it has ``ingest_prices`` rows.
    """
    pairs = pair_counts(bar_feed) if pairs is None else pairs
    requested = fetch_log.groupBy("load_id").agg(F.count_distinct("ticker").alias("requested"))
    loaded = loaded_pairs(fetch_log, pairs, failed).groupBy("load_id").agg(F.count(F.lit(1)).alias("loaded"))
    n = F.coalesce(F.col("loaded"), F.lit(0)).cast("long")
    return requested.join(loaded, "load_id", "left").select(
        "load_id",
        F.col("requested").cast("long").alias("requested"),
        n.alias("loaded"),
        (n > 0).alias("passes"),
    )


def load_summary(audit: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Per load: start time, requests, failed/empty/ok fetches and rows loaded."""
    started = fetch_log.groupBy("load_id").agg(F.min("requested_at").alias("started_at"))
    counts = audit.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("status") == "ERROR").alias("failed"),
        F.count_if(F.col("status") == "WARNING").alias("empty"),
        F.count_if(F.col("status") == "OK").alias("ok"),
        F.sum("row_count").alias("row_count"),
    )
    return counts.join(started, "load_id", "left").select(
        "load_id",
        "started_at",
        *[F.col(c).cast("long").alias(c) for c in ("requested", "failed", "empty", "ok", "row_count")],
    )


def duplicate_feed_rows(bar_feed: DataFrame) -> DataFrame:
    """Landed rows stored more than once within one load, with their number of copies.

    The feed guarantees that rows equal in (load_id, ticker, trade_date) are
    copies of each other, so grouping on those three columns counts copies of
    whole rows while shuffling three columns instead of the whole feed.
    """
    return (
        bar_feed.groupBy(*LOAD_BAR_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("ticker", "trade_date", "load_id", "copies")
    )


def feed_rejections(bar_feed: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Landed bars that never reach a batch, with the load and the reason."""
    failed = failed_requests(fetch_log).withColumn("_failed", F.lit(True))
    j = bar_feed.select("load_id", "ticker", "trade_date", "close_price").join(
        failed, ["load_id", "ticker"], "left"
    )
    reason = F.when(F.col("_failed"), "failed_fetch").otherwise("missing_close")
    return (
        j.filter(F.col("_failed").isNotNull() | ~_has_close(j))
        .select(
            F.lit("feed").alias("stage"),
            "ticker",
            "trade_date",
            "load_id",
            reason.alias("reason"),
        )
        .dropDuplicates(["ticker", "trade_date", "load_id"])
    )


def bar_closes(bar_feed: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """What ``revised_bars`` needs of the bars that survive ingestion, copies included, all loads of a bar in one task.

    Few bars have copies, so combining them before the shuffle would only fill the memory of the tasks that read
    the feed, and the more the larger its files are. Spark keeps the partitions of a shuffle small.
    """
    closes = kept_bars(bar_feed, fetch_log).select(*LOAD_BAR_KEY, "close_price", "ingested_at")
    return closes.repartition(*BAR_KEY)


def revised_bars(batch: DataFrame) -> DataFrame:
    """Bars whose close differs between loads, with their first and final close and when each was loaded.

    Copies of a bar within a load only change ``loads``, the number of rows.
    """
    first, final = first_and_last(["ingested_at", "load_id"], "close_price")
    g = batch.groupBy(*BAR_KEY).agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("close_price").alias("_lo"),
        F.max("close_price").alias("_hi"),
        first.alias("first_close"),
        final.alias("final_close"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("final_ingested_at"),
    )
    return g.filter(F.col("_lo") != F.col("_hi")).drop("_lo", "_hi")


def bar_revisions(batch: DataFrame) -> DataFrame:
    """Bars whose close differs between loads: number of loads, first and final close."""
    change = F.try_divide(F.col("final_close") - F.col("first_close"), F.col("first_close")) * 100
    return revised_bars(batch).select(
        *BAR_KEY,
        "loads",
        "first_close",
        "final_close",
        round_half_away(change, 4).alias("change_pct"),
    )


def merge_history(batch: DataFrame) -> DataFrame:
    """Replay loads in time order and count keys each one inserted, replaced or left unchanged.

    Loads are ordered by their earliest ``ingested_at`` (then ``load_id``); each
    load replaces the stored row of every key it holds. A row's predecessor is
    looked for among the loads of its own day; only the first row of each day
    is compared with the last one of an earlier day. So no window holds more
    of a bar's versions than one day's loads, or two for each day.
    """
    starts = batch.groupBy("load_id").agg(F.min("ingested_at").alias("_load_start"))
    values = ["open_price", "high_price", "low_price", "close_price", "volume"]
    in_day = Window.partitionBy(*BAR_KEY, "_day").orderBy("_load_start", "load_id")
    over_days = Window.partitionBy(*BAR_KEY).orderBy("_load_start", "load_id")
    row = F.struct(*values)
    rows = (
        batch.join(starts, "load_id")
        .withColumn("_day", F.to_date("_load_start"))
        .select(
            *BAR_KEY,
            "load_id",
            "_load_start",
            row.alias("_row"),
            F.lag(row).over(in_day).alias("_before"),
            F.lead("load_id").over(in_day).isNull().alias("_closes"),
        )
    )
    ends = rows.filter(F.col("_before").isNull() | F.col("_closes")).withColumn(
        "_earlier", F.lag("_row").over(over_days)
    )
    compared = (
        rows.filter(F.col("_before").isNotNull())
        .select("load_id", "_row", "_before")
        .unionByName(
            ends.filter(F.col("_before").isNull()).select("load_id", "_row", F.col("_earlier").alias("_before"))
        )
    )
    same = F.col("_row").eqNullSafe(F.col("_before"))
    return compared.groupBy("load_id").agg(
        F.count_if(F.col("_before").isNull()).alias("inserted"),
        F.count_if(F.col("_before").isNotNull() & ~same).alias("replaced"),
        F.count_if(F.col("_before").isNotNull() & same).alias("unchanged"),
    )
