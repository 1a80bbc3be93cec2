"""A landing area where one bar holds a third of all rows: results stay whole and exact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotewise import schemas
from quotewise.plans import price_ingest, reports
from quotewise.plans.chain import merge_price_batches

TS = dt.datetime(2025, 3, 3, 9, 0, 0)


def test_hot_copies(spark):
    normal = [
        (f"T{i % 50:03d}.XB", dt.date(2024, 1, 1) + dt.timedelta(days=i // 50), 2.0, 2.0, 2.0, 2.0, 5.0, 1, TS)
        for i in range(40_000)
    ]
    copies = spark.range(20_000).select(
        F.lit("HOT.XB").alias("ticker"),
        F.lit(dt.date(2025, 1, 2)).alias("trade_date"),
        *[F.lit(1.0).alias(c) for c in ("open_price", "high_price", "low_price", "close_price")],
        F.lit(10.0).alias("volume"),
        F.lit(1).cast("long").alias("load_id"),
        F.lit(TS).alias("ingested_at"),
    )
    feed = spark.createDataFrame(normal, schemas.BAR_FEED).unionByName(copies).repartition(8)
    fetch = spark.createDataFrame([], schemas.FETCH_LOG)

    batch = price_ingest.ingest_prices(feed, fetch)
    assert batch.count() == 40_001
    assert batch.filter(F.col("ticker") == "HOT.XB").count() == 1

    dup = {r.ticker: r.copies for r in price_ingest.duplicate_feed_rows(feed).collect()}
    assert dup == {"HOT.XB": 20_000}

    pairs = {r.ticker: (r.landed, r.with_close) for r in price_ingest.pair_counts(feed).collect()}
    assert pairs["HOT.XB"] == (1, 1) and pairs["T000.XB"] == (800, 800)

    raw = merge_price_batches(price_ingest.kept_bars(feed, fetch))
    assert raw.count() == 40_001

    [row] = reports.approx_feed_key_count(feed).collect()
    assert row.row_count == 60_000 and abs(row.approx_keys - 40_001) <= 0.02 * 40_001
