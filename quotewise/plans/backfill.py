"""Which date ranges to request again, so that every listed company has all its trading days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_backfill_plan(raw_prices: DataFrame, company_list: DataFrame, register: DataFrame) -> DataFrame:
    """Unbroken runs of trading days within a company's listing for which it has no raw price.

    Trading days are those on which any ticker has a price. They are numbered, so a run is a series of
    numbers without a gap, and weekends don't break it. Returns (ticker, window_start, window_end: the day
    after the last missing one, as requests exclude their end, missing_days).
    """
    # One array with an entry for each trading day; tickers get the days of their listings from it.
    calendar = raw_prices.agg(F.array_sort(F.collect_set("trade_date")).alias("days"))
    listings = register.join(company_list.select("ticker").distinct(), "ticker", "left_semi")
    due = (
        listings.select("ticker", "listed_on", "delisted_on", calendar.scalar().alias("days"))
        .select("ticker", "listed_on", "delisted_on", F.posexplode("days").alias("n", "trade_date"))
        .filter("trade_date >= listed_on and (delisted_on is null or trade_date < delisted_on)")
        .select("ticker", "n", "trade_date")
        .distinct()
    )
    missing = due.join(raw_prices.select("ticker", "trade_date"), ["ticker", "trade_date"], "left_anti")
    run = F.col("n") - F.row_number().over(Window.partitionBy("ticker").orderBy("n"))
    return (
        missing.withColumn("run", run)
        .groupBy("ticker", "run")
        .agg(
            F.min("trade_date").alias("window_start"),
            F.date_add(F.max("trade_date"), 1).alias("window_end"),
            F.count("*").alias("missing_days"),
        )
        .drop("run")
    )
