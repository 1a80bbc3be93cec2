"""What dividends do to stored prices.

The vendor scales the prices of days before an ex-date by the dividend's factor, but only in bars that are
fetched after it. Stored bars of one ticker therefore mix dividend bases, depending on when each was loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.functions.numeric import round_half_away
from quotewise.operators.latest import latest_per_key
from quotewise.plans.price_ingest import BAR_KEY, PRICE_COLUMNS, revised_bars

CLOSE_TOLERANCE = 0.0002


def utc_date(time: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def effective_dividends(actions: DataFrame) -> DataFrame:
    """(ticker, ex_date, price_factor): the last announced record of each ex-date, if confirmed and usable."""
    columns = ["ticker", "ex_date", "announced_at", "action_id", "status", "price_factor"]
    last = latest_per_key(actions.select(columns), ["ticker", "ex_date"], ["announced_at", "action_id"])
    factor = F.col("price_factor")
    return last.filter((F.col("status") == "confirmed") & (factor > 0) & ~F.isnan(factor)).select(
        "ticker", "ex_date", "price_factor"
    )


def with_factors(bars: DataFrame, actions: DataFrame, since: Column, before: Column | None = None) -> DataFrame:
    """Add ``factors``: those of the dividends after the bar's day with an ex-date from ``since`` to ``before``.

    A ticker has at most one dividend a day, so its dividends fit into one array, and bars aren't multiplied.
    """
    by_ticker = (
        effective_dividends(actions)
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list(F.struct("ex_date", "price_factor"))).alias("_dividends"))
    )

    def applies(d: Column) -> Column:
        inside = (d["ex_date"] > F.col("trade_date")) & (d["ex_date"] >= since)
        return inside if before is None else inside & (d["ex_date"] < before)

    factors = F.transform(F.filter("_dividends", applies), lambda d: d["price_factor"])
    return (
        bars.join(by_ticker, "ticker", "left")
        .withColumn("factors", F.coalesce(factors, F.array().cast("array<double>")))
        .drop("_dividends")
    )


def product(factors: str) -> Column:
    return F.aggregate(factors, F.lit(1.0), lambda p, f: p * f)


def readjusted_prices(raw_prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Raw prices on the dividend basis of today: each multiplied by the factors its load came too early for."""
    bars = with_factors(raw_prices, actions, utc_date("ingested_at")).withColumn(
        "pending_factor", round_half_away(product("factors"), 8)
    )
    return bars.select(
        *BAR_KEY,
        *[(F.col(c) * F.col("pending_factor")).alias(c) for c in PRICE_COLUMNS],
        "volume",
        F.size("factors").cast("long").alias("pending_actions"),
        "pending_factor",
    )


def revision_causes(batch: DataFrame, actions: DataFrame) -> DataFrame:
    """Each bar whose close changed between loads: do the dividends between its loads explain the change?"""
    revised = with_factors(
        revised_bars(batch), actions, utc_date("first_ingested_at"), utc_date("final_ingested_at")
    ).withColumn("expected_close", F.col("first_close") * product("factors"))
    explained = (F.size("factors") > 0) & (
        F.abs(F.col("final_close") - F.col("expected_close")) <= CLOSE_TOLERANCE
    )
    return revised.select(
        *BAR_KEY,
        "first_close",
        "final_close",
        F.size("factors").cast("long").alias("dividends"),
        "expected_close",
        F.when(explained, "dividend").otherwise("correction").alias("cause"),
    )
