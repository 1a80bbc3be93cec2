"""Dashboard and question-answering reports over the fact and analytics tables.

All are grouped aggregates with integer-unit means (exact before rounding) and,
for the top-k reports, ``orderBy().limit()``, which Spark runs as a per-task
top-k followed by a merge of k rows per task, never a global sort.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.numeric import (
    exact_mean,
    exact_ratio_pct,
    round_half_away,
    to_units,
)
from quotewise.plans.models import year_month

IMPACT_DAY_PCT = 1.0
FX_SHOCK_PCT = 1.0
SHOCK_LOOKBACK_DAYS = 3
SELLOFF_SECTORS = ("Financials", "Energy")


def _mean4(col: str) -> tuple[F.Column, F.Column]:
    """Aggregates for an exact mean of a 4-place column: unit sum and count of non-NULLs."""
    return (
        F.sum(to_units(F.col(col), 4)).alias(f"_{col}_u"),
        F.count(col).alias(f"_{col}_n"),
    )


def _mean4_out(col: str) -> F.Column:
    return exact_mean(F.col(f"_{col}_u"), F.col(f"_{col}_n"), 4)


def sector_price_trend(fact: DataFrame) -> DataFrame:
    """Daily mean close per sector (NULL sector is its own group)."""
    g = fact.groupBy("trade_date", "sector").agg(*_mean4("close_price"), F.count(F.lit(1)).alias("bars"))
    return g.select("trade_date", "sector", _mean4_out("close_price").alias("avg_close_price"), "bars")


def fx_vs_market_return(fact: DataFrame) -> DataFrame:
    """Per trading day: the USD/MYR rate and the equal-weight mean return of all stocks."""
    g = fact.groupBy("trade_date").agg(
        F.max("usd_myr_rate").alias("usd_myr_rate"),
        *_mean4("daily_return_pct"),
        F.count_distinct("ticker").alias("stocks"),
    )
    return g.select(
        "trade_date",
        "usd_myr_rate",
        _mean4_out("daily_return_pct").alias("avg_return_pct"),
        F.col("stocks").cast("long").alias("stocks"),
    )


def sector_avg_return(fact: DataFrame) -> DataFrame:
    """Mean daily return per sector over the whole history."""
    g = fact.filter(F.col("daily_return_pct").isNotNull()).groupBy("sector").agg(*_mean4("daily_return_pct"))
    return g.select(
        "sector",
        _mean4_out("daily_return_pct").alias("avg_daily_return_pct"),
        F.col("_daily_return_pct_n").cast("long").alias("days"),
    )


def top_companies_high_volatility(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies with the best mean return on their high-volatility days."""
    g = fact.filter(F.col("is_high_volatility")).groupBy("ticker", "company_name").agg(
        *_mean4("daily_return_pct"), F.count(F.lit(1)).alias("days")
    )
    return (
        g.select("ticker", "company_name", _mean4_out("daily_return_pct").alias("avg_return_pct"), "days")
        .orderBy(
            F.col("avg_return_pct").desc_nulls_last(),
            F.col("ticker").asc_nulls_first(),
            F.col("company_name").asc_nulls_first(),
        )
        .limit(k)
    )


def stock_overview(fact: DataFrame) -> DataFrame:
    """Per stock: mean close, mean daily return, total volume and trading days."""
    g = fact.groupBy("ticker", "company_name", "sector").agg(
        *_mean4("close_price"),
        *_mean4("daily_return_pct"),
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("days"),
    )
    return g.select(
        "ticker",
        "company_name",
        "sector",
        _mean4_out("close_price").alias("avg_close_price"),
        _mean4_out("daily_return_pct").alias("avg_return_pct"),
        F.col("total_volume").cast("long").alias("total_volume"),
        F.col("days").cast("long").alias("days"),
    )


def sector_composition(fact: DataFrame) -> DataFrame:
    """Each sector's summed close and its share of the summed close of all rows.

    Sums are integer units, so the shares are exact ratios. The total is a
    window over the per-sector rows, a handful of rows after the aggregate.
    """
    g = fact.groupBy("sector").agg(F.sum(to_units(F.col("close_price"), 4)).alias("_u"))
    total = F.sum("_u").over(Window.partitionBy())
    return g.select(
        "sector",
        (F.col("_u") / 1e4).alias("total_close"),
        exact_ratio_pct(F.col("_u"), total, 4).alias("share_pct"),
    )


def fact_slice(
    fact: DataFrame,
    start: dt.date | str = "2025-01-01",
    end: dt.date | str = "2025-06-30",
    sectors: Sequence[str] = ("Financials", "Energy"),
) -> DataFrame:
    """Fact rows with ``start <= trade_date <= end`` and sector in ``sectors``."""
    return fact.filter(
        F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        & F.col("sector").isin(*sectors)
    )


def top_sectors(monthly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sectors with the highest average of their monthly mean returns."""
    rows = monthly.filter(F.col("sector").isNotNull() & F.col("avg_monthly_return_pct").isNotNull())
    g = rows.groupBy("sector").agg(*_mean4("avg_monthly_return_pct"))
    return (
        g.select(
            "sector",
            _mean4_out("avg_monthly_return_pct").alias("mean_monthly_return_pct"),
            F.col("_avg_monthly_return_pct_n").cast("long").alias("months"),
        )
        .orderBy(F.col("mean_monthly_return_pct").desc_nulls_last(), F.col("sector").asc())
        .limit(k)
    )


def fx_monthly_trend(daily_rate: DataFrame) -> DataFrame:
    """Monthly mean USD/MYR rate over every rate day."""
    g = daily_rate.groupBy(year_month("rate_date").alias("year_month")).agg(
        F.sum(to_units(F.col("usd_myr_rate"), 6)).alias("_u"), F.count(F.lit(1)).alias("days")
    )
    return g.select("year_month", exact_mean(F.col("_u"), F.col("days"), 6, 4).alias("avg_usd_myr"), "days")


def top_signals(signals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` signals with the largest absolute daily return."""
    return signals.orderBy(
        F.abs(F.col("daily_return_pct")).desc_nulls_last(),
        F.col("ticker").asc_nulls_first(),
        F.col("trade_date").asc_nulls_first(),
        F.col("company_name").asc_nulls_first(),
    ).limit(k)


def signal_monthly_counts(signals: DataFrame) -> DataFrame:
    """Signals per month, sector, type and severity, with the number of stocks."""
    return signals.groupBy(
        year_month("trade_date").alias("year_month"), "sector", "signal_type", "signal_severity"
    ).agg(
        F.count(F.lit(1)).alias("signals"),
        F.count_distinct("ticker").cast("long").alias("stocks"),
    )


def latest_bars(staged: DataFrame) -> DataFrame:
    """Each ticker's latest staged bar: close, return and volume."""
    last = F.max(F.struct("trade_date", "close_price", "daily_return_pct", "volume")).alias("_l")
    return staged.groupBy("ticker").agg(last).select("ticker", "_l.*")


def ticker_history_span(staged: DataFrame) -> DataFrame:
    """Per ticker: first and last trading day, bars, and the longest gap in calendar days."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    gaps = staged.select(
        "ticker", "trade_date", F.datediff("trade_date", F.lag("trade_date").over(w)).alias("_gap")
    )
    return gaps.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )


def rolling_volatility(staged: DataFrame, bars: int = 20) -> DataFrame:
    """Per staged bar, the sample deviation of the ticker's daily returns over its last ``bars`` bars.

    The frame is the current bar and the ``bars - 1`` valid bars before it
    (trading days, not calendar days); NULL returns are skipped, and the
    deviation is NULL with fewer than two returns in the frame. Rounded to 4
    places, halves away from zero. The window runs per ticker over one row per
    trading day, so a task's share is bounded by the calendar.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(-(bars - 1), 0)
    ret = F.col("daily_return_pct")
    return staged.select(
        "ticker",
        "trade_date",
        "daily_return_pct",
        F.count(ret).over(w).alias("window_returns"),
        round_half_away(F.stddev_samp(ret).over(w), 4).alias("rolling_volatility_pct"),
    )


def stock_monthly_performance(staged: DataFrame) -> DataFrame:
    """Per stock and month: mean daily return, trading days and volume."""
    rows = staged.filter(F.col("daily_return_pct").isNotNull())
    g = rows.groupBy("ticker", year_month("trade_date").alias("year_month")).agg(
        *_mean4("daily_return_pct"),
        F.count(F.lit(1)).alias("trading_days"),
        F.sum("volume").alias("total_volume"),
    )
    return g.select(
        "ticker",
        "year_month",
        _mean4_out("daily_return_pct").alias("avg_return_pct"),
        F.col("trading_days").cast("long").alias("trading_days"),
        F.col("total_volume").cast("long").alias("total_volume"),
    )


def sector_return_by_fx_regime(impact: DataFrame) -> DataFrame:
    """Mean monthly sector return in ringgit-weakening months against the other months."""
    g = impact.groupBy("sector", "myr_depreciation_flag").agg(
        F.count(F.lit(1)).alias("months"), *_mean4("avg_sector_return_pct")
    )
    return g.select(
        "sector",
        "myr_depreciation_flag",
        F.col("months").cast("long").alias("months"),
        _mean4_out("avg_sector_return_pct").alias("avg_return_pct"),
    )


def sector_fx_sensitivity(impact: DataFrame) -> DataFrame:
    """Per sector: least-squares slope and correlation of monthly return on the FX change.

    Both are NULL with fewer than two months or a zero variance.
    """
    y, x = "avg_sector_return_pct", "usd_myr_change_pct"
    rows = impact.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = rows.groupBy("sector").agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_sxx(F.col(y), F.col(x)).alias("_sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("_syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("_sxy"),
    )
    ok = (F.col("months") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    return g.select(
        "sector",
        F.col("months").cast("long").alias("months"),
        F.when(ok, F.col("_sxy") / F.col("_sxx")).alias("slope"),
        F.when(ok, F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))).alias("correlation"),
    )


def fx_moves(daily_rate: DataFrame) -> DataFrame:
    """Daily USD/MYR moves in percent against the previous listed rate day.

    The series has one row per calendar day, so ordering it in one partition is
    bounded by the calendar, not by the data.
    """
    w = Window.orderBy("rate_date")
    prev = F.lag("usd_myr_rate").over(w)
    return daily_rate.select(
        "rate_date", ((F.col("usd_myr_rate") - prev) / prev * 100.0).alias("move_pct")
    ).filter(F.col("move_pct").isNotNull())


def fx_shock_before_selloff(
    daily_rate: DataFrame,
    signals: DataFrame,
    shock_pct: float = FX_SHOCK_PCT,
    lookback_days: int = SHOCK_LOOKBACK_DAYS,
    sectors: Sequence[str] = SELLOFF_SECTORS,
) -> DataFrame:
    """Heavy losses in the given sectors 1 to ``lookback_days`` days after an FX shock.

    Each shock day is spread to the days it can precede, the largest shock per
    day is kept, and losses are matched on that day: an equi-join against a
    table bounded by the calendar, broadcast to the signal rows.
    """
    shocks = fx_moves(daily_rate).filter(F.abs(F.col("move_pct")) >= shock_pct)
    reach = shocks.select(
        "rate_date",
        "move_pct",
        F.explode(F.sequence(F.date_add("rate_date", 1), F.date_add("rate_date", lookback_days))).alias(
            "trade_date"
        ),
    )
    best = reach.groupBy("trade_date").agg(
        F.max(F.struct(F.abs(F.col("move_pct")).alias("a"), "rate_date", "move_pct")).alias("_b")
    )
    best = best.select("trade_date", F.col("_b.rate_date").alias("shock_date"), F.col("_b.move_pct").alias("_m"))
    losses = signals.filter((F.col("signal_type") == "EXTREME_LOSS") & F.col("sector").isin(*sectors))
    return losses.join(F.broadcast(best), "trade_date").select(
        "ticker",
        "trade_date",
        "sector",
        "daily_return_pct",
        "shock_date",
        round_half_away(F.col("_m"), 4).alias("prior_move_pct"),
    )


def volatile_on_impact_days(fact: DataFrame, market: DataFrame, k: int = 10, impact_pct: float = IMPACT_DAY_PCT) -> DataFrame:
    """The ``k`` stocks whose returns varied most on days the whole market moved ``impact_pct``."""
    days = market.filter(F.abs(F.col("avg_return_pct")) >= impact_pct).select("trade_date")
    rows = fact.filter(F.col("daily_return_pct").isNotNull()).join(F.broadcast(days), "trade_date", "left_semi")
    g = rows.groupBy("ticker").agg(
        F.stddev_samp("daily_return_pct").alias("_sd"), F.count(F.lit(1)).alias("days")
    )
    return (
        g.filter(F.col("days") >= 2)
        .select("ticker", round_half_away(F.col("_sd"), 4).alias("return_stddev"), F.col("days").cast("long").alias("days"))
        .orderBy(F.col("return_stddev").desc_nulls_last(), F.col("ticker").asc())
        .limit(k)
    )


def sector_daily_returns(fact: DataFrame) -> DataFrame:
    """Per sector and trading day, the equal-weight mean daily return (unrounded) and the stock-days."""
    rows = fact.filter(F.col("daily_return_pct").isNotNull())
    return rows.groupBy("sector", "trade_date").agg(
        F.avg("daily_return_pct").alias("sector_return_pct"), F.count(F.lit(1)).alias("bars")
    )


def sector_drawdowns(fact: DataFrame) -> DataFrame:
    """Per sector and calendar year, the deepest fall of the sector's equal-weight daily index.

    The index compounds the sector's mean daily return from its first day
    (``prod(1 + r / 100)``, summed as logarithms); the drawdown of a day is
    the index against its running peak. Per year: the deepest drawdown in
    percent, the day it was reached (earliest on ties) and the day of the peak
    it is measured from, which may lie in an earlier year; it is null while the
    index has only been below the level it started from. Each sector's series
    has one row per trading day, so the window is bounded by the calendar.
    """
    daily = sector_daily_returns(fact)
    upto = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    level = daily.select(
        "sector",
        "trade_date",
        F.exp(F.sum(F.log1p(F.col("sector_return_pct") / 100.0)).over(upto)).alias("_index"),
    )
    peaked = level.select(
        "*",
        F.greatest(
            F.max(F.struct("_index", F.col("trade_date").alias("_peak_date"))).over(upto),
            F.struct(F.lit(1.0).alias("_index"), F.lit(None).cast("date").alias("_peak_date")),
        ).alias("_peak"),
    )
    dd = peaked.select(
        "sector",
        "trade_date",
        F.year("trade_date").alias("year"),
        ((F.col("_index") / F.col("_peak._index") - 1.0) * 100.0).alias("_dd"),
        F.col("_peak._peak_date").alias("_peak_date"),
    )
    worst = F.min(F.struct("_dd", "trade_date", "_peak_date"))
    return dd.groupBy("sector", "year").agg(worst.alias("_w"), F.count(F.lit(1)).alias("days")).select(
        "sector",
        "year",
        round_half_away(F.col("_w._dd"), 4).alias("max_drawdown_pct"),
        F.col("_w.trade_date").alias("trough_date"),
        F.col("_w._peak_date").alias("peak_date"),
        F.col("days").cast("long").alias("days"),
    )


def fx_lead_lag(fact: DataFrame, daily_rate: DataFrame, max_lag: int = 5) -> DataFrame:
    """Correlation of each sector's daily return with the USD/MYR move ``lag`` rate days earlier.

    Lag 0 pairs a trading day with the move into the same rate day; lag k with
    the move k rate days before. Rate moves are a one-row-per-day series, so
    spreading each move to the k days after it is bounded by the calendar and
    the joined side is broadcast. Per (sector, lag): the number of paired days
    and Pearson's correlation, NULL with fewer than two days or no variance.
    """
    moves = fx_moves(daily_rate)
    w = Window.orderBy("rate_date")
    wide = moves.select("rate_date", *[F.lag("move_pct", k).over(w).alias(f"_m{k}") for k in range(max_lag + 1)])
    lagged = wide.select(
        F.col("rate_date").alias("trade_date"),
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("lag_days"), F.col(f"_m{k}").alias("move_pct")) for k in range(max_lag + 1)])
        ).alias("_m"),
    ).select("trade_date", "_m.lag_days", "_m.move_pct")
    lagged = lagged.filter(F.col("move_pct").isNotNull())
    pairs = sector_daily_returns(fact).join(F.broadcast(lagged), "trade_date")
    y, x = F.col("sector_return_pct"), F.col("move_pct")
    g = pairs.groupBy("sector", "lag_days").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
    )
    ok = (F.col("days") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    return g.select(
        "sector",
        "lag_days",
        F.col("days").cast("long").alias("days"),
        F.when(ok, F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))).alias("correlation"),
    )


def stock_sketches(fact: DataFrame, precision: int = 14) -> DataFrame:
    """Per month and sector, a HyperLogLog sketch of the stocks that have a return.

    A stored sketch takes at most ``2 ** precision`` bytes. Counts are within about
    ``1 / 2 ** (precision / 2)`` of the exact ones, however many sketches are merged.
    """
    rows = fact.filter(F.col("daily_return_pct").isNotNull() & F.col("trade_date").isNotNull())
    return rows.groupBy(year_month("trade_date").alias("year_month"), "sector").agg(
        F.hll_sketch_agg("ticker", precision).alias("stocks")
    )


def monthly_stock_count(sketches: DataFrame) -> DataFrame:
    """Approximate distinct stocks of each month and sector."""
    return sketches.select("year_month", "sector", F.hll_sketch_estimate("stocks").alias("approx_stock_count"))


def stock_count_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Approximate distinct stocks of each sector over the months from ``first`` to ``last`` (``YYYY-MM``).

    A stock counts once, in however many months it traded, which monthly counts could not tell.
    """
    months = sketches.filter(F.col("year_month").between(first, last))
    return months.groupBy("sector").agg(F.hll_sketch_estimate(F.hll_union_agg("stocks")).alias("approx_stock_count"))


def approx_sector_stock_count(fact: DataFrame) -> DataFrame:
    """Approximate distinct stocks per month and sector."""
    return monthly_stock_count(stock_sketches(fact))


def approx_feed_key_count(bar_feed: DataFrame, buckets: int = 64, rsd: float = 0.02) -> DataFrame:
    """Exact landed rows and an approximate count of distinct (ticker, trade_date) keys.

    Keys are split into ``buckets`` by their hash and each bucket gets its own
    HyperLogLog++ sketch; the estimates are summed. Independent bucket errors
    average out, so the total's relative error is about ``rsd / sqrt(buckets)``
    while every sketch stays small (a single high-precision sketch is far
    slower to build and merge).
    """
    key = F.xxhash64(F.col("ticker"), F.col("trade_date"))
    per_bucket = bar_feed.groupBy(F.pmod(key, F.lit(buckets)).alias("_b")).agg(
        F.count(F.lit(1)).alias("_rows"), F.approx_count_distinct(key, rsd).alias("_keys")
    )
    return per_bucket.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_keys"), F.lit(0)).cast("long").alias("approx_keys"),
    )
