"""Staging, mart and analytics models: the star schema and its three analyses.

::

    raw prices  -> stg_stock_prices ----+
    raw rates   -> stg_exchange_rates --+-> fact_daily_prices -> sector_performance_monthly
    company list-> stg_components -> dim_companies                -> fx_impact_analysis
                                                                  -> volatility_signals

Each model is a function from DataFrames to a DataFrame; nothing here reads or
writes storage. Thresholds are arguments with the project's defaults.

Partitioning: the only wide step over bars is the per-ticker window of
``stg_stock_prices``. The fact keeps that ``ticker`` partitioning, as its
lookups are broadcast or join on the ticker, so per-ticker work downstream (volume baselines in
``volatility_signals``) needs no further shuffle. A ticker's window holds one
row per trading day, so its size is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise import schemas
from quotewise.functions.numeric import (
    div_round_half_away,
    exact_mean,
    round_half_away,
    safe_div,
    to_units,
)

PIVOT_CURRENCIES = ("USD", "MYR", "SGD")
HIGH_VOLATILITY_PCT = 3.0
EXTREME_MOVE_PCT = 5.0
HIGH_SEVERITY_PCT = 10.0
VOLUME_SPIKE_SD = 2.0
RANGE_ANOMALY_SHARE = 0.05

SECTORS = (
    "Financials",
    "Energy",
    "Communications",
    "Utilities",
    "Consumer Staples",
    "Consumer Discretionary",
    "Healthcare",
    "Real Estate",
    "Industrials",
)
MARKET_CAP_CATEGORIES = ("Large Cap", "Mid Cap", "Small Cap")
COMPLIANCE_VALUES = ("Yes", "No")
SIGNAL_TYPES = ("EXTREME_GAIN", "EXTREME_LOSS", "HIGH_VOLUME_SPIKE", "PRICE_RANGE_ANOMALY")
SIGNAL_SEVERITIES = ("LOW", "MEDIUM", "HIGH")
NO_SIGNAL = "NONE"


def year_month(col: str | F.Column) -> F.Column:
    """A date as its ``YYYY-MM`` month."""
    return F.date_format(col, "yyyy-MM")


# --- staging ----------------------------------------------------------------------


def _big(name: str) -> F.Column:
    return F.col(name).cast("decimal(38,0)")


def valid_bar() -> F.Column:
    """Bars staging keeps: positive close and open, high at least low, key present."""
    return (
        (F.col("close_price") > 0)
        & (F.col("open_price") > 0)
        & (F.col("high_price") >= F.col("low_price"))
        & F.col("ticker").isNotNull()
        & F.col("trade_date").isNotNull()
    )


def stg_stock_prices(raw_prices: DataFrame) -> DataFrame:
    """Valid raw bars with the return against the ticker's previous valid bar and the day's range.

    The filter comes first, so a return skips over rejected bars however far
    back the previous valid one is. Nothing is deduplicated.
    """
    kept = raw_prices.filter(F.coalesce(valid_bar(), F.lit(False)))
    prev = F.lag("close_price").over(Window.partitionBy("ticker").orderBy("trade_date"))
    ret = (F.col("close_price") - prev) / prev * 100.0
    return kept.select(
        "ticker",
        "trade_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        round_half_away(ret, 4).alias("daily_return_pct"),
        round_half_away(F.col("high_price") - F.col("low_price"), 4).alias("price_range"),
    )


def fx_pivot(raw_rates: DataFrame) -> DataFrame:
    """Per rate date, the greatest USD and MYR rate side by side (any base, any sign)."""
    ccy = F.col("target_currency")
    return (
        raw_rates.filter(ccy.isin(*PIVOT_CURRENCIES))
        .groupBy("rate_date")
        .agg(
            F.max(F.when(ccy == "USD", F.col("rate"))).alias("eur_usd"),
            F.max(F.when(ccy == "MYR", F.col("rate"))).alias("eur_myr"),
        )
    )


def stg_exchange_rates(raw_rates: DataFrame) -> DataFrame:
    """Positive raw rates, each with its date's USD/MYR cross rate.

    The cross rate is the pivot of the date's rows, so it is computed as a
    window over ``rate_date`` instead of an aggregate joined back: one shuffle.
    """
    w = Window.partitionBy("rate_date")
    ccy = F.col("target_currency")
    eur_usd = F.max(F.when(ccy == "USD", F.col("rate"))).over(w)
    eur_myr = F.max(F.when(ccy == "MYR", F.col("rate"))).over(w)
    cross = round_half_away(safe_div(eur_myr, eur_usd), 6)
    return (
        raw_rates.select(
            "rate_date",
            "base_currency",
            "target_currency",
            "rate",
            cross.alias("usd_myr_rate"),
        )
        .filter(F.col("rate") > 0)
    )


def stg_components(company_list: DataFrame) -> DataFrame:
    """The company list as landed: six text columns, no cleaning, repeats kept."""
    return company_list.select(*[F.col(f.name).cast("string") for f in schemas.COMPANY_LIST.fields])


# --- marts ------------------------------------------------------------------------


def dim_companies(components: DataFrame) -> DataFrame:
    """Company dimension: surrogate key (``.`` replaced by ``_``) and a boolean compliance flag."""
    return components.select(
        F.replace(F.col("ticker"), F.lit("."), F.lit("_")).alias("company_key"),
        "ticker",
        "company_name",
        "sector",
        "subsector",
        "market_cap_category",
        F.coalesce(F.col("is_shariah_compliant") == "Yes", F.lit(False)).alias("is_shariah_compliant"),
    )


def fx_daily_rate(staged_rates: DataFrame) -> DataFrame:
    """One usable USD/MYR rate per day (MYR rows with a positive cross rate)."""
    return (
        staged_rates.filter(
            (F.col("target_currency") == "MYR")
            & F.col("usd_myr_rate").isNotNull()
            & (F.col("usd_myr_rate") > 0)
        )
        .select("rate_date", "usd_myr_rate")
        .distinct()
    )


def fact_daily_prices(
    staged_prices: DataFrame,
    dim: DataFrame,
    daily_rate: DataFrame,
    high_volatility_pct: float = HIGH_VOLATILITY_PCT,
) -> DataFrame:
    """Every staged bar with company attributes, the day's rate, the USD close and a volatility flag.

    A ticker listed twice yields two rows; an unknown ticker keeps one row with
    NULL attributes. Rates are matched on the exact day, never carried forward.

    The daily rate is broadcast, as it has one row per calendar day; how to join
    the dimension is left to Spark, which knows its measured size.
    """
    companies = dim.select(
        "ticker", "company_name", "sector", "subsector", "is_shariah_compliant"
    )
    rates = F.broadcast(daily_rate.withColumnRenamed("rate_date", "trade_date"))
    j = staged_prices.join(companies, "ticker", "left").join(
        rates, "trade_date", "left"
    )
    ret = F.col("daily_return_pct")
    return j.select(
        "ticker",
        "trade_date",
        "company_name",
        "sector",
        "subsector",
        "is_shariah_compliant",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "daily_return_pct",
        "price_range",
        "usd_myr_rate",
        round_half_away(safe_div(F.col("close_price"), F.col("usd_myr_rate")), 4).alias("close_price_usd"),
        F.coalesce(F.abs(ret) > high_volatility_pct, F.lit(False)).alias("is_high_volatility"),
    )


# --- analytics --------------------------------------------------------------------


def sector_performance_monthly(fact: DataFrame) -> DataFrame:
    """Per month and sector: mean and spread of daily returns, volume, volatile stock-days, stocks.

    Means come from integer return units, so they are exact before rounding.
    Rows are returned newest month first, then sector.
    """
    rows = fact.filter(F.col("daily_return_pct").isNotNull() & F.col("trade_date").isNotNull())
    g = rows.groupBy(year_month("trade_date").alias("year_month"), "sector").agg(
        F.sum(to_units(F.col("daily_return_pct"), 4)).alias("_units"),
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("daily_return_pct").alias("_sd"),
        F.sum("volume").alias("total_volume"),
        F.count_if("is_high_volatility").alias("high_volatility_days"),
        F.count_distinct("ticker").alias("stock_count"),
    )
    return g.select(
        "year_month",
        "sector",
        exact_mean(F.col("_units"), F.col("_n"), 4).alias("avg_monthly_return_pct"),
        round_half_away(F.col("_sd"), 4).alias("return_volatility"),
        F.col("total_volume").cast("long").alias("total_volume"),
        F.col("high_volatility_days").cast("long").alias("high_volatility_days"),
        F.col("stock_count").cast("long").alias("stock_count"),
    ).orderBy(F.col("year_month").desc(), F.col("sector").asc())


def fx_impact_analysis(fact: DataFrame) -> DataFrame:
    """Per month and sector: mean USD/MYR rate, its change on the sector's previous month,
    mean return and a ringgit-weakening flag.

    The change and the flag use the unrounded means, held exactly as integer
    sums over counts, so the comparison with the previous month is exact.
    """
    rows = fact.filter(F.col("usd_myr_rate").isNotNull() & F.col("daily_return_pct").isNotNull())
    g = rows.groupBy(year_month("trade_date").alias("year_month"), "sector").agg(
        F.sum(to_units(F.col("usd_myr_rate"), 6)).alias("_fx"),
        F.sum(to_units(F.col("daily_return_pct"), 4)).alias("_ret"),
        F.count(F.lit(1)).alias("_n"),
    )
    w = Window.partitionBy("sector").orderBy("year_month")
    g = g.select(
        "*",
        F.lag("_fx").over(w).alias("_pfx"),
        F.lag("_n").over(w).alias("_pn"),
    )
    # m = fx / n and p = pfx / pn; (m - p) / p = (fx * pn - pfx * n) / (pfx * n)
    cross_now = _big("_fx") * _big("_pn")
    cross_prev = _big("_pfx") * _big("_n")
    change = div_round_half_away(
        (cross_now - cross_prev) * F.lit(10**6).cast("decimal(38,0)"), cross_prev
    ) / 1e4
    return g.select(
        "year_month",
        "sector",
        exact_mean(F.col("_fx"), F.col("_n"), 6, 4).alias("avg_usd_myr"),
        F.when(F.col("_pfx").isNotNull(), change).alias("usd_myr_change_pct"),
        exact_mean(F.col("_ret"), F.col("_n"), 4).alias("avg_sector_return_pct"),
        F.coalesce(cross_now > cross_prev, F.lit(False)).alias("myr_depreciation_flag"),
    ).orderBy(F.col("year_month").desc(), F.col("sector").asc())


def volume_stats(fact: DataFrame) -> DataFrame:
    """Per ticker: mean and sample deviation of volume over its whole history, unrounded."""
    return fact.groupBy("ticker").agg(
        F.avg("volume").alias("avg_volume"), F.stddev_samp("volume").alias("std_volume")
    )


def bars_with_signals(
    fact: DataFrame,
    extreme_pct: float = EXTREME_MOVE_PCT,
    high_pct: float = HIGH_SEVERITY_PCT,
    spike_sd: float = VOLUME_SPIKE_SD,
    range_share: float = RANGE_ANOMALY_SHARE,
) -> DataFrame:
    """Every fact row with its signal: an extreme return, a volume spike or a wide range, or null for none.

    The volume baseline of a ticker covers every fact row of that ticker. It is
    computed as a window over ``ticker``, which the fact is already partitioned
    by, so the baseline joins back without another shuffle.
    """
    w = Window.partitionBy("ticker")
    avg_v, std_v = F.avg("volume").over(w), F.stddev_samp("volume").over(w)
    ret = F.col("daily_return_pct")
    signal = F.when(
        ret.isNotNull(),
        F.when(ret >= extreme_pct, "EXTREME_GAIN")
        .when(ret <= -extreme_pct, "EXTREME_LOSS")
        .when(F.col("volume") > avg_v + spike_sd * std_v, "HIGH_VOLUME_SPIKE")
        .when(F.col("price_range") > F.col("close_price") * range_share, "PRICE_RANGE_ANOMALY"),
    )
    severity = (
        F.when(F.abs(ret) >= high_pct, "HIGH").when(F.abs(ret) >= extreme_pct, "MEDIUM").otherwise("LOW")
    )
    return fact.select(
        "ticker",
        "company_name",
        "trade_date",
        "sector",
        "close_price",
        "daily_return_pct",
        signal.alias("signal_type"),
        severity.alias("_severity"),
    ).select("*", F.when(F.col("signal_type").isNotNull(), F.col("_severity")).alias("signal_severity")).drop("_severity")


def volatility_signals(fact: DataFrame) -> DataFrame:
    """Stock-days with an extreme return, a volume spike or a wide range; one signal each."""
    return bars_with_signals(fact).filter(F.col("signal_type").isNotNull())


def extreme_moves(staged_prices: DataFrame, threshold_pct: float = EXTREME_MOVE_PCT) -> DataFrame:
    """Staged bars whose absolute daily return is at least ``threshold_pct``."""
    return staged_prices.filter(F.abs(F.col("daily_return_pct")) >= threshold_pct).select(
        "ticker", "trade_date", "close_price", "daily_return_pct"
    )
