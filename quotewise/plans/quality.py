"""The project's declared column checks: 77 over every layer, 23 of them for the marts build.

Table names are the stored names; ``raw_stock_prices`` and ``raw_exchange_rates``
are the merged raw tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quotewise.operators import checks as C
from quotewise.operators.checks import Check
from quotewise.plans.models import (
    COMPLIANCE_VALUES,
    MARKET_CAP_CATEGORIES,
    SECTORS,
    SIGNAL_SEVERITIES,
    SIGNAL_TYPES,
)

OHLC = ("open_price", "high_price", "low_price", "close_price")

RAW_PRICE_CHECKS: list[Check] = [
    *C.not_null(
        "raw_stock_prices",
        "ticker",
        "trade_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "ingested_at",
    ),
    *C.positive("raw_stock_prices", *OHLC),
    *C.non_negative("raw_stock_prices", "volume"),
]

RAW_RATE_CHECKS: list[Check] = [
    *C.not_null("raw_exchange_rates", "rate_date", "base_currency", "target_currency", "rate", "ingested_at"),
    *C.positive("raw_exchange_rates", "rate"),
]

NOT_NULL_CHECKS: list[Check] = [
    *C.not_null(
        "raw_stock_prices",
        "ticker",
        "trade_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "ingested_at",
    ),
    *C.not_null("raw_exchange_rates", "rate_date", "base_currency", "target_currency", "rate", "ingested_at"),
    *C.not_null(
        "stg_stock_prices",
        "ticker",
        "trade_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
    ),
    *C.not_null("stg_exchange_rates", "rate_date", "base_currency", "target_currency", "rate"),
    *C.not_null("stg_components", "ticker", "company_name", "sector", "subsector"),
    *C.not_null("dim_companies", "company_key", "ticker", "company_name", "sector"),
    *C.not_null("fact_daily_prices", "ticker", "trade_date", "company_name", "sector", "close_price"),
    *C.not_null("sector_performance_monthly", "year_month", "sector"),
    *C.not_null("fx_impact_analysis", "year_month", "sector"),
    *C.not_null(
        "volatility_signals",
        "ticker",
        "trade_date",
        "company_name",
        "sector",
        "daily_return_pct",
        "signal_type",
    ),
]

UNIQUE_CHECKS: list[Check] = [
    *C.unique("stg_components", "ticker"),
    *C.unique("dim_companies", "company_key", "ticker"),
]

POSITIVE_CHECKS: list[Check] = [
    *C.positive("raw_stock_prices", *OHLC),
    *C.positive("raw_exchange_rates", "rate"),
    *C.positive("stg_stock_prices", *OHLC),
    *C.positive("stg_exchange_rates", "rate"),
    *C.positive("fact_daily_prices", *OHLC),
    *C.positive("sector_performance_monthly", "stock_count"),
    *C.positive("fx_impact_analysis", "avg_usd_myr"),
    *C.positive("volatility_signals", "close_price"),
]

NON_NEGATIVE_CHECKS: list[Check] = [
    *C.non_negative("raw_stock_prices", "volume"),
    *C.non_negative("stg_stock_prices", "volume", "price_range"),
    *C.non_negative("fact_daily_prices", "volume", "price_range"),
]

ACCEPTED_VALUE_CHECKS: list[Check] = [
    *C.accepted_values("stg_components", "sector", SECTORS),
    *C.accepted_values("stg_components", "market_cap_category", MARKET_CAP_CATEGORIES),
    *C.accepted_values("stg_components", "is_shariah_compliant", COMPLIANCE_VALUES),
    *C.accepted_values("volatility_signals", "signal_type", SIGNAL_TYPES),
    *C.accepted_values("volatility_signals", "signal_severity", SIGNAL_SEVERITIES),
]

ALL_CHECKS: list[Check] = [
    *NOT_NULL_CHECKS,
    *UNIQUE_CHECKS,
    *POSITIVE_CHECKS,
    *NON_NEGATIVE_CHECKS,
    *ACCEPTED_VALUE_CHECKS,
]

MARTS_CHECKS: list[Check] = [
    *C.not_null("stg_stock_prices", "ticker", "trade_date", "open_price", "close_price", "volume"),
    *C.not_null("stg_exchange_rates", "rate_date", "target_currency", "rate"),
    *C.not_null("stg_components", "ticker", "company_name", "sector"),
    *C.unique("stg_components", "ticker"),
    *C.accepted_values("stg_components", "sector", SECTORS),
    *C.not_null("dim_companies", "company_key", "ticker", "company_name", "sector"),
    *C.unique("dim_companies", "company_key", "ticker"),
    *C.not_null("fact_daily_prices", "ticker", "trade_date", "company_name", "close_price"),
]


def report(
    tables: Mapping[str, DataFrame],
    checks: list[Check] = ALL_CHECKS,
    known: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Evaluate ``checks`` over ``tables`` (name -> DataFrame), or take them from ``known`` reports; one row per check."""
    return C.evaluate(tables, checks, known)
