"""The whole model chain as one lazily built set of DataFrames.

``Chain`` wires the landed inputs through ingestion, staging, marts and
analytics without writing anything; each attribute is built on first use and
then shared, so one Spark plan can reuse the same sub-plan (Spark reuses
identical shuffle stages inside one query). The stored-table jobs in
``quotewise.plans.jobs`` run the same functions over written tables instead.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise import schemas
from quotewise.operators.latest import latest_per_key
from quotewise.plans import fx_ingest, models, price_ingest
from quotewise.sources.landed import Landed

PRICE_KEY = ["ticker", "trade_date"]
PRICE_ORDER = ["ingested_at", "load_id"]
RATE_KEY = ["rate_date", "base_currency", "target_currency"]
RATE_ORDER = ["ingested_at", "payload_id"]


def merge_price_batches(batch: DataFrame) -> DataFrame:
    """Raw price rows from batch rows: per bar, the row with the latest ingest, then load."""
    return latest_per_key(batch, PRICE_KEY, PRICE_ORDER)


def merge_rate_batches(batch: DataFrame) -> DataFrame:
    """Raw rate rows from batch rows: per key, the entry of the latest payload."""
    return latest_per_key(batch, RATE_KEY, RATE_ORDER)


CHECKED_TABLES = (
    "raw_stock_prices",
    "raw_exchange_rates",
    "stg_stock_prices",
    "stg_exchange_rates",
    "stg_components",
    "dim_companies",
    "fact_daily_prices",
    "sector_performance_monthly",
    "fx_impact_analysis",
    "volatility_signals",
)


class Chain:
    """Every model of the project over one set of landed inputs.

    With ``materialize=True`` the three nodes most of the chain hangs off (raw
    prices, raw rates and the fact) are written once with a reliable
    ``checkpoint()`` to the session's checkpoint folder. Queries that read
    many tables of the chain at once, such as the check reports, then scan
    those instead of recomputing the merges for every table.
    """

    def __init__(self, landed: Landed, materialize: bool = False):
        self.landed = landed
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self.materialize else df

    # ingestion
    @cached_property
    def price_batch(self) -> DataFrame:
        return price_ingest.ingest_prices(self.landed.bar_feed, self.landed.fetch_log)

    @cached_property
    def bar_closes(self) -> DataFrame:
        return price_ingest.bar_closes(self.landed.bar_feed, self.landed.fetch_log)

    @cached_property
    def raw_prices_merged(self) -> DataFrame:
        """Raw price rows with the ``load_id`` that wrote them.

        Merged straight from the kept bars: the latest-row rule ignores copies,
        and its partial aggregation drops them (and superseded refetches)
        inside each map task, before the shuffle.
        """
        return merge_price_batches(price_ingest.kept_bars(self.landed.bar_feed, self.landed.fetch_log))

    @cached_property
    def raw_prices(self) -> DataFrame:
        return self._keep(self.raw_prices_merged.select(*schemas.RAW_PRICE_COLUMNS))

    @cached_property
    def classified_payloads(self) -> DataFrame:
        return fx_ingest.classify_payloads(self.landed.fx_payloads)

    @cached_property
    def rate_batch(self) -> DataFrame:
        return fx_ingest.flatten_usable(self.classified_payloads)

    @cached_property
    def raw_rates(self) -> DataFrame:
        """Raw rate rows: per (date, base, currency), the entry of the latest payload.

        Every payload repeats the whole history, so one date is quoted by every
        payload; the merge combines those quotes map-side before its shuffle.
        """
        merged = merge_rate_batches(self.rate_batch)
        return self._keep(merged.select(*schemas.RAW_RATE_COLUMNS))

    # staging
    @cached_property
    def stg_stock_prices(self) -> DataFrame:
        return models.stg_stock_prices(self.raw_prices)

    @cached_property
    def stg_exchange_rates(self) -> DataFrame:
        return models.stg_exchange_rates(self.raw_rates)

    @cached_property
    def stg_components(self) -> DataFrame:
        return models.stg_components(self.landed.listed_companies)

    # marts
    @cached_property
    def dim_companies(self) -> DataFrame:
        return models.dim_companies(self.stg_components)

    @cached_property
    def fx_daily_rate(self) -> DataFrame:
        return models.fx_daily_rate(self.stg_exchange_rates)

    @cached_property
    def fact_daily_prices(self) -> DataFrame:
        return self._keep(models.fact_daily_prices(self.stg_stock_prices, self.dim_companies, self.fx_daily_rate))

    # analytics
    @cached_property
    def sector_performance_monthly(self) -> DataFrame:
        return models.sector_performance_monthly(self.fact_daily_prices)

    @cached_property
    def fx_impact_analysis(self) -> DataFrame:
        return models.fx_impact_analysis(self.fact_daily_prices)

    @cached_property
    def volatility_signals(self) -> DataFrame:
        return models.volatility_signals(self.fact_daily_prices)

    def tables(self, names: Iterable[str] = CHECKED_TABLES) -> dict[str, DataFrame]:
        """The named tables under their stored names; only what they are made of is computed."""
        own = {"raw_stock_prices": "raw_prices", "raw_exchange_rates": "raw_rates"}
        return {name: getattr(self, own.get(name, name)) for name in names}


def staged_rejections(raw_prices: DataFrame) -> DataFrame:
    """Raw bars that staging drops, with the first failed rule as the reason."""
    close, open_, high, low = (F.col(c) for c in ("close_price", "open_price", "high_price", "low_price"))
    reason = (
        F.when(close.isNull() | (close <= 0), "bad_close")
        .when(open_.isNull() | (open_ <= 0), "bad_open")
        .when(high.isNull() | low.isNull() | (high < low), "high_below_low")
        .when(F.col("ticker").isNull() | F.col("trade_date").isNull(), "missing_key")
    )
    return (
        raw_prices.select(
            F.lit("raw").alias("stage"),
            "ticker",
            "trade_date",
            F.lit(None).cast("long").alias("load_id"),
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
