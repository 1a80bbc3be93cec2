"""Volatility signals on readjusted prices: what they correct, and what follows a signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.plans import models
from quotewise.plans.price_ingest import BAR_KEY

HORIZONS = (1, 5, 20)


def _one_per_bar(labelled: DataFrame) -> DataFrame:
    """Bars with their signals, once each: a company that is listed twice repeats its bars."""
    return labelled.dropDuplicates(list(BAR_KEY))


def signal_corrections(stored: DataFrame, corrected: DataFrame) -> DataFrame:
    """Stock-days whose signal differs between two versions of ``models.bars_with_signals``."""

    def named(labelled: DataFrame, prefix: str) -> DataFrame:
        return _one_per_bar(labelled).select(
            *BAR_KEY,
            F.col("signal_type").alias(f"{prefix}_type"),
            F.col("signal_severity").alias(f"{prefix}_severity"),
            F.col("daily_return_pct").alias(f"{prefix}_return_pct"),
        )

    return (
        named(stored, "stored")
        .join(named(corrected, "corrected"), list(BAR_KEY), "full")
        .filter("not (stored_type <=> corrected_type and stored_severity <=> corrected_severity)")
    )


def signal_event_study(labelled: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per kind of signal and horizon: stock-days, and the mean and share of gains of the return after them.

    A horizon counts the ticker's own bars. Stock-days without a signal form the kind ``NONE``.
    """
    by_day = Window.partitionBy("ticker").orderBy("trade_date")
    close = F.col("close_price")
    events = (
        _one_per_bar(labelled)
        .select(
            F.coalesce("signal_type", F.lit(models.NO_SIGNAL)).alias("signal_type"),
            F.coalesce("signal_severity", F.lit(models.NO_SIGNAL)).alias("signal_severity"),
            "daily_return_pct",
            *[((F.lead("close_price", h).over(by_day) - close) / close * 100).alias(f"after_{h}") for h in horizons],
        )
        .filter(F.col("daily_return_pct").isNotNull())
    )
    # All horizons are aggregated in one pass; only the few result rows are taken apart.
    measures = F.array(
        *[
            F.struct(
                F.lit(h).alias("horizon"),
                F.count(f"after_{h}").alias("events"),
                F.avg(f"after_{h}").alias("mean_return_pct"),
                F.avg((F.col(f"after_{h}") > 0).cast("double")).alias("share_up"),
            )
            for h in horizons
        ]
    )
    return (
        events.groupBy("signal_type", "signal_severity")
        .agg(measures.alias("measures"))
        .select("signal_type", "signal_severity", F.inline("measures"))
        .filter("events > 0")
    )


def corrected_bars(readjusted: DataFrame, dim: DataFrame, daily_rate: DataFrame) -> DataFrame:
    """The signal chain run on readjusted prices: every fact row with its signal, if it has one."""
    return models.bars_with_signals(models.fact_daily_prices(models.stg_stock_prices(readjusted), dim, daily_rate))
