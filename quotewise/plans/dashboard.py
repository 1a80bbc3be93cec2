"""The dashboard's charts for a viewer's selection, served from the stored fact table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.plans import jobs, reports

KEYS = {"trade_date": "date", "sector": "string", "ticker": "string", "company_name": "string"}
CHARTS = {
    "sector_price_trend": (reports.sector_price_trend, ("trade_date", "sector")),
    "fx_vs_market_return": (reports.fx_vs_market_return, ("trade_date",)),
    "sector_avg_return": (reports.sector_avg_return, ("sector",)),
    "top_companies_high_volatility": (reports.top_companies_high_volatility, ("ticker", "company_name")),
    "stock_overview": (reports.stock_overview, ("ticker", "company_name", "sector")),
    "sector_composition": (reports.sector_composition, ("sector",)),
}


def selected(
    spark: SparkSession, fact_path: str, start: dt.date | str, end: dt.date | str, sectors: Sequence[str]
) -> DataFrame:
    """The stored fact's rows between two dates (both included) and of some sectors; other months aren't read."""
    fact = jobs.read_fact(spark, fact_path, str(start), str(end)).drop(jobs.MONTH)
    return reports.fact_slice(fact, start, end, sectors)


def chart_values(fact: DataFrame) -> DataFrame:
    """All charts over ``fact`` in one long table: (chart, its key columns, measure, value)."""

    def long(name: str) -> DataFrame:
        chart, keys = CHARTS[name]
        rows = chart(fact)
        measures = F.array(
            *[
                F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                for c in rows.columns
                if c not in keys
            ]
        )
        return rows.select(
            F.lit(name).alias("chart"),
            *[(F.col(k) if k in keys else F.lit(None)).cast(t).alias(k) for k, t in KEYS.items()],
            F.inline(measures),
        )

    return reduce(DataFrame.unionByName, map(long, CHARTS))
