"""Hand-worked edge cases through staging, marts and the three analyses.

The expected values were derived by hand from the model rules, not by running
the code: lag over rejected bars, exact thresholds, missing and zero FX legs,
an unknown ticker and a compliance flag that is NULL.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotewise import schemas
from quotewise.plans import models, quality

TS = dt.datetime(2024, 3, 1, 0, 0, 0)


def d(md: str) -> dt.date:
    m, day = md.split("-")
    return dt.date(2024, int(m), int(day))


COMPANIES = [
    ("AAA.KL", "Alpha", "Financials", "Banking", "Large Cap", "Yes"),
    ("BBB.KL", "Beta", "Financials", "Banking", "Mid Cap", "No"),
    ("CCC.KL", "Gamma", "Energy", "Oil & Gas", "Small Cap", None),
]

RATES = {  # date: (USD, MYR, SGD); None means no raw row
    "01-29": (1.25, 5.0, 1.5),
    "01-30": (1.25, 5.0, None),
    "01-31": (0.0, 5.0, None),
    "02-01": (1.25, 5.25, None),
    "02-02": (None, 5.3, None),
    "02-05": (1.25, 5.5, None),
}

# ticker, date, open, high, low, close, volume, expected return, expected USD close
BARS = [
    ("AAA.KL", "01-29", 10, 10.1, 9.9, 10, 100, None, 2.5),
    ("AAA.KL", "01-30", 10, 10.4, 10, 10.3, 100, 3.0, 2.575),
    ("AAA.KL", "01-31", 0, 10.4, 10, 10.2, 100, "dropped", None),
    ("AAA.KL", "02-01", 10.3, 10.9, 10.3, 10.815, 100, 5.0, 2.575),
    ("AAA.KL", "02-02", 10.8, 10.8, 9.7, 9.7335, 100, -10.0, None),
    ("BBB.KL", "01-29", 5, 5, 5, 5, 100, None, 1.25),
    ("BBB.KL", "01-30", 5, 5, 5, 5, 100, 0.0, 1.25),
    ("BBB.KL", "01-31", 5, 5, 5, 5, 100, 0.0, None),
    ("BBB.KL", "02-01", 5, 5, 5, 5, 100, 0.0, 1.1905),
    ("BBB.KL", "02-02", 5, 5, 5, 5, 100, 0.0, None),
    ("BBB.KL", "02-05", 5, 5.3, 4.9, 5, 1000, 0.0, 1.1364),
    ("CCC.KL", "01-30", 4, 4.5, 3.5, 4, 100, None, 1.0),
    ("CCC.KL", "01-31", 4, 3.9, 4.1, 4, 100, "dropped", None),
    ("CCC.KL", "02-01", 4, 4.2, 3.9, 4.04, 0, 1.0, 0.9619),
    ("ZZZ.KL", "01-29", 1, 1, 1, 1, 100, None, 0.25),
    ("ZZZ.KL", "01-30", 1, 1, 0.94, 0.94, 100, -6.0, 0.235),
]


@pytest.fixture(scope="module")
def frames(spark):
    seed = spark.createDataFrame(COMPANIES, schemas.COMPANY_LIST)
    rate_rows = []
    for md, legs in RATES.items():
        for ccy, v in zip(("USD", "MYR", "SGD"), legs):
            if v is not None:
                rate_rows.append((d(md), "EUR", ccy, float(v), TS))
    raw_rates = spark.createDataFrame(rate_rows, schemas.RAW_RATES)
    raw_prices = spark.createDataFrame(
        [(t, d(md), float(o), float(h), float(lo), float(c), int(v), TS) for t, md, o, h, lo, c, v, *_ in BARS],
        schemas.RAW_PRICES,
    )
    stg = models.stg_stock_prices(raw_prices)
    staged_rates = models.stg_exchange_rates(raw_rates)
    components = models.stg_components(seed)
    dim = models.dim_companies(components)
    fact = models.fact_daily_prices(stg, dim, models.fx_daily_rate(staged_rates))
    return {
        "raw_stock_prices": raw_prices,
        "raw_exchange_rates": raw_rates,
        "stg_stock_prices": stg,
        "stg_exchange_rates": staged_rates,
        "stg_components": components,
        "dim_companies": dim,
        "fact_daily_prices": fact,
        "sector_performance_monthly": models.sector_performance_monthly(fact),
        "fx_impact_analysis": models.fx_impact_analysis(fact),
        "volatility_signals": models.volatility_signals(fact),
    }


def test_rate_counts(frames):
    assert frames["raw_exchange_rates"].count() == 12
    assert frames["stg_exchange_rates"].count() == 11


def test_cross_rates(frames):
    got = {
        r.rate_date: r.usd_myr_rate
        for r in frames["stg_exchange_rates"].select("rate_date", "usd_myr_rate").distinct().collect()
    }
    assert got == {
        d("01-29"): 4.0,
        d("01-30"): 4.0,
        d("01-31"): None,
        d("02-01"): 4.2,
        d("02-02"): None,
        d("02-05"): 4.4,
    }


def test_returns_and_usd_close(frames):
    fact = {(r.ticker, r.trade_date): r for r in frames["fact_daily_prices"].collect()}
    assert len(fact) == 14 and frames["fact_daily_prices"].count() == 14
    for t, md, *_, ret, usd in BARS:
        key = (t, d(md))
        if ret == "dropped":
            assert key not in fact
            continue
        assert fact[key].daily_return_pct == ret, key
        assert fact[key].close_price_usd == usd, key


def test_flags(frames):
    fact = {(r.ticker, r.trade_date): r for r in frames["fact_daily_prices"].collect()}
    assert fact[("AAA.KL", d("01-30"))].is_high_volatility is False  # exactly 3
    assert fact[("AAA.KL", d("02-01"))].is_high_volatility is True
    assert fact[("AAA.KL", d("01-29"))].is_high_volatility is False  # NULL return
    assert fact[("CCC.KL", d("01-30"))].is_shariah_compliant is False  # NULL text
    assert fact[("ZZZ.KL", d("01-29"))].is_shariah_compliant is None  # unknown ticker
    assert fact[("ZZZ.KL", d("01-29"))].sector is None


def test_sector_performance_monthly(frames):
    rows = [tuple(r) for r in frames["sector_performance_monthly"].collect()]
    assert rows == [
        ("2024-02", "Energy", 1.0, None, 0, 0, 1),
        ("2024-02", "Financials", -1.0, 5.4772, 1400, 2, 2),
        ("2024-01", None, -6.0, None, 100, 1, 1),
        ("2024-01", "Financials", 1.0, 1.7321, 300, 0, 2),
    ]


def test_fx_impact_analysis(frames):
    rows = [tuple(r) for r in frames["fx_impact_analysis"].collect()]
    assert rows == [
        ("2024-02", "Energy", 4.2, None, 1.0, False),
        ("2024-02", "Financials", 4.2667, 6.6667, 1.6667, True),
        ("2024-01", None, 4.0, None, -6.0, False),
        ("2024-01", "Financials", 4.0, None, 1.5, False),
    ]


def test_volatility_signals(frames):
    rows = {
        (r.ticker, r.trade_date, r.signal_type, r.signal_severity)
        for r in frames["volatility_signals"].collect()
    }
    assert rows == {
        ("AAA.KL", d("02-01"), "EXTREME_GAIN", "MEDIUM"),
        ("AAA.KL", d("02-02"), "EXTREME_LOSS", "HIGH"),
        ("BBB.KL", d("02-05"), "HIGH_VOLUME_SPIKE", "LOW"),
        ("CCC.KL", d("02-01"), "PRICE_RANGE_ANOMALY", "LOW"),
        ("ZZZ.KL", d("01-30"), "EXTREME_LOSS", "MEDIUM"),
    }


def test_quality_report(frames):
    report = quality.report(frames).collect()
    assert len(report) == 77
    failing = {(r.table_name, r.column_name, r.check_name): r.violations for r in report if not r.passed}
    assert failing == {
        ("raw_stock_prices", "open_price", "positive"): 1,
        ("raw_exchange_rates", "rate", "positive"): 1,
        ("fact_daily_prices", "company_name", "not_null"): 2,
        ("fact_daily_prices", "sector", "not_null"): 2,
        ("sector_performance_monthly", "sector", "not_null"): 1,
        ("fx_impact_analysis", "sector", "not_null"): 1,
        ("volatility_signals", "company_name", "not_null"): 1,
        ("volatility_signals", "sector", "not_null"): 1,
    }
    assert all(r.violations == 0 for r in report if r.passed)


def test_fact_columns(frames):
    assert frames["fact_daily_prices"].columns == schemas.FACT_COLUMNS
    assert dict(frames["fact_daily_prices"].dtypes)["is_high_volatility"] == "boolean"
    assert frames["fact_daily_prices"].filter(F.col("ticker") == "ZZZ.KL").count() == 2
