"""Reports over a small fact table, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotewise.plans import jobs, models, price_ingest, reports

from .conftest import bag


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


# ticker, company, sector, day, close, volume, return, rate
ROWS = [
    ("A", "Alpha", "Fin", 2, 10.0, 100, None, 4.0),
    ("A", "Alpha", "Fin", 3, 11.0, 100, 10.0, 4.1),
    ("A", "Alpha", "Fin", 4, 9.9, 400, -10.0, None),
    ("B", "Beta", "Fin", 3, 5.0, 50, 2.0, 4.1),
    ("B", "Beta", "Fin", 4, 5.1, 50, 4.0, None),
    ("C", None, None, 3, 2.0, 7, 0.0, 4.1),
]


@pytest.fixture(scope="module")
def fact(spark):
    rows = [(t, c, s, day(d), close, volume, ret, rate) for t, c, s, d, close, volume, ret, rate in ROWS]
    schema = (
        "ticker string, company_name string, sector string, trade_date date, close_price double, volume long,"
        " daily_return_pct double, usd_myr_rate double"
    )
    high = F.coalesce(F.abs("daily_return_pct") > 3, F.lit(False))
    return spark.createDataFrame(rows, schema).withColumn("is_high_volatility", high)


def test_reports_by_day_sector_and_stock(fact):
    assert bag(reports.sector_price_trend(fact).collect()) == bag(
        [(day(2), "Fin", 10.0, 1), (day(3), "Fin", 8.0, 2), (day(4), "Fin", 7.5, 2), (day(3), None, 2.0, 1)]
    )
    market = reports.fx_vs_market_return(fact)
    assert bag(market.collect()) == bag([(day(2), 4.0, None, 1), (day(3), 4.1, 4.0, 3), (day(4), None, -3.0, 2)])
    assert bag(reports.sector_avg_return(fact).collect()) == bag([("Fin", 1.5, 4), (None, 0.0, 1)])
    best = reports.top_companies_high_volatility(fact).collect()
    assert [tuple(r) for r in best] == [("B", "Beta", 4.0, 1), ("A", "Alpha", 0.0, 2)]
    assert bag(reports.stock_overview(fact).collect()) == bag(
        [("A", "Alpha", "Fin", 10.3, 0.0, 600, 3), ("B", "Beta", "Fin", 5.05, 3.0, 100, 2), ("C", None, None, 2.0, 0.0, 7, 1)]
    )
    assert bag(reports.sector_composition(fact).collect()) == bag([("Fin", 41.0, 95.3488), (None, 2.0, 4.6512)])
    assert {r.ticker for r in reports.fact_slice(fact, day(3), day(3), ["Fin"]).collect()} == {"A", "B"}
    volatile = reports.volatile_on_impact_days(fact, market).collect()
    assert [tuple(r) for r in volatile] == [("A", 14.1421, 2), ("B", 1.4142, 2)]
    assert bag(reports.latest_bars(fact).collect()) == bag(
        [("A", day(4), 9.9, -10.0, 400), ("B", day(4), 5.1, 4.0, 50), ("C", day(3), 2.0, 0.0, 7)]
    )
    spans = reports.ticker_history_span(fact.filter("not (ticker = 'A' and day(trade_date) = 3)"))
    assert bag(spans.collect()) == bag([("A", day(2), day(4), 2, 2), ("B", day(3), day(4), 2, 1), ("C", day(3), day(3), 1, 0)])
    assert bag(reports.stock_monthly_performance(fact).collect()) == bag(
        [("A", "2024-01", 0.0, 2, 500), ("B", "2024-01", 3.0, 2, 100), ("C", "2024-01", 0.0, 1, 7)]
    )
    rolling = {(r.ticker, r.trade_date.day): r.rolling_volatility_pct for r in reports.rolling_volatility(fact, 2).collect()}
    assert rolling[("A", 4)] == 14.1421 and rolling[("A", 3)] is None


def test_monthly_reports(spark):
    monthly = spark.createDataFrame(
        [("Fin", 1.0), ("Fin", 2.0), ("Energy", 3.0), (None, 9.0)], "sector string, avg_monthly_return_pct double"
    )
    assert [tuple(r) for r in reports.top_sectors(monthly, 2).collect()] == [("Energy", 3.0, 1), ("Fin", 1.5, 2)]
    impact = spark.createDataFrame(
        [("Fin", 1.0, 2.0, True), ("Fin", 2.0, 4.0, True), ("Fin", -1.0, -2.0, False), ("Energy", None, 1.0, False)],
        "sector string, usd_myr_change_pct double, avg_sector_return_pct double, myr_depreciation_flag boolean",
    )
    assert bag(reports.sector_return_by_fx_regime(impact).collect()) == bag(
        [("Fin", True, 2, 3.0), ("Fin", False, 1, -2.0), ("Energy", False, 1, 1.0)]
    )
    assert bag(reports.sector_fx_sensitivity(impact).collect()) == bag([("Fin", 3, 2.0, 1.0)])


def test_signals_and_rates(spark):
    rates = spark.createDataFrame(
        [(day(2), 4.0), (day(3), 4.04), (day(31), 4.04), (dt.date(2024, 2, 1), 4.5)], "rate_date date, usd_myr_rate double"
    )
    assert bag(reports.fx_monthly_trend(rates).collect()) == bag([("2024-01", 4.0267, 3), ("2024-02", 4.5, 1)])
    schema = (
        "ticker string, company_name string, trade_date date, sector string, daily_return_pct double,"
        " signal_type string, signal_severity string"
    )
    loss = ("EXTREME_LOSS", "MEDIUM")
    signals = spark.createDataFrame(
        [
            ("B", "", day(4), "Energy", -6.0, *loss),
            ("A", "", day(6), "Energy", -6.0, *loss),
            ("A", "", day(7), "Energy", -5.0, *loss),  # four days after the move
            ("C", "", day(4), "Utilities", -7.0, *loss),
        ],
        schema,
    )
    found = reports.fx_shock_before_selloff(rates, signals, shock_pct=0.9)
    assert bag(found.select("ticker", "trade_date", "shock_date", "prior_move_pct").collect()) == bag(
        [("B", day(4), day(3), 1.0), ("A", day(6), day(3), 1.0)]
    )
    assert [r.ticker for r in reports.top_signals(signals, 3).collect()] == ["C", "A", "B"]
    assert bag(reports.signal_monthly_counts(signals).collect()) == bag(
        [("2024-01", "Energy", *loss, 3, 2), ("2024-01", "Utilities", *loss, 1, 1)]
    )


def test_drawdown_counts_from_the_starting_level(fact):
    first_day_falls = fact.filter("ticker = 'A' and daily_return_pct < 0").withColumn("sector", F.lit("Falling"))
    got = reports.sector_drawdowns(fact.unionByName(first_day_falls))
    assert bag(got.collect()) == bag(
        [
            ("Fin", 2024, -3.0, day(4), day(3), 2),
            ("Falling", 2024, -10.0, day(4), None, 1),
            (None, 2024, 0.0, day(3), day(3), 1),
        ]
    )


def test_volume_baseline_takes_any_volume(fact):
    stats = {r.ticker: (r.avg_volume, r.std_volume) for r in models.volume_stats(fact).collect()}
    assert stats["A"] == (200.0, pytest.approx(30_000**0.5)) and stats["C"] == (7.0, None)
    huge = fact.withColumn("volume", F.when(F.col("ticker") == "A", F.lit(10**15) * F.col("volume")).otherwise(1))
    assert {r.ticker: r.avg_volume for r in models.volume_stats(huge).collect()}["A"] == pytest.approx(2e17)


def test_merge_history_of_a_bar_in_thousands_of_loads(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("A", day(1), float(i // 2), i, start + dt.timedelta(minutes=7 * i)) for i in range(3000)]
    batch = spark.createDataFrame(rows, "ticker string, trade_date date, close_price double, load_id long, ingested_at timestamp")
    for c in ("open_price", "high_price", "low_price", "volume"):
        batch = batch.withColumn(c, F.lit(None).cast("double"))
    got = {r.load_id: (r.inserted, r.replaced, r.unchanged) for r in price_ingest.merge_history(batch).collect()}
    assert got == {i: (1, 0, 0) if i == 0 else (0, 0, 1) if i % 2 else (0, 1, 0) for i in range(3000)}


def test_empty_tables_are_counted(fact):
    counts = jobs.row_counts({"full": fact, "empty": fact.limit(0)}, ["full", "empty"])
    assert [tuple(r) for r in counts.collect()] == [("full", 6), ("empty", 0)]
