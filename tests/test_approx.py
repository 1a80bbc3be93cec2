"""Approximate distinct counts against exact ones, within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotewise.plans import jobs, reports
from quotewise.plans.chain import Chain
from quotewise.sources.landed import load_landed


def test_sector_stock_counts_within_bound(spark, data_dir):
    fact = Chain(load_landed(spark, f"{data_dir}/odd")).fact_daily_prices
    rows = fact.filter(F.col("daily_return_pct").isNotNull())
    exact = {
        (r.ym, r.sector): r.n
        for r in rows.groupBy(F.date_format("trade_date", "yyyy-MM").alias("ym"), "sector")
        .agg(F.count_distinct("ticker").alias("n"))
        .collect()
    }
    approx = {(r.year_month, r.sector): r.approx_stock_count for r in reports.approx_sector_stock_count(fact).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(0.05 * n, 1), key


def test_counts_of_any_months_come_from_stored_sketches(spark, data_dir, scratch):
    fact = Chain(load_landed(spark, f"{data_dir}/odd")).fact_daily_prices
    sketches = jobs.replace_table(reports.stock_sketches(fact), scratch, "stock_sketches")
    rows = fact.filter("daily_return_pct is not null").select("ticker", "sector", "trade_date").collect()
    for first, last in (("2023-01", "2026-06"), ("2024-03", "2024-05"), ("2025-01", "2025-01"), ("2030-01", "2030-02")):
        exact: dict[str | None, set[str]] = {}
        for r in rows:
            if first <= f"{r.trade_date:%Y-%m}" <= last:
                exact.setdefault(r.sector, set()).add(r.ticker)
        counted = {r.sector: r.approx_stock_count for r in reports.stock_count_between(sketches, first, last).collect()}
        assert set(counted) == set(exact)
        assert all(abs(counted[s] - len(stocks)) <= max(0.03 * len(stocks), 1) for s, stocks in exact.items())


def test_feed_key_count_within_bound(spark, data_dir):
    feed = load_landed(spark, f"{data_dir}/sf0.01").bar_feed
    exact_keys = feed.select("ticker", "trade_date").distinct().count()
    [row] = reports.approx_feed_key_count(feed).collect()
    assert row.row_count == feed.count()
    assert abs(row.approx_keys - exact_keys) <= 0.02 * exact_keys
