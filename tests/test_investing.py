"""Investor returns, sector rotation, the index and the volatility forecast, against results worked out apart."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from quotewise.plans import investing

from .conftest import bag

BARS = "ticker string, trade_date date, close_price double, volume long, daily_return_pct double"
RATES = "rate_date date, usd_myr_rate double"


def bars(spark, *rows):
    return spark.createDataFrame([(t, dt.date.fromisoformat(d), *rest) for t, d, *rest in rows], BARS)


def rates(spark, *rows):
    return spark.createDataFrame([(dt.date.fromisoformat(d), r) for d, r in rows], RATES)


def test_foreign_investor_returns(spark):
    staged = bars(
        spark,
        ("A", "2024-12-05", 50.0, 1, None),
        ("A", "2024-12-30", 100.0, 1, None),
        ("A", "2025-01-02", 300.0, 1, None),
        ("A", "2025-01-31", 110.0, 1, None),  # the last of the month counts
        ("A", "2025-03-03", 120.0, 1, None),  # no bar in February
        ("B", "2024-12-30", 10.0, 1, None),
        ("B", "2025-01-31", 12.0, 1, None),
        ("C", "2025-01-02", 10.0, 1, None),  # not listed
        ("C", "2025-02-03", 5.0, 1, None),
    )
    listed = spark.createDataFrame([("A", "Energy"), ("B", "Energy"), ("c", "Energy")], "ticker string, sector string")
    daily = rates(spark, ("2024-12-02", 9.0), ("2024-12-31", 4.4), ("2025-01-31", 4.0))
    got = investing.foreign_investor_returns(staged, listed, daily).collect()
    assert bag(got) == bag(
        [("2025-01", "Energy", 2, 15.0, 10.0, 26.5), ("2025-02", None, 1, -50.0, None, None)]
    )


def test_backtest_equals_lines_fitted_one_by_one(spark):
    rng = random.Random(4)
    months = [f"{2024 + m // 12}-{m % 12 + 1:02}" for m in range(20)]
    currency = {m: rng.choice([None, rng.uniform(-3, 3), rng.uniform(-3, 3), rng.uniform(-3, 3)]) for m in months}
    rows = {
        (m, s): (rng.gauss(0, 5), 1.0 if s == "flat" else currency[m])
        for m in months
        for s in ("flat", None, *"abcde")
        if rng.random() > 0.05
    }
    table = spark.createDataFrame(
        [(m, s, y, x) for (m, s), (y, x) in rows.items()],
        "year_month string, sector string, local_return_pct double, currency_return_pct double",
    )
    expected = {}
    for s in ("flat", *"abcde"):
        seen: list[tuple[float, float]] = []
        for before, m in zip(months, months[1:]):
            x = rows.get((before, s), (0, None))[1]
            if x is None or (m, s) not in rows:
                continue
            if len(seen) >= 6 and len({a for a, _ in seen}) > 1:
                expected[m, s] = np.polyval(np.polyfit(*zip(*seen), 1), x)
            seen.append((x, rows[m, s][0]))
    backtest = investing.currency_rotation_backtest(table)
    got = backtest.collect()
    assert {(r.year_month, r.sector): r.forecast_pct for r in got} == pytest.approx(expected) and expected
    growth = {True: 1.0, False: 1.0}
    for m in sorted({m for m, _ in expected}):
        best = sorted((s for n, s in expected if n == m), key=lambda s: (-expected[m, s], s))
        assert {r.sector for r in got if r.year_month == m and r.held} == set(best[:3])
        for held, sectors in ((True, best[:3]), (False, best)):
            growth[held] *= 1 + np.mean([rows[m, s][0] for s in sectors]) / 100
    result = investing.rotation_result(backtest).first()
    assert result.held_sectors_pct == pytest.approx((growth[True] - 1) * 100)
    assert result.every_sectors_pct == pytest.approx((growth[False] - 1) * 100)


def test_index(spark):
    staged = bars(
        spark,
        ("A", "2024-03-01", 10.0, 5, None),
        ("B", "2024-03-01", 1.0, 20, None),
        ("B", "2024-06-30", 1.0, 30, 1.0),  # 50 in all, like A
        ("C", "2024-06-28", 1.0, 49, 1.0),
        ("A", "2024-07-01", 1.0, 1, 10.0),
        ("B", "2024-07-01", 1.0, 1, -30.0),
        ("C", "2024-07-01", 1.0, 10**9, 50.0),  # trading within the half-year doesn't make it a member
        ("A", "2024-12-31", 1.0, 1, 50.0),
        ("B", "2024-12-31", 1.0, 1, None),
        ("C", "2025-01-02", 1.0, 1, -100.0),
    )
    members = investing.index_members(staged, 2)
    assert bag(members.filter("half_year = 4049").collect()) == bag([(4049, "A", 50.0), (4049, "B", 50.0)])
    got = investing.index_levels(staged, members, rates(spark, ("2024-07-01", 4.5), ("2024-12-30", 4.0))).collect()
    assert bag(got) == bag(
        [
            (dt.date(2024, 7, 1), 2, -10.0, 900.0, 200.0),
            (dt.date(2024, 12, 31), 1, 50.0, 1350.0, None),
            (dt.date(2025, 1, 2), 1, -100.0, 0.0, None),
        ]
    )


def made_up_bars(seed: int = 1) -> list[tuple]:
    """Random returns of 20 stocks, half of them restless, made up for the test."""
    rng = random.Random(seed)
    start = dt.date(2025, 9, 1)
    return [
        (f"T{t}", str(start + dt.timedelta(days=d)), 1.0, 1, rng.gauss(0, 3 if t % 2 else 1) if d else None)
        for t in range(20)
        for d in range(180)
    ]


def test_volatility_forecast(spark):
    rows = [*made_up_bars(), ("NEW", "2026-02-01", 1.0, 1, None)]
    features = investing.volatility_features(bars(spark, *rows))
    model = investing.fit_volatility(features, "2026-01-01")
    forecast = investing.forecast_volatility(features, model, "2026-01-01")
    got = {(r.ticker, str(r.trade_date)): r for r in forecast.collect()}
    late = [r for r in rows if r[1] >= "2026-01-01"]
    assert len(got) == len(late)
    assert all(0 <= r.probability <= 1 for r in got.values())
    assert got["NEW", "2026-02-01"].next_is_volatile is None

    after = {(a[0], a[1]): abs(b[4]) > 3 for a, b in zip(rows, rows[1:]) if a[0] == b[0]}
    assert all(r.next_is_volatile == after.get(k) for k, r in got.items())
    pairs = [(r.probability, r.next_is_volatile) for r in got.values() if r.next_is_volatile is not None]
    yes, no = ([p for p, y in pairs if y == want] for want in (True, False))
    auc = np.mean([(a > b) + (a == b) / 2 for a in yes for b in no])
    quality = investing.forecast_quality(forecast).first()
    assert quality.auc == pytest.approx(auc) and auc > 0.62
    assert quality.mean_probability == pytest.approx(np.mean([p for p, _ in pairs]))
    assert quality.volatile_share == pytest.approx(len(yes) / len(pairs))

    # Later bars change neither the model nor earlier forecasts.
    changed = [(t, d, c, v, 9.0 if d > "2026-01-20" else r) for t, d, c, v, r in rows]
    features = investing.volatility_features(bars(spark, *changed))
    again = investing.forecast_volatility(features, investing.fit_volatility(features, "2026-01-01"), "2026-01-01")
    for r in again.filter("trade_date <= '2026-01-20'").collect():
        assert r.probability == got[r.ticker, str(r.trade_date)].probability


def test_forecast_without_earlier_bars(spark):
    features = investing.volatility_features(bars(spark, ("A", "2026-01-05", 1.0, 1, None), ("A", "2026-01-06", 1.0, 1, 4.0)))
    model = investing.fit_volatility(features, "2026-01-01")
    got = investing.forecast_volatility(features, model, "2026-01-01")
    assert sorted((r.probability, r.next_is_volatile is None) for r in got.collect()) == [(0.5, False), (0.5, True)]
