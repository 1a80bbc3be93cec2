"""Dividends, signals on readjusted prices, and the backfill plan, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from quotewise import schemas
from quotewise.plans import backfill, dividends, models, signals

from .conftest import bag


def day(n: int) -> dt.date:
    return dt.date(2025, 3, n)


def at(n: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 3, n, hour)


def actions(spark, *rows):
    """(id, ticker, ex-day, announced, status, factor) -> dividend records."""
    full = [(i, t, day(ex), at(a), "dividend", status, 0.1, f) for i, t, ex, a, status, f in rows]
    return spark.createDataFrame(full, schemas.CORPORATE_ACTIONS)


def test_last_usable_record_counts(spark):
    given = actions(
        spark,
        (1, "A", 5, 1, "confirmed", 0.5),
        (2, "A", 5, 2, "confirmed", 0.8),  # amended
        (3, "A", 6, 1, "confirmed", 0.5),
        (4, "A", 6, 1, "cancelled", 0.5),  # same time, greater id
        (5, "A", 7, 1, "confirmed", None),
        (6, "A", 8, 1, "confirmed", float("nan")),
        (7, "B", 8, 1, "confirmed", 0.0),
    )
    assert bag(dividends.effective_dividends(given).collect()) == bag([("A", day(5), 0.8)])


def test_readjusted_prices(spark):
    raw = spark.createDataFrame(
        [
            ("A", day(3), 2.0, None, 1.0, 2.0, 7, at(4)),  # before both ex-dates
            ("A", day(4), 2.0, 3.0, 1.0, 2.0, 7, at(5, 0)),  # loaded on the first ex-date: still without it
            ("A", day(4), 2.0, 3.0, 1.0, 2.0, 7, at(6)),  # has the first in its price
            ("A", day(5), 2.0, 3.0, 1.0, 2.0, 7, at(5)),  # trades on the first ex-date
            ("a", day(3), 2.0, 3.0, 1.0, 2.0, 7, at(4)),  # another ticker
        ],
        schemas.RAW_PRICES,
    )
    given = actions(spark, (1, "A", 5, 1, "confirmed", 0.5), (2, "A", 9, 1, "confirmed", 0.9))
    assert bag(dividends.readjusted_prices(raw, given).collect()) == bag(
        [
            ("A", day(3), 0.9, None, 0.45, 0.9, 7, 2, 0.45),
            ("A", day(4), 0.9, 1.35, 0.45, 0.9, 7, 2, 0.45),
            ("A", day(4), 1.8, 2.7, 0.9, 1.8, 7, 1, 0.9),
            ("A", day(5), 1.8, 2.7, 0.9, 1.8, 7, 1, 0.9),
            ("a", day(3), 2.0, 3.0, 1.0, 2.0, 7, 0, 1.0),
        ]
    )


def test_revision_causes(spark):
    def bars(ticker, first, final, loaded=(4, 8)):
        return [
            (load, ticker, day(3), 1.0, 1.0, 1.0, close, 1, at(load)) for load, close in zip(loaded, (first, final))
        ]

    batch = spark.createDataFrame(
        bars("A", 2.0, 1.0001) + bars("B", 2.0, 1.5) + bars("C", 2.0, 1.0) + bars("D", 2.0, 1.0, (4, 5)) + bars("E", 1.0, 1.0),
        schemas.PRICE_BATCH,
    )
    given = actions(spark, *[(i, t, 5, 1, "confirmed", 0.5) for i, t in enumerate("ABDE")])
    assert bag(dividends.revision_causes(batch, given).collect()) == bag(
        [
            ("A", day(3), 2.0, 1.0001, 1, 1.0, "dividend"),
            ("B", day(3), 2.0, 1.5, 1, 1.0, "correction"),
            ("C", day(3), 2.0, 1.0, 0, 2.0, "correction"),
            ("D", day(3), 2.0, 1.0, 0, 2.0, "correction"),  # loaded again on the ex-date: not in the price yet
        ]
    )


LABELLED = (
    "ticker string, company_name string, trade_date date, sector string, close_price double, "
    "daily_return_pct double, signal_type string, signal_severity string"
)


def labelled(spark, *rows):
    return spark.createDataFrame([(t, name, day(d), None, c, r, kind, size) for t, name, d, c, r, kind, size in rows], LABELLED)


def test_signal_corrections(spark):
    gain = ("EXTREME_GAIN", "MEDIUM")
    stored = labelled(
        spark,
        ("A", "x", 3, 1.0, 6.0, *gain),
        ("A", "y", 3, 1.0, 6.0, *gain),  # listed twice
        ("A", "x", 4, 1.0, 6.0, *gain),
        ("A", "x", 5, 1.0, 6.0, *gain),
        ("A", "x", 6, 1.0, 1.0, None, None),
    )
    corrected = labelled(
        spark,
        ("A", "x", 3, 1.0, 0.5, None, None),
        ("A", "y", 3, 1.0, 0.5, None, None),
        ("A", "x", 4, 1.0, 7.0, *gain),
        ("A", "x", 5, 1.0, 11.0, "EXTREME_GAIN", "HIGH"),
        ("A", "x", 6, 1.0, 2.0, None, None),
    )
    assert bag(signals.signal_corrections(stored, corrected).collect()) == bag(
        [("A", day(3), *gain, 6.0, None, None, 0.5), ("A", day(5), *gain, 6.0, "EXTREME_GAIN", "HIGH", 11.0)]
    )


def test_event_study(spark):
    bars = labelled(
        spark,
        ("A", "x", 3, 9.0, None, None, None),  # no return: no event, but a bar
        ("A", "x", 4, 10.0, 11.0, "EXTREME_GAIN", "HIGH"),
        ("A", "y", 4, 10.0, 11.0, "EXTREME_GAIN", "HIGH"),
        ("A", "x", 5, 11.0, 10.0, None, None),
        ("A", "x", 9, 5.5, -50.0, None, None),
        ("B", "z", 3, 1.0, 1.0, None, None),  # no later bar
    )
    assert bag(signals.signal_event_study(bars, (1, 2)).collect()) == bag(
        [("EXTREME_GAIN", "HIGH", 1, 1, 10.0, 1.0), ("EXTREME_GAIN", "HIGH", 2, 1, -45.0, 0.0), ("NONE", "NONE", 1, 1, -50.0, 0.0)]
    )


def test_every_fact_row_is_labelled(spark):
    rows = [("A", day(i), None, None, None, None, 1.0, 1.0, 1.0, 1.0, 1, r, 0.0, None, None, False) for i, r in ((3, None), (4, 1.0), (5, -10.0))]
    types = "string date string string string boolean double double double double long double double double double boolean".split()
    fact = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(schemas.FACT_COLUMNS, types)))
    got = models.bars_with_signals(fact).select("trade_date", "signal_type", "signal_severity").collect()
    assert bag(got) == bag([(day(3), None, None), (day(4), None, None), (day(5), "EXTREME_LOSS", "HIGH")])


def test_backfill_plan(spark):
    # Trading days are 3, 4, 5, 6, 7, 10 and 11: Z has them all.
    traded = {"Z": (3, 4, 5, 6, 7, 10, 11), "A": (5, 11), "B": (4,)}
    prices = spark.createDataFrame([(t, day(d)) for t, days in traded.items() for d in days], "ticker string, trade_date date")
    listed = spark.createDataFrame([("A",), ("A",), ("B",), ("C",), ("Z",)], "ticker string")
    register = spark.createDataFrame(
        [
            (1, "A", day(1), None, None),
            (2, "A", day(1), None, None),  # entered twice
            (3, "B", day(3), day(5), "x"),
            (4, "B", day(10), None, None),  # the code is used again
            (5, "Z", day(1), None, None),
            (6, "N", day(1), None, None),  # not on the company list
        ],
        schemas.LISTING_REGISTER,
    )
    assert bag(backfill.price_backfill_plan(prices, listed, register).collect()) == bag(
        [("A", day(3), day(5), 2), ("A", day(6), day(11), 3), ("B", day(3), day(4), 1), ("B", day(10), day(12), 2)]
    )
