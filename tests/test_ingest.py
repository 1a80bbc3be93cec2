"""Normalising landed bars and rate payloads, and the load audit around them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotewise import schemas
from quotewise.functions.numeric import round_half_away
from quotewise.operators import upsert as U
from quotewise.plans import fx_ingest, jobs, price_ingest
from quotewise.sources.landed import Landed, load_landed

from .conftest import bag

TS1 = dt.datetime(2025, 1, 6, 10, 0, 0)
TS2 = dt.datetime(2025, 1, 7, 10, 0, 0)
D1, D2, D3 = dt.date(2025, 1, 2), dt.date(2025, 1, 3), dt.date(2025, 1, 6)
NAN = float("nan")


def bars(spark, rows):
    return spark.createDataFrame(rows, schemas.BAR_FEED)


def log(spark, rows):
    return spark.createDataFrame(rows, schemas.FETCH_LOG)


def test_ingest_prices_rules(spark):
    feed = bars(
        spark,
        [
            # ticker, date, open, high, low, close, volume, load, ingested
            ("A.XB", D1, 0.03125, 1.0, 0.5, 0.98765, 100.9, 1, TS1),
            ("A.XB", D1, 0.03125, 1.0, 0.5, 0.98765, 100.9, 1, TS1),  # landed twice: counts once
            ("A.XB", D2, NAN, None, 0.5, 0.03135, NAN, 1, TS1),  # NaN open and volume
            ("A.XB", D3, 1.0, 1.0, 1.0, NAN, 5.0, 1, TS1),  # NaN close: dropped
            ("B.XB", D1, 1.0, 1.0, 1.0, 1.0, -3.7, 1, TS1),  # failed fetch: dropped whole
            ("B.XB", D2, 1.0, 1.0, 1.0, None, 1.0, 1, TS1),
            ("c.xb ", D1, 0.0, 1.0, 2.0, 0.0, None, 1, TS1),  # kept as written, zeros stay
            ("D.XB", D1, 2.0, 2.0, 2.0, 2.0, -7.9, 2, TS2),  # no fetch_log row: kept
        ],
    )
    fetch = log(
        spark,
        [
            (1, 1, "A.XB", D1, D3, TS1, None),
            (2, 1, "B.XB", D1, D3, TS1, "HTTP 500\nretry later"),
            (3, 1, "c.xb ", D1, D3, TS1, None),
            (4, 1, "E.XB", D1, D3, TS1, None),
        ],
    )
    got = {(r.ticker, r.trade_date): r for r in price_ingest.ingest_prices(feed, fetch).collect()}
    assert set(got) == {("A.XB", D1), ("A.XB", D2), ("c.xb ", D1), ("D.XB", D1)}
    a1 = got[("A.XB", D1)]
    assert (a1.open_price, a1.close_price, a1.volume) == (0.0312, 0.9876, 100)  # ties to even, truncated
    a2 = got[("A.XB", D2)]
    assert a2.open_price is None and a2.high_price is None and a2.volume == 0 and a2.close_price == 0.0314
    assert got[("c.xb ", D1)].volume == 0 and got[("c.xb ", D1)].close_price == 0.0
    assert got[("D.XB", D1)].volume == -7

    audit = {r.request_id: (r.status, r.row_count) for r in price_ingest.ingest_audit(fetch, feed).collect()}
    assert audit == {1: ("OK", 2), 2: ("ERROR", 0), 3: ("OK", 1), 4: ("WARNING", 0)}

    guard = {r.load_id: (r.requested, r.loaded, r.passes) for r in price_ingest.price_load_guard(fetch, feed).collect()}
    assert guard == {1: (4, 2, True)}

    summary = price_ingest.load_summary(price_ingest.ingest_audit(fetch, feed), fetch).collect()
    assert [(r.load_id, r.requested, r.failed, r.empty, r.ok, r.row_count) for r in summary] == [(1, 4, 1, 1, 2, 3)]


def test_guard_fails_when_nothing_loaded(spark):
    feed = bars(spark, [("A.XB", D1, 1.0, 1.0, 1.0, None, 1.0, 7, TS1)])
    fetch = log(spark, [(1, 7, "A.XB", D1, D3, TS1, None), (2, 7, "B.XB", D1, D3, TS1, "timeout")])
    [row] = price_ingest.price_load_guard(fetch, feed).collect()
    assert (row.requested, row.loaded, row.passes) == (2, 0, False)


def test_duplicates_and_revisions(spark):
    feed = bars(
        spark,
        [
            ("A.XB", D1, NAN, 1.0, 1.0, 1.0, None, 1, TS1),
            ("A.XB", D1, NAN, 1.0, 1.0, 1.0, None, 1, TS1),
            ("A.XB", D1, 1.0, 1.0, 1.0, 1.1, 1.0, 2, TS2),
            ("B.XB", D1, 1.0, 1.0, 1.0, 2.0, 1.0, 1, TS1),
            ("B.XB", D1, 1.0, 1.0, 1.0, 2.0, 1.0, 2, TS2),
        ],
    )
    dup = [tuple(r) for r in price_ingest.duplicate_feed_rows(feed).collect()]
    assert dup == [("A.XB", D1, 1, 2)]
    batch = price_ingest.ingest_prices(feed, log(spark, []))
    rev = [tuple(r) for r in price_ingest.bar_revisions(batch).collect()]
    assert rev == [("A.XB", D1, 2, 1.0, 1.1, 10.0)]


def payloads(spark, rows):
    full = [(i, TS1 + dt.timedelta(hours=i), "EUR", "USD,MYR,SGD", D1, D3, st, body) for i, st, body in rows]
    return spark.createDataFrame(full, schemas.FX_PAYLOADS)


def test_payload_validation_and_flattening(spark):
    # Made-up responses covering each verdict.
    good = '{"amount":1.0,"base":"EUR","rates":{"2025-01-02":{"MYR":5,"USD":1.0412345678,"SGD":null}}}'
    no_base = '{"rates":{"2025-01-03":{"MYR":4.6,"USD":1.04}}}'
    df = payloads(
        spark,
        [
            (1, 200, good),
            (2, 200, no_base),
            (3, 500, "Internal Server Error"),
            (4, 200, '{"amount":1.0,"rates":{"2025-01-02":{"MYR":5.0'),
            (5, 200, '{"rates":{}}'),
            (6, 200, '{"rates":[1,2]}'),
            (7, 200, '{"rates":{"2025-01-02":{"MYR":5}}} trailing'),
            (8, 429, good),
            (9, 200, '{"base":"EUR"}'),
        ],
    )
    verdicts = {r.payload_id: (r.verdict, r.dates, r.entries) for r in fx_ingest.fx_payload_validation(df).collect()}
    assert verdicts == {
        1: ("ok", 1, 3),
        2: ("ok", 1, 2),
        3: ("http_error", 0, 0),
        4: ("malformed", 0, 0),
        5: ("no_rates", 0, 0),
        6: ("malformed", 0, 0),
        7: ("malformed", 0, 0),
        8: ("http_error", 0, 0),
        9: ("malformed", 0, 0),
    }
    rows = {(r.payload_id, r.target_currency): (r.base_currency, r.rate) for r in fx_ingest.ingest_fx(df).collect()}
    assert rows == {
        (1, "MYR"): ("EUR", 5.0),
        (1, "USD"): ("EUR", 1.041235),
        (1, "SGD"): ("EUR", None),
        (2, "MYR"): ("EUR", 4.6),
        (2, "USD"): ("EUR", 1.04),
    }


def test_company_list_csv_is_read_as_text(spark, scratch):
    # A made-up company list in its hand-kept CSV form.
    path = f"{scratch}/companies.csv"
    with open(path, "w") as f:
        f.write("ticker,company_name,sector,subsector,market_cap_category,is_shariah_compliant\n")
        f.write('000123.XB ,"Alpha & Omega (M) Bhd, formerly Beta",Financials,Banking,Mid-Cap,Y\n')
        f.write("000124.XB,Ñandú Berhad, energy ,,Large Cap,\n")
    from quotewise.plans import models
    from quotewise.sources.landed import read_company_csv

    rows = [tuple(r) for r in models.stg_components(read_company_csv(spark, path)).collect()]
    assert rows == [
        ("000123.XB ", "Alpha & Omega (M) Bhd, formerly Beta", "Financials", "Banking", "Mid-Cap", "Y"),
        ("000124.XB", "Ñandú Berhad", " energy ", None, "Large Cap", None),
    ]


def test_load_logs_are_written_in_few_files(spark, data_dir, scratch):
    landed = load_landed(spark, f"{data_dir}/sf0.001")
    jobs.price_ingest_job(spark, landed, scratch)
    blocks = landed.fetch_log.select(F.floor(F.col("load_id") / jobs.LOADS_PER_BLOCK)).distinct().count()
    for name in ("ingest_audit", "price_load_guard"):
        assert len(jobs.read_load_log(spark, scratch, name).inputFiles()) == blocks


def test_failed_requests_do_not_make_spark_shuffle_the_feed(spark, data_dir):
    landed = load_landed(spark, f"{data_dir}/sf0.001")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)  # as if the log were large
    try:
        failed = price_ingest.stored_failures(landed.fetch_log)
        kept = price_ingest.kept_bars(landed.bar_feed, landed.fetch_log, failed)
        assert "SortMergeJoin" not in kept._jdf.queryExecution().toString()
        assert bag(kept.collect()) == bag(price_ingest.kept_bars(landed.bar_feed, landed.fetch_log).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_an_outage_does_not_make_spark_shuffle_the_feed(spark, data_dir, scratch, monkeypatch):
    feed = [(t, D1, 1.0, 1.0, 1.0, 1.0, 1.0, load, TS1) for load in (1, 2) for t in ("A.XB", "B.XB", "C.XB")]
    # Made up for the test: all requests of load 1 failed, and one of load 2.
    errors = {(1, "A.XB"): "HTTP 503", (1, "B.XB"): "HTTP 503", (1, "C.XB"): "HTTP 503", (2, "A.XB"): "timeout"}
    asked = [(i, b[7], b[0], D1, D3, TS1, errors.get((b[7], b[0]))) for i, b in enumerate(feed)]
    sf = load_landed(spark, f"{data_dir}/sf0.001")
    landed = Landed(bars(spark, feed), log(spark, asked), sf.fx_payloads, sf.listed_companies)
    merged = []
    monkeypatch.setattr(price_ingest, "FEW_FAILURES", 2)
    monkeypatch.setattr(U, "merge_pending", lambda spark, table, rows, *rest: merged.append(rows) or (0, 0))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)  # as if the log were large
    try:
        jobs.price_ingest_job(spark, landed, scratch, on_failed_load="skip")
        assert "SortMergeJoin" not in merged[0]._jdf.queryExecution().toString()
        assert {(r.load_id, r.ticker) for r in merged[0].collect()} == {(2, "B.XB"), (2, "C.XB")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_rounding_away_from_zero_equals_sparks_own(spark):
    values = [0.49999999999999994, 0.5, 1.5, 2.5, 0.3, 0.0, 4503599627370495.5, 1e300, float("inf"), float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values] + [(-v,) for v in values if v is not None], "x double")
    got = df.select(round_half_away(F.col("x"), 0).cast("string").alias("a"), F.round("x", 0).cast("string").alias("b"))
    assert all(r.a == r.b for r in got.collect())
