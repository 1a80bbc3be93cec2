"""Keyed upserts into partitioned Parquet tables: replacement, idempotence, resumption."""

from __future__ import annotations

import datetime as dt

import pytest

from quotewise import schemas
from quotewise.operators import upsert as U
from quotewise.operators import versions
from quotewise.plans import jobs
from quotewise.sources.landed import Landed

from .conftest import bag

D0, D1, D2 = dt.date(2025, 1, 30), dt.date(2025, 2, 3), dt.date(2025, 2, 4)


def price_rows(spark, rows):
    """(ticker, date, close, load_id, ingest day of March) -> raw price rows with their load_id."""
    full = [(t, d, c, c, c, c, 1, dt.datetime(2025, 3, day), load) for t, d, c, load, day in rows]
    return spark.createDataFrame(
        full,
        "ticker string, trade_date date, open_price double, high_price double, low_price double, "
        "close_price double, volume long, ingested_at timestamp, load_id long",
    )


def ledger(spark, table):
    return sorted(r.batch_id for r in U.ledger(spark, table).where("verdict = 'merged'").collect())


def stored(spark, table):
    return sorted((r.ticker, r.trade_date, r.close_price) for r in U.read_table(spark, table).collect())


def test_upsert_keeps_untouched_keys(spark, scratch):
    table = jobs.raw_prices_table(scratch)
    U.upsert(spark, table, price_rows(spark, [("A", D1, 1.0, 1, 1), ("B", D1, 2.0, 1, 1), ("A", D0, 3.0, 1, 1)]))
    U.upsert(spark, table, price_rows(spark, [("A", D1, 9.0, 2, 2), ("A", D2, 4.0, 2, 2)]))
    assert stored(spark, table) == [("A", D0, 3.0), ("A", D1, 9.0), ("A", D2, 4.0), ("B", D1, 2.0)]
    assert ledger(spark, table) == [1, 2]


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    a = [("A", D1, 1.0, 1, 1), ("B", D2, 1.0, 1, 1)]
    b = [("A", D1, 2.0, 2, 2)]
    c = [("A", D1, 0.5, 3, 1), ("B", D2, 7.0, 3, 3)]  # older ingest for A, newer for B
    one = jobs.raw_prices_table(scratch + "/one")
    U.upsert(spark, one, price_rows(spark, a + b + c))
    two = jobs.raw_prices_table(scratch + "/two")
    for part in (c, a, b, b, c):
        U.upsert(spark, two, price_rows(spark, part))
    assert stored(spark, one) == stored(spark, two) == [("A", D1, 2.0), ("B", D2, 7.0)]


def test_ingest_tie_breaks_on_load_id(spark, scratch):
    table = jobs.raw_prices_table(scratch)
    U.upsert(spark, table, price_rows(spark, [("A", D1, 5.0, 8, 1)]))
    U.upsert(spark, table, price_rows(spark, [("A", D1, 6.0, 4, 1)]))
    assert stored(spark, table) == [("A", D1, 5.0)]


def _landed(spark, data_dir):
    from quotewise.sources.landed import load_landed

    return load_landed(spark, f"{data_dir}/sf0.01")


def test_price_job_resumes_and_equals_one_merge(spark, scratch, data_dir):
    landed = _landed(spark, data_dir)
    full = scratch + "/full"
    jobs.price_ingest_job(spark, landed, full)
    part = scratch + "/part"
    first = jobs.price_ingest_job(spark, landed, part, loads_per_commit=2, max_commits=2)
    assert (first.commits, first.merged) == (2, 4)
    before = ledger(spark, jobs.raw_prices_table(part))
    again = jobs.price_ingest_job(spark, landed, part, loads_per_commit=3)
    after = ledger(spark, jobs.raw_prices_table(part))
    assert len(before) == 4 and len(after) == len(set(after)) == 4 + again.merged  # no load twice
    assert after == ledger(spark, jobs.raw_prices_table(full))
    rerun = jobs.price_ingest_job(spark, landed, part)
    assert (rerun.merged, rerun.commits) == (0, 0)
    assert bag(jobs.raw_prices_view(spark, full).collect()) == bag(jobs.raw_prices_view(spark, part).collect())
    report = spark.read.parquet(part + "/checks/raw_stock_prices").collect()
    assert len(report) == 13


def test_price_job_raises_on_empty_load(spark, scratch):
    ts = dt.datetime(2025, 3, 1)
    feed = spark.createDataFrame([("A", D1, 1.0, 1.0, 1.0, None, 1.0, 5, ts)], schemas.BAR_FEED)
    fetch = spark.createDataFrame([(1, 5, "A", D0, D2, ts, None)], schemas.FETCH_LOG)
    empty = spark.createDataFrame([], schemas.FX_PAYLOADS)
    companies = spark.createDataFrame([], schemas.COMPANY_LIST)
    landed = Landed(feed, fetch, empty, companies)
    with pytest.raises(jobs.LoadGuardError):
        jobs.price_ingest_job(spark, landed, scratch, on_failed_load="raise")
    assert jobs.raw_prices_view(spark, scratch).count() == 0
    again = jobs.price_ingest_job(spark, landed, scratch, on_failed_load="raise")
    assert again.rejected == 0 and again.error is None
    result = jobs.price_ingest_job(spark, landed, scratch + "/other", on_failed_load="skip")
    assert result.rejected == 1 and result.error.examples == [5]


def test_fx_job_raises_without_usable_payloads(spark, scratch):
    ts = dt.datetime(2025, 3, 1)
    df = spark.createDataFrame([(1, ts, "EUR", "USD", D0, D2, 502, "Bad Gateway")], schemas.FX_PAYLOADS)
    with pytest.raises(jobs.NoUsableRatesError):
        jobs.fx_ingest_job(spark, df, scratch)
    rejected = spark.read.parquet(scratch + "/logs/rejected_payloads").collect()
    assert [(r.payload_id, r.verdict) for r in rejected] == [(1, "http_error")]


def test_refreshing_one_ticker_leaves_other_buckets_alone(spark, scratch):
    ts = dt.datetime(2025, 3, 1)
    days = [D0 + dt.timedelta(days=30 * i) for i in range(24)]
    table = jobs.raw_prices_table(scratch)

    def bars(tickers, close, load):
        rows = [(t, d, 1.0, 1.0, 1.0, close, 1, ts + dt.timedelta(days=load), load) for t in tickers for d in days]
        names = [*schemas.RAW_PRICE_COLUMNS, "load_id"]
        return spark.createDataFrame(rows, [f.name for f in table.schema.fields if f.name in names])

    def files():
        return versions.current(spark, table.path).parts

    U.upsert(spark, table, bars("ABCDEFGHIJ", 1.0, 1))
    before = files()
    U.upsert(spark, table, bars("A", 2.0, 2))
    after = files()
    changed = {p for p in before if before[p] != after[p]}
    assert before.keys() == after.keys() and len({p[-2:] for p in changed}) == 1 and len(changed) < len(before) / 2
    assert jobs.raw_prices_view(spark, scratch).filter("close_price = 2").count() == 24


def test_good_loads_are_merged_before_a_bad_one_raises(spark, scratch):
    ts = dt.datetime(2025, 3, 1)
    bars = [("A", D1, 1.0, 1.0, 1.0, None, 1.0, 5, ts), ("A", D1, 1.0, 1.0, 1.0, 2.0, 1.0, 6, ts)]
    feed = spark.createDataFrame(bars, schemas.BAR_FEED)
    fetch = spark.createDataFrame([(i, i, "A", D0, D2, ts, None) for i in (5, 6)], schemas.FETCH_LOG)
    landed = Landed(feed, fetch, spark.createDataFrame([], schemas.FX_PAYLOADS), None)
    with pytest.raises(jobs.LoadGuardError, match=": 5$"):
        jobs.price_ingest_job(spark, landed, scratch, on_failed_load="raise")
    assert [r.close_price for r in jobs.raw_prices_view(spark, scratch).collect()] == [2.0]


def test_fx_job_raises_when_all_new_payloads_are_bad(spark, scratch):
    ts = dt.datetime(2025, 3, 1)
    good = (1, ts, "EUR", "USD", D0, D2, 200, '{"base": "EUR", "rates": {"2025-02-28": {"USD": 1.1}}}')
    bad = (2, ts, "EUR", "USD", D0, D2, 502, "Bad Gateway")
    hollow = (3, ts, "EUR", "USD", D0, D2, 200, '{"base": "EUR", "rates": {"2025-02-28": {}}}')
    frame = lambda *rows: spark.createDataFrame(rows, schemas.FX_PAYLOADS)
    assert jobs.fx_ingest_job(spark, frame(good), scratch).merged == 1
    for rows in ((good, bad), (good, bad, hollow)):
        with pytest.raises(jobs.NoUsableRatesError):
            jobs.fx_ingest_job(spark, frame(*rows), scratch)
        assert jobs.fx_ingest_job(spark, frame(*rows), scratch).merged == 0  # nothing new
    assert jobs.raw_rates_view(spark, scratch).count() == 1


def test_pending_scope_reads_only_new_loads(spark, scratch, data_dir):
    landed = _landed(spark, data_dir)
    full = scratch + "/full"
    jobs.price_ingest_job(spark, landed, full)
    daily = scratch + "/daily"
    first = jobs.price_ingest_job(spark, landed, daily, loads_per_commit=3, max_commits=1, scope="pending")
    rest = jobs.price_ingest_job(spark, landed, daily, scope="pending")
    merged = ledger(spark, jobs.raw_prices_table(daily))
    assert first.merged == 3 and len(merged) == len(set(merged)) == 3 + rest.merged
    assert jobs.price_ingest_job(spark, landed, daily, scope="pending").merged == 0
    assert bag(jobs.raw_prices_view(spark, full).collect()) == bag(jobs.raw_prices_view(spark, daily).collect())


def test_refreshing_again_changes_nothing(spark, scratch, data_dir):
    from quotewise.sources.landed import load_landed

    landed = load_landed(spark, f"{data_dir}/sf0.001")
    first = jobs.refresh_with_changes(spark, landed, scratch).collect()
    assert len(first) == 11 and all(r.rows_before == r.removed == 0 and r.added == r.rows_after for r in first)
    again = jobs.refresh_with_changes(spark, landed, scratch).collect()
    assert [(r.table_name, r.rows_after) for r in again] == [(r.table_name, r.rows_after) for r in first]
    assert all(r.added == r.removed == 0 and r.rows_before == r.rows_after for r in again)


def test_load_logs_have_few_folders_and_replace_only_the_loads_of_a_run(spark, scratch):
    ts = dt.datetime(2025, 3, 1)

    def landed(loads, error=None):
        feed = spark.createDataFrame([("A", D1, 1.0, 1.0, 1.0, 2.0, 1.0, i, ts) for i in loads], schemas.BAR_FEED)
        fetch = spark.createDataFrame([(i, i, "A", D0, D2, ts, error) for i in loads], schemas.FETCH_LOG)
        return Landed(feed, fetch, spark.createDataFrame([], schemas.FX_PAYLOADS), None)

    def audit():
        return sorted((r.load_id, r.status) for r in jobs.read_load_log(spark, scratch, "ingest_audit").collect())

    jobs.price_ingest_job(spark, landed(range(60)), scratch)
    for name in ("ingest_audit", "price_load_guard"):
        assert len(versions.current(spark, f"{scratch}/logs/{name}").parts) == 1
    assert audit() == [(i, "OK") for i in range(60)]
    jobs.price_ingest_job(spark, landed([60, 1000], "timeout"), scratch, on_failed_load="skip", scope="pending")
    assert audit() == [(i, "OK") for i in range(60)] + [(60, "ERROR"), (1000, "ERROR")]
    jobs.price_ingest_job(spark, landed([60]), scratch, scope="pending")
    assert audit() == [(i, "OK") for i in range(61)] + [(1000, "ERROR")]


def test_commits_grow_with_the_table(spark, scratch):
    def rows(loads):
        return price_rows(spark, [("A", D1, float(i), i, 1) for i in loads])

    def merge(loads, **how):
        given = rows(loads)
        return U.merge_pending(spark, table, given, given.select("load_id", "ingested_at"), ["ingested_at", "load_id"], 2, **how)

    table = jobs.raw_prices_table(scratch)
    assert merge(range(40), growing=True, max_commits=3) == (3, 10)  # 2, 3 and 5 loads
    assert ledger(spark, table) == list(range(10))
    commits, merged = merge(range(40), growing=True)
    assert merged == 30 and commits == 4
    assert stored(spark, table) == [("A", D1, 39.0)] and ledger(spark, table) == list(range(40))


def test_stopped_commits_are_read_and_then_merged_once(spark, scratch, monkeypatch):
    given = price_rows(spark, [("A", D1, float(i), i, i) for i in range(1, 7)] + [("B", D0, 1.0, 1, 1)])
    pending = given.select("load_id", "ingested_at").distinct()
    table = jobs.raw_prices_table(scratch)
    writes, write = [], U.write_partitions

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(U, "write_partitions", stop)  # the run ends before anything is merged into partitions
        with pytest.raises(KeyboardInterrupt):
            U.merge_pending(spark, table, given, pending, ["ingested_at", "load_id"], 2)
    assert ledger(spark, table) == [1, 2, 3, 4]
    assert stored(spark, table) == [("A", D1, 4.0), ("B", D0, 1.0)]

    monkeypatch.setattr(U, "write_partitions", lambda *given: writes.append(1) or write(*given))
    assert U.merge_pending(spark, table, given, pending, ["ingested_at", "load_id"], 1) == (2, 2)
    assert len(writes) == 1 and not versions.current(spark, table.path).waiting
    assert ledger(spark, table) == [1, 2, 3, 4, 5, 6]
    assert stored(spark, table) == [("A", D1, 6.0), ("B", D0, 1.0)]
    assert U.merge_pending(spark, table, given, pending, ["ingested_at", "load_id"], 1) == (0, 0) and len(writes) == 1


def test_waiting_rows_are_merged_without_new_batches(spark, scratch, monkeypatch):
    given = price_rows(spark, [("A", D1, 1.0, 1, 1), ("A", D1, 2.0, 2, 2)])
    pending = given.select("load_id", "ingested_at")
    table = jobs.raw_prices_table(scratch)
    first = pending.where("load_id = 1")
    folder = versions.write(given.where("load_id = 1"), table.path)[""]
    U.add_waiting(spark, table, [f"commit={folder}"], first)
    assert f"{table.path}/commit={folder}" not in versions.superseded(spark, table.path)
    assert U.merge_pending(spark, table, given, first, ["ingested_at", "load_id"]) == (0, 0)
    assert stored(spark, table) == [("A", D1, 1.0)] and not versions.current(spark, table.path).waiting
    assert f"{table.path}/commit={folder}" in versions.superseded(spark, table.path)


def test_refresh_checks_the_raw_tables_once(spark, scratch, data_dir, monkeypatch):
    from quotewise.plans import quality
    from quotewise.sources.landed import load_landed

    checked, report = [], quality.report

    def noted(tables, checks, known=None):
        checked.extend({c.table for c in checks} - set(known or ()))
        return report(tables, checks, known)

    monkeypatch.setattr(quality, "report", noted)
    jobs.daily_refresh(spark, load_landed(spark, f"{data_dir}/sf0.001"), scratch)
    assert len(checked) == len(set(checked)) == 10
    tables = jobs.refreshed_tables(spark, scratch)
    assert tables.pop("quality_report").collect() == report(tables).collect()
