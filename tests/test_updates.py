"""Updates for changed stocks, withdrawn and late loads, and charts from the stored fact."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quotewise import schemas
from quotewise.operators import upsert as U
from quotewise.plans import dashboard, jobs, reports
from quotewise.sources.landed import Landed, load_landed

from .conftest import bag

TABLES = ("stg_stock_prices", "fact_daily_prices", "volatility_signals")
SPLIT = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def without(landed: Landed, loads) -> Landed:
    return replace(
        landed,
        bar_feed=landed.bar_feed.join(loads, "load_id", "left_anti"),
        fetch_log=landed.fetch_log.join(loads, "load_id", "left_anti"),
    )


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    return load_landed(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def late(landed):
    starts = landed.fetch_log.groupBy("load_id").agg(F.min("requested_at").alias("s"))
    return starts.where(F.col("s") >= F.lit(SPLIT)).select("load_id")


def tables(spark, root):
    return {name: bag(jobs.read_model(spark, root, name).collect()) for name in TABLES}


def build(spark, landed, root):
    jobs.price_ingest_job(spark, landed, root)
    jobs.fx_ingest_job(spark, landed.fx_payloads, root)
    jobs.build_analytics(spark, root, jobs.build_models(spark, landed, root)["fact_daily_prices"])


@pytest.mark.parametrize("scope", ["all", "pending"])
def test_bad_load_raises_once_and_is_merged_when_it_arrives(spark, scratch, scope):
    ts, day = dt.datetime(2025, 3, 1), dt.date(2025, 2, 3)

    def landed(close):
        feed = [("A", day, 1.0, 1.0, 1.0, close, 1.0, 5, ts), ("B", day, 1.0, 1.0, 1.0, 2.0, 1.0, 6, ts)]
        log = [(i, i, t, day, day, ts, None) for i, t in ((5, "A"), (6, "B"))]
        return Landed(spark.createDataFrame(feed, schemas.BAR_FEED), spark.createDataFrame(log, schemas.FETCH_LOG), None, None)

    with pytest.raises(jobs.LoadGuardError, match=": 5$"):
        jobs.price_ingest_job(spark, landed(None), scratch, scope=scope)
    for _ in range(2):
        again = jobs.price_ingest_job(spark, landed(None), scratch, scope=scope)
        assert (again.merged, again.rejected) == (0, 0)
    assert [r.ticker for r in jobs.raw_prices_view(spark, scratch).collect()] == ["B"]
    assert jobs.price_ingest_job(spark, landed(3.0), scratch, scope=scope).merged == 1
    assert {r.ticker: r.close_price for r in jobs.raw_prices_view(spark, scratch).collect()} == {"A": 3.0, "B": 2.0}
    verdicts = {r.batch_id: r.verdict for r in U.ledger(spark, jobs.raw_prices_table(scratch)).collect()}
    assert verdicts == {5: "merged", 6: "merged"}


def test_charts_read_only_the_selected_months(spark, scratch, landed):
    from quotewise.plans.chain import Chain

    stored = jobs.write_fact(Chain(landed).fact_daily_prices, scratch).drop(jobs.MONTH)
    sectors = [r.sector for r in stored.where("sector is not null").select("sector").distinct().limit(2).collect()]
    chosen = dashboard.selected(spark, scratch, "2025-02-10", "2025-03-20", sectors)
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "trade_month" in plan.split("PartitionFilters")[1][:300]
    same = stored.where(F.col("trade_date").between("2025-02-10", "2025-03-20") & F.col("sector").isin(sectors))
    assert bag(chosen.collect()) == bag(same.collect()) and chosen.count() > 0
    rows = dashboard.chart_values(chosen).collect()
    assert len({tuple(r)[:6] for r in rows}) == len(rows) and {r.chart for r in rows} == set(dashboard.CHARTS)
    means = {(r.trade_date, r.sector): r.value for r in rows if r.measure == "avg_close_price" and r.trade_date}
    assert means == {(r.trade_date, r.sector): r.avg_close_price for r in reports.sector_price_trend(same).collect()}
