"""Physical plan shapes: broadcasts where bounded, map-side merges, pruning, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from quotewise import tasks
from quotewise.plans import jobs, reports
from quotewise.plans.chain import Chain
from quotewise.sources.landed import load_landed

from .conftest import bag


def plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def chain(spark, data_dir):
    return Chain(load_landed(spark, f"{data_dir}/sf0.001"))


def test_fact_lookups_are_broadcast(chain):
    p = plan(chain.fact_daily_prices)
    assert p.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in p


def test_no_python_evaluation(chain):
    for df in (chain.fact_daily_prices, chain.volatility_signals, chain.fx_impact_analysis, chain.raw_rates):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_merge_combines_before_shuffle(chain):
    p = plan(chain.raw_prices)
    assert "partial_max" in p


def test_volume_baseline_reuses_ticker_partitioning(chain):
    p = plan(chain.volatility_signals)
    # one shuffle for the bar merge, one for the per-ticker window; the volume
    # window over the fact needs none of its own
    assert len(re.findall(r"Exchange hashpartitioning\(ticker#\d+, \d+\)", p)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(ticker#\d+, trade_date#\d+, \d+\)", p)) == 1


def test_rate_merge_combines_before_shuffle(chain):
    p = plan(chain.raw_rates)
    assert "partial_max" in p


def test_copies_collapse_before_pair_counts(spark, chain):
    from quotewise.plans import price_ingest

    p = plan(price_ingest.pair_counts(chain.landed.bar_feed))
    # the first aggregation on the bar key has a map-side partial step
    assert re.search(r"HashAggregate\(keys=\[load_id#\d+L, ticker#\d+, trade_date#\d+\], functions=\[partial_", p)


def test_stored_fact_prunes_months(spark, chain, scratch):
    path = f"{scratch}/fact"
    jobs.write_fact(chain.fact_daily_prices, path)
    df = jobs.read_fact(spark, path, "2024-03-01", "2024-03-31")
    assert "PartitionFilters: [isnotnull(trade_month" in plan(df)
    assert df.select(F.min("trade_date"), F.max("trade_date")).first()[0].month == 3


def test_top_k_is_not_a_global_sort(chain):
    p = plan(reports.top_signals(chain.volatility_signals))
    assert "TakeOrderedAndProject" in p


def test_latest_rows_are_found_without_sorting(chain):
    for table in (chain.raw_prices, chain.raw_rates):
        assert "SortAggregate" not in plan(table)


def test_checks_read_only_the_tables_they_name(spark, data_dir):
    from quotewise import tasks

    assert "listed_companies" in plan(tasks.check_unique(spark, f"{data_dir}/sf0.001"))
    assert not re.search("bar_feed|fx_payloads", plan(tasks.check_unique(spark, f"{data_dir}/sf0.001")))


def test_a_slice_reads_only_its_months(spark, data_dir):
    from quotewise import tasks

    root = f"{data_dir}/odd"
    got = tasks.fact_slice(spark, root)
    assert "PartitionFilters: [isnotnull(trade_month" in plan(got)
    month = F.regexp_extract(F.input_file_name(), "trade_month=([0-9-]+)", 1).alias("month")
    assert {r.month for r in got.select(month).distinct().collect()} == {f"2025-0{m}" for m in range(1, 7)}
    whole = tasks.fact_daily_prices(spark, root)
    assert got.columns == whole.columns
    assert bag(got.collect()) == bag(reports.fact_slice(whole).collect())


def test_unmatched_ticker_causes_merge_the_feed_once(spark, data_dir):
    causes = tasks.unmatched_ticker_causes(spark, f"{data_dir}/sf0.001")
    assert "close_price" not in plan(causes)  # all that reads bars is done
    assert {r.issue for r in causes.collect()} <= {"no_company", "no_bars"}


def test_bars_are_not_combined_before_the_shuffle_that_finds_revisions(spark, data_dir):
    """Tasks that read the feed would hold all its bars in memory."""
    text = plan(tasks.revision_causes(spark, f"{data_dir}/sf0.001"))
    assert "REPARTITION_BY_COL" in text
    column = r"(load_id|ticker|trade_date)#\d+L?"
    assert not re.search(rf"keys=\[{column}, {column}, {column}", text)
