"""Streaming upserts: files arriving out of order, in several micro-batches, across a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotewise.plans import jobs, models
from quotewise.plans.chain import Chain
from quotewise.sources.landed import load_landed
from quotewise.streaming import upserts as S

from .conftest import bag


def split_landing(src: str, dst: str, name: str, parts: int, order: list[int]) -> list[str]:
    """Write the rows of ``src`` as ``parts`` files under ``dst`` (reversed row order, so late rows land first)."""
    table = pq.read_table(src)
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    size = -(-table.num_rows // parts)
    paths = []
    for i in order:
        path = os.path.join(dst, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_price_stream_in_pieces_and_restart(spark, scratch, small):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    first = split_landing(f"{small}/bar_feed.parquet", landing, "bar_feed", 4, [2, 0])
    landed = load_landed(spark, small)
    root, ckpt = os.path.join(scratch, "wh"), os.path.join(scratch, "stream")

    def run():
        bars = S.read_bar_stream(spark, landing, pattern="bar_feed*", max_files=1)
        S.stream_price_upsert(spark, bars, landed.fetch_log, root, ckpt).awaitTermination()

    run()
    partial = jobs.raw_prices_view(spark, root).count()
    assert partial > 0
    split_landing(f"{small}/bar_feed.parquet", landing, "bar_feed", 4, [3, 1])
    run()  # restart from the checkpoint: only the new files are read
    expected = Chain(landed).raw_prices
    assert bag(jobs.raw_prices_view(spark, root).collect()) == bag(expected.collect())
    assert len(first) == 2


def test_alert_stream_matches_batch(spark, scratch, small):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    split_landing(f"{small}/bar_feed.parquet", landing, "bar_feed", 3, [1, 2, 0])
    landed = load_landed(spark, small)
    root, ckpt = os.path.join(scratch, "wh"), os.path.join(scratch, "stream")
    bars = S.read_bar_stream(spark, landing, pattern="bar_feed*", max_files=1)
    S.stream_extreme_moves(spark, bars, landed.fetch_log, root, ckpt).awaitTermination()
    expected = models.extreme_moves(Chain(landed).stg_stock_prices)
    got = S.read_alerts(spark, root)
    assert bag(got.collect()) == bag(expected.collect())
    assert got.filter(F.abs("daily_return_pct") < 5).count() == 0


def test_rate_stream_matches_batch(spark, scratch, small):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    split_landing(f"{small}/fx_payloads.parquet", landing, "fx_payloads", 2, [1, 0])
    root, ckpt = os.path.join(scratch, "wh"), os.path.join(scratch, "stream")
    payloads = S.read_payload_stream(spark, landing, pattern="fx_payloads*", max_files=1)
    S.stream_fx_upsert(spark, payloads, root, ckpt).awaitTermination()
    expected = Chain(load_landed(spark, small)).raw_rates
    assert bag(jobs.raw_rates_view(spark, root).collect()) == bag(expected.collect())


@pytest.mark.parametrize("suffix", ["", ".parquet"])
def test_tasks_read_folder_landing(spark, scratch, small, suffix):
    """Landed tables may be folders of files instead of single files."""
    from quotewise import tasks

    landing = os.path.join(scratch, "landing")
    for name in ("bar_feed", "fetch_log", "fx_payloads", "listed_companies"):
        folder = os.path.join(landing, name + suffix)
        os.makedirs(folder)
        pq.write_table(pq.read_table(f"{small}/{name}.parquet"), os.path.join(folder, "part-0.parquet"))
    streamed = tasks.stream_price_upsert(spark, landing)
    batch = Chain(load_landed(spark, small)).raw_prices
    assert bag(streamed.collect()) == bag(batch.collect())
    rates = Chain(load_landed(spark, small)).raw_rates
    assert bag(tasks.stream_fx_upsert(spark, landing).collect()) == bag(rates.collect())
    moves = models.extreme_moves(Chain(load_landed(spark, small)).stg_stock_prices)
    assert bag(tasks.stream_extreme_moves(spark, landing).collect()) == bag(moves.collect())
    assert tasks.ingest_prices(spark, landing).count() == tasks.ingest_prices(spark, small).count()


def test_copies_in_a_batch_are_left_to_the_merge(spark, scratch, small, monkeypatch):
    landed, merged = load_landed(spark, small), []
    monkeypatch.setattr(S.U, "upsert", lambda spark, table, batch, record: merged.append(batch))
    S.price_batch_applier(spark, landed.fetch_log, scratch)(landed.bar_feed, 0)
    assert "HashAggregate" not in merged[0]._jdf.queryExecution().executedPlan().toString()
