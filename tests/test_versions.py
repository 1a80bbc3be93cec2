"""Versioned tables: stopped writes, earlier versions, writing large partitions, reading pending rows once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotewise import schemas
from quotewise.operators import upsert as U
from quotewise.operators import versions
from quotewise.plans import jobs

from .test_upsert import D1, ledger, price_rows, stored


def test_stopped_write_leaves_the_old_table(spark, scratch, monkeypatch):
    table = jobs.raw_prices_table(scratch)
    U.upsert(spark, table, price_rows(spark, [("A", D1, 1.0, 1, 1)]))
    model = versions.replace_all(spark.range(3), scratch + "/model")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(versions, "publish", stop)  # all files are written, but the run ends here
        with pytest.raises(KeyboardInterrupt):
            U.upsert(spark, table, price_rows(spark, [("A", D1, 9.0, 2, 2)]))
        with pytest.raises(KeyboardInterrupt):
            versions.replace_all(spark.range(5), scratch + "/model")
    assert stored(spark, table) == [("A", D1, 1.0)] and ledger(spark, table) == [1]
    assert versions.read(spark, scratch + "/model").count() == model.count() == 3
    U.upsert(spark, table, price_rows(spark, [("A", D1, 9.0, 2, 2)]))
    assert stored(spark, table) == [("A", D1, 9.0)] and ledger(spark, table) == [1, 2]


def test_earlier_versions_can_be_read_and_restored(spark, scratch):
    for n in (1, 2, 3):
        versions.replace_all(spark.range(n), scratch)
    assert versions.history(spark, scratch) == [1, 2, 3]
    assert versions.read(spark, scratch, version=versions.current(spark, scratch, 1)).count() == 1
    assert len(versions.superseded(spark, scratch)) == 2 and len(versions.superseded(spark, scratch, keep=2)) == 1
    versions.restore(spark, scratch, 2)
    assert versions.read(spark, scratch).count() == 2 and versions.history(spark, scratch) == [1, 2, 3, 4]


def test_second_writer_fails(spark, scratch):
    versions.replace_all(spark.range(1), scratch)
    seen = versions.current(spark, scratch)
    versions.publish(spark, scratch, seen)
    with pytest.raises(RuntimeError, match="another writer"):
        versions.publish(spark, scratch, seen)


def test_empty_table_keeps_its_schema(spark, scratch):
    versions.replace_all(spark.range(3).withColumn("p", F.lit("a")).where("id > 5"), scratch, "p")
    assert versions.read(spark, scratch).columns == ["id", "p"] and versions.read(spark, scratch).count() == 0


def test_large_month_is_written_by_several_tasks(spark, scratch):
    ticker, close = F.concat(F.lit("T"), "id"), F.rand(1)
    bars = spark.range(60_000).select(
        ticker.alias("ticker"),
        F.lit(dt.date(2025, 3, 3)).alias("trade_date"),
        *[close.alias(c) for c in ("open_price", "high_price", "low_price", "close_price")],
        F.col("id").alias("volume"),
        F.lit(dt.datetime(2025, 3, 4)).alias("ingested_at"),
        F.lit(1).cast("long").alias("load_id"),
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        U.upsert(spark, jobs.raw_prices_table(scratch), bars.repartition(8))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    table = jobs.raw_prices_view(spark, scratch)
    assert table.count() == 60_000
    assert len(table.inputFiles()) > jobs.TICKER_BUCKETS


def test_pending_rows_are_read_once_for_all_commits(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    rows = [(f"T{i}", D1, 1.0, load, load) for load in range(1, 7) for i in range(5)]
    batch = price_rows(spark, rows).where(counted("load_id")).select(*schemas.RAW_PRICE_COLUMNS, "load_id")
    pending = spark.createDataFrame([(load, load) for load in range(1, 8)], "load_id long, start long")
    table = jobs.raw_prices_table(scratch)
    commits, merged = U.merge_pending(spark, table, batch, pending, ["start", "load_id"], per_commit=2, max_commits=3)
    # Spark may begin to shuffle the rows before it finds that it needn't, and then starts over.
    assert (commits, merged) == (3, 6) and len(rows) <= read.value < 2 * len(rows)
    assert U.merge_pending(spark, table, batch, pending, ["start"], per_commit=2) == (1, 1)
    assert {r.load_id for r in U.read_table(spark, table).collect()} == {6}
