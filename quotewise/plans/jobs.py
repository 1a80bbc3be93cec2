"""Jobs that write tables: raw upserts, the model refresh, check reports.

A *warehouse root* is a folder (on shared storage) holding one folder per
table::

    <root>/raw_stock_prices/      keyed upsert by month and ticker bucket, with a ledger of loads
    <root>/raw_exchange_rates/    keyed upsert by month, with a ledger of payloads
    <root>/stg_stock_prices/ ... /volatility_signals/  replaced on each run
    <root>/fact_daily_prices/     replaced on each run, month partitions
    <root>/logs/...               load audit and guard, by blocks of loads; quarantines
    <root>/checks/<table set>/    check reports

All tables but quarantines and reports have versions (``quotewise.operators.versions``): read them with the
functions here, which see the old rows until a write is complete.

Raw tables carry the id of the batch that wrote each row (``load_id`` or
``payload_id``) so later merges can break ties on it; readers of the raw
table project it away with ``raw_prices_view``/``raw_rates_view``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise import schemas
from quotewise.operators import upsert as U
from quotewise.operators import versions
from quotewise.plans import fx_ingest, models, price_ingest, quality
from quotewise.plans.chain import PRICE_KEY, PRICE_ORDER, RATE_KEY, RATE_ORDER, staged_rejections
from quotewise.plans.models import year_month
from quotewise.sources.landed import Landed


TICKER_BUCKETS = 4
NAMED_LOADS = 20  # failed loads that an error names; the log has all of them
LOG_BLOCK = "load_block"
LOADS_PER_BLOCK = 1000


class LoadGuardError(RuntimeError):
    """Price loads in which no requested ticker loaded a row; nothing of them is written."""

    def __init__(self, count: int, examples: Sequence[int]):
        more = ", ..." if count > len(examples) else ""
        super().__init__(f"{count} price load(s) loaded none of their tickers: {', '.join(map(str, examples))}{more}")
        self.count = count
        self.examples = list(examples)


class NoUsableRatesError(RuntimeError):
    """A rate run in which no payload yielded a usable entry."""


def _with(schema: T.StructType, *extra: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in extra])


def raw_prices_table(root: str) -> U.KeyedTable:
    """The raw price table: keyed (ticker, trade_date), clustered by ticker.

    Its partitions are a month of one bucket of tickers, so a load that refreshes the long history of a few
    tickers rewrites their buckets only.
    """
    bucket = F.lpad(F.pmod(F.xxhash64("ticker"), F.lit(TICKER_BUCKETS)).cast("string"), 2, "0")
    return U.KeyedTable(
        path=os.path.join(root, "raw_stock_prices"),
        schema=_with(schemas.RAW_PRICES, ("load_id", T.LongType()), ("price_part", T.StringType())),
        keys=tuple(PRICE_KEY),
        order=tuple(PRICE_ORDER),
        partition_column="price_part",
        partition_of=F.concat_ws(".", year_month("trade_date"), bucket),
        cluster_by=("ticker", "trade_date"),
        batch_id="load_id",
    )


def raw_rates_table(root: str) -> U.KeyedTable:
    """The raw rate table: keyed (rate_date, base, target), month partitions."""
    return U.KeyedTable(
        path=os.path.join(root, "raw_exchange_rates"),
        schema=_with(schemas.RAW_RATES, ("payload_id", T.LongType()), ("rate_month", T.StringType())),
        keys=tuple(RATE_KEY),
        order=tuple(RATE_ORDER),
        partition_column="rate_month",
        partition_of=year_month("rate_date"),
        cluster_by=("rate_date", "target_currency"),
        batch_id="payload_id",
    )


def raw_prices_view(spark: SparkSession, root: str) -> DataFrame:
    return U.read_table(spark, raw_prices_table(root)).select(*schemas.RAW_PRICE_COLUMNS)


def raw_rates_view(spark: SparkSession, root: str) -> DataFrame:
    return U.read_table(spark, raw_rates_table(root)).select(*schemas.RAW_RATE_COLUMNS)


@dataclass
class LoadResult:
    """Outcome of an ingest run: how many batches were merged and set aside, in how many commits.

    ``report`` has the checks of the raw table afterwards, as stored.
    """

    merged: int = 0
    rejected: int = 0
    commits: int = 0
    error: Exception | None = None
    report: DataFrame | None = None


def run_parallel(*steps: Callable[[], object]) -> list:
    """Run independent steps from driver threads so their Spark jobs overlap.

    Each step is a full Spark action (a write or a small collect); the threads
    only submit jobs, no rows pass through them. Results come back in order,
    and the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _replace(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _store_load_log(rows: DataFrame, root: str, name: str, others_stay: bool) -> None:
    """Replace a log of price loads: all of it, or only the loads in ``rows``.

    Its partitions are blocks of loads with successive ids, so their number stays small however many loads
    there are, and a run that logs a few loads rewrites only their blocks. Each block is written by as many tasks
    as its size asks for.
    """
    spark, path = rows.sparkSession, os.path.join(root, "logs", name)
    rows = rows.withColumn(LOG_BLOCK, F.floor(F.col("load_id") / LOADS_PER_BLOCK).cast("int"))
    version = versions.current(spark, path)
    if not (others_stay and version.parts):
        versions.replace_all(rows.hint("rebalance", F.col(LOG_BLOCK)), path, LOG_BLOCK)
        return
    loads = rows.select("load_id", LOG_BLOCK).distinct().checkpoint(eager=True)
    blocks = [r[0] for r in loads.select(LOG_BLOCK).distinct().collect()]
    others = versions.read(spark, path, version=version).where(F.col(LOG_BLOCK).isin(blocks))
    rows = rows.unionByName(others.join(loads, "load_id", "left_anti")).hint("rebalance", F.col(LOG_BLOCK))
    parts = versions.write(rows, path, LOG_BLOCK)
    versions.publish(spark, path, replace(version, parts=version.parts | parts))


def read_load_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A log of price loads as stored: ``ingest_audit`` or ``price_load_guard``."""
    return versions.read(spark, os.path.join(root, "logs", name)).drop(LOG_BLOCK)


# --- prices ------------------------------------------------------------------------


def bars_of_loads(landed: Landed, failed: DataFrame, loads: DataFrame) -> DataFrame:
    """Bars of ``loads`` that survive ingestion.

    The other loads are left out first. An outage fails more requests than can be sent to the bars, but those of
    loads that brought nothing don't matter here, so the feed is not shuffled to drop the rest.
    """
    loads = F.broadcast(loads.select("load_id").checkpoint(eager=True))
    bars = landed.bar_feed.join(loads, "load_id", "left_semi")
    return price_ingest.kept_bars(
        bars, landed.fetch_log, price_ingest.sent_if_few(failed.join(loads, "load_id", "left_semi"))
    )


def price_ingest_job(
    spark: SparkSession,
    landed: Landed,
    root: str,
    on_failed_load: str = "raise",
    loads_per_commit: int | None = None,
    max_commits: int | None = None,
    scope: str = "all",
    growing_commits: bool = False,
) -> LoadResult:
    """Normalise landed loads, guard them, and upsert the new ones into the raw price table.

    Steps: per-request audit and per-load guard are written under ``logs/``
    (one pass over the feed serves both);
    a load whose guard fails is never written. The run that sees it first enters it
    as rejected in the table's ledger and raises ``LoadGuardError`` once the other loads
    are merged (``on_failed_load="skip"`` only puts the error into the result). Later runs don't
    complain about it again, but merge it if its bars arrive after all. Merged loads
    are skipped, so re-running merges nothing twice. Pending
    loads are committed in time order, ``loads_per_commit`` at a time (all at
    once by default), or at least that many with ``growing_commits`` (see
    ``upsert.merge_pending``); ``max_commits`` stops early, as a stopped run would.
    The 13 raw price checks are written to ``checks/raw_stock_prices``.

    ``scope="all"`` audits and considers every landed load. ``scope="pending"``
    is the everyday mode for a landing area that keeps its history: the
    loads requested in ``fetch_log`` but not yet merged are listed
    first, and only their bars are read, by a join that prunes files when the
    landing area is laid out by load. Bars of a
    load with no request row at all are only seen with ``scope="all"``.
    """
    if on_failed_load not in ("skip", "raise"):
        raise ValueError("on_failed_load must be 'skip' or 'raise'")
    if scope not in ("all", "pending"):
        raise ValueError("scope must be 'all' or 'pending'")
    U.ensure_checkpoint_dir(spark)
    table = raw_prices_table(root)
    if scope == "pending":
        requested = landed.fetch_log.select("load_id").distinct()
        new = U.without_verdict(spark, table, requested, U.MERGED, U.WITHDRAWN).checkpoint(eager=True)
        landed = Landed(
            landed.bar_feed.join(new, "load_id", "left_semi"),
            landed.fetch_log.join(new, "load_id", "left_semi"),
            landed.fx_payloads,
            landed.listed_companies,
        )
    pairs, failed = run_parallel(
        lambda: price_ingest.pair_counts(landed.bar_feed).checkpoint(eager=True),
        lambda: price_ingest.stored_failures(landed.fetch_log),
    )
    audit = price_ingest.ingest_audit(landed.fetch_log, landed.bar_feed, pairs)
    guard = price_ingest.price_load_guard(landed.fetch_log, landed.bar_feed, pairs, failed).checkpoint(eager=True)
    failing = U.without_verdict(
        spark, table, guard.filter(~F.col("passes")).select("load_id"), U.MERGED, U.REJECTED, U.WITHDRAWN
    )
    # With scope "all" the logs cover every landed load and are replaced
    # whole; with scope "pending" only this run's loads are.
    some = scope == "pending"
    _, _, failing, loads = run_parallel(
        lambda: _store_load_log(audit, root, "ingest_audit", some),
        lambda: _store_load_log(guard, root, "price_load_guard", some),
        lambda: failing.checkpoint(eager=True),
        lambda: price_ingest.loads_with_rows(landed.fetch_log, pairs, failed).checkpoint(eager=True),
    )
    batch = bars_of_loads(landed, failed, U.without_verdict(spark, table, loads, U.MERGED, U.WITHDRAWN))
    commits, merged = U.merge_pending(
        spark, table, batch, loads, ["load_start", "load_id"], loads_per_commit, max_commits, growing_commits
    )
    examples = [r.load_id for r in failing.orderBy("load_id").limit(NAMED_LOADS).collect()]
    rejected = failing.count() if examples else 0
    if rejected:
        U.record_batches(spark, table, failing, U.REJECTED)
    report = run_checks(spark, {"raw_stock_prices": raw_prices_view(spark, root)}, quality.RAW_PRICE_CHECKS,
                        os.path.join(root, "checks", "raw_stock_prices"))
    error = LoadGuardError(rejected, examples) if rejected else None
    if error and on_failed_load == "raise":
        raise error
    return LoadResult(merged, rejected, commits, error, report)


# --- rates ---------------------------------------------------------------------------


def fx_ingest_job(
    spark: SparkSession,
    fx_payloads: DataFrame,
    root: str,
    payloads_per_commit: int | None = None,
    max_commits: int | None = None,
    growing_commits: bool = False,
) -> LoadResult:
    """Validate and flatten landed rate payloads and upsert the new ones into the raw rate table.

    Rejected payloads are written with their verdict to ``logs/rejected_payloads``.
    A run raises ``NoUsableRatesError`` if none of the payloads that are new yields
    an entry. Payloads in the ledger are skipped; the rest commit in time order.
    The 6 raw rate checks are written to ``checks/raw_exchange_rates``.
    """
    U.ensure_checkpoint_dir(spark)
    table = raw_rates_table(root)
    # Parsed once, used for the quarantine, the payload list and the flattening.
    # A few small files can hold many long payloads, so they are dealt out to all cores first.
    dealt = fx_payloads.repartition(spark.sparkContext.defaultParallelism, "payload_id")
    classified = fx_ingest.classify_payloads(dealt).persist()
    try:
        rejected = classified.filter(F.col("verdict") != "ok").select(
            "payload_id", "requested_at", "verdict", "dates", "entries"
        )
        _replace(rejected, os.path.join(root, "logs", "rejected_payloads"))
        listed = classified.select("payload_id", "requested_at", "verdict", "entries")
        new = U.without_verdict(spark, table, listed, U.MERGED, U.REJECTED).checkpoint(eager=True)
        bad = new.filter(F.col("verdict") != "ok")
        n_new, n_bad, n_filled = new.agg(
            F.count("*"), F.count_if(F.col("verdict") != "ok"), F.count_if(F.col("entries") > 0)
        ).first()
        commits, merged = U.merge_pending(
            spark,
            table,
            fx_ingest.flatten_usable(classified),
            new.filter(F.col("verdict") == "ok"),
            ["requested_at", "payload_id"],
            payloads_per_commit,
            max_commits,
            growing_commits,
        )
        if n_bad:  # rejected payloads count as seen, so a rerun with nothing new has nothing to complain about
            U.record_batches(spark, table, bad, U.REJECTED)
    finally:
        classified.unpersist()
    if n_new and not n_filled:
        raise NoUsableRatesError(f"none of {n_new} new payload(s) yielded a usable rate entry")
    report = run_checks(spark, {"raw_exchange_rates": raw_rates_view(spark, root)}, quality.RAW_RATE_CHECKS,
                        os.path.join(root, "checks", "raw_exchange_rates"))
    return LoadResult(merged, n_bad, commits, report=report)


# --- checks ----------------------------------------------------------------------------


def run_checks(
    spark: SparkSession, tables: dict[str, DataFrame], checks: list, path: str, known: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Evaluate ``checks``, store the report at ``path`` and return it as stored.

    ``known`` has reports on tables that have just been checked, by table.
    """
    # A few dozen rows: one file keeps the declared order of the checks.
    _replace(quality.report(tables, checks, known).coalesce(1), path)
    return spark.read.schema(schemas.CHECK_REPORT).parquet(path)


# --- model tables ----------------------------------------------------------------------

MODEL_TABLES = (
    "stg_stock_prices",
    "stg_exchange_rates",
    "stg_components",
    "dim_companies",
    "fact_daily_prices",
    "sector_performance_monthly",
    "fx_impact_analysis",
    "volatility_signals",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name)


MONTH = "trade_month"
# Tables with a row for each stock-day, and the order of rows within a month.
STOCK_DAY_TABLES = {
    "stg_stock_prices": ("ticker", "trade_date"),
    "fact_daily_prices": ("sector", "ticker", "trade_date"),
    "volatility_signals": ("ticker", "trade_date"),
}


def read_model(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A model table as stored, without the month it is partitioned by."""
    return versions.read(spark, table_path(root, name)).drop(MONTH)


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace a model table in full and return it as stored."""
    return versions.replace_all(df, table_path(root, name))


def by_month(rows: DataFrame, name: str) -> DataFrame:
    """Rows of a stock-day table with their month, dealt out and ordered for writing.

    Spark gives a large month to several tasks, each of which writes a sorted file, and doesn't need to
    sample the rows for that.
    """
    dealt = rows.withColumn(MONTH, year_month("trade_date")).hint("rebalance", F.col(MONTH))
    return dealt.sortWithinPartitions(MONTH, *STOCK_DAY_TABLES[name])


def replace_stock_days(rows: DataFrame, root: str, name: str, source: int) -> DataFrame:
    """Replace a stock-day table that was made from version ``source`` of the raw prices; returns it as stored."""
    return versions.replace_all(by_month(rows, name), table_path(root, name), MONTH, source).drop(MONTH)


def write_fact(fact: DataFrame, path: str) -> DataFrame:
    """Replace the stored fact, partitioned by trade month, and return it as stored."""
    return versions.replace_all(by_month(fact, "fact_daily_prices"), path, MONTH)


def read_fact(spark: SparkSession, path: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Read a stored fact, pruning month partitions outside ``[start, end]`` (dates, inclusive)."""
    df = versions.read(spark, path)
    if start is not None:
        df = df.filter((F.col("trade_month") >= start[:7]) & (F.col("trade_date") >= F.lit(start).cast("date")))
    if end is not None:
        df = df.filter((F.col("trade_month") <= end[:7]) & (F.col("trade_date") <= F.lit(end).cast("date")))
    return df


def partitioned_fact_write(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write the fact by trade month and report the rows of each written partition."""
    return write_fact(fact, path).groupBy("trade_month").agg(F.count(F.lit(1)).alias("row_count"))


def build_models(spark: SparkSession, landed: Landed, root: str) -> dict[str, DataFrame]:
    """Rebuild every staging and mart table from the stored raw tables; returns them and the raw tables as stored.

    Each table is written before its dependants read it, so every step reads
    short lineage from storage and a stopped run simply starts again. The
    three staging tables are independent and are written concurrently.
    """
    raw = raw_prices_table(root)
    version = versions.current(spark, raw.path)
    raw_p = U.read_table(spark, raw, version).select(*schemas.RAW_PRICE_COLUMNS)
    raw_r = raw_rates_view(spark, root)
    names = ("stg_components", "stg_stock_prices", "stg_exchange_rates")
    built = run_parallel(
        lambda: replace_table(models.stg_components(landed.listed_companies), root, names[0]),
        lambda: replace_stock_days(models.stg_stock_prices(raw_p), root, names[1], version.number),
        lambda: replace_table(models.stg_exchange_rates(raw_r), root, names[2]),
    )
    out = {"raw_stock_prices": raw_p, "raw_exchange_rates": raw_r, **dict(zip(names, built))}
    out["dim_companies"] = replace_table(models.dim_companies(out["stg_components"]), root, "dim_companies")
    fact = models.fact_daily_prices(
        out["stg_stock_prices"], out["dim_companies"], models.fx_daily_rate(out["stg_exchange_rates"])
    )
    out["fact_daily_prices"] = replace_stock_days(fact, root, "fact_daily_prices", version.number)
    return out


def build_analytics(spark: SparkSession, root: str, fact: DataFrame) -> dict[str, DataFrame]:
    """Replace the three analysis tables, computed concurrently from the stored fact."""
    names = ("sector_performance_monthly", "fx_impact_analysis", "volatility_signals")
    source = versions.current(spark, table_path(root, "fact_daily_prices")).source
    built = run_parallel(
        lambda: replace_table(models.sector_performance_monthly(fact), root, names[0]),
        lambda: replace_table(models.fx_impact_analysis(fact), root, names[1]),
        lambda: replace_stock_days(models.volatility_signals(fact), root, names[2], source),
    )
    return dict(zip(names, built))


def store_rejected_bars(spark: SparkSession, landed: Landed, raw_prices: DataFrame, path: str) -> DataFrame:
    """Write the quarantine list of bars lost between landing and staging; returns it as stored."""
    rejected = price_ingest.feed_rejections(landed.bar_feed, landed.fetch_log).unionByName(
        staged_rejections(raw_prices)
    )
    _replace(rejected, path)
    return spark.read.parquet(path)


def daily_refresh(spark: SparkSession, landed: Landed, root: str) -> DataFrame:
    """Weekday run: load prices and rates, rebuild every model, check everything.

    Returns one row per written table with its row count (11 tables). Raw
    tables are upserted (idempotent), the rest replaced in full, so a rerun, or
    a run started again after a stop, ends with the same tables. If a price load
    loaded none of its tickers, the run raises once all tables are up to date.
    """
    loaded, rates = run_parallel(
        lambda: price_ingest_job(spark, landed, root, on_failed_load="skip"),
        lambda: fx_ingest_job(spark, landed.fx_payloads, root),
    )
    tables = build_models(spark, landed, root)
    tables.update(build_analytics(spark, root, tables["fact_daily_prices"]))
    names = ["raw_stock_prices", "raw_exchange_rates", *MODEL_TABLES]
    known = {"raw_stock_prices": loaded.report, "raw_exchange_rates": rates.report}
    report, counts = run_parallel(
        lambda: run_checks(spark, tables, quality.ALL_CHECKS, os.path.join(root, "checks", "quality_report"), known),
        lambda: row_counts(tables, names).collect(),
    )
    if loaded.error:
        raise loaded.error
    rows = [(r.table_name, r.row_count) for r in counts] + [("quality_report", report.count())]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def refreshed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables that ``daily_refresh`` keeps under ``root``, as they are now; those not yet written are left out."""
    tables = {"raw_stock_prices": raw_prices_view(spark, root), "raw_exchange_rates": raw_rates_view(spark, root)}
    for name in MODEL_TABLES:
        if versions.history(spark, table_path(root, name)):
            tables[name] = read_model(spark, root, name)
    report = os.path.join(root, "checks", "quality_report")
    if versions.exists(spark, report):
        tables["quality_report"] = spark.read.schema(schemas.CHECK_REPORT).parquet(report)
    return tables


def refresh_with_changes(spark: SparkSession, landed: Landed, root: str) -> DataFrame:
    """Run ``daily_refresh`` on the tables under ``root`` and report what changed in each of them.

    The tables as they were are read from the versions that the run supersedes. Returns (table_name, rows_before, rows_after, added,
    removed); whole rows are compared, as often as they occur, so a changed row is one removed and one added.
    """
    U.ensure_checkpoint_dir(spark)
    before = refreshed_tables(spark, root)
    if "quality_report" in before:  # the only one that is overwritten in place
        before["quality_report"] = before["quality_report"].checkpoint(eager=True)
    daily_refresh(spark, landed, root)
    parts = []
    for name, after in refreshed_tables(spark, root).items():
        both = after.withColumn("_was", F.lit(0)).withColumn("_is", F.lit(1))
        if name in before:
            both = both.unionByName(before[name].withColumn("_was", F.lit(1)).withColumn("_is", F.lit(0)))
        rows = both.groupBy(*after.columns).agg(F.sum("_was").alias("was"), F.sum("_is").alias("is"))
        more = F.col("is") - F.col("was")
        totals = {
            "rows_before": F.sum("was"),
            "rows_after": F.sum("is"),
            "added": F.sum(F.greatest(more, F.lit(0))),
            "removed": F.sum(F.greatest(-more, F.lit(0))),
        }
        parts.append(
            rows.agg(*[F.coalesce(total, F.lit(0)).alias(column) for column, total in totals.items()]).select(
                F.lit(name).alias("table_name"), *totals
            )
        )
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: dict[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """One row per named table with its row count, empty tables included, computed in one job."""
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def marts_build_and_test(spark: SparkSession, landed: Landed, root: str) -> DataFrame:
    """Rebuild the staging and mart tables, then run their 23 column tests on the stored tables.

    The raw tables under ``root`` must have been loaded (``price_ingest_job``,
    ``fx_ingest_job``).
    """
    tables = build_models(spark, landed, root)
    return run_checks(spark, tables, quality.MARTS_CHECKS, os.path.join(root, "checks", "marts"))


def incremental_price_merge(
    spark: SparkSession, landed: Landed, root: str, loads_per_commit: int | None = 16, max_commits: int | None = None
) -> DataFrame:
    """Merge the landed loads not yet in the raw price table's ledger, in commits of at least ``loads_per_commit``.

    Commits grow with the table, so their number stays small however many loads there are.
    The ledger is appended after each commit, so a stopped run resumes with the
    next unmerged load, and a load merged twice (stopped between its write
    and its ledger entry) changes nothing. Returns the raw table afterwards.
    """
    price_ingest_job(
        spark, landed, root, loads_per_commit=loads_per_commit, max_commits=max_commits, growing_commits=True
    )
    return raw_prices_view(spark, root)


def incremental_fx_merge(
    spark: SparkSession,
    fx_payloads: DataFrame,
    root: str,
    payloads_per_commit: int | None = 16,
    max_commits: int | None = None,
) -> DataFrame:
    """Merge the usable payloads not yet in the raw rate table's ledger; returns the table afterwards.

    A commit takes at least ``payloads_per_commit`` of them, and more as the table grows.
    """
    fx_ingest_job(
        spark, fx_payloads, root, payloads_per_commit=payloads_per_commit, max_commits=max_commits, growing_commits=True
    )
    return raw_rates_view(spark, root)
