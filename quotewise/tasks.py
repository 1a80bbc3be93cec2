"""Every job of the project as a function of ``(spark, landing_root)``.

Each task reads the four landed tables under ``landing_root`` and returns its
result as a DataFrame. Tasks that store tables write them under a workspace in
the session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster
is shared storage: ``<checkpoint dir>/quotewise/<landing digest>/<task>-<run>/``.
Each call gets its own run folder, so calls never see each other's tables;
the incremental jobs in ``quotewise.plans.jobs`` take an explicit root to
resume into.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise import schemas
from quotewise.operators import upsert as U
from quotewise.plans import (
    backfill,
    companies,
    dashboard,
    dividends,
    fx_ingest,
    investing,
    jobs,
    models,
    price_ingest,
    quality,
    reports,
    signals,
)
from quotewise.plans.chain import Chain
from quotewise.sources.landed import (
    BAR_FEED,
    CORPORATE_ACTIONS,
    FX_PAYLOADS,
    LISTED_COMPANIES,
    LISTING_REGISTER,
    load_landed,
    read_landed,
    table_path,
)
from quotewise.streaming import upserts as streams

LOOKBACK_AS_OF = "2026-07-01"
LOOKBACK_DAYS = 730
FORECAST_SINCE = "2026-01-01"


def workspace(spark: SparkSession, landing_root: str, task: str) -> str:
    """A fresh folder for the tables one run of a task stores, in the session's checkpoint folder."""
    base = U.ensure_checkpoint_dir(spark)
    digest = hashlib.sha1(os.path.abspath(landing_root).encode()).hexdigest()[:12]
    return os.path.join(base, "quotewise", digest, f"{task}-{uuid.uuid4().hex[:12]}")


def chain(spark: SparkSession, landing_root: str, materialize: bool = False) -> Chain:
    return Chain(load_landed(spark, landing_root), materialize)


# --- ingestion ----------------------------------------------------------------------


def ingest_prices(spark: SparkSession, landing_root: str) -> DataFrame:
    return chain(spark, landing_root).price_batch


def ingest_audit(spark: SparkSession, landing_root: str) -> DataFrame:
    landed = load_landed(spark, landing_root)
    return price_ingest.ingest_audit(landed.fetch_log, landed.bar_feed)


def price_load_guard(spark: SparkSession, landing_root: str) -> DataFrame:
    landed = load_landed(spark, landing_root)
    return price_ingest.price_load_guard(landed.fetch_log, landed.bar_feed)


def load_summary(spark: SparkSession, landing_root: str) -> DataFrame:
    landed = load_landed(spark, landing_root)
    audit = price_ingest.ingest_audit(landed.fetch_log, landed.bar_feed)
    return price_ingest.load_summary(audit, landed.fetch_log)


def price_ingest_job(spark: SparkSession, landing_root: str) -> DataFrame:
    """Merge every passing landed load into the raw price table and return the table."""
    root = workspace(spark, landing_root, "price_ingest_job")
    jobs.price_ingest_job(spark, load_landed(spark, landing_root), root)
    return jobs.raw_prices_view(spark, root)


def ingest_fx(spark: SparkSession, landing_root: str) -> DataFrame:
    return fx_ingest.ingest_fx(read_landed(spark, landing_root, FX_PAYLOADS))


def fx_payload_validation(spark: SparkSession, landing_root: str) -> DataFrame:
    return fx_ingest.fx_payload_validation(read_landed(spark, landing_root, FX_PAYLOADS))


def fx_ingest_job(spark: SparkSession, landing_root: str) -> DataFrame:
    """Merge every usable landed payload into the raw rate table and return the table."""
    root = workspace(spark, landing_root, "fx_ingest_job")
    jobs.fx_ingest_job(spark, read_landed(spark, landing_root, FX_PAYLOADS), root)
    return jobs.raw_rates_view(spark, root)


def ingest_lookback(
    spark: SparkSession, landing_root: str, as_of: str = LOOKBACK_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Raw price rows of listed tickers in the ``days`` before ``as_of`` (end excluded)."""
    c = chain(spark, landing_root)
    listed = c.landed.listed_companies.select("ticker").distinct()
    as_of_col = F.lit(as_of).cast("date")
    return c.raw_prices.filter(
        (F.col("trade_date") >= F.date_sub(as_of_col, days)) & (F.col("trade_date") < as_of_col)
    ).join(listed, "ticker", "left_semi")


# --- staging and marts ----------------------------------------------------------------


def stg_stock_prices(spark: SparkSession, landing_root: str) -> DataFrame:
    return chain(spark, landing_root).stg_stock_prices


def fx_pivot(spark: SparkSession, landing_root: str) -> DataFrame:
    return models.fx_pivot(chain(spark, landing_root).raw_rates)


def stg_exchange_rates(spark: SparkSession, landing_root: str) -> DataFrame:
    return chain(spark, landing_root).stg_exchange_rates


def stg_components(spark: SparkSession, landing_root: str) -> DataFrame:
    """Stage the company list and replace the stored staged table."""
    root = workspace(spark, landing_root, "stg_components")
    return jobs.replace_table(chain(spark, landing_root).stg_components, root, "stg_components")


def dim_companies(spark: SparkSession, landing_root: str) -> DataFrame:
    return chain(spark, landing_root).dim_companies


def fx_daily_rate(spark: SparkSession, landing_root: str) -> DataFrame:
    return chain(spark, landing_root).fx_daily_rate


def fact_daily_prices(spark: SparkSession, landing_root: str) -> DataFrame:
    return chain(spark, landing_root).fact_daily_prices


def partitioned_fact_write(spark: SparkSession, landing_root: str) -> DataFrame:
    root = workspace(spark, landing_root, "partitioned_fact_write")
    return jobs.partitioned_fact_write(
        spark, chain(spark, landing_root).fact_daily_prices, jobs.table_path(root, "fact_daily_prices")
    )


# --- analytics ------------------------------------------------------------------------


def _stored_model(spark: SparkSession, landing_root: str, name: str) -> DataFrame:
    root = workspace(spark, landing_root, name)
    df = getattr(chain(spark, landing_root), name)
    return jobs.replace_table(df, root, name)


def sector_performance_monthly(spark: SparkSession, landing_root: str) -> DataFrame:
    """Compute and store the monthly sector table (newest month first); returns it as stored."""
    return _stored_model(spark, landing_root, "sector_performance_monthly").orderBy(
        F.col("year_month").desc(), F.col("sector").asc()
    )


def fx_impact_analysis(spark: SparkSession, landing_root: str) -> DataFrame:
    """Compute and store the monthly FX impact table (newest month first); returns it as stored."""
    return _stored_model(spark, landing_root, "fx_impact_analysis").orderBy(
        F.col("year_month").desc(), F.col("sector").asc()
    )


def volatility_signals(spark: SparkSession, landing_root: str) -> DataFrame:
    """Compute and store the signal table; returns it as stored."""
    return _stored_model(spark, landing_root, "volatility_signals")


def volume_stats(spark: SparkSession, landing_root: str) -> DataFrame:
    return models.volume_stats(chain(spark, landing_root).fact_daily_prices)


# --- checks ---------------------------------------------------------------------------


def _checks(spark: SparkSession, landing_root: str, checks: list) -> DataFrame:
    """Evaluate ``checks`` over the chain, its shared nodes checkpointed once."""
    names = sorted({check.table for check in checks})
    return quality.report(chain(spark, landing_root, materialize=True).tables(names), checks)


def check_not_null(spark: SparkSession, landing_root: str) -> DataFrame:
    return _checks(spark, landing_root, quality.NOT_NULL_CHECKS)


def check_unique(spark: SparkSession, landing_root: str) -> DataFrame:
    return _checks(spark, landing_root, quality.UNIQUE_CHECKS)


def check_positive(spark: SparkSession, landing_root: str) -> DataFrame:
    return _checks(spark, landing_root, quality.POSITIVE_CHECKS)


def check_non_negative(spark: SparkSession, landing_root: str) -> DataFrame:
    return _checks(spark, landing_root, quality.NON_NEGATIVE_CHECKS)


def check_accepted_values(spark: SparkSession, landing_root: str) -> DataFrame:
    return _checks(spark, landing_root, quality.ACCEPTED_VALUE_CHECKS)


def quality_report(spark: SparkSession, landing_root: str) -> DataFrame:
    """Build and store every table, evaluate all 77 checks on the stored tables, store the report."""
    root = workspace(spark, landing_root, "quality_report")
    landed = load_landed(spark, landing_root)
    jobs.daily_refresh(spark, landed, root)
    return spark.read.schema(schemas.CHECK_REPORT).parquet(os.path.join(root, "checks", "quality_report"))


def marts_build_and_test(spark: SparkSession, landing_root: str) -> DataFrame:
    root = workspace(spark, landing_root, "marts_build_and_test")
    landed = load_landed(spark, landing_root)
    jobs.run_parallel(
        lambda: jobs.price_ingest_job(spark, landed, root),
        lambda: jobs.fx_ingest_job(spark, landed.fx_payloads, root),
    )
    return jobs.marts_build_and_test(spark, landed, root)


def daily_refresh(spark: SparkSession, landing_root: str) -> DataFrame:
    root = workspace(spark, landing_root, "daily_refresh")
    return jobs.daily_refresh(spark, load_landed(spark, landing_root), root)


# --- diagnostics ----------------------------------------------------------------------


def rejected_bars(spark: SparkSession, landing_root: str) -> DataFrame:
    """Store and return every bar lost between landing and staging, with stage and reason."""
    root = workspace(spark, landing_root, "rejected_bars")
    c = chain(spark, landing_root)
    return jobs.store_rejected_bars(spark, c.landed, c.raw_prices, os.path.join(root, "rejected_bars"))


def bar_revisions(spark: SparkSession, landing_root: str) -> DataFrame:
    closes = chain(spark, landing_root).bar_closes
    return price_ingest.bar_revisions(closes.dropDuplicates(list(price_ingest.LOAD_BAR_KEY)))


def revision_causes(spark: SparkSession, landing_root: str) -> DataFrame:
    """Whether dividends explain each revised bar, or the vendor corrected it."""
    actions = read_landed(spark, landing_root, CORPORATE_ACTIONS)
    return dividends.revision_causes(chain(spark, landing_root).bar_closes, actions)


def price_backfill_plan(spark: SparkSession, landing_root: str) -> DataFrame:
    """Date ranges to request again: trading days of listed companies without a raw price."""
    c = chain(spark, landing_root)
    register = read_landed(spark, landing_root, LISTING_REGISTER)
    return backfill.price_backfill_plan(c.raw_prices, c.landed.listed_companies, register)


def fx_revisions(spark: SparkSession, landing_root: str) -> DataFrame:
    return fx_ingest.fx_revisions(chain(spark, landing_root).rate_batch)


def duplicate_feed_rows(spark: SparkSession, landing_root: str) -> DataFrame:
    return price_ingest.duplicate_feed_rows(read_landed(spark, landing_root, BAR_FEED))


def merge_history(spark: SparkSession, landing_root: str) -> DataFrame:
    return price_ingest.merge_history(chain(spark, landing_root).price_batch)


def _staged_bars(spark: SparkSession, landing_root: str) -> DataFrame:
    """Number of staged bars of each ticker, computed once for all that read it."""
    U.ensure_checkpoint_dir(spark)
    staged = chain(spark, landing_root).stg_stock_prices
    return staged.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars")).checkpoint(eager=True)


def _unmatched(staged: DataFrame, listed: DataFrame) -> DataFrame:
    listed = listed.filter(F.col("ticker").isNotNull()).select("ticker").distinct()
    no_company = staged.join(listed, "ticker", "left_anti").select(
        "ticker", F.lit("no_company").alias("issue"), F.col("bars").cast("long").alias("bars")
    )
    no_bars = listed.join(staged, "ticker", "left_anti").select(
        "ticker", F.lit("no_bars").alias("issue"), F.lit(0).cast("long").alias("bars")
    )
    return no_company.unionByName(no_bars)


def unmatched_tickers(spark: SparkSession, landing_root: str) -> DataFrame:
    """Staged tickers without a company row, and listed tickers without a staged bar."""
    return _unmatched(_staged_bars(spark, landing_root), read_landed(spark, landing_root, LISTED_COMPANIES))


def company_list_repair(spark: SparkSession, landing_root: str) -> DataFrame:
    """Store and return the company list with one clean row per ticker."""
    listed = read_landed(spark, landing_root, LISTED_COMPANIES)
    return companies.company_list_repair(listed, workspace(spark, landing_root, "company_list_repair"))


def unmatched_ticker_causes(spark: SparkSession, landing_root: str) -> DataFrame:
    """Why a ticker has bars but no company row, or the reverse."""
    staged = _staged_bars(spark, landing_root)
    listed = read_landed(spark, landing_root, LISTED_COMPANIES)
    return companies.unmatched_ticker_causes(
        _unmatched(staged, listed),
        staged,
        listed,
        read_landed(spark, landing_root, LISTING_REGISTER),
        LOOKBACK_AS_OF,
    )


def company_list_conflicts(spark: SparkSession, landing_root: str) -> DataFrame:
    """Tickers listed more than once, with the number of distinct rows and sectors among the copies."""
    listed = read_landed(spark, landing_root, "listed_companies")
    whole = F.struct(*[F.col(c) for c in listed.columns])
    return (
        listed.groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(whole).alias("distinct_rows"),
            F.count_distinct("sector").alias("sectors"),
        )
        .filter(F.col("row_count") > 1)
        .select(
            "ticker",
            "row_count",
            F.col("distinct_rows").cast("long").alias("distinct_rows"),
            F.col("sectors").cast("long").alias("sectors"),
        )
    )


def fx_coverage_gaps(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per month: staged bars, and bars and trading days without a usable USD/MYR rate."""
    c = chain(spark, landing_root)
    rates = F.broadcast(c.fx_daily_rate.select(F.col("rate_date").alias("trade_date"), F.lit(True).alias("_has")))
    j = c.stg_stock_prices.select("trade_date").join(rates, "trade_date", "left")
    missing = F.col("_has").isNull()
    return j.groupBy(models.year_month("trade_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(missing).alias("bars_without_rate"),
        F.count_distinct(F.when(missing, F.col("trade_date"))).cast("long").alias("dates_without_rate"),
    )


# --- one dividend basis ---------------------------------------------------------------


def _readjusted(spark: SparkSession, landing_root: str, c: Chain) -> DataFrame:
    return dividends.readjusted_prices(c.raw_prices, read_landed(spark, landing_root, CORPORATE_ACTIONS))


def readjusted_prices(spark: SparkSession, landing_root: str) -> DataFrame:
    """Store and return the raw prices with all dividends applied; the raw table stays as it is."""
    root = workspace(spark, landing_root, "readjusted_prices")
    return jobs.replace_table(_readjusted(spark, landing_root, chain(spark, landing_root)), root, "readjusted_prices")


def signal_corrections(spark: SparkSession, landing_root: str) -> DataFrame:
    """Signals that are false or missed because stored prices mix dividend bases.

    The corrected bars and the signals among them are stored as tables of their own.
    """
    root = workspace(spark, landing_root, "signal_corrections")
    c = chain(spark, landing_root)
    corrected = signals.corrected_bars(_readjusted(spark, landing_root, c), c.dim_companies, c.fx_daily_rate)
    corrected = jobs.replace_table(corrected, root, "corrected_bars")
    jobs.replace_table(corrected.filter("signal_type is not null"), root, "corrected_signals")
    return signals.signal_corrections(models.bars_with_signals(c.fact_daily_prices), corrected)


def signal_event_study(spark: SparkSession, landing_root: str) -> DataFrame:
    """What follows a volatility signal, on readjusted prices."""
    c = chain(spark, landing_root)
    return signals.signal_event_study(
        signals.corrected_bars(_readjusted(spark, landing_root, c), c.dim_companies, c.fx_daily_rate)
    )


# --- investing ------------------------------------------------------------------------


def _one_basis_bars(spark: SparkSession, landing_root: str, c: Chain) -> DataFrame:
    """Staged bars of the readjusted prices, so that returns between loads are free of false jumps."""
    return models.stg_stock_prices(_readjusted(spark, landing_root, c))


def foreign_investor_returns(spark: SparkSession, landing_root: str) -> DataFrame:
    """What a dollar investor earned in each sector per month: the stocks' own return and the ringgit's move."""
    c = chain(spark, landing_root)
    listed = companies.repair_company_list(c.landed.listed_companies)
    return investing.foreign_investor_returns(_one_basis_bars(spark, landing_root, c), listed, c.fx_daily_rate)


def currency_rotation_backtest(spark: SparkSession, landing_root: str) -> DataFrame:
    """Whether last month's currency move tells which sectors to hold; stores what holding them had earned."""
    root = workspace(spark, landing_root, "currency_rotation_backtest")
    backtest = investing.currency_rotation_backtest(foreign_investor_returns(spark, landing_root))
    backtest = jobs.replace_table(backtest, root, "rotation_backtest")
    jobs.replace_table(investing.rotation_result(backtest), root, "rotation_result")
    return backtest


def top30_index(spark: SparkSession, landing_root: str) -> DataFrame:
    """Daily level of an index of the 30 most traded stocks; stores its members of each half-year."""
    root = workspace(spark, landing_root, "top30_index")
    c = chain(spark, landing_root)
    staged = jobs.replace_table(_one_basis_bars(spark, landing_root, c), root, "readjusted_bars")
    members = jobs.replace_table(investing.index_members(staged), root, "index_members")
    return investing.index_levels(staged, members, c.fx_daily_rate)


def volatility_forecast(spark: SparkSession, landing_root: str, since: str = FORECAST_SINCE) -> DataFrame:
    """The chance that each stock's next bar is highly volatile, from a date on, learned from the bars before it.

    Stores the model, with which new bars can be scored, and how good its forecasts were.
    """
    root = workspace(spark, landing_root, "volatility_forecast")
    bars = _one_basis_bars(spark, landing_root, chain(spark, landing_root))
    features = jobs.replace_table(investing.volatility_features(bars), root, "volatility_features")
    model = jobs.replace_table(investing.fit_volatility(features, since), root, "volatility_model")
    forecast = investing.forecast_volatility(features, model, since)
    forecast = jobs.replace_table(forecast, root, "volatility_forecast")
    jobs.replace_table(investing.forecast_quality(forecast), root, "forecast_quality")
    return forecast


# --- reports --------------------------------------------------------------------------


def sector_price_trend(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.sector_price_trend(chain(spark, landing_root).fact_daily_prices)


def fx_vs_market_return(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.fx_vs_market_return(chain(spark, landing_root).fact_daily_prices)


def sector_avg_return(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.sector_avg_return(chain(spark, landing_root).fact_daily_prices)


def top_companies_high_volatility(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.top_companies_high_volatility(chain(spark, landing_root).fact_daily_prices)


def stock_overview(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.stock_overview(chain(spark, landing_root).fact_daily_prices)


def sector_composition(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.sector_composition(chain(spark, landing_root).fact_daily_prices)


def _stored_fact(spark: SparkSession, landing_root: str, task: str) -> str:
    """Store the fact by month, as a refresh does; returns where."""
    path = jobs.table_path(workspace(spark, landing_root, task), "fact_daily_prices")
    jobs.write_fact(chain(spark, landing_root).fact_daily_prices, path)
    return path


def fact_slice(
    spark: SparkSession,
    landing_root: str,
    start: str = "2025-01-01",
    end: str = "2025-06-30",
    sectors: Sequence[str] = ("Financials", "Energy"),
) -> DataFrame:
    """The stored fact's rows for a selection of dates and sectors, from the months that it needs."""
    return dashboard.selected(spark, _stored_fact(spark, landing_root, "fact_slice"), start, end, sectors)


def dashboard_data(
    spark: SparkSession,
    landing_root: str,
    start: str = "2025-01-01",
    end: str = "2025-06-30",
    sectors: Sequence[str] = ("Financials", "Energy"),
) -> DataFrame:
    """Store the fact as a refresh does, and serve all charts for a selection from it."""
    path = _stored_fact(spark, landing_root, "dashboard_data")
    return dashboard.chart_values(dashboard.selected(spark, path, start, end, sectors))


def top_sectors(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.top_sectors(chain(spark, landing_root).sector_performance_monthly)


def fx_monthly_trend(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.fx_monthly_trend(chain(spark, landing_root).fx_daily_rate)


def top_signals(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.top_signals(chain(spark, landing_root).volatility_signals)


def signal_monthly_counts(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.signal_monthly_counts(chain(spark, landing_root).volatility_signals)


def latest_bars(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.latest_bars(chain(spark, landing_root).stg_stock_prices)


def ticker_history_span(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.ticker_history_span(chain(spark, landing_root).stg_stock_prices)


def rolling_volatility(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.rolling_volatility(chain(spark, landing_root).stg_stock_prices)


def stock_monthly_performance(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.stock_monthly_performance(chain(spark, landing_root).stg_stock_prices)


def sector_return_by_fx_regime(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.sector_return_by_fx_regime(chain(spark, landing_root).fx_impact_analysis)


def sector_fx_sensitivity(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.sector_fx_sensitivity(chain(spark, landing_root).fx_impact_analysis)


def fx_shock_before_selloff(spark: SparkSession, landing_root: str) -> DataFrame:
    c = chain(spark, landing_root)
    return reports.fx_shock_before_selloff(c.fx_daily_rate, c.volatility_signals)


def volatile_on_impact_days(spark: SparkSession, landing_root: str) -> DataFrame:
    c = chain(spark, landing_root)
    fact = c.fact_daily_prices
    return reports.volatile_on_impact_days(fact, reports.fx_vs_market_return(fact))


def sector_drawdowns(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.sector_drawdowns(chain(spark, landing_root).fact_daily_prices)


def fx_lead_lag(spark: SparkSession, landing_root: str) -> DataFrame:
    c = chain(spark, landing_root)
    return reports.fx_lead_lag(c.fact_daily_prices, c.fx_daily_rate)


def approx_sector_stock_count(spark: SparkSession, landing_root: str) -> DataFrame:
    """Store a sketch of the stocks of each month and sector, and count from those; any months can be merged later."""
    root = workspace(spark, landing_root, "approx_sector_stock_count")
    sketches = reports.stock_sketches(chain(spark, landing_root).fact_daily_prices)
    return reports.monthly_stock_count(jobs.replace_table(sketches, root, "stock_sketches"))


def approx_feed_key_count(spark: SparkSession, landing_root: str) -> DataFrame:
    return reports.approx_feed_key_count(read_landed(spark, landing_root, BAR_FEED))


# --- streams --------------------------------------------------------------------------


def _stream_source(spark: SparkSession, landing_root: str, name: str) -> tuple[str, str | None]:
    """Where a landed table's files arrive: its own folder, or the landing root and the name of its only file."""
    path, is_folder = table_path(spark, landing_root, name)
    return (path, None) if is_folder else (landing_root, os.path.basename(path))


def stream_price_upsert(spark: SparkSession, landing_root: str) -> DataFrame:
    """Stream the landed bar files into the raw price table until caught up; return the table."""
    root = workspace(spark, landing_root, "stream_price_upsert")
    landed = load_landed(spark, landing_root)
    bars = streams.read_bar_stream(spark, *_stream_source(spark, landing_root, BAR_FEED))
    q = streams.stream_price_upsert(spark, bars, landed.fetch_log, root, os.path.join(root, "_stream"))
    q.awaitTermination()
    return jobs.raw_prices_view(spark, root)


def stream_fx_upsert(spark: SparkSession, landing_root: str) -> DataFrame:
    """Stream the landed payload files into the raw rate table until caught up; return the table."""
    root = workspace(spark, landing_root, "stream_fx_upsert")
    payloads = streams.read_payload_stream(spark, *_stream_source(spark, landing_root, FX_PAYLOADS))
    q = streams.stream_fx_upsert(spark, payloads, root, os.path.join(root, "_stream"))
    q.awaitTermination()
    return jobs.raw_rates_view(spark, root)


def stream_extreme_moves(spark: SparkSession, landing_root: str) -> DataFrame:
    """Stream the landed bar files and keep the extreme-move alerts current; return the alerts."""
    root = workspace(spark, landing_root, "stream_extreme_moves")
    landed = load_landed(spark, landing_root)
    bars = streams.read_bar_stream(spark, *_stream_source(spark, landing_root, BAR_FEED))
    q = streams.stream_extreme_moves(spark, bars, landed.fetch_log, root, os.path.join(root, "_stream"))
    q.awaitTermination()
    return streams.read_alerts(spark, root)

