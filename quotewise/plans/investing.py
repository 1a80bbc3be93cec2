"""What an investor earned, and what could be known beforehand: all on bars of one dividend basis.

Months and half-years are numbered, so that the one before is the number less one. Series with one row per
day, month or half-year are ordered in one task; the calendar bounds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.plans.models import HIGH_VOLATILITY_PCT, year_month

START_LEVEL = 1000.0


def _month(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def _half_year(date: str) -> Column:
    return F.year(date) * 2 + F.when(F.month(date) > 6, 1).otherwise(0)


def _previous(value: str, period: str, *keys: str) -> Column:
    """The value of the period just before; null if that period has no row."""
    w = Window.partitionBy(*keys).orderBy(period)
    return F.when(F.lag(period).over(w) == F.col(period) - 1, F.lag(value).over(w))


def _monthly_currency_returns(daily_rate: DataFrame) -> DataFrame:
    """(month, currency_return_pct): what holding ringgit earned in dollars."""
    last = daily_rate.groupBy(_month("rate_date").alias("month")).agg(
        F.max_by("usd_myr_rate", "rate_date").alias("rate")
    )
    return last.select("month", ((_previous("rate", "month") / F.col("rate") - 1) * 100).alias("currency_return_pct"))


def foreign_investor_returns(staged: DataFrame, companies: DataFrame, daily_rate: DataFrame) -> DataFrame:
    """Per month and sector, the mean return of its stocks, of the ringgit, and of both to a dollar investor.

    A stock counts in months in which it has a bar, if it has one in the month before too. ``companies`` has one row
    per ticker; stocks without one form a group without a sector.
    """
    closes = staged.groupBy("ticker", _month("trade_date").alias("month")).agg(
        F.max_by("close_price", "trade_date").alias("close"), F.max(year_month("trade_date")).alias("year_month")
    )
    returns = closes.select(
        "ticker", "month", "year_month", ((F.col("close") / _previous("close", "month", "ticker") - 1) * 100).alias("pct")
    ).filter("pct is not null")
    sectors = (
        returns.join(companies.select("ticker", "sector"), "ticker", "left")
        .groupBy("month", "year_month", "sector")
        .agg(F.count("pct").alias("stocks"), F.avg("pct").alias("local_return_pct"))
    )
    both = (1 + F.col("local_return_pct") / 100) * (1 + F.col("currency_return_pct") / 100)
    return sectors.join(F.broadcast(_monthly_currency_returns(daily_rate)), "month", "left").select(
        "year_month",
        "sector",
        "stocks",
        "local_return_pct",
        "currency_return_pct",
        ((both - 1) * 100).alias("dollar_return_pct"),
    )


def currency_rotation_backtest(investor_returns: DataFrame, min_pairs: int = 6, hold: int = 3) -> DataFrame:
    """Forecast each sector's month from the currency's month before, and hold the sectors with the best forecasts.

    The forecast is the least-squares line through the sector's earlier months. There is none with fewer than
    ``min_pairs`` of them, or if the currency moved equally in all.
    """
    day = F.to_date(F.concat("year_month", F.lit("-01")))
    pairs = (
        investor_returns.filter("sector is not null")
        .withColumn("month", F.year(day) * 12 + F.month(day))
        .withColumn("x", _previous("currency_return_pct", "month", "sector"))
        .withColumnRenamed("local_return_pct", "y")
        .filter("x is not null and y is not null")
    )
    earlier = Window.partitionBy("sector").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    slope = F.regr_slope("y", "x").over(earlier)
    line = F.avg("y").over(earlier) + slope * (F.col("x") - F.avg("x").over(earlier))
    known = (F.count("x").over(earlier) >= min_pairs) & (F.min("x").over(earlier) < F.max("x").over(earlier))
    best = Window.partitionBy("year_month").orderBy(F.desc("forecast_pct"), "sector")
    return (
        pairs.select("year_month", "sector", F.when(known, line).alias("forecast_pct"), F.col("y").alias("actual_pct"))
        .filter("forecast_pct is not null")
        .withColumn("held", F.row_number().over(best) <= hold)
    )


def rotation_result(backtest: DataFrame) -> DataFrame:
    """One row: the compound return of the held sectors beside that of all, equally weighted each month."""
    monthly = backtest.groupBy("year_month").agg(
        F.avg(F.when(F.col("held"), F.col("actual_pct"))).alias("held"), F.avg("actual_pct").alias("every")
    )
    return monthly.agg(
        F.count("*").alias("months"),
        *[((F.product(1 + F.col(c) / 100) - 1) * 100).alias(f"{c}_sectors_pct") for c in ("held", "every")],
    )


def index_members(staged: DataFrame, size: int = 30) -> DataFrame:
    """(half_year, ticker, traded_value): the most traded stocks of the half-year before, ``size`` for each.

    A half-year is numbered twice its year, plus one for the second.
    """
    traded = staged.groupBy(_half_year("trade_date").alias("before"), "ticker").agg(
        F.sum(F.col("close_price") * F.col("volume")).alias("traded_value")
    )
    rank = F.row_number().over(Window.partitionBy("before").orderBy(F.desc("traded_value"), "ticker"))
    return (
        traded.withColumn("rank", rank)
        .filter(F.col("rank") <= size)
        .select((F.col("before") + 1).alias("half_year"), "ticker", "traded_value")
    )


def index_levels(staged: DataFrame, members: DataFrame, daily_rate: DataFrame) -> DataFrame:
    """The daily level of an index whose members weigh equally, in ringgit and in dollars.

    ``members`` are few for each half-year, so they are sent to the bars.
    """
    days = (
        staged.filter("daily_return_pct is not null")
        .withColumn("half_year", _half_year("trade_date"))
        .join(F.broadcast(members.select("half_year", "ticker")), ["half_year", "ticker"])
        .groupBy("trade_date")
        .agg(F.count("*").alias("members"), F.avg("daily_return_pct").alias("index_return_pct"))
    )
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    level = START_LEVEL * F.product(1 + F.col("index_return_pct") / 100).over(so_far)
    rates = daily_rate.withColumnRenamed("rate_date", "trade_date")
    return (
        days.withColumn("level", level)
        .join(F.broadcast(rates), "trade_date", "left")
        .withColumn("level_usd", F.col("level") / F.col("usd_myr_rate"))
        .drop("usd_myr_rate")
    )


# --- forecast of volatile days --------------------------------------------------------


def _bin(returns: str, w: Window) -> Column:
    """How much a stock moved over the bars of a window, in steps of a quarter of a doubling; -99 if unknown."""
    size = F.sqrt(F.avg(F.col(returns) * F.col(returns)).over(w))
    return F.coalesce(F.round(F.log2(F.greatest(size, F.lit(0.05))) * 4).cast("int"), F.lit(-99))


def volatility_features(staged: DataFrame, volatile_pct: float = HIGH_VOLATILITY_PCT) -> DataFrame:
    """Each bar with how much its stock moved lately and before, and whether its next bar is volatile.

    ``next_date`` and ``next_is_volatile`` are null for a stock's last bar.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date")
    following = F.lead("trade_date").over(w)
    moves = F.coalesce(F.abs(F.lead("daily_return_pct").over(w)) > volatile_pct, F.lit(False))
    return staged.select(
        "ticker",
        "trade_date",
        _bin("daily_return_pct", w.rowsBetween(-119, 0)).alias("usual_move"),
        _bin("daily_return_pct", w.rowsBetween(-4, 0)).alias("recent_move"),
        following.alias("next_date"),
        F.when(following.isNotNull(), moves).alias("next_is_volatile"),
    )


def fit_volatility(features: DataFrame, before: str, weight: float = 50.0) -> DataFrame:
    """The share of volatile next bars for each combination of usual and recent moves, learned up to a date.

    Only bars whose next bar lies before the date count. Rare combinations lean towards the share of their usual
    move, and that towards the share of all bars, with the weight of ``weight`` bars. Null moves stand for all:
    such rows serve bars whose combination was never seen.
    """
    counts = (
        features.filter(F.col("next_date") < F.lit(before).cast("date"))
        .rollup("usual_move", "recent_move")
        .agg(F.count("*").alias("bars"), F.count_if("next_is_volatile").alias("volatile"))
    )
    total, recent = F.col("usual_move").isNull(), F.col("recent_move").isNull()

    def share(towards: Column) -> Column:
        return (F.col("volatile") + weight * towards) / (F.col("bars") + weight)

    # The counts are few rows, whatever the number of bars.
    of_all = F.max(F.when(total, (F.col("volatile") + 0.5) / (F.col("bars") + 1))).over(Window.partitionBy(F.lit(0)))
    of_usual = F.max(F.when(recent, share(F.col("of_all")))).over(Window.partitionBy("usual_move"))
    return (
        counts.withColumn("of_all", of_all)
        .withColumn("of_usual", of_usual)
        .select(
            "usual_move",
            "recent_move",
            "bars",
            F.when(recent, F.col("of_usual")).otherwise(share(F.col("of_usual"))).alias("probability"),
        )
    )


def forecast_volatility(features: DataFrame, model: DataFrame, since: str) -> DataFrame:
    """The chance that the next bar is volatile, for each bar from a date on. Without a model it is a half."""
    bars = features.filter(F.col("trade_date") >= F.lit(since).cast("date"))
    exact = model.filter("recent_move is not null").select("usual_move", "recent_move", F.col("probability").alias("p1"))
    usual = model.filter("usual_move is not null and recent_move is null").select(
        "usual_move", F.col("probability").alias("p2")
    )
    every = model.filter("usual_move is null").first()
    return (
        bars.join(F.broadcast(exact), ["usual_move", "recent_move"], "left")
        .join(F.broadcast(usual), "usual_move", "left")
        .select(
            "ticker",
            "trade_date",
            F.coalesce("p1", "p2", F.lit(every["probability"] if every else 0.5)).alias("probability"),
            "next_is_volatile",
        )
    )


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """One row: area under the ROC curve (ties count half), mean probability and share of volatile next bars.

    Forecasts take few values, one for each row of the model, so they are ranked after counting.
    """
    values = (
        forecast.filter("next_is_volatile is not null")
        .groupBy("probability")
        .agg(F.count_if("next_is_volatile").alias("yes"), F.count_if(~F.col("next_is_volatile")).alias("no"))
    )
    below = F.coalesce(F.sum("no").over(Window.orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    yes, no = F.sum("yes"), F.sum("no")
    return (
        values.withColumn("wins", F.col("yes") * (below + F.col("no") / 2))
        .agg(
            (yes + no).alias("bars"),
            F.try_divide(F.sum("wins"), yes * no).alias("auc"),
            F.try_divide(F.sum(F.col("probability") * (F.col("yes") + F.col("no"))), yes + no).alias("mean_probability"),
            F.try_divide(yes, yes + no).alias("volatile_share"),
        )
    )
