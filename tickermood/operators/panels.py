"""Tables that bring candles, the mood index and forum sentiment together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickermood.functions.numbers import pearson
from tickermood.functions.time import SECONDS_PER_DAY, timestamp_to_day, with_year_month
from tickermood.operators.stats import period_label

MAX_LAG_DAYS = 7


def daily_return() -> Column:
    """Relative change of the close since the candle opened exactly one day earlier; null
    without that candle, without either close, or after a close of 0."""
    day = SECONDS_PER_DAY * 1_000_000
    day_before = Window.partitionBy("symbol").orderBy(F.unix_micros("open_time")).rangeBetween(-day, -day)
    return F.try_divide(F.col("close"), F.first("close").over(day_before)) - 1


def daily_returns(candles: DataFrame) -> DataFrame:
    """Every candle with its close's UTC ``day`` and its ``daily_return``."""
    rows = candles.select("symbol", "open_time", "close_time", "close", "volume")
    return rows.withColumn("daily_return", daily_return()).withColumn("day", timestamp_to_day(F.col("close_time"))).drop("close_time")


def posts_per_day(scored: DataFrame) -> DataFrame:
    """Number of posts and mean positive score (nulls skipped) of each day, all currencies together."""
    return scored.groupBy(timestamp_to_day(F.col("date")).alias("day")).agg(
        F.count("*").alias("n_posts"), F.avg("positive_score").alias("mean_positive"))


def market_panel(candles: DataFrame, index: DataFrame, scored: DataFrame) -> DataFrame:
    """One row per candle with its daily return and the index reading and posts of its day.

    The index and the posts hold one row per day by then, so no candle is multiplied."""
    readings = index.select(F.col("date").alias("day"), F.col("value").alias("index_value"), "classification")
    panel = daily_returns(candles).join(readings, "day", "left").join(posts_per_day(scored), "day", "left")
    return with_year_month(panel, "day").select(
        "symbol", "open_time", "day", "close", "volume", "daily_return", "index_value", "classification",
        F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"), "mean_positive", "year", "month")


def mood_lead_lag(candles: DataFrame, index: DataFrame, scored: DataFrame, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Correlation of each symbol's daily returns with the mood index and with forum
    sentiment, shifted by up to ``max_lag`` calendar days either way.

    At a positive lag the signal is that many days older than the return, so it leads.
    Every symbol has a row for each signal and lag, also without any pair of values.
    """
    signals = (index.select(F.lit("index").alias("signal"), F.col("date").alias("day"), F.col("value").cast("double").alias("v"))
               .unionByName(posts_per_day(scored).select(F.lit("sentiment").alias("signal"), "day", F.col("mean_positive").alias("v"))))
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag")
    # A few rows per day of history: each signal on the days of the returns it is compared with.
    shifted = signals.where("v IS NOT NULL").select("signal", "day", "v", lags).withColumn(
        "day", F.col("day") + F.make_dt_interval(F.col("lag")))
    returns = daily_returns(candles)
    found = (returns.where("daily_return IS NOT NULL").select("symbol", "day", "daily_return").join(shifted, "day")
             .groupBy("symbol", "signal", "lag").agg(pearson(F.col("daily_return"), F.col("v")).alias("r"), F.count("*").alias("n_pairs")))
    every = (candles.select("symbol").distinct()
             .select("symbol", F.explode(F.array(F.lit("index"), F.lit("sentiment"))).alias("signal")).select("symbol", "signal", lags))
    return every.join(found, ["symbol", "signal", "lag"], "left").select(
        "symbol", "signal", "lag", "r", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"))


def rollup_candles(candles: DataFrame) -> DataFrame:
    """Weekly (Monday to Sunday) and monthly candles, labelled by the period's last day.

    Nulls are skipped, so a period closes at its latest known close.  ``n_candles`` shows
    which periods are incomplete.
    """
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("frequency"), period_label(F.col("open_time"), p).alias("period"))
                                  for p in ("week", "month")])).alias("p")
    measures = ["open", "high", "low", "close", "volume", "quote_volume", "trade_count"]
    return candles.select("symbol", "open_time", *measures, periods).groupBy("p.frequency", "symbol", "p.period").agg(
        F.min_by("open", "open_time").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("open_time"))).alias("close"),
        *[F.sum(c).alias(c) for c in ("volume", "quote_volume", "trade_count")], F.count("*").alias("n_candles"))
