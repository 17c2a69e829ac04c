"""Aggregations: correlations, period means, volume profile, range means, scaling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.functions.numbers import gauge_percent, pearson, signed_percent
from tickermood.functions.time import date_to_timestamp, timestamp_to_day, utc_date
from tickermood.operators.filters import filter_day_range
from tickermood.operators.joins import join_on_day

CANDLE_METRICS = ("open", "high", "low", "close", "volume")


def correlate_pair(candles: DataFrame, index: DataFrame, x: str = "close", y: str = "value",
                   keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per series, Pearson r of a candle column with the index over day-joined rows."""
    joined = join_on_day(candles, index, left_cols=[*keys, "open_time", x], right_cols=[y])
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return joined.groupBy(*keys).agg(pearson(F.col(x), F.col(y)).alias("r"),
                                     F.count_if(both).alias("n_pairs"))


def correlate_metrics(candles: DataFrame, index: DataFrame, metrics: Sequence[str] = CANDLE_METRICS,
                      y: str = "value", keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per series and metric, Pearson r of the metric's level with the index.

    All metrics are computed in one aggregation; nulls are dropped per pair.
    Metrics missing from the input are skipped.
    """
    present = [m for m in metrics if m in candles.columns]
    joined = join_on_day(candles, index, left_cols=[*keys, "open_time", *present], right_cols=[y])
    wide = joined.groupBy(*keys).agg(*[pearson(F.col(m), F.col(y)).alias(m) for m in present])
    return wide.unpivot(list(keys), present, "metric", "r")


def period_label(ts_col, period: str):
    """Label of a time's calendar period: the day, or the last day of its week (Sunday), month or year."""
    d = utc_date(ts_col)
    if period == "day":
        return date_to_timestamp(d)
    if period == "week":
        return date_to_timestamp(F.next_day(F.date_sub(d, 1), "Sunday"))
    if period == "month":
        return date_to_timestamp(F.last_day(d))
    if period == "year":
        return date_to_timestamp(F.make_date(F.year(d), F.lit(12), F.lit(31)))
    raise ValueError(f"unknown period {period!r}; use day, week, month or year")


def resample_mean(df: DataFrame, value_col: str, time_col: str, period: str = "day",
                  keys: Sequence[str] = (), out_col: str = "mean_value") -> DataFrame:
    """Mean of ``value_col`` per calendar period; periods without a non-null value are dropped."""
    labelled = df.select(*keys, period_label(F.col(time_col), period).alias("period"), value_col)
    agg = labelled.groupBy(*keys, "period").agg(F.avg(value_col).alias(out_col),
                                                F.count(value_col).alias("_n"))
    return agg.where(F.col("_n") > 0).drop("_n")


def sentiment_by_period(scored: DataFrame) -> DataFrame:
    """Mean positive score and number of scored posts per currency, for every day, month
    and year that has any.  Each post weighs the same, so a month is not the mean of its days.

    Periods without a score are dropped afterwards: a filter on the score itself would make
    Spark score every post a second time."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("frequency"), period_label(F.col("date"), p).alias("period"))
                                  for p in ("day", "month", "year")])).alias("p")
    return (scored.select("currency", "positive_score", periods)
            .groupBy("p.frequency", "currency", "p.period")
            .agg(F.avg("positive_score").alias("mean_positive"), F.count("positive_score").alias("n_posts"))
            .where("n_posts > 0"))


def volume_profile(candles: DataFrame, keys: Sequence[str] = ("symbol",), price: str = "close",
                   volume: str = "volume") -> DataFrame:
    """Volume per whole-number price level (half to even) and each level's share.

    The per-series total is an aggregate joined back (one row per series), so a
    series holding most rows is still summed map-side.
    """
    bins = (candles.where(F.col(price).isNotNull())
            .groupBy(*keys, F.bround(F.col(price), 0).alias("bin"))
            .agg(F.sum(volume).alias("volume")))
    totals = bins.groupBy(*keys).agg(F.sum("volume").alias("_total"))
    return (bins.join(totals, list(keys))
            .withColumn("pct", F.try_divide(F.col("volume") * 100, F.col("_total")))
            .drop("_total"))


def index_range_mean(index: DataFrame, start_day, end_day, value_col: str = "value",
                     time_col: str = "date") -> DataFrame:
    """Mean index value over whole days; no row when the range holds no value."""
    in_range = filter_day_range(index, start_day, end_day, time_col)
    agg = in_range.agg(F.avg(value_col).alias("mean_value"), F.count(value_col).alias("n_readings"))
    return agg.where(F.col("n_readings") > 0)


def daily_means(scored: DataFrame, value_col: str = "positive_score", time_col: str = "date",
                keys: Sequence[str] = ()) -> DataFrame:
    """Mean of ``value_col`` per key and UTC day, nulls skipped; days without a value are dropped."""
    day = timestamp_to_day(F.col(time_col))
    agg = scored.groupBy(*keys, day.alias(time_col)).agg(F.avg(value_col).alias("v"),
                                                         F.count(value_col).alias("n"))
    return agg.where(F.col("n") > 0)


def sentiment_range_mean(scored: DataFrame, start_day, end_day, value_col: str = "positive_score",
                         time_col: str = "date") -> DataFrame:
    """Mean of the daily means over a day range, so every day weighs equally."""
    days = daily_means(filter_day_range(scored, start_day, end_day, time_col), value_col, time_col)
    agg = days.agg(F.avg("v").alias("mean_positive"), F.count("v").alias("n_days"))
    return agg.where(F.col("n_days") > 0)


def scale_to_percent(df: DataFrame, value_col: str, keys: Sequence[str], out_col: str = "value") -> DataFrame:
    """Multiply a series by 100 only when every one of its values is in [0, 1].

    One null or one value outside [0, 1] leaves the whole series unchanged.  The
    per-series verdict is an aggregate joined back; with no keys it is a scalar
    subquery.
    """
    in_unit = F.coalesce(F.col(value_col).between(0, 1), F.lit(False))
    keys = list(keys)
    if not keys:
        # One series: the verdict is a scalar subquery, evaluated once.
        verdict = df.agg(F.bool_and(in_unit)).scalar()
        return df.withColumn(out_col, F.when(verdict, F.col(value_col) * 100).otherwise(F.col(value_col)))
    verdict = df.groupBy(*keys).agg(F.bool_and(in_unit).alias("_scale"))
    return (df.join(verdict, keys)
            .withColumn(out_col, F.when(F.col("_scale"), F.col(value_col) * 100).otherwise(F.col(value_col)))
            .drop("_scale"))


def sentiment_timeline(scored: DataFrame, keys: Sequence[str] = ("currency",),
                       value_col: str = "positive_score") -> DataFrame:
    """Daily mean positive score per currency, in percent when the series is fractional."""
    days = daily_means(scored, value_col, "date", keys)
    scaled = scale_to_percent(days, "v", keys, "positive_pct")
    return scaled.select(*keys, "date", "positive_pct", F.col("n").alias("n_posts"))


def daily_sentiment_percent(scored: DataFrame, value_col: str = "positive_score") -> DataFrame:
    """The dashboard's sentiment panel: the daily mean positive score over all
    posts, in percent when every daily mean is a fraction."""
    days = daily_means(scored, value_col, "date")
    scaled = scale_to_percent(days, "v", [], "positive_pct")
    return scaled.select("date", "positive_pct", F.col("n").alias("n_posts"))


def gauge_table(scored: DataFrame, value_col: str = "positive_score") -> DataFrame:
    """Per day, the mean positive score as a gauge: percentage, remainder, sign."""
    days = daily_means(scored, value_col, "date")
    pct, rest, positive = gauge_percent(F.col("v"))
    return days.select("date", "v", pct.alias("pct"), rest.alias("rest"), positive.alias("positive"))


def signed_percent_table(correlations: DataFrame, keys: Sequence[str] = ("symbol", "metric"),
                         r_col: str = "r") -> DataFrame:
    """Correlations as magnitude, remainder and signed percentages."""
    magnitude, rest, signed, positive = signed_percent(F.col(r_col))
    return correlations.select(*keys, magnitude.alias("magnitude"), rest.alias("rest"),
                               signed.alias("signed"), positive.alias("positive"))


def market_summary(candles: DataFrame, index: DataFrame, scored: DataFrame,
                   start_day: dt.date | str, end_day: dt.date | str) -> DataFrame:
    """Headline figures: per-symbol close-to-index correlation over all history,
    and the index and positive-sentiment means over the chosen days."""
    corr = correlate_pair(candles, index).select(
        F.lit("correlation").alias("measure"), "symbol", F.col("r").alias("value"),
        (F.col("r") * 100).alias("pct"))
    idx = index_range_mean(index, start_day, end_day).select(
        F.lit("index_mean").alias("measure"), F.lit(None).cast("string").alias("symbol"),
        F.col("mean_value").alias("value"), F.col("mean_value").alias("pct"))
    sent = sentiment_range_mean(scored, start_day, end_day).select(
        F.lit("sentiment_mean").alias("measure"), F.lit(None).cast("string").alias("symbol"),
        F.col("mean_positive").alias("value"), (F.col("mean_positive") * 100).alias("pct"))
    return corr.unionByName(idx).unionByName(sent)
