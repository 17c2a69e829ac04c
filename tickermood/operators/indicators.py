"""Per-series window indicators over daily candles.

Each series is one window partition ordered by time; a daily series holds at
most one row per day, so a partition is bounded by the calendar span.  Totals
use an aggregate joined back instead of an unbounded window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickermood.operators.filters import filter_time_range
from tickermood.operators.stats import volume_profile
from tickermood.session import settled

DEFAULT_PERIODS = (10, 20, 30)


def series_window(keys: Sequence[str], time_col: str):
    return Window.partitionBy(*keys).orderBy(time_col)


def previous_close(df: DataFrame, keys: Sequence[str] = ("symbol",), time_col: str = "open_time",
                   close: str = "close", out_col: str = "prev_close") -> DataFrame:
    """The previous row's close in each series, whatever the gap; null on the first row."""
    return df.withColumn(out_col, F.lag(close).over(series_window(keys, time_col)))


def classify_candles(df: DataFrame, keys: Sequence[str] = ("symbol",), time_col: str = "open_time") -> DataFrame:
    """``is_up``: close above the previous close; ``is_hollow``: close above open.
    Ties and nulls are false."""
    with_prev = df if "prev_close" in df.columns else previous_close(df, keys, time_col)
    return (with_prev
            .withColumn("is_up", F.coalesce(F.col("close") > F.col("prev_close"), F.lit(False)))
            .withColumn("is_hollow", F.coalesce(F.col("close") > F.col("open"), F.lit(False))))


def moving_averages(df: DataFrame, periods: Sequence[int] = DEFAULT_PERIODS, keys: Sequence[str] = ("symbol",),
                    time_col: str = "open_time", close: str = "close") -> DataFrame:
    """Trailing mean of ``n`` rows per period, null unless all ``n`` rows have a close."""
    frames = {n: series_window(keys, time_col).rowsBetween(1 - n, 0) for n in periods}
    return df.withColumns({f"ma_{n}": F.when(F.count(close).over(frame) == n, F.avg(close).over(frame))
                           for n, frame in frames.items()})


def volume_share(df: DataFrame, keys: Sequence[str] = ("symbol",), volume: str = "volume",
                 out_col: str = "volume_pct") -> DataFrame:
    """Each row's volume as a percentage of its series' total; null when the total is 0 or null."""
    totals = df.groupBy(*keys).agg(F.sum(volume).alias("_total"))
    return (df.join(totals, list(keys))
            .withColumn(out_col, F.try_divide(F.col(volume) * 100, F.col("_total")))
            .drop("_total"))


def chronological_split(df: DataFrame, ratio: float = 0.8, keys: Sequence[str] = ("symbol",),
                        time_col: str = "ds", out_col: str = "split") -> DataFrame:
    """The first ``floor(n x ratio)`` rows of each series are 'train', the rest 'test'."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranked = df.withColumn("_rn", F.row_number().over(series_window(keys, time_col)))
    return (ranked.join(counts, list(keys))
            .withColumn(out_col, F.when(F.col("_rn") <= F.floor(F.col("_n") * F.lit(ratio)), F.lit("train"))
                        .otherwise(F.lit("test")))
            .drop("_rn", "_n"))


def candle_indicators(candles: DataFrame, start, end, periods: Sequence[int] = DEFAULT_PERIODS,
                      keys: Sequence[str] = ("symbol",)) -> tuple[DataFrame, DataFrame]:
    """The candle chart's table and its volume profile over one date range.

    The range filter runs first, so lags, averages and totals restart inside it.  Its rows
    are computed once for both.  Returns (indicators, profile).
    """
    in_range = settled(filter_time_range(candles.select(*keys, "open_time", "open", "close", "volume"),
                                         start, end, "open_time"))
    table = classify_candles(previous_close(in_range, keys), keys)
    table = volume_share(table, keys)
    table = moving_averages(table, periods, keys)
    cols = [*keys, "open_time", "open", "close", "volume", "prev_close", "is_up", "is_hollow",
            "volume_pct", *[f"ma_{n}" for n in periods]]
    return table.select(*cols), volume_profile(in_range, keys)
