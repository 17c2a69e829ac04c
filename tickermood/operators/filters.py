"""Row filters on posts and candles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermood.functions.text import DEFAULT_KEYWORDS, title_has_keyword
from tickermood.functions.time import SECONDS_PER_DAY, loose_date, date_to_timestamp, utc_literal

DAYS_PER_MONTH = 30


def _epoch_seconds(value: dt.datetime) -> float:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.timestamp()


def filter_keywords(posts: DataFrame, keywords: Sequence[str] | Column = DEFAULT_KEYWORDS,
                    title_col: str = "title") -> DataFrame:
    """Keep posts whose title contains any keyword, ignoring case (literal substrings)."""
    return posts.where(title_has_keyword(F.col(title_col), keywords))


def recent_cutoff_seconds(as_of: dt.datetime, months_back: int) -> float:
    """``as_of`` minus ``30 x months_back`` days, in epoch seconds."""
    return _epoch_seconds(as_of) - DAYS_PER_MONTH * months_back * SECONDS_PER_DAY


def filter_recent(posts: DataFrame, as_of: dt.datetime, months_back: int | Column = 6,
                  created_col: str = "created_utc") -> DataFrame:
    """Keep posts created at or after ``as_of`` minus 30-day months, at full precision.

    ``months_back`` may be a column (a per-forum setting joined onto the rows).
    """
    if isinstance(months_back, Column):
        cutoff = F.lit(_epoch_seconds(as_of)) - months_back * F.lit(DAYS_PER_MONTH * SECONDS_PER_DAY)
    else:
        cutoff = F.lit(recent_cutoff_seconds(as_of, months_back))
    return posts.where(F.col(created_col) >= cutoff)


def filter_since(candles: DataFrame, symbols: Sequence[str], start: str,
                 symbol_col: str = "symbol", time_col: str = "open_time") -> DataFrame:
    """Keep the chosen symbols' rows (symbol trimmed and upper-cased) from a start day on.

    ``start`` is ``yyyy-M-d`` text, padded or not.
    """
    wanted = [s.strip().upper() for s in symbols]
    start_ts = date_to_timestamp(loose_date(F.lit(start)))
    return candles.where(F.upper(F.trim(F.col(symbol_col))).isin(wanted) & (F.col(time_col) >= start_ts))


def partition_range_predicate(start: dt.datetime | None, end: dt.datetime | None) -> Column | None:
    """A ``year * 100 + month`` range matching a time range, so a time filter on a
    table partitioned by year and month also prunes partitions."""
    if start is None or end is None:
        return None
    lo = start.year * 100 + start.month
    hi = end.year * 100 + end.month
    ym = F.col("year") * 100 + F.col("month")
    return ym.between(lo, hi)


def filter_time_range(df: DataFrame, start: dt.datetime | str | None, end: dt.datetime | str | None,
                      time_col: str = "open_time", prune_partitions: bool = False) -> DataFrame:
    """Keep ``start <= t <= end``; when either bound is missing, keep every row."""
    if start is None or end is None:
        return df
    if isinstance(start, str):
        start = dt.datetime.fromisoformat(start)
    if isinstance(end, str):
        end = dt.datetime.fromisoformat(end)
    out = df.where(F.col(time_col).between(utc_literal(start), utc_literal(end)))
    if prune_partitions and {"year", "month"} <= set(df.columns):
        out = out.where(partition_range_predicate(start, end))
    return out


def filter_day_range(df: DataFrame, start_day: dt.date | str, end_day: dt.date | str,
                     time_col: str = "created_utc") -> DataFrame:
    """Keep rows on whole days from ``start_day`` through the end of ``end_day``.

    ``time_col`` may be a timestamp or epoch seconds (double).
    """
    if isinstance(start_day, str):
        start_day = dt.date.fromisoformat(start_day)
    if isinstance(end_day, str):
        end_day = dt.date.fromisoformat(end_day)
    lo = dt.datetime.combine(start_day, dt.time())
    hi = dt.datetime.combine(end_day + dt.timedelta(days=1), dt.time())
    col = F.col(time_col)
    if dict(df.dtypes)[time_col] in ("double", "float", "bigint", "int", "decimal"):
        return df.where((col >= F.lit(_epoch_seconds(lo))) & (col < F.lit(_epoch_seconds(hi))))
    return df.where((col >= utc_literal(lo)) & (col < utc_literal(hi)))
