"""Time conversions.

All results are computed from epoch arithmetic, so they do not depend on the
session time zone: a day always starts at 00:00 UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
DAY_FIRST_FORMAT = "dd-MM-yyyy"


def epoch_millis_to_time(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp, dropping the milliseconds."""
    return F.timestamp_seconds(F.floor(ms / F.lit(1000)))


def epoch_seconds_to_day(seconds: Column) -> Column:
    """Epoch seconds (possibly fractional) to midnight UTC of their day."""
    return F.timestamp_seconds(F.floor(seconds / F.lit(SECONDS_PER_DAY)) * F.lit(SECONDS_PER_DAY))


def timestamp_to_day(ts: Column) -> Column:
    """A timestamp to midnight UTC of its day."""
    return F.timestamp_seconds(
        F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * 1_000_000)) * F.lit(SECONDS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, as a DateType column."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def date_to_timestamp(d: Column) -> Column:
    """A DateType column to the timestamp of its midnight UTC."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(SECONDS_PER_DAY))


def parse_day_first(text: Column) -> Column:
    """Strict ``dd-MM-yyyy`` text to midnight UTC; any other form or an impossible day gives null."""
    parsed = F.try_to_timestamp(text, F.lit(DAY_FIRST_FORMAT))
    shaped = text.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$")
    return F.when(shaped, date_to_timestamp(F.to_date(parsed)))


def year_month(ts: Column) -> tuple[Column, Column]:
    """Partition columns (year, month) of a timestamp's UTC date."""
    d = utc_date(ts)
    return F.year(d).cast("int"), F.month(d).cast("int")


def with_year_month(df, time_col: str):
    """Add integer ``year`` and ``month`` columns derived from ``time_col``."""
    y, m = year_month(F.col(time_col))
    return df.withColumn("year", y).withColumn("month", m)


def loose_date(text: Column) -> Column:
    """``yyyy-M-d`` text, padded or not, to a date; null or unreadable text gives null."""
    return F.when(F.trim(text).rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.trim(text).try_cast("date"))


def days_since(start_text: Column, as_of: dt.datetime) -> Column:
    """Whole calendar days from a ``yyyy-M-d`` start date to the UTC date of ``as_of``."""
    end = as_of_date(as_of)
    return F.datediff(F.lit(end), loose_date(start_text)).cast("int")


def as_of_date(as_of: dt.datetime | dt.date) -> dt.date:
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return as_of.date()
    return as_of


def utc_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    epoch = dt.datetime(1970, 1, 1)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
