"""Numeric rules: safe casts, correlation, percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_double(text: Column) -> Column:
    """Decimal text to a double; empty, NaN, infinite or unreadable text gives null."""
    # A cast alone would also take Java's forms, such as 1.5d and 0x1p3.
    shaped = text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    d = F.when(shaped, text.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def strict_int(text: Column) -> Column:
    """Integer text to an int; decimals, NaN, empty or unreadable text gives null."""
    return F.when(F.trim(text).rlike(r"^[+-]?[0-9]+$"), F.trim(text).try_cast("int"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null, never an error, for fewer than two pairs or a constant side.  A constant side is
    found by its bounds, since rounding can leave its variance just above 0.
    """
    both = x.isNotNull() & y.isNotNull()
    varied = [F.min(F.when(both, c)) < F.max(F.when(both, c)) for c in (x, y)]
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x)))
    return F.when(varied[0] & varied[1], r)


def gauge_percent(v: Column) -> tuple[Column, Column, Column]:
    """(pct, rest, positive) of a gauge value: fractions below 1 scale to percent."""
    pct = F.when(v < 1, F.abs(v) * 100).otherwise(v)
    return pct, F.lit(100.0) - pct, v > 0


def signed_percent(r: Column) -> tuple[Column, Column, Column, Column]:
    """(magnitude, rest, signed, positive) of a correlation in percent."""
    magnitude = F.abs(r) * 100
    return magnitude, F.lit(100.0) - magnitude, r * 100, r >= 0
