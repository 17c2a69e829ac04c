"""Hand-computed cases for the column rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickermood.functions import numbers as N
from tickermood.functions import text as X
from tickermood.functions import time as TM


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_epoch_millis_drop_the_milliseconds(spark):
    got = one_col(spark, [1704153599999, 1704067200000, None], "ms long", TM.epoch_millis_to_time)
    assert got == [dt.datetime(2024, 1, 1, 23, 59, 59), dt.datetime(2024, 1, 1), None]


def test_epoch_seconds_to_utc_day(spark):
    got = one_col(spark, [1704110400.0, 1704153599.5, None], "s double", TM.epoch_seconds_to_day)
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), None]


def test_timestamp_to_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1704153000,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        got = df.select(F.unix_seconds(TM.timestamp_to_day(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1704067200


def test_parse_day_first_is_strict(spark):
    got = one_col(spark, ["02-01-2024", "31-02-2024", "31-04-2024", "2024-01-02", "2-1-2024", " 02-01-2024", None],
                  "s string", TM.parse_day_first)
    assert got == [dt.datetime(2024, 1, 2), None, None, None, None, None, None]


def test_days_since_accepts_unpadded_dates(spark):
    df = spark.createDataFrame([("2023-7-1",), ("2023-07-01",), ("bad",), (None,)], "s string")
    got = [r[0] for r in df.select(TM.days_since(F.col("s"), dt.datetime(2024, 4, 14, 12))).collect()]
    assert got == [288, 288, None, None]


def test_year_month(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 31, 23, 59, 59),)], "t timestamp")
    y, m = TM.year_month(F.col("t"))
    assert tuple(df.select(y, m).first()) == (2024, 12)


def test_combine_title_body(spark):
    df = spark.createDataFrame([("t", None), ("t", ""), (None, "b"), ("t", "b")], "title string, body string")
    got = [r[0] for r in df.select(X.combine_title_body(F.col("title"), F.col("body"))).collect()]
    assert got == ["t", "t\n", None, "t\nb"]


def test_fill_defaults(spark):
    df = spark.createDataFrame([(None, None), ("a", ""), ("b", "[deleted]")], "author string, body string")
    got = df.select(X.fill_author(F.col("author")), X.fill_body(F.col("body"))).collect()
    assert [tuple(r) for r in got] == [("Deleted", ""), ("a", ""), ("b", "[deleted]")]


def test_keyword_filter_is_literal_and_case_blind(spark):
    titles = ["WBTC news", "Bitcoiner here", "nothing", "BİTCOİN", "ＢＴＣ", None, "  btc  "]
    got = one_col(spark, titles, "t string", lambda c: X.title_has_keyword(c, ["bitcoin", "btc"]))
    assert got == [True, True, False, False, False, False, True]


def test_keyword_list_empty_keeps_nothing(spark):
    got = one_col(spark, ["bitcoin"], "t string", lambda c: X.title_has_keyword(c, []))
    assert got == [False]


def test_keyword_column_with_blanks(spark):
    df = spark.createDataFrame([("a btc b", [" btc "]), ("xbtcx", [" btc "]), ("coin", [])],
                               "title string, kw array<string>")
    got = [r[0] for r in df.select(X.title_has_keyword(F.col("title"), F.col("kw"))).collect()]
    assert got == [True, False, False]


def test_currency_first_rule_wins(spark):
    df = spark.createDataFrame([("eth or BTC", None), ("whether", None), ("gold", None), ("x", "WBTC"),
                                ("BİTCOİN", None), ("method", "bitcoin")], "title string, body string")
    got = [r[0] for r in df.select(X.tag_currency(F.col("title"), F.col("body"))).collect()]
    assert got == ["Bitcoin", "Ethereum", "Other", "Bitcoin", "Other", "Bitcoin"]


def test_finite_double_and_strict_int(spark):
    df = spark.createDataFrame([("1.5",), ("NaN",), ("",), ("Infinity",), ("abc",), ("-2",), ("55.5",)], "s string")
    got = df.select(N.finite_double(F.col("s")), N.strict_int(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [(1.5, None), (None, None), (None, None), (None, None), (None, None),
                                       (-2.0, -2), (55.5, None)]


def test_pearson_drops_pairs_and_never_raises(spark):
    rows = [(1.0, 1.0), (2.0, 3.0), (4.0, 4.0), (None, 9.0), (7.0, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    r = df.select(N.pearson(F.col("x"), F.col("y"))).first()[0]
    assert abs(r - 0.928571) < 1e-6
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert const.select(N.pearson(F.col("x"), F.col("y"))).first()[0] is None
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert single.select(N.pearson(F.col("x"), F.col("y"))).first()[0] is None


def test_gauge_and_signed_percent(spark):
    df = spark.createDataFrame([(0.25,), (1.0,), (65.0,), (-0.5,)], "v double")
    pct, rest, pos = N.gauge_percent(F.col("v"))
    got = df.select(pct, rest, pos).collect()
    assert [tuple(r) for r in got] == [(25.0, 75.0, True), (1.0, 99.0, True), (65.0, 35.0, True),
                                       (50.0, 50.0, False)]
    mag, rest, signed, pos = N.signed_percent(F.col("v"))
    r = spark.createDataFrame([(-0.25,), (None,)], "v double").select(mag, rest, signed, pos).collect()
    assert tuple(r[0]) == (25.0, 75.0, -25.0, False)
    assert tuple(r[1]) == (None, None, None, None)


def test_numbers_and_dates_of_other_shapes_are_null(spark):
    from tickermood.functions.numbers import finite_double
    from tickermood.functions.time import loose_date
    texts = ["1.5", "-2e3", ".5", " 7 ", "1.5d", "1.5f", "0x1p3", "NaN", "", "1e999"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(finite_double(F.col("t")).alias("v")).collect()
    assert [r.v for r in got] == [1.5, -2000.0, 0.5, 7.0] + [None] * 6
    days = ["2023-7-1", "2023-07-01", "2023", "2023-07-01 foo", "2023-02-30", None]
    got = spark.createDataFrame([(t,) for t in days], "t string").select(loose_date(F.col("t")).cast("string").alias("v")).collect()
    assert [r.v for r in got] == ["2023-07-01", "2023-07-01", None, None, None, None]
