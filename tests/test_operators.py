"""Hand-computed and brute-force checks of the DataFrame operators."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickermood.functions.numbers import pearson
from tickermood.operators import dedupe, filters, indicators, ranking, stats

D = dt.datetime


def candles(spark, rows, extra="open double, close double, volume double"):
    return spark.createDataFrame(rows, f"symbol string, open_time timestamp, {extra}")


def days(n, start=D(2024, 1, 1)):
    return [start + dt.timedelta(days=i) for i in range(n)]


def test_classify_candles_flags_are_independent(spark):
    t = days(3)
    df = candles(spark, [("A", t[0], 9.0, 10.0, 1.0), ("A", t[1], 12.0, 11.0, 1.0), ("A", t[2], 10.0, 11.0, 1.0)])
    got = indicators.classify_candles(df).orderBy("open_time").select("is_up", "is_hollow").collect()
    assert [tuple(r) for r in got] == [(False, True), (True, False), (False, True)]


def test_previous_close_ignores_gaps(spark):
    t = [D(2024, 1, 1), D(2024, 1, 5), D(2024, 2, 1)]
    df = candles(spark, [("A", t[0], 1.0, 1.0, 1.0), ("A", t[1], 1.0, None, 1.0), ("A", t[2], 1.0, 3.0, 1.0),
                         ("B", t[0], 1.0, 7.0, 1.0)])
    got = {(r.symbol, r.open_time): r.prev_close for r in indicators.previous_close(df).collect()}
    assert got[("A", t[0])] is None and got[("A", t[1])] == 1.0 and got[("A", t[2])] is None
    assert got[("B", t[0])] is None


def test_moving_average_needs_all_rows(spark):
    t = days(6)
    closes = [1.0, 2.0, None, 4.0, 5.0, 6.0]
    df = candles(spark, [("A", t[i], 1.0, closes[i], 1.0) for i in range(6)])
    got = [r.ma_2 for r in indicators.moving_averages(df, [2]).orderBy("open_time").collect()]
    assert got == [None, 1.5, None, None, 4.5, 5.5]


def test_volume_share_of_zero_total_is_null(spark):
    t = days(2)
    df = candles(spark, [("A", t[0], 1.0, 1.0, 0.0), ("A", t[1], 1.0, 1.0, 0.0), ("B", t[0], 1.0, 1.0, None),
                         ("B", t[1], 1.0, 1.0, 3.0)])
    got = {(r.symbol, r.open_time): r.volume_pct for r in indicators.volume_share(df).collect()}
    assert got[("A", t[0])] is None and got[("A", t[1])] is None
    assert got[("B", t[0])] is None and got[("B", t[1])] == 100.0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-100, 100, allow_nan=False)), min_size=1, max_size=40),
       st.integers(1, 6))
def test_windows_match_pandas(spark, closes, n):
    t = days(len(closes))
    df = candles(spark, [("A", t[i], 1.0, closes[i], abs(closes[i]) if closes[i] is not None else None)
                         for i in range(len(closes))])
    out = indicators.volume_share(indicators.moving_averages(indicators.previous_close(df), [n]))
    got = out.orderBy("open_time").toPandas()
    s = pd.Series(closes, dtype="float64")
    want_ma = s.rolling(n, min_periods=n).mean()
    for g, w in zip(got[f"ma_{n}"], want_ma):
        assert (pd.isna(g) and pd.isna(w)) or abs(g - w) < 1e-9
    for g, w in zip(got["prev_close"], s.shift(1)):
        assert (pd.isna(g) and pd.isna(w)) or g == w
    vol = s.abs()
    total = vol.sum()
    for g, v in zip(got["volume_pct"], vol):
        w = None if pd.isna(v) or total == 0 else v * 100 / total
        assert (w is None and pd.isna(g)) or abs(g - w) < 1e-9


def test_chronological_split_464_rows(spark):
    t = days(464)
    df = spark.createDataFrame([("A", t[i], float(i)) for i in range(464)], "symbol string, ds timestamp, y double")
    got = indicators.chronological_split(df).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in got} == {"train": 371, "test": 93}


def test_dedupe_titles_keeps_earliest_then_smallest_id(spark):
    df = spark.createDataFrame(
        [("A", "p2", D(2024, 1, 2), D(2024, 2, 1), 1), ("A", "p3", D(2024, 1, 1), D(2024, 2, 1), 2),
         ("a", "p1", D(2024, 1, 3), D(2024, 2, 1), 3), ("A", "p3", D(2024, 1, 1), D(2024, 2, 1), 2),
         ("A ", "p9", D(2024, 1, 1), D(2024, 2, 1), 4)],
        "title string, post_id string, date timestamp, fetched_at timestamp, score long")
    got = {r.title: r.post_id for r in dedupe.dedupe_titles(df).collect()}
    assert got == {"A": "p3", "a": "p1", "A ": "p9"}


def test_latest_fetch_wins_whatever_the_order(spark):
    rows = [("p", D(2024, 1, 1), 1), ("p", D(2024, 1, 3), 5), ("p", D(2024, 1, 2), 9), ("q", D(2024, 1, 1), 0)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "id string, fetched_at timestamp, score long").repartition(3)
    state = dedupe.merge_post_fetches(df)
    got = {r.id: (r.score, r.fetch_count, r.first_fetched_at) for r in state.collect()}
    assert got == {"p": (5, 3, D(2024, 1, 1)), "q": (0, 1, D(2024, 1, 1))}


def test_resample_mean_labels_by_last_day(spark):
    df = spark.createDataFrame([(D(2024, 1, 5), 1), (D(2024, 3, 2), 2), (D(2024, 3, 9), None), (D(2024, 4, 1), None)],
                               "date timestamp, value int")
    got = {r.period: r.mean_value for r in stats.resample_mean(df, "value", "date", "month").collect()}
    assert got == {D(2024, 1, 31): 1.0, D(2024, 3, 31): 2.0}
    yearly = stats.resample_mean(df, "value", "date", "year").collect()
    assert [(r.period, r.mean_value) for r in yearly] == [(D(2024, 12, 31), 1.5)]


def test_volume_profile_bins_half_to_even(spark):
    t = days(3)
    df = candles(spark, [("A", t[0], 1.0, 1.5, 10.0), ("A", t[1], 1.0, 2.5, 30.0), ("A", t[2], 1.0, 3.5, 60.0)])
    got = {r.bin: (r.volume, r.pct) for r in stats.volume_profile(df).collect()}
    assert got == {2.0: (40.0, 40.0), 4.0: (60.0, 60.0)}


def test_sentiment_range_mean_weighs_days_equally(spark):
    df = spark.createDataFrame([(D(2024, 12, 24), 0.2), (D(2024, 12, 24), 0.4), (D(2024, 12, 25), 0.9),
                                (D(2024, 12, 26), None), (D(2025, 1, 1), 0.0)], "date timestamp, positive_score double")
    r = stats.sentiment_range_mean(df, "2024-12-24", "2024-12-31").first()
    assert abs(r.mean_positive - 0.6) < 1e-12 and r.n_days == 2
    assert stats.sentiment_range_mean(df, "2023-01-01", "2023-01-02").count() == 0


def test_index_range_mean_includes_whole_end_day(spark):
    df = spark.createDataFrame([(D(2024, 12, 31), 10), (D(2024, 12, 24), 20), (D(2025, 1, 1), 99),
                                (D(2024, 12, 23), 99)], "date timestamp, value int")
    r = stats.index_range_mean(df, "2024-12-24", "2024-12-31").first()
    assert (r.mean_value, r.n_readings) == (15.0, 2)


def test_scale_to_percent_needs_every_value_in_unit_range(spark):
    rows = [("a", 1, 0.5), ("a", 2, 1.0), ("b", 1, 0.5), ("b", 2, 2.0), ("c", 1, 0.5), ("c", 2, None)]
    df = spark.createDataFrame(rows, "k string, i int, v double")
    got = {(r.k, r.i): r.value for r in stats.scale_to_percent(df, "v", ["k"]).collect()}
    assert got == {("a", 1): 50.0, ("a", 2): 100.0, ("b", 1): 0.5, ("b", 2): 2.0, ("c", 1): 0.5, ("c", 2): None}


def test_time_range_needs_both_bounds(spark):
    df = candles(spark, [("A", t, 1.0, 1.0, 1.0) for t in days(5)])
    assert filters.filter_time_range(df, D(2024, 1, 2), None).count() == 5
    assert filters.filter_time_range(df, D(2024, 1, 2), D(2024, 1, 4)).count() == 3


def test_recent_filter_uses_thirty_day_months(spark):
    as_of = D(2025, 1, 1)
    cut = dt.datetime(2024, 7, 5, tzinfo=dt.timezone.utc).timestamp()
    df = spark.createDataFrame([(cut,), (cut - 0.5,), (cut + 1,)], "created_utc double")
    assert filters.filter_recent(df, as_of, 6).count() == 2


def test_sort_by_time_positions_span_partitions(spark):
    t = days(200)
    rnd = random.Random(7)
    shuffled = t[:]
    rnd.shuffle(shuffled)
    df = spark.createDataFrame([(x, i) for i, x in enumerate(shuffled)], "date timestamp, v int").repartition(5)
    got = [(r.pos, r.date) for r in ranking.sort_by_time(df, "date").collect()]
    assert sorted(got) == [(i + 1, t[i]) for i in range(200)]


def test_top_n_per_group_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice("abc"), f"id{i:03d}", float(rnd.randint(0, 30))) for i in range(300)]
    limits = {"a": 5, "b": 40, "c": 1}
    df = spark.createDataFrame(rows, "g string, id string, created double").withColumn(
        "lim", F.when(F.col("g") == "a", 5).when(F.col("g") == "b", 40).otherwise(1)).repartition(4)
    got = ranking.top_n_per_group(df, "g", [F.col("created").desc(), F.col("id").asc()], F.col("lim"), 40, "id")
    got = sorted((r.g, r.id, r["rank"]) for r in got.collect())
    want = []
    for g in "abc":
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:limits[g]]
        want += [(g, r[1], i + 1) for i, r in enumerate(ordered)]
    assert got == sorted(want)


def test_series_windows_match_brute_force(spark):
    rnd = random.Random(5)
    closes = {sym: [None if rnd.random() < 0.1 else rnd.random() for _ in range(n)] for sym, n in (("A", 257), ("B", 40), ("C", 1))}
    rows = [(sym, D(2020, 1, 1) + dt.timedelta(days=i), 1.0, c, 1.0) for sym, own in closes.items() for i, c in enumerate(own)]
    df = candles(spark, rows).repartition(6)
    whole = indicators.moving_averages(indicators.previous_close(df), [3, 7])
    found = whole.select("symbol", "open_time", "prev_close", "ma_3", "ma_7").collect()
    assert len(found) == 298
    for r in found:
        own, i = closes[r.symbol], (r.open_time - D(2020, 1, 1)).days
        assert r.prev_close == (own[i - 1] if i else None)
        for n, mean in ((3, r.ma_3), (7, r.ma_7)):
            last = own[max(0, i + 1 - n):i + 1]
            want = sum(last) / n if len(last) == n and None not in last else None
            assert mean == want if want is None else abs(mean - want) < 1e-12


def test_chronological_split_counts(spark):
    rows = [(sym, D(2020, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 1.0) for sym, n in (("A", 100), ("B", 30)) for i in range(n)]
    split = indicators.chronological_split(candles(spark, rows).repartition(5).withColumnRenamed("open_time", "ds"))
    counts = {(r.symbol, r.split): r["count"] for r in split.groupBy("symbol", "split").count().collect()}
    assert counts == {("A", "train"): 80, ("A", "test"): 20, ("B", "train"): 24, ("B", "test"): 6}


def test_correlation_with_a_constant_side_is_null(spark):
    rows = [(0.1, float(i % 7)) for i in range(1_000)]
    df = spark.createDataFrame(rows, "x double, y double").repartition(7)
    assert df.agg(pearson(F.col("x"), F.col("y"))).first()[0] is None


values = st.one_of(st.none(), st.floats(-50, 50, allow_nan=False).map(lambda v: round(v, 3)))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), values), min_size=1, max_size=40))
def test_resample_matches_pandas(spark, rows):
    data = [(D(2023, 1, 1) + dt.timedelta(days=d), v) for d, v in rows]
    df = spark.createDataFrame(data, "date timestamp, v double")
    got = {r.period: r.mean_value for r in stats.resample_mean(df, "v", "date", "month").collect()}
    pdf = pd.DataFrame(data, columns=["date", "v"])
    pdf["period"] = pdf.date + pd.offsets.MonthEnd(0)
    want = pdf.dropna().groupby("period").v.mean()
    assert set(got) == {p.to_pydatetime() for p in want.index}
    for p, m in want.items():
        assert abs(got[p.to_pydatetime()] - m) < 1e-9


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), values, values), min_size=1, max_size=30, unique_by=lambda r: r[0]))
def test_correlation_matches_pandas(spark, rows):
    c = spark.createDataFrame([("A", D(2024, 1, 1) + dt.timedelta(days=d), D(2024, 1, 1, 23, 59, 59) +
                                dt.timedelta(days=d), x) for d, x, _ in rows],
                              "symbol string, open_time timestamp, close_time timestamp, close double")
    i = spark.createDataFrame([(D(2024, 1, 1) + dt.timedelta(days=d), None if y is None else int(y))
                               for d, _, y in rows], "date timestamp, value int")
    got = stats.correlate_pair(c, i).collect()
    pairs = pd.DataFrame([(x, None if y is None else int(y)) for _, x, y in rows], columns=["x", "y"]).dropna()
    assert got[0].n_pairs == len(pairs)
    want = None
    if len(pairs) >= 2 and pairs.x.std() > 0 and pairs.y.std() > 0:
        want = float(np.corrcoef(pairs.x, pairs.y.astype(float))[0, 1])
    r = got[0].r
    if want is None:
        assert r is None or abs(r) <= 1 + 1e-9
    else:
        assert r is not None and abs(r - want) < 1e-6


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(values, st.one_of(st.none(), st.floats(0, 100, allow_nan=False))), min_size=1, max_size=30))
def test_volume_profile_matches_pandas(spark, rows):
    df = spark.createDataFrame([("A", D(2024, 1, 1) + dt.timedelta(days=k), c, v) for k, (c, v) in enumerate(rows)],
                               "symbol string, open_time timestamp, close double, volume double")
    got = {r.bin: (r.volume, r.pct) for r in stats.volume_profile(df).collect()}
    pdf = pd.DataFrame(rows, columns=["close", "volume"]).dropna(subset=["close"])
    pdf["bin"] = np.round(pdf.close)  # numpy rounds halves to even
    sums = pdf.groupby("bin").volume.sum(min_count=1)
    total = sums.sum()
    assert set(got) == set(sums.index)
    for b, v in sums.items():
        gv, gp = got[b]
        assert (pd.isna(v) and gv is None) or abs(gv - v) < 1e-9
        if pd.isna(v) or total == 0:
            assert gp is None
        else:
            assert abs(gp - v * 100 / total) < 1e-9


def test_positions_with_tied_times_are_stable(spark):
    rows = [(D(2024, 1, 1 + i // 3), i % 5) for i in range(60)]
    df = spark.createDataFrame(rows, "date timestamp, v int").repartition(4)
    a = sorted(tuple(r) for r in ranking.sort_by_time(df, "date").collect())
    b = sorted(tuple(r) for r in ranking.sort_by_time(df.repartition(7), "date").collect())
    assert a == b and [r[0] for r in a] == list(range(1, 61))
