"""Trading analysis on small made-up price series whose answers can be worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tickermood.operators import trading

START, DAY = dt.datetime(2024, 1, 1), dt.timedelta(days=1)


def candles(spark, closes: dict[str, list]):
    rows = [(s, START + k * DAY, START + (k + 1) * DAY - dt.timedelta(milliseconds=1), c) for s, own in closes.items() for k, c in enumerate(own)]
    return spark.createDataFrame(rows, "symbol string, open_time timestamp, close_time timestamp, close double")


def test_worst_fall_and_beta(spark):
    market = [10.0, 8.0, 12.0, 6.0, 9.0]
    prices = candles(spark, {"BTCUSDT": market, "UP": [1.0, 2.0, 3.0, None, 4.0], "TWICE": [4.0, 2.0, 4.0, 2.0, 3.0], "NONE": [None], "ONE": [5.0]})
    got = {r["symbol"]: r for r in trading.risk_profile(prices).collect()}
    assert (got["BTCUSDT"].max_drawdown, got["BTCUSDT"].peak_time, got["BTCUSDT"].trough_time) == (0.5, START + 2 * DAY, START + 3 * DAY)
    assert got["BTCUSDT"].beta == pytest.approx(1) and got["BTCUSDT"].n_returns == 4
    assert (got["TWICE"].peak_time, got["TWICE"].trough_time) == (START, START + DAY)
    assert got["UP"].n_returns == 2 and got["UP"].max_drawdown == 0 and got["UP"].peak_time is None
    assert tuple(got["NONE"])[1:] == (0, None, None, None, None, None) and tuple(got["ONE"])[1:5] == (0, None, None, 0.0)


def test_crossover_holds_while_the_short_average_leads(spark):
    got = trading.crossover_returns(candles(spark, {"A": [1.0, 1.0, None, 4.0, 8.0, 0.0, 2.0], "FLAT": [3.1] * 9, "SHORT": [1.0, 2.0]}), (1, 2, 3)).collect()
    rows = {(r["symbol"], r["short"], r["long"]): tuple(r)[3:] for r in got}
    # Closes 1, 1, 4, 8, 2: with periods 1 and 2 the steps from 4 and from 8 are held.
    assert rows["A", 1, 2] == (3, 2, pytest.approx(2 * 0.25 - 1), pytest.approx(1.0))
    assert rows["A", 1, 3] == (2, 2, pytest.approx(-0.5), pytest.approx(-0.5))
    assert {v[1:3] for k, v in rows.items() if k[0] == "FLAT"} == {(0, 0.0)} and not any(k[0] == "SHORT" for k in rows)


def test_crossover_repeats_steps_per_long_period_not_per_pair(spark):
    closes = [3.0, 1.0, 2.0, 5.0, 4.0, 7.0, 6.0]
    found = trading.crossover_returns(candles(spark, {"A": closes, None: closes}), (1, 2, 3, 4))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [line for line in plan if "Generate" in line][-1].count("struct(") == 4
    rows = {s: sorted(tuple(r)[1:] for r in found.collect() if r["symbol"] == s) for s in ("A", None)}
    assert rows[None] == rows["A"] and [r[:3] for r in rows["A"]] == [(1, 2, 5), (1, 3, 4), (1, 4, 3), (2, 3, 4), (2, 4, 3), (3, 4, 3)]


def test_mood_of_the_day_and_the_close_days_later(spark):
    index = spark.createDataFrame([(START, "Fear"), (START + DAY, "fear"), (START + 2 * DAY, None)], "date timestamp, classification string")
    got = trading.returns_after_mood(candles(spark, {"A": [1.0, 2.0, 1.0, 0.0], "B": [0.0, 5.0]}), index, (1, 2)).collect()
    assert {(r["symbol"], r["mood"], r["horizon"]): tuple(r)[3:] for r in got} == {
        ("A", "fear", 1): (2, pytest.approx(0.25), 0.5), ("A", "fear", 2): (2, pytest.approx(-0.5), 0.0)}


@pytest.mark.parametrize("block", [1, 4, 512])
def test_peers_do_not_depend_on_the_blocks(spark, block):
    rng = np.random.default_rng(3)
    common = rng.normal(0, 0.02, 100)
    closes = {f"S{k}": np.exp(np.cumsum(common * (k % 3) + rng.normal(0, 0.01, 100))).tolist() for k in range(9)}
    closes["S1"][40] = None
    closes |= {"S2X": [1000 * c for c in closes["S2"]], "FLAT": [2.0] * 100, "NEW": closes["S2"][:50]}
    got = trading.price_peers(candles(spark, closes), peers=3, least_days=60, block=block).collect()
    returns = {s: np.array([np.nan if None in (a, b) else b / a - 1 for a, b in zip(c, c[1:])]) for s, c in closes.items() if len(c) == 100 and s != "FLAT"}
    want = []
    for s, x in returns.items():
        ranked = []
        for p, y in returns.items():
            both = ~np.isnan(x) & ~np.isnan(y)
            if p != s:
                ranked.append((-round(np.corrcoef(x[both], y[both])[0, 1], 9), p, int(both.sum())))
        want += [(s, p, k + 1, pytest.approx(-r, abs=2e-9), n) for k, (r, p, n) in enumerate(sorted(ranked)[:3])]
    assert sorted(tuple(r) for r in got) == sorted(want, key=lambda w: w[:2])


def test_tables_without_rows(spark):
    none = candles(spark, {})
    index = spark.createDataFrame([], "date timestamp, classification string")
    for found in (trading.risk_profile(none), trading.crossover_returns(none), trading.price_peers(none), trading.returns_after_mood(none, index)):
        assert found.count() == 0
