"""Next-day direction on made-up panels in which one signal decides it."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tickermood.operators.direction import predict_direction

SCHEMA = "symbol string, open_time timestamp, day timestamp, daily_return double, index_value int, mean_positive double, n_posts long"
START, DAY = dt.datetime(2024, 1, 1), dt.timedelta(days=1)


def panel(signal: str, days: int = 100, symbols: int = 16, after: int | None = None) -> list[tuple]:
    """Returns that are positive exactly on the day after ``signal`` was below its median.
    All values dated after day number ``after`` are other ones."""
    rng, other = np.random.default_rng(1), np.random.default_rng(2)
    rows = []
    shared = [(int(rng.integers(0, 100)), float(rng.random())) for _ in range(days)]
    for s in range(symbols):
        last = rng.normal(0, 0.02)
        for k in range(days):
            own = {"daily_return": last, "index_value": shared[k][0], "mean_positive": shared[k][1]}
            size = abs(rng.normal(0, 0.02)) + 1e-4
            rises = own[signal] < {"daily_return": 0, "index_value": 50, "mean_positive": 0.5}[signal]
            changed = after is not None and k > after
            rows.append((f"S{s}", START + k * DAY, START + k * DAY, other.normal() if changed else last,
                         None if changed or (signal != "index_value" and k % 9 == 0) else own["index_value"],
                         own["mean_positive"], int(other.integers(9)) if changed else 3))
            last = size if rises else -size
    return rows


@pytest.mark.parametrize("signal", ["daily_return", "index_value", "mean_positive"])
def test_a_deciding_signal_is_learned(spark, signal):
    found, accuracy = predict_direction(spark.createDataFrame(panel(signal), SCHEMA))
    rows = found.collect()
    assert len(rows) == 20 * 16 and min(r["day"] for r in rows) == START + 80 * DAY
    known = [r for r in rows if r["went_up"] is not None]
    assert len(known) == 19 * 16 and np.mean([(r["p_up"] > 0.5) == r["went_up"] for r in known]) >= 0.9
    assert all(0 <= r["p_up"] <= 1 for r in rows)
    report = accuracy.first()
    assert report["n_known"] == len(known) and report["share_right"] >= 0.9 > report["share_right_by_habit"]


def test_later_days_change_no_earlier_prediction(spark):
    first, second = ({(r["symbol"], r["day"]): r["p_up"] for r in predict_direction(spark.createDataFrame(
        panel("mean_positive", after=after), SCHEMA).repartition(parts))[0].collect() if r["day"] <= START + 85 * DAY}
        for after, parts in ((None, 3), (85, 7)))
    assert len(first) == 6 * 16 and first == pytest.approx(second)


def test_panels_that_teach_nothing(spark):
    assert predict_direction(spark.createDataFrame([], SCHEMA))[0].count() == 0
    one = [("A", START, START, None, None, None, 0)]
    assert [r["p_up"] for r in predict_direction(spark.createDataFrame(one, SCHEMA))[0].collect()] == [0.5]
    rising = [("A", START + k * DAY, START + k * DAY, 0.1, 5, None, 0) for k in range(10)]
    assert {r["p_up"] for r in predict_direction(spark.createDataFrame(rising, SCHEMA))[0].collect()} == {1.0}
