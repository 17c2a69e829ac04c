"""Forecasting: fixed layout rules, planted signals, bands, folds, rolling errors
and tuning choices."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickermood.operators.forecast import model as M
from tickermood.operators.forecast import spark_ops as FO
from tickermood.plans import forecasting

DAY = dt.timedelta(days=1)
START = dt.datetime(2023, 1, 1, 23, 59, 59)


def series_df(spark, values_by_symbol):
    rows = []
    for sym, values in values_by_symbol.items():
        rows += [(sym, START + i * DAY, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, ds timestamp, y double")


def test_changepoints_spread_over_first_80_percent():
    pos = M.changepoint_positions(464)
    assert len(pos) == 25 and pos[-1] == 370 and pos[0] == round(370 / 25)
    assert len(M.changepoint_positions(10)) == 7
    assert len(M.changepoint_positions(1)) == 0


def test_planted_trend_and_weekly_cycle_are_recovered():
    rng = np.random.default_rng(1)
    t = np.arange(400)
    times = 1.6e9 + t * 86400.0
    y = 50 + 0.2 * t + 3 * np.sin(2 * np.pi * (times / 86400.0) / 7) + rng.normal(0, 0.2, len(t))
    lay, ys, fits = M.fit_many(times[:350], y[:350], [(0.05, 10.0)])
    pred = M.predict(times[350:], lay, ys, fits[0])
    assert np.mean(np.abs(pred - y[350:]) / y[350:]) < 0.01
    assert lay.weekly and not lay.yearly and abs(fits[0].seasonal[0] * ys - 3) < 0.3


def test_fit_and_predict_in_spark(spark):
    n = 120
    rng = np.random.default_rng(2)
    df = series_df(spark, {"UP": list(100 + np.arange(n) + rng.normal(0, 0.5, n)),
                           "FLAT": [5.0] * 10, "ONE": [3.0]})
    models = FO.fit_forecast(df)
    m = {r.symbol: r for r in models.collect()}
    assert m["UP"].n_rows == n and len(m["UP"].changepoints) == 25 and m["UP"].y_scale == pytest.approx(
        df.where("symbol = 'UP'").agg(F.max(F.abs("y"))).first()[0])
    assert len(m["ONE"].changepoints) == 0
    times = FO.future_frame(df)
    pred = FO.predict_forecast(models, times, df).toPandas()
    assert len(pred) == times.count()
    assert (pred.yhat_lower <= pred.yhat).all() and (pred.yhat <= pred.yhat_upper).all()
    up = pred[pred.symbol == "UP"].sort_values("ds")
    fut = up[up.y.isna()]
    assert len(fut) == n - math.floor(0.8 * n) + 3
    width = (fut.yhat_upper - fut.yhat_lower).to_numpy()
    assert np.all(np.diff(width) >= -1e-9)
    assert abs(fut.yhat.iloc[-1] - (100 + n + len(fut) - 1)) < 5


def test_future_frame_464_rows_gives_96_steps(spark):
    df = series_df(spark, {"A": [1.0] * 464})
    got = FO.future_frame(df).groupBy("is_future").count().collect()
    assert {r.is_future: r["count"] for r in got} == {False: 464, True: 96}
    assert FO.future_frame(df, periods=0).where("is_future").count() == 0


def test_ten_cutoffs_for_371_daily_rows(spark):
    df = series_df(spark, {"A": [1.0 + i for i in range(371)], "SHORT": [1.0] * 50})
    cuts = sorted(r.cutoff for r in FO.cutoffs(df).where("symbol = 'A'").collect())
    assert [(c - START).days for c in cuts] == list(range(70, 341, 30))
    assert FO.cutoffs(df).where("symbol = 'SHORT'").count() == 0
    assert [r.symbol for r in FO.series_without_folds(df).collect()] == ["SHORT"]


def brute_rolling_mape(rows, frac=0.1):
    """Rolling MAPE by horizon, computed directly from its definition."""
    rows = sorted(rows)
    errs = [e for _h, e in rows]
    hs = [h for h, _e in rows]
    w = max(1, int(frac * len(rows)))
    out = {}
    for h in sorted(set(hs)):
        idx = [i for i, x in enumerate(hs) if x <= h]
        if len(idx) < w:
            continue
        mine = [errs[i] for i in idx if hs[i] == h]
        total, need, cur = sum(mine), w - len(mine), h
        if need < 0:
            total = len(mine[:0]) or sum(mine)
        taken = len(mine)
        earlier = sorted({x for x in hs if x < h}, reverse=True)
        if taken >= w:
            out[h] = (sum(mine) - (taken - w) * (sum(mine) / taken)) / w
            continue
        for e in earlier:
            es = [errs[i] for i in range(len(hs)) if hs[i] == e]
            if taken + len(es) >= w:
                part = w - taken
                total += part * sum(es) / len(es)
                taken = w
                break
            total += sum(es)
            taken += len(es)
        out[h] = total / w
    return out


def test_rolling_mape_matches_definition(spark):
    rng = np.random.default_rng(5)
    rows = [(int(h), float(e)) for h, e in zip(rng.integers(1, 12, 57), rng.random(57))]
    sums = spark.createDataFrame(
        [(h, float(sum(e for x, e in rows if x == h)), sum(1 for x, _ in rows if x == h)) for h in {x for x, _ in rows}],
        "horizon int, err_sum double, err_n long").withColumn("symbol", F.lit("A"))
    got = {r.horizon: (r.mape, r.loss) for r in FO.rolling_mape(sums).collect()}
    want = brute_rolling_mape(rows)
    assert set(got) == set(want)
    for h in want:
        assert got[h][0] == pytest.approx(want[h], rel=1e-9)
    assert next(iter(got.values()))[1] == pytest.approx(np.mean(list(want.values())))


def test_forecast_error_leaves_out_zero_actuals(spark):
    c = START
    folds = spark.createDataFrame([("A", c, c + DAY, 2.0, 1.0), ("A", c, c + 2 * DAY, 0.0, 5.0),
                                   ("A", c, c + 2 * DAY, 4.0, 5.0)],
                                  "symbol string, cutoff timestamp, ds timestamp, y double, yhat double")
    got = {r.horizon: r.mape for r in FO.forecast_error(folds).collect()}
    assert got == {1: pytest.approx(0.5), 2: pytest.approx(0.25)}


def test_tuning_picks_lowest_loss_and_defaults_short_series(spark):
    rng = np.random.default_rng(9)
    n = 200
    df = series_df(spark, {"A": list(20 + 0.1 * np.arange(n) + rng.normal(0, 0.3, n)), "S": [1.0] * 30})
    tuning = FO.tune_forecast(df, n_trials=6).toPandas()
    a = tuning[tuning.symbol == "A"].sort_values("trial")
    assert list(a.trial) == list(range(1, 7)) and a.chosen.sum() == 1
    best = a.sort_values(["loss", "trial"]).iloc[0]
    assert bool(best.chosen)
    assert a.changepoint_prior_scale.between(0.001, 0.5).all() and a.seasonality_prior_scale.between(10, 20).all()
    s = tuning[tuning.symbol == "S"]
    assert list(s.trial) == [0] and bool(s.chosen.iloc[0]) and s.loss.isna().all()
    assert s.changepoint_prior_scale.iloc[0] == 0.05 and s.seasonality_prior_scale.iloc[0] == 10.0


def test_tuning_sends_one_row_per_horizon_and_scores_trials_as_their_own_backtests(spark):
    """The daily values are made up: 700 days, whose 18 folds are shared by two groups, with some zeros and gaps."""
    rng = np.random.default_rng(12)
    values = 20 + 0.05 * np.arange(700) + rng.normal(0, 1, 700)
    values[[400, 555, 690]] = 0
    df = series_df(spark, {"A": list(values)}).where("dayofmonth(ds) != 11").persist()
    candidates = FO.candidate_priors(3, 4)
    sums = FO.trial_horizon_sums(df, candidates).collect()
    assert len(sums) == 2 * 30 and all(len(r.err_sum) == 3 for r in sums)
    losses = {r.trial: r.loss for r in FO.tune_forecast(df, n_trials=3, seed=4).collect()}
    for trial, changepoint, seasonality in candidates:
        alone = FO.forecast_error(FO.backtest(df, ("symbol",), changepoint, seasonality)).first().loss
        assert losses[trial] == pytest.approx(alone, rel=1e-3)  # each fit is certified to a tolerance only


def test_candidates_are_seeded():
    assert FO.candidate_priors(5, 1) == FO.candidate_priors(5, 1)
    assert FO.candidate_priors(5, 1) != FO.candidate_priors(5, 2)


def test_linear_trend_reduces_to_least_squares(spark):
    df = series_df(spark, {"A": [1.0, 3.0, 5.0, 7.0, 9.0], "ONE": [4.0]})
    out = FO.linear_trend_fit(df, FO.future_frame(df)).toPandas()
    a = out[out.symbol == "A"].sort_values("ds")
    assert np.allclose(a.yhat, 1.0 + 2.0 * np.arange(len(a)))
    assert (out[out.symbol == "ONE"].yhat == 4.0).all()


def test_spark_prediction_equals_numpy_prediction(spark):
    rng = np.random.default_rng(4)
    n = 800
    t = np.arange(n)
    values = 10 + 0.01 * t + np.sin(2 * np.pi * t / 365.25) + 0.5 * np.cos(2 * np.pi * t / 7) + rng.normal(0, 0.1, n)
    df = series_df(spark, {"LONG": list(values), "MID": list(values[:40])})
    models = FO.fit_forecast(df)
    pred = FO.predict_forecast(models, FO.future_frame(df, periods=10), df).toPandas()
    for sym, length in (("LONG", n), ("MID", 40)):
        times = np.array([(START + i * DAY).replace(tzinfo=dt.timezone.utc).timestamp() for i in range(length + 10)])
        lay, ys, fits = M.fit_many(times[:length], values[:length], [(0.05, 10.0)])
        assert lay.yearly == (sym == "LONG")
        want = M.predict(times, lay, ys, fits[0])
        got = pred[pred.symbol == sym].sort_values("ds").yhat.to_numpy()
        assert np.allclose(got, want, rtol=1e-9, atol=1e-9)


def brute_folds(pdf, initial=60, period=30, horizon=30):
    """Fold rows (symbol, cutoff, ds, y) of every test window, from the cutoff rule."""
    out = []
    for sym, g in pdf.groupby("symbol"):
        lo, hi = g.ds.min(), g.ds.max()
        cutoff = hi - dt.timedelta(days=horizon)
        while cutoff >= lo + dt.timedelta(days=initial):
            part = g[(g.ds > cutoff) & (g.ds <= cutoff + dt.timedelta(days=horizon))]
            out += [(sym, cutoff.to_pydatetime(), d.to_pydatetime(), y) for d, y in zip(part.ds, part.y)]
            cutoff -= dt.timedelta(days=period)
    return sorted(out)


def test_backtest_rows_follow_the_cutoff_rule(spark):
    rng = np.random.default_rng(8)
    # made-up daily series with gaps: 200 days with every seventh day missing, and a 95-day one
    days_a = [i for i in range(200) if i % 7 != 3]
    rows = [("A", START + i * DAY, float(10 + i + rng.normal())) for i in days_a]
    rows += [("B", START + i * DAY, float(5 + rng.normal())) for i in range(95)]
    df = spark.createDataFrame(rows, "symbol string, ds timestamp, y double")
    got = FO.backtest(df).toPandas()
    assert got.yhat.notna().all()
    got_rows = sorted((r.symbol, r.cutoff.to_pydatetime(), r.ds.to_pydatetime(), r.y) for r in got.itertuples())
    assert got_rows == brute_folds(df.toPandas())


def made_up_prices(seed, n=300):
    rng = np.random.default_rng(seed)
    return 1.6e9 + np.arange(n) * 86400.0, np.exp(np.cumsum(rng.normal(0, 0.03, n)))


def test_no_coefficients_are_better_than_the_fit():
    """The log posterior of the fit is at most the tolerance below a bound for all coefficients
    at its noise variance, from the dual problem."""
    times, y = made_up_prices(4)
    priors = [(c, s) for _, c, s in FO.candidate_priors(30)] + [(0.001, 10.0), (0.5, 20.0), (5.0, 0.1)]
    lay, scale, fits = M.fit_many(times, y, priors)
    x, ys = M.design(times, lay), y / scale
    cp = slice(2, 2 + len(lay.cp_t))
    for (change, season), fit in zip(priors, fits):
        assert fit.converged
        beta, variance = M.coefficient_matrix([fit])[:, 0], fit.sigma ** 2
        ridge = np.full(len(beta), season ** -2.0)
        ridge[:2], ridge[cp] = M.TREND_PRIOR_SCALE ** -2.0, 0
        curve, pull = x.T @ x / variance + np.diag(ridge), x.T @ ys / variance
        lost = beta @ curve @ beta / 2 - pull @ beta + np.abs(beta[cp]).sum() / change
        bound = np.zeros(len(beta))  # any slopes within the L1 penalty's give a lower bound of the loss
        bound[cp] = np.clip((pull - curve @ beta)[cp], -1 / change, 1 / change)
        assert lost + (pull - bound) @ np.linalg.solve(curve, pull - bound) / 2 < 2e-3
        assert variance == pytest.approx(np.mean((ys - x @ beta) ** 2), rel=1e-3)


def test_fit_hardly_moves_with_a_finer_tolerance(monkeypatch):
    times, y = made_up_prices(5)
    ahead = times[-1] + np.arange(1, 31) * 86400.0
    priors = [(c, s) for _, c, s in FO.candidate_priors(12)]

    def forecasts():
        lay, scale, fits = M.fit_many(times, y, priors)
        return np.array([M.predict(ahead, lay, scale, f) for f in fits])

    usual = forecasts()
    monkeypatch.setattr(M, "_TOLERANCE", 1e-6)
    assert np.abs(usual / forecasts() - 1).max() < 0.005


def test_unfinished_fits_are_reported(monkeypatch):
    times, y = made_up_prices(6)
    monkeypatch.setattr(M, "_ROUNDS", 3)
    fits = M.fit_many(times, y, [(0.05, 10.0)])[2]
    assert not fits[0].converged and np.isfinite(M.coefficient_matrix(fits)).all()


@pytest.mark.parametrize("values", [np.zeros(200), np.full(100, 5.0), 10 + np.arange(150.0), np.ones(1), np.array([1.0, 2.0]),
                                    np.array([1.0, 2.0, 5.0, 1.0]), np.repeat([1.0, 9.0], 60), np.append(np.zeros(99), 1e9)])
def test_simple_series_converge(values):
    times = 1.6e9 + np.arange(len(values)) * 86400.0
    fits = M.fit_many(times, values, [(0.001, 10.0), (0.5, 20.0)])[2]
    assert all(f.converged for f in fits) and np.isfinite(M.coefficient_matrix(fits)).all()


def test_remarks_on_short_and_unfinished_series(spark, monkeypatch):
    df = series_df(spark, {"LONG": made_up_prices(7, 150)[1], "SHORT": [1.0, 2.0, 4.0]}).select(
        "symbol", F.col("ds").alias("close_time"), F.col("y").alias("close"))
    usual = FO.fit_forecast
    remarks = forecasting.forecast_prices(df, periods=1, n_trials=2)[1]
    assert [tuple(r) for r in remarks.collect()] == [("SHORT", "too short to tune")]
    # A fit that stopped early, made up for the test.
    monkeypatch.setattr(FO, "fit_forecast", lambda *args: usual(*args).withColumn("converged", F.col("symbol") != "LONG"))
    remarks = forecasting.forecast_prices(df, periods=1, n_trials=2)[1]
    assert sorted(tuple(r) for r in remarks.collect()) == [("LONG", "not converged"), ("SHORT", "too short to tune")]


def test_every_series_has_one_chosen_setting(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("ZERO", day + dt.timedelta(days=k), 0.0) for k in range(200)]
    rows += [("SHORT", day + dt.timedelta(days=k), 1.0 + k) for k in range(5)]
    rows += [("LINE", day + dt.timedelta(days=k), 10.0 + k) for k in range(150)]
    # No rows in any test window.
    rows += [("GAP", day + dt.timedelta(days=k), 5.0) for k in [*range(61), 200]]
    got = FO.tune_forecast(spark.createDataFrame(rows, "symbol string, ds timestamp, y double"), n_trials=3).collect()
    assert sorted(r.symbol for r in got if r.chosen) == ["GAP", "LINE", "SHORT", "ZERO"]
    assert {r.trial for r in got if r.symbol == "ZERO"} == {0} and {r.trial for r in got if r.symbol == "LINE"} == {1, 2, 3}


def test_accuracy_on_days_after_training(spark):
    day = dt.datetime(2023, 1, 1)
    rows = [("LINE", day + dt.timedelta(days=k), 10.0 + k) for k in range(150)]
    rows += [("ONE", day, 3.0)] + [("ZEROS", day + dt.timedelta(days=k), 1.0 if k < 8 else 0.0) for k in range(10)]
    schema = "symbol string, ds timestamp, y double"
    got = {r.symbol: r for r in forecasting.forecast_accuracy(spark.createDataFrame(rows, schema), n_trials=3).collect()}
    assert {s: (r.n_train, r.n_scored) for s, r in got.items()} == {"LINE": (120, 30), "ONE": (0, 1), "ZEROS": (8, 0)}
    assert got["LINE"].mape < 0.01
    assert got["LINE"].naive_mape == pytest.approx(np.mean([(k + 1) / (130.0 + k) for k in range(30)]))
    assert [got[s][c] for s in ("ONE", "ZEROS") for c in ("mape", "naive_mape")] == [None] * 4


def test_one_path_solves_nearly_all_settings(monkeypatch):
    """Tuning many series is only fast while few settings need the interior-point method."""
    inside, slow = M._solve_inside, []
    monkeypatch.setattr(M, "_solve_inside", lambda *args: slow.append(len(args[-1])) or inside(*args))
    priors = [(c, s) for _, c, s in FO.candidate_priors()]
    for seed in range(8):
        times, y = made_up_prices(seed, 90 + 40 * seed)
        layout, scale, fits = M.fit_many(times, y, priors)
        assert all(f.converged for f in fits)
        x, ys = M.design(times, layout), y / scale
        beta = inside(x.T @ x, x.T @ ys, float(ys @ ys), len(ys), len(layout.cp_t), np.array(priors))[0]
        assert np.abs(x @ (M.coefficient_matrix(fits) - beta.T)).max() < 1e-3
    assert sum(slow) <= 8


def test_settings_with_the_same_changepoints_share_their_equations(monkeypatch):
    """Tuning many series spends most of its time on these systems."""
    solved = []
    for name in ("solve", "inv"):
        usual = getattr(np.linalg, name)
        monkeypatch.setattr(np.linalg, name, lambda a, *b, usual=usual: solved.append(a.size // a.shape[-1] ** 2) or usual(a, *b))
    priors = [(c, s) for _, c, s in FO.candidate_priors()]
    for seed in range(8):
        times, y = made_up_prices(seed, 90 + 40 * seed)
        fits = M.fit_many(times, y, priors)[2]
        assert all(f.converged for f in fits)
    assert sum(solved) < 8 * len(priors) / 2
