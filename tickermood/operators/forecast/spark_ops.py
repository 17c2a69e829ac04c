"""Keyed forecasting operators over DataFrames.

* ``prepare_series`` / ``chronological_split`` / ``future_frame`` - plain Spark.
* ``fit_forecast`` - ``groupBy(*keys).applyInPandas``: one model row per series.
  A group is one daily series (at most one row per day), so its size is bounded
  by the calendar span of the history.
* ``predict_forecast`` - the model is joined to the times and evaluated with
  Spark expressions (``zip_with``/``aggregate`` over the changepoints, ``sin``/
  ``cos`` for the seasonal terms), so predicting stays in the JVM.
* ``backtest`` / ``tune_forecast`` - a series' folds are dealt to a few groups that
  each get the series once and fit every fold once per candidate prior, reusing
  one Gram matrix per fold.  Tuning emits one array of the candidates' error sums
  per horizon, so little is shuffled.
* ``forecast_error`` - rolling MAPE by horizon, one group of horizon sums per series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickermood.operators.forecast import model as M
from tickermood.operators.indicators import chronological_split  # re-exported

SECONDS_PER_DAY = 86400
INITIAL_DAYS, PERIOD_DAYS, HORIZON_DAYS = 60, 30, 30
#: Backtest folds of one series that a group takes, while the series has no more than so many groups.
FOLDS_PER_TASK, FOLD_TASKS = 16, 8
TRAIN_RATIO = 0.8
N_TRIALS = 100
TRIAL_SEED = 20240101
CHANGEPOINT_PRIOR_RANGE = (0.001, 0.5)
SEASONALITY_PRIOR_RANGE = (10.0, 20.0)
ROLLING_WINDOW = 0.1

__all__ = ["prepare_series", "chronological_split", "future_frame", "fit_forecast", "predict_forecast",
           "fold_tests", "backtest", "forecast_error", "horizon_sums", "rolling_mape",
           "tune_forecast", "linear_trend_fit", "candidate_priors", "test_length_periods"]


def prepare_series(candles: DataFrame, keys: Sequence[str] = ("symbol",), time_col: str = "close_time",
                   value_col: str = "close") -> DataFrame:
    """Forecast input: series key, ``ds`` (the close time, time of day kept) and ``y``."""
    return candles.select(*keys, F.col(time_col).alias("ds"), F.col(value_col).alias("y"))


def test_length_periods(n: F.Column, ratio: float = TRAIN_RATIO, extra: int = 3) -> F.Column:
    """Default forecast length: the test split's length plus ``extra`` days."""
    return (n - F.floor(n * F.lit(ratio)) + F.lit(extra)).cast("int")


def future_frame(series: DataFrame, keys: Sequence[str] = ("symbol",), periods: int | None = None) -> DataFrame:
    """History times (``is_future`` false) plus ``periods`` daily steps after each
    series' last time (true), same time of day.  By default ``periods`` is the
    test length plus three, per series."""
    bounds = series.groupBy(*keys).agg(F.max("ds").alias("_last"), F.count(F.lit(1)).alias("_n"))
    p = test_length_periods(F.col("_n")) if periods is None else F.lit(int(periods))
    steps = F.when(p > 0, F.sequence(F.lit(1), p)).otherwise(F.array().cast("array<int>"))
    future = bounds.select(*keys, F.explode(steps).alias("_k"), "_last").select(
        *keys, (F.col("_last") + F.make_dt_interval(F.col("_k"))).alias("ds"), F.lit(True).alias("is_future"))
    history = series.select(*keys, "ds", F.lit(False).alias("is_future"))
    return history.unionByName(future)


# ------------------------------------------------------------------ fitting

MODEL_FIELDS = [
    T.StructField("n_rows", T.LongType()), T.StructField("y_scale", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.TimestampType())),
    T.StructField("k", T.DoubleType()), T.StructField("m", T.DoubleType()),
    T.StructField("deltas", T.ArrayType(T.DoubleType())),
    T.StructField("seasonal", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("t0", T.DoubleType()), T.StructField("span", T.DoubleType()),
    T.StructField("cp_t", T.ArrayType(T.DoubleType())),
    T.StructField("weekly", T.BooleanType()), T.StructField("yearly", T.BooleanType()),
    T.StructField("converged", T.BooleanType()),
]
PUBLIC_MODEL_COLUMNS = ["n_rows", "y_scale", "changepoints", "k", "m", "deltas", "seasonal", "sigma"]


def spread_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by ``keys`` over the cluster's full parallelism.

    Model fitting is CPU-bound while its input is small, so adaptive execution
    would coalesce the shuffle into a handful of partitions and serialize the
    fits.  An explicit repartition keeps one group per key spread over all
    cores, and the following ``groupBy(keys)`` reuses it without a second
    shuffle.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)


def _seconds(ts: pd.Series) -> np.ndarray:
    """Epoch seconds of a pandas timestamp column (naive values are UTC)."""
    s = pd.to_datetime(ts)
    if getattr(s.dt, "tz", None) is not None:
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return (s - pd.Timestamp("1970-01-01")).dt.total_seconds().to_numpy(dtype=float)


def _model_record(key_vals: dict, times: np.ndarray, lay: M.Layout, y_scale: float, fit: M.Fit) -> dict:
    cps = [pd.Timestamp(times[i], unit="s") for i in lay.cp_index]
    return {**key_vals, "n_rows": len(times), "y_scale": y_scale, "changepoints": cps, "k": fit.k, "m": fit.m,
            "deltas": fit.deltas.tolist(), "seasonal": fit.seasonal.tolist(), "sigma": fit.sigma,
            "t0": lay.t0, "span": lay.span, "cp_t": lay.cp_t.tolist(), "weekly": lay.weekly, "yearly": lay.yearly,
            "converged": fit.converged}


def fit_forecast(series: DataFrame, keys: Sequence[str] = ("symbol",),
                 changepoint_prior_scale: float | str = M.DEFAULT_CHANGEPOINT_PRIOR,
                 seasonality_prior_scale: float | str = M.DEFAULT_SEASONALITY_PRIOR) -> DataFrame:
    """One row of fitted coefficients per series (null ``y`` rows are ignored), and whether
    the fit ``converged``: its log posterior is then certified to be the best one's, but for
    a small tolerance.

    The prior scales are numbers, or names of columns carried on the series
    rows (one value per series, as joined from a tuning result).
    """
    keys = list(keys)
    cols = [*keys, "ds", "y"]
    extra = [c for c in (changepoint_prior_scale, seasonality_prior_scale) if isinstance(c, str)]
    rows = series.where(F.col("y").isNotNull()).select(*cols, *extra)
    key_fields = [series.schema[k] for k in keys]
    schema = T.StructType(key_fields + MODEL_FIELDS)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds", kind="mergesort")
        times = _seconds(pdf["ds"])
        y = pdf["y"].to_numpy(dtype=float)
        cps = float(pdf[changepoint_prior_scale].iloc[0]) if isinstance(changepoint_prior_scale, str) \
            else float(changepoint_prior_scale)
        sps = float(pdf[seasonality_prior_scale].iloc[0]) if isinstance(seasonality_prior_scale, str) \
            else float(seasonality_prior_scale)
        lay, y_scale, fits = M.fit_many(times, y, [(cps, sps)])
        key_vals = {k: pdf[k].iloc[0] for k in keys}
        return pd.DataFrame([_model_record(key_vals, times, lay, y_scale, fits[0])])

    return spread_groups(rows, keys).groupBy(*keys).applyInPandas(fit_group, schema)


def _seasonal_expr(td: str) -> str:
    """SQL summing the seasonal weights times their Fourier terms at day number ``td``.

    Weight ``j`` is the sine (even ``j``) or cosine (odd ``j``) of order
    ``j div 2 + 1``: weekly weights first, then yearly ones.
    """
    nw = 2 * M.WEEKLY_ORDER
    off = f"CASE WHEN weekly THEN {nw} ELSE 0 END"

    def term(period: float, idx: str) -> str:
        arg = f"2 * pi() * (({idx}) div 2 + 1) * {td} / {period}"
        return f"CASE WHEN ({idx}) % 2 = 0 THEN sin({arg}) ELSE cos({arg}) END"

    return ("aggregate(transform(seasonal, (w, j) -> w * "
            f"CASE WHEN weekly AND j < {nw} THEN {term(M.WEEKLY_PERIOD, 'j')} "
            f"ELSE {term(M.YEARLY_PERIOD, f'j - {off}')} END), 0D, (acc, x) -> acc + x)")


def predict_forecast(models: DataFrame, times: DataFrame, series: DataFrame | None = None,
                     keys: Sequence[str] = ("symbol",), band_z: float = M.BAND_Z) -> DataFrame:
    """``yhat`` and an 80% band for every (key, ds) of ``times``, evaluated in Spark.

    The band's variance is the noise variance plus, past the history's end,
    the trend's: ``2 * lambda^2 * S * h^3 / 3`` for ``S`` changepoints of mean
    absolute size ``lambda`` and a scaled distance ``h`` past the end, so it
    never narrows as the horizon grows.  ``y`` is the actual value from
    ``series`` where given, else that of ``times`` if it has one.
    """
    keys = list(keys)
    own_y = F.col("y") if series is None and "y" in times.columns else F.lit(None).cast("double").alias("y")
    # What a lambda or several expressions use is computed once: per model, or per row.
    lam = "CASE WHEN size(deltas) > 0 THEN aggregate(deltas, 0D, (a, x) -> a + abs(x)) / size(deltas) ELSE 0D END"
    joined = times.select(*keys, "ds", own_y).join(models.withColumn("_lam", F.expr(lam)), keys).withColumns({
        "_t": F.expr("(unix_micros(ds) / 1e6 - t0) / span"), "_td": F.expr("unix_micros(ds) / 1e6 / 86400")})
    trend = ("(m + k * _t + aggregate(zip_with(deltas, cp_t, (d, s) -> d * greatest(_t - s, 0D)), 0D, "
             "(acc, x) -> acc + x))")
    h = "greatest(_t - 1D, 0D)"
    var = f"(sigma * sigma + 2D * _lam * _lam * size(deltas) * pow({h}, 3) / 3D)"
    out = joined.select(
        *keys, "ds", "y",
        (F.expr(f"({trend} + {_seasonal_expr('_td')}) * y_scale")).alias("yhat"),
        (F.expr(f"sqrt({var}) * y_scale") * F.lit(band_z)).alias("_half"))
    out = out.select(*keys, "ds", "y", "yhat", (F.col("yhat") - F.col("_half")).alias("yhat_lower"),
                     (F.col("yhat") + F.col("_half")).alias("yhat_upper"))
    if series is not None:
        actual = series.where(F.col("y").isNotNull()).select(*keys, "ds", "y")
        out = out.drop("y").join(actual, [*keys, "ds"], "left")
    return out.select(*keys, "ds", "y", "yhat", "yhat_lower", "yhat_upper")


# ---------------------------------------------------------------- backtests

def _fold_numbers(train: DataFrame, keys: Sequence[str], initial_days: int, period_days: int, horizon_days: int) -> DataFrame:
    """Folds per series, numbered from the newest (0), with the series' last time ``_max``
    and the number of groups ``_tasks`` that share them."""
    b = train.groupBy(*keys).agg(F.min("ds").alias("_min"), F.max("ds").alias("_max"))
    span = (F.unix_seconds(F.col("_max")) - F.unix_seconds(F.col("_min"))
            - F.lit((horizon_days + initial_days) * SECONDS_PER_DAY))
    k_max = F.floor(span / F.lit(period_days * SECONDS_PER_DAY))
    steps = F.when(k_max >= 0, F.sequence(F.lit(0), k_max.cast("int"))).otherwise(F.array().cast("array<int>"))
    tasks = F.least(F.lit(FOLD_TASKS), F.ceil((k_max + 1) / F.lit(FOLDS_PER_TASK)).cast("int"))
    return b.select(*keys, "_max", tasks.alias("_tasks"), F.explode(steps).alias("_k"))


def cutoffs(train: DataFrame, keys: Sequence[str] = ("symbol",), initial_days: int = INITIAL_DAYS,
            period_days: int = PERIOD_DAYS, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Cutoffs per series: from ``max(ds) - horizon`` back in ``period`` steps while
    at least ``min(ds) + initial``.  Series with none get no rows."""
    return _fold_numbers(train, keys, initial_days, period_days, horizon_days).select(
        *keys, (F.col("_max") - F.make_dt_interval(F.lit(horizon_days) + F.col("_k") * F.lit(period_days)))
        .alias("cutoff"))


def series_without_folds(train: DataFrame, keys: Sequence[str] = ("symbol",), **kw) -> DataFrame:
    """Series too short for any backtest fold (reported, and tuned with defaults)."""
    return train.select(*keys).distinct().join(cutoffs(train, keys, **kw).select(*keys).distinct(),
                                               list(keys), "left_anti")


def fold_tests(train: DataFrame, keys: Sequence[str] = ("symbol",), horizon_days: int = HORIZON_DAYS, **kw) -> DataFrame:
    """Test rows of every fold: (keys, cutoff, ds, y) with ``cutoff < ds <= cutoff + horizon``."""
    cuts = cutoffs(train, keys, horizon_days=horizon_days, **kw)
    end = F.col("cutoff") + F.make_dt_interval(F.lit(horizon_days))
    rows = train.where(F.col("y").isNotNull()).select(*keys, "ds", "y")
    return rows.join(cuts, list(keys)).where((F.col("ds") > F.col("cutoff")) & (F.col("ds") <= end)).select(
        *keys, "cutoff", "ds", "y")


def _per_fold(train: DataFrame, keys: Sequence[str],
              run: Callable[[pd.DataFrame, np.ndarray, np.ndarray, list[tuple[pd.Timestamp, int, int]]], pd.DataFrame],
              schema: T.StructType, initial_days: int = INITIAL_DAYS, period_days: int = PERIOD_DAYS,
              horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """What ``run`` returns for every group of folds with training and test rows.

    It gets the series' rows in time order, their times and values, and for each fold its
    cutoff and the positions where its test rows start (after the training rows) and end.
    A series is sent to at most ``FOLD_TASKS`` groups, which cut their folds out of it, so
    the rows sent grow with its length and not with its square.
    """
    keys = list(keys)
    steps = _fold_numbers(train, keys, initial_days, period_days, horizon_days)
    tasks = steps.groupBy(*keys, "_tasks", F.pmod("_k", "_tasks").alias("_task")).agg(
        F.max("_k").alias("_last"), F.first("_max").alias("_max"))
    rows = train.where(F.col("y").isNotNull()).select(*keys, "ds", "y").join(tasks, keys)

    def cut(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("ds", kind="mergesort")
        first = group.iloc[0]
        steps = np.arange(first["_task"], first["_last"] + 1, first["_tasks"])
        cutoffs = first["_max"] - pd.to_timedelta(horizon_days + steps * period_days, unit="D")
        starts = group["ds"].searchsorted(cutoffs, side="right")
        ends = group["ds"].searchsorted(cutoffs + pd.Timedelta(days=horizon_days), side="right")
        folds = [(cutoff, int(n), int(end)) for cutoff, n, end in zip(cutoffs, starts, ends) if 0 < n < end]
        if not folds:
            return pd.DataFrame(columns=schema.names)
        return run(group, _seconds(group["ds"]), group["y"].to_numpy(dtype=float), folds)[schema.names]

    return spread_groups(rows, [*keys, "_task"]).groupBy(*keys, "_task").applyInPandas(cut, schema)


def backtest(train: DataFrame, keys: Sequence[str] = ("symbol",),
             changepoint_prior_scale: float = M.DEFAULT_CHANGEPOINT_PRIOR,
             seasonality_prior_scale: float = M.DEFAULT_SEASONALITY_PRIOR, **fold_kw) -> DataFrame:
    """Rolling-origin validation: (keys, cutoff, ds, y, yhat) for every fold's test rows."""
    schema = T.StructType([train.schema[k] for k in keys] + [
        T.StructField("cutoff", T.TimestampType()), T.StructField("ds", T.TimestampType()),
        T.StructField("y", T.DoubleType()), T.StructField("yhat", T.DoubleType())])
    priors = [(changepoint_prior_scale, seasonality_prior_scale)]

    def run(group: pd.DataFrame, times: np.ndarray, values: np.ndarray, folds: list) -> pd.DataFrame:
        out = []
        for cutoff, n, end in folds:
            lay, y_scale, fits = M.fit_many(times[:n], values[:n], priors)
            out.append(group.iloc[n:end].assign(cutoff=cutoff, yhat=M.predict(times[n:end], lay, y_scale, fits[0])))
        return pd.concat(out)

    return _per_fold(train, keys, run, schema, **fold_kw)


def horizon_sums(folds: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per key and whole-day horizon: sum and count of absolute percentage errors
    (rows with ``y = 0`` are left out)."""
    horizon = F.floor((F.unix_seconds(F.col("ds")) - F.unix_seconds(F.col("cutoff"))) / F.lit(SECONDS_PER_DAY))
    ape = F.abs(F.col("y") - F.col("yhat")) / F.abs(F.col("y"))
    return (folds.where((F.col("y") != 0) & F.col("yhat").isNotNull())
            .groupBy(*keys, horizon.cast("int").alias("horizon"))
            .agg(F.sum(ape).alias("err_sum"), F.count(F.lit(1)).alias("err_n")))


def _rolling(errors: np.ndarray, counts: np.ndarray, rolling_window: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the horizons that ``rolling_mape`` keeps and their MAPE, from the
    horizons' error sums (one column per forecast) and row counts.

    With running totals of rows, the earliest horizon used by another is the first whose
    total exceeds that one's by less than the window.
    """
    rows, total = counts.cumsum(), errors.cumsum(axis=0)
    w = max(1, int(np.floor(rows[-1] * rolling_window)))
    kept = np.flatnonzero(rows >= w)
    first = np.searchsorted(rows, rows[kept] - w, side="right")
    excess = (rows[kept] - rows[first] + counts[first] - w)[:, None]
    return kept, (total[kept] - (total[first] - errors[first]) - excess * errors[first] / counts[first][:, None]) / w


def rolling_mape(sums: DataFrame, keys: Sequence[str] = ("symbol",), rolling_window: float = ROLLING_WINDOW) -> DataFrame:
    """MAPE by horizon over a trailing window of ``w = max(1, floor(window x rows))`` rows.

    For horizon ``h`` the window takes ``h``'s rows and then earlier horizons'
    until ``w`` rows are covered; the earliest horizon used enters at its mean
    error for the part needed.  Horizons with fewer than ``w`` rows up to them
    are dropped.  ``loss`` is the mean of the kept horizons' MAPE.

    A group holds the per-horizon sums of one series: one row per horizon day, so it
    is bounded by the backtest horizon.
    """
    keys = list(keys)
    schema = T.StructType([sums.schema[k] for k in [*keys, "horizon"]] + [
        T.StructField("mape", T.DoubleType()), T.StructField("loss", T.DoubleType())])

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("horizon")
        kept, mape = _rolling(group["err_sum"].to_numpy()[:, None], group["err_n"].to_numpy(), rolling_window)
        return group.select([*keys, "horizon"]).take(kept).append_column("mape", pa.array(mape[:, 0])).append_column(
            "loss", pa.array(np.full(len(kept), mape.mean())))

    return sums.select(*keys, "horizon", "err_sum", "err_n").groupBy(*keys).applyInArrow(run, schema)


def forecast_error(folds: DataFrame, keys: Sequence[str] = ("symbol",),
                   rolling_window: float = ROLLING_WINDOW) -> DataFrame:
    """Rolling MAPE by horizon, and its mean as the loss, from backtest rows
    (keys, cutoff, ds, y, yhat)."""
    return rolling_mape(horizon_sums(folds, keys), keys, rolling_window)


# ------------------------------------------------------------------- tuning

def candidate_priors(n_trials: int = N_TRIALS, seed: int = TRIAL_SEED) -> list[tuple[int, float, float]]:
    """Seeded random (trial, changepoint_prior_scale, seasonality_prior_scale) candidates.

    Independent uniform draws over the two ranges (random search, Bergstra and
    Bengio, 2012); trials are numbered from 1.
    """
    rng = np.random.default_rng(seed)
    cps = rng.uniform(*CHANGEPOINT_PRIOR_RANGE, size=n_trials)
    sps = rng.uniform(*SEASONALITY_PRIOR_RANGE, size=n_trials)
    return [(i + 1, float(cps[i]), float(sps[i])) for i in range(n_trials)]


def trial_horizon_sums(train: DataFrame, candidates: list[tuple[int, float, float]],
                       keys: Sequence[str] = ("symbol",), **fold_kw) -> DataFrame:
    """Per horizon, the error sums of all candidates (an array in their order) and the
    number of rows.  A series has one such row per horizon and group of its folds.

    Each fold fits every candidate on one shared Gram matrix.
    """
    keys = list(keys)
    schema = T.StructType([train.schema[k] for k in keys] + [
        T.StructField("horizon", T.IntegerType()), T.StructField("err_sum", T.ArrayType(T.DoubleType())),
        T.StructField("err_n", T.LongType())])
    priors = [(c, s) for _t, c, s in candidates]

    def run(group: pd.DataFrame, times: np.ndarray, values: np.ndarray, folds: list) -> pd.DataFrame:
        horizons, errors = [], []
        for cutoff, n, end in folds:
            scored = n + np.flatnonzero(values[n:end])
            if len(scored):
                lay, y_scale, coefficients = M.fit_coefficients(times[:n], values[:n], priors)
                at, y = times[scored], values[scored, None]
                errors.append(np.abs(y - M.design(at, lay) @ coefficients * y_scale) / np.abs(y))  # (rows, trials)
                horizons.append((at - cutoff.timestamp()) // SECONDS_PER_DAY)
        if not errors:
            return pd.DataFrame(columns=schema.names)
        # An error that isn't a number adds nothing to its sum.
        levels, sums, counts = _sum_by(np.concatenate(horizons), np.nan_to_num(np.concatenate(errors), posinf=np.inf))
        return pd.DataFrame({**{k: group[k].iloc[0] for k in keys}, "horizon": levels.astype(np.int32),
                             "err_sum": list(sums), "err_n": counts})

    return _per_fold(train, keys, run, schema, **fold_kw)


def _sum_by(labels: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct labels in order, the sum of each one's rows and their number."""
    order = labels.argsort(kind="stable")
    levels, first, counts = np.unique(labels[order], return_index=True, return_counts=True)
    return levels, np.add.reduceat(rows[order], first, axis=0), counts


def trial_losses(sums: DataFrame, candidates: list[tuple[int, float, float]], keys: Sequence[str] = ("symbol",),
                 rolling_window: float = ROLLING_WINDOW) -> DataFrame:
    """(keys, trial, loss): the loss of ``rolling_mape`` for every candidate, from ``trial_horizon_sums``."""
    keys = list(keys)
    schema = T.StructType([sums.schema[k] for k in keys] + [
        T.StructField("trial", T.IntegerType()), T.StructField("loss", T.DoubleType())])
    trials = [t for t, _c, _s in candidates]

    def run(group: pd.DataFrame) -> pd.DataFrame:
        _, both, _ = _sum_by(group["horizon"].to_numpy(), np.column_stack([np.stack(group["err_sum"]), group["err_n"]]))
        mape = _rolling(both[:, :-1], both[:, -1].astype(np.int64), rolling_window)[1]
        return pd.DataFrame({**{k: group[k].iloc[0] for k in keys}, "trial": trials, "loss": mape.mean(axis=0)})

    return spread_groups(sums, keys).groupBy(*keys).applyInPandas(run, schema)


def tune_forecast(train: DataFrame, keys: Sequence[str] = ("symbol",), n_trials: int = N_TRIALS,
                  seed: int = TRIAL_SEED, **fold_kw) -> DataFrame:
    """Every trial's loss per series and the chosen one (lowest loss, ties to the
    smaller trial).  A series that no fold can score (too short, no rows to test or
    only zeros) gets trial 0 with the default scales, a null loss and ``chosen`` true."""
    keys = list(keys)
    cands = candidate_priors(n_trials, seed)
    spark = train.sparkSession
    cand_df = spark.createDataFrame(cands, "trial int, changepoint_prior_scale double, seasonality_prior_scale double")
    sums = trial_horizon_sums(train, cands, keys, **fold_kw)
    # Dealt by series, so that the choice of a trial and the fits after it stay spread over all cores.
    losses = spread_groups(trial_losses(sums, cands, keys), keys).join(F.broadcast(cand_df), "trial")
    best = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("loss").asc_nulls_last(), "trial"))
    tried = losses.withColumn("chosen", best == 1)
    default = {"trial": F.lit(0), "changepoint_prior_scale": F.lit(M.DEFAULT_CHANGEPOINT_PRIOR),
               "seasonality_prior_scale": F.lit(M.DEFAULT_SEASONALITY_PRIOR), "chosen": F.lit(True)}
    return train.select(*keys).distinct().join(tried, keys, "left").select(
        *keys, *[F.coalesce(c, default[c]).alias(c) if c in default else F.col(c)
                 for c in ("trial", "changepoint_prior_scale", "seasonality_prior_scale", "loss", "chosen")])


def chosen_priors(tuning: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    return tuning.where("chosen").select(*keys, "changepoint_prior_scale", "seasonality_prior_scale")


# ------------------------------------------------------------ linear trend

def linear_trend_fit(series: DataFrame, times: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Least-squares line ``y = a + b*t`` per series (t in days since the first
    ds), evaluated on every time of ``times``; a one-row series gets ``b = 0``."""
    keys = list(keys)
    hist = series.where(F.col("y").isNotNull())
    first = hist.groupBy(*keys).agg(F.min("ds").alias("_t0"))
    tdays = (F.unix_micros(F.col("ds")) - F.unix_micros(F.col("_t0"))) / F.lit(SECONDS_PER_DAY * 1_000_000)
    coef = (hist.join(first, keys).withColumn("_t", tdays)
            .groupBy(*keys, "_t0").agg(F.coalesce(F.regr_slope("y", "_t"), F.lit(0.0)).alias("_b"),
                                       F.avg("y").alias("_ybar"), F.avg("_t").alias("_tbar")))
    coef = coef.withColumn("_a", F.col("_ybar") - F.col("_b") * F.col("_tbar"))
    out = (times.select(*keys, "ds").join(coef, keys).withColumn("_t", tdays)
           .withColumn("yhat", F.col("_a") + F.col("_b") * F.col("_t")))
    out = out.join(hist.select(*keys, "ds", "y"), [*keys, "ds"], "left")
    return out.select(*keys, "ds", "y", "yhat")
