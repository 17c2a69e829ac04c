"""The price forecast job: tune, refit and predict every symbol at once.

Per symbol the series is ``ds = close_time``, ``y = close`` (null closes
dropped).  Tuning scores seeded random prior scales on the first 80% of rows
with rolling-origin backtests; the chosen scales are refit on all rows, and the
model predicts every history time plus a number of daily steps, with an 80%
band.  Series too short for a backtest fold use the default scales.  They are
reported, and so are series whose fit did not converge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.functions.time import with_year_month
from tickermood.operators.forecast import model as M
from tickermood.operators.forecast import spark_ops as FO
from tickermood.session import settled

KEYS = ("symbol",)


def price_series(candles: DataFrame) -> DataFrame:
    """Daily closes per symbol with null closes dropped.

    The series is small (one row per symbol and day) and feeds several
    branches, so it is computed once.
    """
    return settled(FO.prepare_series(candles).where(F.col("y").isNotNull()))


def training_rows(series: DataFrame, ratio: float = FO.TRAIN_RATIO) -> DataFrame:
    """The first 80% of each daily series (one row per day)."""
    return (FO.chronological_split(series, ratio, KEYS)
            .where(F.col("split") == "train").drop("split"))


def fit_tuned(series: DataFrame, tuning: DataFrame) -> DataFrame:
    """Models of the series under the prior scales that tuning chose (default ones without any)."""
    with_priors = (series.join(FO.chosen_priors(tuning, KEYS), list(KEYS), "left")
                   .withColumn("changepoint_prior_scale",
                               F.coalesce("changepoint_prior_scale", F.lit(M.DEFAULT_CHANGEPOINT_PRIOR)))
                   .withColumn("seasonality_prior_scale",
                               F.coalesce("seasonality_prior_scale", F.lit(M.DEFAULT_SEASONALITY_PRIOR))))
    return FO.fit_forecast(with_priors, KEYS, "changepoint_prior_scale", "seasonality_prior_scale")


def forecast_accuracy(series: DataFrame, n_trials: int = FO.N_TRIALS, seed: int = FO.TRIAL_SEED) -> DataFrame:
    """How far each symbol's tuned forecast is off on the last fifth of its series, which
    neither tuning nor the fit has seen, beside the error of repeating the last known close.

    Errors are mean absolute percentage errors as fractions, over test rows whose ``y`` isn't
    0.  They are null for a symbol without training rows or without such test rows.
    """
    split = FO.chronological_split(series, keys=KEYS)
    train, is_train = split.where("split = 'train'").drop("split"), F.col("split") == "train"
    sizes = split.groupBy(*KEYS).agg(
        F.count_if(is_train).alias("n_train"), F.count_if(~is_train & (F.col("y") != 0)).alias("n_scored"),
        F.max_by("y", F.when(is_train, F.col("ds"))).alias("last_y"))
    predicted = FO.predict_forecast(fit_tuned(train, FO.tune_forecast(train, KEYS, n_trials, seed)),
                                    split.where(~is_train & (F.col("y") != 0)), keys=KEYS)
    errors = predicted.join(sizes.select(*KEYS, "last_y"), list(KEYS)).groupBy(*KEYS).agg(
        F.avg(F.abs(F.col("y") - F.col("yhat")) / F.abs("y")).alias("mape"),
        F.avg(F.abs(F.col("y") - F.col("last_y")) / F.abs("y")).alias("naive_mape"))
    return sizes.join(errors, list(KEYS), "left").select(*KEYS, "n_train", "n_scored", "mape", "naive_mape")


def forecast_prices(candles: DataFrame, periods: int | None = None, n_trials: int = FO.N_TRIALS,
                    seed: int = FO.TRIAL_SEED) -> tuple[DataFrame, DataFrame]:
    """(forecast table, remarks on series).

    A remark has the ``symbol`` and the ``remark``: ``too short to tune``, or ``not
    converged`` for a fit that stopped before it met its tolerance.

    ``periods`` is the number of daily steps past each series' history; by
    default the test split's length plus three.
    """
    series = price_series(candles)
    train = training_rows(series)
    models = settled(fit_tuned(series, FO.tune_forecast(train, KEYS, n_trials, seed)))
    times = FO.future_frame(series, KEYS, periods)
    forecast = with_year_month(FO.predict_forecast(models, times, series, KEYS), "ds")
    folded = FO.cutoffs(train, KEYS).select(*KEYS).distinct()
    short = series.select(*KEYS).distinct().join(folded, list(KEYS), "left_anti")
    remarks = short.withColumn("remark", F.lit("too short to tune")).unionByName(
        models.where("not converged").select(*KEYS, F.lit("not converged").alias("remark")))
    return forecast, remarks


def split_history_future(forecast: DataFrame) -> DataFrame:
    """Label rows with ``y`` as history (actuals only) and the rest as future
    (predictions and band only)."""
    hist = F.col("y").isNotNull()
    return forecast.select(
        "symbol", "ds", F.when(hist, F.lit("history")).otherwise(F.lit("future")).alias("part"),
        F.when(hist, F.col("y")).alias("y"),
        *[F.when(~hist, F.col(c)).alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")])
