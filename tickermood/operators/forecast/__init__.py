"""Forecasting for many series at once: an additive trend-plus-seasonality model
(piecewise-linear trend with changepoints, Fourier seasonality, Laplace and
normal priors) fitted per series or per backtest fold inside ``applyInPandas``,
with prediction, folds, error metrics and tuning as Spark operations."""
