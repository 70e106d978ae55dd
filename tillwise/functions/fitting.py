"""Pandas UDFs for per-series models that Spark's built-in functions cannot express.

Each Arrow batch becomes a NumPy matrix with one row per series. Fitting is vectorized across
series, so loops iterate only over periods or search steps.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.forecasters import Forecaster, no_forecast

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SmoothingWeights = tuple[float, float, float]

# Enough iterations to narrow any slope interval to double precision.
_BISECTION_STEPS = 80

# L2 penalty, in units sold. Shrinks coefficients towards zero to avoid overfitting sparse sales.
_RIDGE_PENALTY = 10.0
_NEWTON_STEPS = 12
_DAYS_PER_YEAR = 365.25
_YEARLY_HARMONICS = 3


def _fit_holt_winters(
    values: np.ndarray, season: int, weights: SmoothingWeights
) -> tuple[np.ndarray, ...]:
    """Return the final level, slope, seasonal terms and one-step-ahead SSE for each series."""
    alpha, beta, gamma = weights
    level = values[:, :season].mean(axis=1)
    slope = (values[:, season : 2 * season].mean(axis=1) - level) / season
    seasonal = values[:, :season] - level[:, None]
    sse = np.zeros(len(values))
    for t in range(season, values.shape[1]):
        y = values[:, t]
        seasonal_term = seasonal[:, t % season]
        sse += (y - level - slope - seasonal_term) ** 2
        prev_level = level
        level = alpha * (y - seasonal_term) + (1 - alpha) * (level + slope)
        slope = beta * (level - prev_level) + (1 - beta) * slope
        seasonal[:, t % season] = gamma * (y - level) + (1 - gamma) * seasonal_term
    return level, slope, seasonal, sse


def _forecast_holt_winters(
    values: np.ndarray, season: int, weights: SmoothingWeights, horizon: int
) -> np.ndarray:
    """Forecast each series with Holt-Winters. Each weight is a scalar or a per-series array."""
    level, slope, seasonal, _ = _fit_holt_winters(values, season, weights)
    steps = np.arange(1, horizon + 1)
    trend = level[:, None] + slope[:, None] * steps
    return trend + seasonal[:, (values.shape[1] - 1 + steps) % season]


def _grid_search_weights(
    values: np.ndarray, season: int, candidates: Sequence[SmoothingWeights]
) -> pd.DataFrame:
    values = np.asfortranarray(values)
    errors = np.stack(
        [_fit_holt_winters(values, season, weights)[-1] for weights in candidates]
    )
    best_weights = np.array(candidates, dtype=float)[errors.argmin(axis=0)]
    return pd.DataFrame(best_weights, columns=["alpha", "beta", "gamma"]).assign(
        sse=errors.min(axis=0)
    )


def holt_winters(
    alpha: float = 0.3, beta: float = 0.1, gamma: float = 0.2
) -> Forecaster:
    """Build an additive Holt-Winters forecaster with the given level, slope and seasonal weights.

    The level and seasonal terms are initialized from the first season's mean and deviations. The
    initial slope is estimated from the means of the first two seasons.
    """

    def forecaster(history: Column, length: int, season: int, horizon: int) -> Column:
        if length < 2 * season:
            return no_forecast(horizon)

        @F.pandas_udf("array<double>")
        def forecast_udf(batch: pd.Series) -> pd.Series:
            return pd.Series(
                list(
                    _forecast_holt_winters(
                        np.stack(batch), season, (alpha, beta, gamma), horizon
                    )
                )
            )

        return forecast_udf(history)

    return forecaster


def best_smoothing_weights(
    history: Column, length: int, season: int, candidates: Sequence[SmoothingWeights]
) -> Column:
    """Return the candidate ``alpha, beta, gamma`` with the lowest one-step-ahead ``sse``."""
    schema = "struct<alpha:double,beta:double,gamma:double,sse:double>"
    if length < 2 * season:
        return F.lit(None).cast(schema)

    @F.pandas_udf(schema)
    def grid_search_udf(batch: pd.Series) -> pd.DataFrame:
        return _grid_search_weights(np.stack(batch), season, candidates)

    return grid_search_udf(history)


def tuned_holt_winters(
    history: Column, season: int, horizon: int, candidates: Sequence[SmoothingWeights]
) -> Column:
    """Return the best ``alpha, beta, gamma`` and their ``forecasts``.

    Requires at least two seasons of history.
    """

    @F.pandas_udf(
        "struct<alpha:double,beta:double,gamma:double,forecasts:array<double>>"
    )
    def tune_udf(batch: pd.Series) -> pd.DataFrame:
        values = np.stack(batch)
        best_weights = _grid_search_weights(values, season, candidates).drop(
            columns="sse"
        )
        return best_weights.assign(
            forecasts=list(
                _forecast_holt_winters(
                    values, season, best_weights.to_numpy().T, horizon
                )
            )
        )

    return tune_udf(history)


def fit_lad_regression(history: Column, length: int) -> Column:
    """Fit a least absolute deviations line, returning ``slope``, ``intercept`` and ``abs_error``.

    For a fixed slope, the optimal intercept is the median residual, and the resulting loss is
    convex in the slope. Increasing the slope reduces the loss while the upper half of the residuals
    has a larger sum of time indexes than the lower half. Bisecting on that test finds the minimum.
    """
    schema = "struct<slope:double,intercept:double,abs_error:double>"
    if length < 2:
        return F.lit(None).cast(schema)

    @F.pandas_udf(schema)
    def fit_udf(batch: pd.Series) -> pd.DataFrame:
        values = np.stack(batch)
        t = np.arange(length)
        half = length // 2
        low = np.diff(values).min(axis=1)
        high = np.diff(values).max(axis=1)
        for _ in range(_BISECTION_STEPS):
            slope = (low + high) / 2
            residual_order = np.argsort(values - slope[:, None] * t, axis=1)
            slope_too_low = residual_order[:, -half:].sum(axis=1) > residual_order[
                :, :half
            ].sum(axis=1)
            low = np.where(slope_too_low, slope, low)
            high = np.where(slope_too_low, high, slope)
        residuals = values - slope[:, None] * t
        intercept = np.median(residuals, axis=1)
        abs_error = np.abs(residuals - intercept[:, None]).sum(axis=1)
        return pd.DataFrame(
            {"slope": slope, "intercept": intercept, "abs_error": abs_error}
        )

    return fit_udf(history)


def daily_regression(
    is_promoted: Sequence[bool], half_life_days: int = 365
) -> Forecaster:
    """Build a daily Poisson forecaster with trend, weekday, yearly seasonality and promotion terms.

    ``is_promoted`` has one flag per day of the history and the horizon. Effects are multiplicative,
    and sample weights decay exponentially with age so that the fit tracks recent demand.
    """

    def forecaster(history: Column, length: int, season: int, horizon: int) -> Column:
        if length < 2 * _DAYS_PER_YEAR:
            return no_forecast(horizon)
        t = np.arange(length + horizon)
        years = (t - length) / _DAYS_PER_YEAR
        angles = 2 * np.pi * np.outer(years, np.arange(1, _YEARLY_HARMONICS + 1))
        weekday_dummies = np.eye(season)[t % season]
        design = np.column_stack(
            [weekday_dummies, years, np.sin(angles), np.cos(angles), is_promoted]
        )
        weights = 0.5 ** ((length - t[:length]) / half_life_days)

        @F.pandas_udf("array<double>")
        def forecast_udf(batch: pd.Series) -> pd.Series:
            counts = np.stack(batch).clip(min=0)
            baseline = np.average(counts, axis=1, weights=weights)[:, None]
            coefficients = _fit_poisson_coefficients(
                design[:length], counts, baseline, weights
            )
            return pd.Series(list(baseline * np.exp(coefficients @ design[length:].T)))

        return forecast_udf(history)

    return forecaster


def _fit_poisson_coefficients(
    design: np.ndarray, counts: np.ndarray, baseline: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit per-series log-scale coefficients relative to ``baseline`` using Newton's method."""
    num_features = design.shape[1]
    outer_products = (design[:, :, None] * design[:, None, :]).reshape(len(design), -1)
    coefficients = np.zeros((len(counts), num_features))
    for _ in range(_NEWTON_STEPS):
        expected = baseline * np.exp(coefficients @ design.T)
        gradient = (
            weights * (counts - expected)
        ) @ design - _RIDGE_PENALTY * coefficients
        hessian = ((weights * expected) @ outer_products).reshape(
            -1, num_features, num_features
        )
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(num_features), gradient[..., None]
        )[..., 0]
        coefficients += step / np.abs(step).max(axis=1, keepdims=True).clip(min=1)
    return coefficients
