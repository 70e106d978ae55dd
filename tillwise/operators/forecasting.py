"""Forecasting and backtesting for multiple time series.

A forecast table has the series keys, ``origin`` (the last period of training data), ``period``,
the 1-based horizon step ``h`` and the forecast ``yhat``.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arrays import differences, sorted_quantile
from tillwise.functions.calendar import Calendar
from tillwise.functions.fitting import best_smoothing_weights
from tillwise.functions.forecasters import (
    Forecaster,
    naive,
    no_forecast,
    seasonal_naive,
    trend_seasonal,
)
from tillwise.functions.measures import safe_divide
from tillwise.operators.joins import join_groups, lookup
from tillwise.operators.series import Series
from tillwise.workspace import materialize

BASELINE_MODELS = {
    "naive": naive,
    "seasonal_naive": seasonal_naive,
    "trend_seasonal": trend_seasonal,
}
SMOOTHING_GRID = (0.1, 0.3, 0.5, 0.7, 0.9)


def forecast_features(
    series: Series, lags: Sequence[int], window_sizes: Sequence[int]
) -> DataFrame:
    """Add ``lag_<n>``, ``mean_<n>``, ``season_sin`` and ``season_cos`` to the rows of a series.

    Lags and means use only earlier values to avoid leakage, and are null without enough history.
    """
    features = {f"lag_{n}": F.lag("y", n).over(series.in_time) for n in lags}
    for n in window_sizes:
        rolling_sum = F.sum("y").over(series.in_time.rowsBetween(-n, -1))
        features[f"mean_{n}"] = F.when(F.col("t") >= n, rolling_sum.cast("double") / n)
    season_length = series.calendar.grain.season
    angle = F.col("t") % season_length * (2 * math.pi / season_length)
    features |= {"season_sin": F.sin(angle), "season_cos": F.cos(angle)}
    return series.rows().withColumns(features)


def time_splits(
    series: Series, origin_offsets: Sequence[int], horizon: int
) -> DataFrame:
    """Label rows up to each ``origin`` as ``train`` and the next ``horizon`` periods as ``test``.

    ``origin_offsets`` count back from the last period. Origins before the first period are skipped.
    """
    calendar = series.calendar
    t = F.col("t")
    origin = F.col("origin")
    origins = [
        calendar.origin(offset)
        for offset in origin_offsets
        if calendar.origin(offset) >= 0
    ]
    return (
        series.rows()
        .withColumn("origin", F.explode(F.lit(origins).cast("array<int>")))
        .filter(t <= origin + horizon)
        .withColumn("split", F.when(t <= origin, "train").otherwise("test"))
        .withColumn("origin", calendar.period(origin))
    )


def forecast(
    series: Series, models: Mapping[str, Forecaster], horizon: int
) -> DataFrame:
    """Return a forecast table for the next ``horizon`` periods, with one forecast per ``model``."""
    calendar = series.calendar
    forecasts = [
        F.struct(
            F.lit(name).alias("model"),
            _apply_model(model, calendar, horizon).alias("forecasts"),
        )
        for name, model in models.items()
    ]
    per_model = series.histories().select(*series.keys, F.inline(F.array(*forecasts)))
    return _explode_forecasts(per_model, calendar)


def error_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Score ``yhat`` against ``y``: ``n``, ``mae``, ``rmse``, ``bias``, ``wape`` and ``mape``.

    Rows with an actual value of 0 are excluded from ``mape`` and counted in ``mape_skipped``.
    """
    difference = F.col("yhat") - F.col("y")
    abs_actual = F.abs("y")
    error = difference.cast("double")
    is_scored = difference.isNotNull()
    return predictions.groupBy(*by).agg(
        F.count(error).alias("n"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
        safe_divide(F.sum(F.abs(error)), F.sum(F.when(is_scored, abs_actual))).alias(
            "wape"
        ),
        F.avg(safe_divide(F.abs(error), abs_actual)).alias("mape"),
        F.count_if(is_scored & (abs_actual == 0)).alias("mape_skipped"),
    )


def mark_best(scores: DataFrame, keys: Sequence[str], decimals: int = 6) -> DataFrame:
    """Add ``is_best``, flagging the model with the lowest ``rmse`` per key; null if unscored.

    Errors are rounded to ``decimals`` places so that floating-point noise does not affect the
    ranking. Ties are broken by model name in ascending order.
    """
    sort_order = F.round("rmse", decimals).asc_nulls_last(), F.asc("model")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_order))
    return scores.withColumn("is_best", F.when(F.col("rmse").isNotNull(), rank == 1))


def backtest(
    series: Series,
    models: Mapping[str, Forecaster],
    origin_offsets: Sequence[int],
    horizon: int,
) -> DataFrame:
    """Run a rolling-origin backtest and score each model across all origins.

    ``origin_offsets`` count back from the last period, and each fit uses only data up to its
    origin. To compare models on the same periods, none is scored unless every origin has at least
    two seasons of history.
    """
    calendar = series.calendar
    season_length = series.calendar.grain.season
    train_sizes = [max(calendar.length - offset, 0) for offset in origin_offsets]
    folds = []
    for (name, model), train_size in product(models.items(), train_sizes):
        if min(train_sizes) >= 2 * season_length:
            forecasts = model(
                F.slice("history", 1, train_size), train_size, season_length, horizon
            )
        else:
            forecasts = no_forecast(horizon)
        actuals = F.slice("history", train_size + 1, horizon)
        steps = F.arrays_zip(forecasts.alias("yhat"), actuals.alias("y"))
        folds.append(F.struct(F.lit(name).alias("model"), steps.alias("steps")))
    per_fold = series.histories().select(*series.keys, F.inline(F.array(*folds)))
    predictions = per_fold.select(*series.keys, "model", F.inline("steps"))
    return error_metrics(predictions, [*series.keys, "model"])


def forecast_with_selected_models(
    series: Series,
    selected_models: DataFrame,
    models: Mapping[str, Forecaster],
    horizon: int,
) -> DataFrame:
    """Forecast each series with its ``model`` from ``selected_models`` (one row per series)."""
    calendar = series.calendar
    model_cases = [
        F.when(F.col("model") == n, _apply_model(m, calendar, horizon))
        for n, m in models.items()
    ]
    joined = join_groups(series.histories(), selected_models, series.keys)
    forecasts = joined.withColumn(
        "forecasts", F.coalesce(*model_cases, no_forecast(horizon))
    )
    return _explode_forecasts(forecasts.drop("history"), calendar)


def naive_intervals(
    series: Series, horizon: int, confidence: float = 0.8, min_errors: int = 12
) -> DataFrame:
    """Return naive forecasts with empirical prediction intervals, ``yhat_low`` to ``yhat_high``.

    ``n`` counts past errors at the same horizon step. The bounds are null if ``n < min_errors``.
    """
    calendar = series.calendar
    history = F.col("history")
    tail_prob = (1 - confidence) / 2
    forecasts = series.histories().withColumn(
        "forecasts", _apply_model(naive, calendar, horizon)
    )
    errors = F.sort_array(differences(history, F.col("h").cast("int")))
    steps = _explode_forecasts(forecasts, calendar).withColumn("errors", errors)

    def compute_bound(quantile: float) -> Column:
        bound = F.col("yhat") + sorted_quantile(F.col("errors"), quantile)
        return F.when(F.size("errors") >= min_errors, bound)

    error_count = F.size("errors").cast("bigint")
    intervals = steps.withColumns(
        {
            "n": error_count,
            "yhat_low": compute_bound(tail_prob),
            "yhat_high": compute_bound(1 - tail_prob),
        }
    )
    return intervals.drop("history", "errors")


def allocate_top_down(
    forecasts: DataFrame, weights: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Allocate each group's forecast to its members in proportion to their positive ``weight``.

    Adds each member's ``share``, ``group_yhat`` and allocated ``yhat`` per ``period`` and ``h``.
    """
    members = weights.filter(F.col("weight") > 0)
    totals = members.groupBy(*keys).agg(F.sum("weight").alias("_total"))
    step = F.struct("period", "h", F.col("yhat").alias("group_yhat"))
    group_forecasts = forecasts.groupBy(*keys).agg(F.collect_list(step).alias("_steps"))
    per_group = materialize(join_groups(group_forecasts, totals, keys))
    return (
        lookup(members, per_group, keys, match_nulls=True)
        .withColumn("share", safe_divide("weight", "_total"))
        .select(*weights.columns, "share", F.inline("_steps"))
        .withColumn("yhat", F.col("share") * F.col("group_yhat"))
    )


def tune_holt_winters(
    series: Series, grid: Sequence[float] = SMOOTHING_GRID
) -> DataFrame:
    """Grid search ``alpha``, ``beta`` and ``gamma`` per series to minimize one-step ``sse``."""
    calendar = series.calendar
    candidates = list(product(grid, repeat=3))
    history = F.col("history")
    season_length = calendar.grain.season
    best_params = best_smoothing_weights(
        history, calendar.length, season_length, candidates
    )
    return (
        series.histories()
        .withColumn("best", best_params)
        .select(*series.keys, "best.*")
    )


def _apply_model(model: Forecaster, calendar: Calendar, horizon: int) -> Column:
    return model(F.col("history"), calendar.length, calendar.grain.season, horizon)


def _explode_forecasts(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode ``forecasts`` into one row per step. An empty calendar (no origin) yields no rows."""
    other_cols = [name for name in df.columns if name != "forecasts"]
    steps = df.select(*other_cols, F.posexplode("forecasts").alias("_step", "yhat"))
    return steps.filter(F.lit(calendar.length > 0)).select(
        *other_cols,
        F.lit(calendar.first_day(calendar.origin())).alias("origin"),
        calendar.period(F.col("_step") + calendar.length).alias("period"),
        (F.col("_step") + 1).cast("bigint").alias("h"),
        "yhat",
    )
