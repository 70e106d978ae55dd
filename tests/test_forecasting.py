import random
from itertools import product

import numpy as np
import pytest

from tests.helpers import (
    SEASONAL_TREND_VALUES,
    row_counts,
    brand_histories,
    column,
    make_series,
)
from tillwise.functions.calendar import DAY, QUARTER
from tillwise.functions.fitting import daily_regression, holt_winters
from tillwise.functions.forecasters import (
    demand_rate,
    naive,
    seasonal_naive,
    trend_seasonal,
)
from tillwise.operators import forecasting
from tillwise.operators.promotions import promoted_days
from tillwise.plans import forecasts
from tillwise.plans.shop import Shop
from tillwise.sources.tables import read_table


def forecast(series, model, horizon):
    return column(forecasting.forecast(series, {"model": model}, horizon), "yhat", "h")


def one_step_squared_error(y, alpha, beta, gamma):
    level = sum(y[:12]) / 12
    trend = (sum(y[12:24]) / 12 - level) / 12
    seasonals = [v - level for v in y[:12]]
    sse = 0
    for value in y[12:]:
        seasonal = seasonals.pop(0)
        sse += (value - level - trend - seasonal) ** 2
        new_level = alpha * (value - seasonal) + (1 - alpha) * (level + trend)
        level, trend = new_level, beta * (new_level - level) + (1 - beta) * trend
        seasonals.append(gamma * (value - level) + (1 - gamma) * seasonal)
    return sse


@pytest.mark.parametrize(
    "model, expected",
    [
        (naive, [208] * 6),
        (seasonal_naive, [177, 191, 204, 208, 177, 191]),
        (trend_seasonal, [217, 231, 244, 248, 257, 271]),
    ],
)
def test_baseline_forecasts_for_linear_trend_with_seasonality(spark, model, expected):
    series = make_series(spark, {"a": SEASONAL_TREND_VALUES}, QUARTER)
    assert forecast(series, model, 6) == pytest.approx(expected)


def test_holt_winters_preserves_seasonal_phase(spark):
    series = make_series(spark, {"a": [10, 20, 30, 40] * 3 + [10]}, QUARTER)
    assert forecast(series, holt_winters(0.5, 0.4, 0.9), 5) == pytest.approx(
        [20, 30, 40, 10, 20]
    )


@pytest.mark.parametrize(
    "model", [trend_seasonal, holt_winters()], ids=["trend", "smoothing"]
)
def test_forecast_is_null_with_fewer_than_two_seasonal_cycles(spark, model):
    assert forecast(make_series(spark, {"a": range(23)}), model, 2) == [None, None]


def test_trend_seasonal_closed_form_matches_least_squares_fit(spark):
    rng = random.Random(3)
    y = [rng.uniform(-50, 900) for _ in range(31)]
    t = np.arange(31 + 14)
    design_matrix = np.column_stack([t, np.eye(12)[t % 12]])
    expected = design_matrix[31:] @ np.linalg.lstsq(design_matrix[:31], y)[0]
    assert forecast(make_series(spark, {"a": y}), trend_seasonal, 14) == pytest.approx(
        expected
    )


def test_features_do_not_leak_current_future_or_other_series_values(spark):
    def compute_features(values_by_key):
        features_df = forecasting.forecast_features(
            make_series(spark, values_by_key), [1, 12], [3, 12]
        )
        return row_counts(features_df.filter("key = 'a' AND t <= 15").drop("y"))

    assert compute_features({"a": range(20)}) == compute_features(
        {"a": [*range(15), *[-9] * 5], "b": [7] * 20}
    )


def test_percentage_errors_skip_zero_actuals(spark):
    df = spark.createDataFrame(
        [(100, 110), (200, 180), (0, 10), (9, None)], "y int, yhat int"
    )
    expected = 3, 40 / 3, 200**0.5, 0, 40 / 300, 0.1, 1
    assert forecasting.error_metrics(df, []).first() == pytest.approx(expected)


def test_backtest_selects_best_model_per_series(spark):
    values = {
        "flat": [5] * 40,
        "rising": range(40),
        "seasonal": [t % 12 for t in range(40)],
    }
    models = {**forecasting.BASELINE_MODELS, "smoothing": holt_winters()}
    scores_df = forecasting.backtest(make_series(spark, values), models, [6, 12], 6)
    best_df = forecasting.mark_best(scores_df, ["key"]).filter("is_best")
    assert column(best_df, "model", "key") == [
        "naive",
        "trend_seasonal",
        "seasonal_naive",
    ]
    assert row_counts(scores_df.select("n")) == {(12,): 12}


def test_holt_winters_grid_search_minimizes_sse(spark, odd_shop):
    histories = brand_histories(odd_shop, "units")
    tuned_rows = forecasts.tune_holt_winters(spark, odd_shop).collect()
    assert {row.brand for row in tuned_rows} == set(histories)
    for brand, *best_params, sse in tuned_rows:
        y, grid = list(histories[brand]), product(forecasting.SMOOTHING_GRID, repeat=3)
        assert sse == pytest.approx(one_step_squared_error(y, *best_params))
        assert sse == pytest.approx(
            min(one_step_squared_error(y, *params) for params in grid)
        )


def test_tuning_returns_nulls_for_short_history(spark, young_shop):
    assert set(
        row_counts(forecasts.tune_holt_winters(spark, young_shop).drop("brand"))
    ) == {(None,) * 4}


def test_demand_rate_initializes_at_first_sale_and_decays_after_last(spark):
    series = make_series(spark, {"a": [0, 0, 10, 20, 0, -3]})
    assert forecast(series, demand_rate(0.5, 0.5), 2) == pytest.approx([15 * 0.25] * 2)


def test_daily_forecasts_account_for_planned_promotions(spark):
    is_promoted = [t % 50 < 5 for t in range(814)]
    actuals = [
        (300 if t % 7 == 2 else 100) * 1.001**t * (1 + p)
        for t, p in enumerate(is_promoted)
    ]
    values = {"busy": actuals[:800], "refunds": [-1] * 800, "one sale": [0] * 799 + [1]}
    models = {"daily": daily_regression(is_promoted)}
    forecast_df = forecasting.forecast(make_series(spark, values, DAY), models, 14)
    assert column(forecast_df.filter("key = 'busy'"), "yhat", "h") == pytest.approx(
        actuals[800:], rel=0.03
    )
    assert column(forecast_df.filter("key = 'refunds'"), "yhat", "h") == [0] * 14
    assert max(column(forecast_df.filter("key = 'one sale'"), "yhat", "h")) < 1


def test_daily_forecasts_outperform_seasonal_naive_on_holdout(spark, medium_shop):
    series = Shop.open(spark, medium_shop).series("units", ["category"], DAY)
    is_promoted = promoted_days(
        read_table(spark, medium_shop, "promotions"), series.calendar.coverage
    )
    models = {"daily": daily_regression(is_promoted), "last week": seasonal_naive}
    scores_df = forecasting.backtest(series, models, [56], 56)
    mae_by_model = dict(scores_df.groupBy("model").sum("mae").collect())
    assert mae_by_model["daily"] < 0.9 * mae_by_model["last week"]
    forecast_df = forecasts.forecast_daily_units(spark, medium_shop).filter("yhat > 0")
    assert forecast_df.count() == 56 * series.histories().count()
