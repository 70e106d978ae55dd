import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts, brand_histories, make_series
from tests.shops import month
from tillwise.models.pooled import Examples, PooledModel, boosted, forest
from tillwise.plans import learned_forecasts as jobs


def generate_noisy_seasonal_series(num_months, seed):
    rng = random.Random(seed)
    return {
        f"brand {scale}": [
            rng.randrange(scale, 2 * scale) * (1 + t % 12 // 9)
            for t in range(num_months)
        ]
        for scale in (2, 10, 50, 400)
    }


def total_absolute_error(rows, get_forecast):
    return sum(abs(get_forecast(row) - row.y) for row in rows)


def test_linear_forecasts_match_least_squares_fit(spark, odd_shop):
    def build_features(y, t):
        angle = 2 * math.pi * t / 12
        lags = y[t - 1], y[t - 2], y[t - 3], y[t - 12]
        return [1, *lags, y[t - 12 : t].mean(), math.sin(angle), math.cos(angle)]

    histories = brand_histories(odd_shop, "units")
    expected = {}
    for h in (1, 2, 3):
        samples = [
            (y, t) for y in histories.values() for t in range(12, len(y) - h + 1)
        ]
        targets = [y[t + h - 1] for y, t in samples]
        coefs = np.linalg.lstsq([build_features(y, t) for y, t in samples], targets)[0]
        expected |= {
            (brand, h): coefs @ build_features(y, len(y))
            for brand, y in histories.items()
        }
    rows = jobs.forecast_ml_linear(spark, odd_shop).collect()
    assert {(row.brand, row.h): row.yhat for row in rows} == pytest.approx(expected)


def test_linear_models_handle_collinear_features(spark, monthly_shop, tmp_path):
    shop = monthly_shop({"Avo": range(100, 500, 10), "Bela": [7] * 40})
    forecast_df = jobs.forecast_ml_linear(spark, shop, tmp_path)
    expected = [7, 7, 7, 500, 510, 520]
    assert sorted(row.yhat for row in forecast_df.collect()) == pytest.approx(
        expected, abs=1e-4
    )
    assert row_counts(
        jobs.forecast_ml_linear(spark, shop, tmp_path, train=False)
    ) == row_counts(forecast_df)


def test_boosted_trees_extrapolate_linear_trends(spark, monthly_shop):
    slopes = {"Avo": 10, "Bela": 3, "Cimo": 40}
    shop = monthly_shop(
        {brand: range(100, 100 + 40 * s, s) for brand, s in slopes.items()}
    )
    rows = jobs.forecast_ml(spark, shop).collect()
    assert len(rows) == 3 * 2 * 3
    for row in rows:
        t = {month(36): 36, month(39): 39}[row.origin] + row.h
        expected = 100 + slopes[row.brand] * t
        assert row.y == (expected if t < 40 else None)
        assert abs(row.yhat - expected) < 0.5 * slopes[row.brand] * row.h


def test_boosted_trees_holdout_error_is_within_tolerance_of_naive(spark, medium_shop):
    histories = brand_histories(medium_shop, "units")
    rows = jobs.forecast_ml(spark, medium_shop).dropna(subset="y").collect()
    assert len(rows) == 3 * len(histories)
    naive_error = total_absolute_error(rows, lambda row: histories[row.brand][-4])
    assert total_absolute_error(rows, lambda row: row.yhat) <= 1.25 * naive_error


@pytest.mark.parametrize("learner", [forest, boosted])
def test_future_data_does_not_leak_into_forecasts(spark, learner):
    def train_and_forecast(values):
        examples = Examples.of(make_series(spark, values), horizon=2)
        forecast_df = PooledModel.train(examples, learner(1, trees=3), 35).forecast(
            examples, [35]
        )
        return row_counts(forecast_df.filter(F.col("key") != "newcomer").drop("y"))

    history = generate_noisy_seasonal_series(36, seed=1)
    extended = {brand: values + [9999] * 5 for brand, values in history.items()}
    assert train_and_forecast(history) == train_and_forecast(
        extended | {"newcomer": [None] * 37 + [5] * 4}
    )


@pytest.mark.parametrize("partitions", [1, 3])
def test_training_includes_months_after_year_of_zero_sales(spark, partitions):
    values = {f"revived {n}": [0] * (12 + n) + [9] * (24 - n) for n in range(8)}
    examples = Examples.of(
        make_series(spark, values | {"asleep": [9] * 24 + [0] * 12}), horizon=1
    )
    model = PooledModel.train(examples, forest(1, trees=5), 35, partitions)
    (dormant_row,) = (
        model.forecast(examples, [35]).filter(F.col("key") == "asleep").collect()
    )
    assert 0.2 < dormant_row.yhat < 9


def test_boosted_forecast_overwrites_only_its_own_origins(
    spark, monthly_shop, tmp_path
):
    for num_months, units in ((20, 1), (21, 2)):
        jobs.forecast_ml(
            spark, monthly_shop({"Avo": [units] * num_months}), tmp_path, horizon=1
        )
    stored = spark.read.parquet(f"{tmp_path}/forecasts").select("origin", "y")
    assert row_counts(stored) == {
        (month(18), 1): 1,
        (month(19), 2): 1,
        (month(20), None): 1,
    }


def test_save_and_load_preserves_predictions(spark, tmp_path):
    examples = Examples.of(
        make_series(spark, generate_noisy_seasonal_series(36, seed=2)), horizon=2
    )
    model = PooledModel.train(examples, boosted(1, trees=3), 35)
    model.save(spark, tmp_path)
    reloaded = PooledModel.load(spark, tmp_path, boosted(1), horizon=2)
    assert row_counts(reloaded.forecast(examples, [35])) == row_counts(
        model.forecast(examples, [35])
    )


def test_random_forest_beats_naive_baseline_in_backtest(spark, medium_shop, tmp_path):
    histories = brand_histories(medium_shop, "units")
    rows = jobs.backtest_ml(spark, medium_shop, tmp_path).collect()
    assert len(rows) == 6 * len(histories)
    for row in rows:
        origin_idx = -13 if row.origin == max(other.origin for other in rows) else -25
        assert (row.yhat_naive, row.y) == tuple(
            histories[row.brand][[origin_idx, origin_idx + row.h]]
        )
    assert total_absolute_error(rows, lambda r: r.yhat_forest) < total_absolute_error(
        rows, lambda r: r.yhat_naive
    )
    scores = spark.read.parquet(f"{tmp_path}/scores")
    assert row_counts(scores.select("is_best")) == {
        (True,): len(histories),
        (False,): len(histories),
    }


def test_tuning_saves_model_with_lowest_mae(spark, medium_shop, tmp_path):
    histories = brand_histories(medium_shop, "units")
    scores = (
        jobs.tune_forecast_model(spark, medium_shop, tmp_path).orderBy("mae").collect()
    )
    assert [row.is_best for row in scores] == [True, False, False]
    naive_errors = np.abs([np.diff(y[-13:]) for y in histories.values()])
    assert scores[0].n == naive_errors.size
    assert scores[0].naive_mae == pytest.approx(naive_errors.mean())
    assert scores[0].mae < scores[0].naive_mae
    (model_dir,) = (tmp_path / "models").iterdir()
    (saved_model,) = PooledModel.load(spark, model_dir, forest(1), horizon=1).models
    assert saved_model.getMaxDepth() == scores[0].max_depth


def test_all_zero_series_is_forecast_as_zero(spark, monthly_shop):
    shop = monthly_shop({"Avo": [0] * 36})
    for job in (jobs.forecast_ml, jobs.forecast_ml_linear):
        assert set(row_counts(job(spark, shop, horizon=1).select("yhat"))) == {(0,)}


def test_series_with_only_recent_sales_gets_finite_forecasts(spark):
    examples = Examples.of(make_series(spark, {"late": [0] * 34 + [4, 6]}), horizon=3)
    rows = (
        PooledModel.train(examples, forest(1, trees=2), 35)
        .forecast(examples, [35])
        .collect()
    )
    assert len(rows) == 3 and all(math.isfinite(row.yhat) for row in rows)


@pytest.mark.parametrize(
    "name, forecasts", [("young_shop", {(None,)}), ("empty_shop", set())]
)
def test_insufficient_history_yields_no_predictions(spark, request, name, forecasts):
    shop = request.getfixturevalue(name)
    assert set(row_counts(jobs.forecast_ml(spark, shop).select("yhat"))) == forecasts
    assert (
        set(row_counts(jobs.forecast_ml_linear(spark, shop).select("yhat")))
        == forecasts
    )
    assert jobs.backtest_ml(spark, shop).isEmpty()
    assert jobs.tune_forecast_model(spark, shop).isEmpty()


def test_origin_before_first_month_still_includes_actuals(spark, monthly_shop):
    rows = (
        jobs.forecast_ml(spark, monthly_shop({"Avo": [5, 6]}))
        .orderBy("period")
        .collect()
    )
    assert [row.y for row in rows] == [None, 5, 6, None, None, None]
    assert [row.origin for row in rows] == [month(-2)] * 3 + [month(1)] * 3
