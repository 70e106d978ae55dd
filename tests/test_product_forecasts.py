from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts, run_sql, make_series
from tests.shops import line, month
from tillwise.operators.automatic import choose_methods
from tillwise.plans.forecasts import forecast_products_auto
from tillwise.plans.learned_forecasts import forecast_new_products

SEASONAL_VALUES = [100 + 40 * (t % 12 == 2) for t in range(48)]


def test_selects_method_by_demand_pattern(spark, monthly_shop, tmp_path):
    demands = {
        "seasonal": SEASONAL_VALUES,
        "now and then": [8 if t % 4 == 3 else None for t in range(48)],
        "retired": [5] * 20,
        "newcomer": [None] * 44 + [3] * 4,
    }
    pdf = forecast_products_auto(spark, monthly_shop(demands), tmp_path).toPandas()
    assert pdf.groupby("origin").product_id.nunique().to_dict() == {
        month(41): 3,
        month(47): 4,
    }
    assert (
        pdf.yhat.between(pdf.yhat_low, pdf.yhat_high).all() and pdf.yhat_low.min() >= 0
    )

    latest = pdf[pdf.origin == month(47)].sort_values("h").groupby("product_id")
    assert list(latest.method.first()) == [
        "holt_winters",
        "demand_rate",
        "dormant",
        "demand_rate",
    ]
    seasonal, intermittent, discontinued, new_product = latest.yhat.apply(list)
    assert seasonal == pytest.approx(SEASONAL_VALUES[:6])
    assert intermittent == pytest.approx([2.7] * 6, abs=0.05)
    assert (discontinued, new_product) == ([0] * 6, [3] * 6)
    assert spark.read.parquet(f"{tmp_path}/methods").count() == 7
    assert spark.read.parquet(f"{tmp_path}/forecasts").count() == 42


def test_future_data_does_not_leak_into_method_selection_or_intervals(spark):
    def get_forecasts(values):
        methods_df = choose_methods(make_series(spark, values), [34, 35], horizon=2)
        return row_counts(
            methods_df.select("key", "method", "alpha", F.inline("steps")).drop("y")
        )

    history = {
        "regular": [t % 5 + 3 for t in range(36)],
        "rare": [t % 7 // 6 for t in range(36)],
    }
    baseline = get_forecasts(history)
    assert len(baseline) == 4 and baseline == get_forecasts(
        {key: y + [999] * 3 for key, y in history.items()}
    )


def test_auto_forecast_accuracy_and_interval_coverage_on_holdout(spark, large_shop):
    pdf = forecast_products_auto(spark, large_shop).dropna(subset="y").toPandas()
    naive_sql = f"""
        SELECT product_id, CAST(sum(quantity) AS BIGINT) AS naive FROM order_lines
        WHERE date_trunc('month', order_date) = DATE '{pdf.origin[0]}' GROUP BY product_id
    """
    pdf = pdf.merge(run_sql(large_shop, naive_sql).to_pandas(), "left").fillna(
        {"naive": 0}
    )
    naive_error = (pdf.y - pdf.naive).abs().sum()
    interval_error = (pdf.y - pdf.y.clip(pdf.yhat_low, pdf.yhat_high)).abs()
    assert (pdf.y - pdf.yhat).abs().sum() <= 1.15 * naive_error
    assert (
        (pdf.yhat_high - pdf.yhat_low) / 10 + interval_error
    ).sum() <= 0.7 * naive_error
    assert (interval_error[pdf.yhat > 2] == 0).mean() == pytest.approx(0.8, abs=0.07)


def test_new_product_forecasts_beat_mean_baseline(spark, large_shop):
    pdf = forecast_new_products(spark, large_shop).dropna(subset="y").toPandas()
    baseline_sql = """
        SELECT avg(ln(1 + greatest(y, 0))) FROM (
            SELECT coalesce(sum(quantity), 0) AS y
            FROM products p LEFT JOIN order_lines l
              ON l.product_id = p.product_id AND order_date BETWEEN launch_date AND launch_date + 89
            WHERE launch_date BETWEEN (SELECT min(order_date) FROM order_lines)
                                  AND (SELECT max(order_date) - 365 - 89 FROM order_lines)
            GROUP BY p.product_id)
    """
    log_y = np.log1p(pdf.y.clip(lower=0))
    baseline = run_sql(large_shop, baseline_sql)[0][0].as_py()
    assert ((np.log1p(pdf.yhat) - log_y) ** 2).mean() < 0.95 * (
        (baseline - log_y) ** 2
    ).mean()


def test_training_uses_only_launch_windows_completed_by_cutoff(spark, shop_of):
    launch_dates = [
        date(2022, 1, 1),
        date(2023, 12, 1),
        *(date(2024, m, 1) for m in (3, 5, 12)),
    ]
    sales = [(0, 0, 3), (0, 89, 4), (0, 90, 50), (1, 0, 99), (2, 5, 70), (4, 30, 1)]
    products = [
        {"product_id": n, "launch_date": launch_date, "list_price": Decimal(n)}
        for n, launch_date in enumerate(launch_dates)
    ]
    lines = [
        line(
            n,
            launch_dates[n] + timedelta(days_since_launch),
            product_id=n,
            quantity=units,
        )
        for n, days_since_launch, units in sales
    ]
    shop = shop_of(products=products, order_lines=lines)
    rows = sorted(forecast_new_products(spark, shop).collect())
    assert [(row.product_id, row.y) for row in rows] == [(2, 70), (3, 0), (4, None)]
    assert [row.yhat for row in rows] == pytest.approx([7] * 3)


@pytest.mark.parametrize("job", [forecast_products_auto, forecast_new_products])
def test_empty_shop_yields_no_forecasts(spark, empty_shop, job):
    assert job(spark, empty_shop).isEmpty()
