from datetime import date
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import (
    SEASONAL_TREND_VALUES,
    SEASONAL_OFFSETS,
    row_counts,
    brand_histories,
    column,
    make_series,
)
from tests.shops import line
from tillwise.functions.calendar import QUARTER, YEAR
from tillwise.operators import trends
from tillwise.plans import forecasts
from tillwise.plans import trends as jobs


def test_fill_gaps_supports_null_zero_and_forward_fill(spark):
    series = make_series(spark, {None: [None, 100, None, 0, None]})
    filled_df = series.fill_gaps(a=("y", "null"), b=("y", "zero"), c=("y", "last"))
    assert column(filled_df, "a", "t") == [None, 100, None, 0, None]
    assert (
        column(filled_df, "b", "t")
        == series.histories().first().history
        == [0, 100, 0, 0, 0]
    )
    assert column(filled_df, "c", "t") == [None, 100, 100, 0, 0]


def test_growth_from_zero_is_null(spark):
    growth_df = trends.period_growth(
        make_series(spark, {"a": [100, None, 150]}), {"mom": 1}
    )
    assert column(growth_df, "mom_growth", "t") == [None, -1, None]


def test_linear_trend_fits_linear_and_constant_series(spark):
    fits_df = trends.linear_trend(
        make_series(spark, {"a": range(100, 460, 10), "b": [0.1] * 36})
    )
    linear_fit, constant_fit = fits_df.orderBy("key").collect()
    assert linear_fit[1:] == pytest.approx((36, 10, 100, 1))
    assert constant_fit[1:] == pytest.approx((36, 0, 0.1, None))


def test_compound_growth_requires_positive_endpoints(spark):
    series = make_series(
        spark, {"a": [100, 110, 121], "b": [None, 5, 9], "c": [-1, 1, -4]}, YEAR
    )
    assert column(trends.compound_growth(series), "cagr", "key") == pytest.approx(
        [0.1, None, None]
    )
    with pytest.raises(ValueError, match="per year"):
        trends.compound_growth(make_series(spark, {"a": [1, 2]}))


def test_decompose_recovers_trend_and_seasonality(spark):
    components_df = trends.decompose(
        make_series(spark, {"a": SEASONAL_TREND_VALUES}, QUARTER)
    )
    edge_nulls = [None, None]
    assert column(components_df, "trend", "t") == pytest.approx(
        [*edge_nulls, *range(120, 200, 10), *edge_nulls]
    )
    assert column(components_df, "seasonal", "t") == pytest.approx(SEASONAL_OFFSETS * 3)
    assert column(components_df, "residual", "t") == pytest.approx(
        [*edge_nulls, *[0] * 8, *edge_nulls]
    )


def test_seasonal_index_is_null_when_means_sum_to_zero(spark):
    zero_sum_values = [1, 2, -3, 0] + [0] * 36
    index_df = trends.seasonal_index(
        make_series(spark, {"a": zero_sum_values}, QUARTER)
    )
    assert column(index_df, "seasonal_index", "position") == [None] * 4


def test_any_change_after_zero_variance_window_is_an_anomaly(spark):
    scored_df = trends.detect_anomalies(
        make_series(spark, {"a": [0.1, 0.1, 0.1, 0.1, 0.11]}), 3
    )
    assert column(scored_df, "is_anomaly", "t") == [None, None, None, False, True]
    assert column(scored_df, "z", "t") == [None] * 5


def test_z_score_of_exactly_three_is_not_an_anomaly(spark):
    series = make_series(
        spark, {"a": [0.1, 0.2, 0.3, 0.5], "b": [0.1, 0.2, 0.3, 0.5001]}
    )
    assert column(trends.detect_anomalies(series, 3).dropna(), "is_anomaly", "key") == [
        False,
        True,
    ]


def test_robust_trend_is_unaffected_by_outliers(spark):
    values_with_outliers = [
        100 + 10 * t + (10**7 if t in (3, 30) else 0) for t in range(36)
    ]
    fit = trends.robust_trend(make_series(spark, {"a": values_with_outliers})).first()
    assert fit[1:] == pytest.approx((36, 10, 100, 2 * 10**7))
    assert trends.robust_trend(make_series(spark, {"a": [5]})).first()[1:] == (
        1,
        None,
        None,
        None,
    )


def test_robust_trend_matches_brute_force_minimum_error(spark, odd_shop):
    histories = brand_histories(odd_shop, "revenue")
    fits = jobs.robust_trend(spark, odd_shop).collect()
    assert {fit.brand for fit in fits} == set(histories)
    for fit in fits:
        y = histories[fit.brand]
        t = np.arange(len(y))
        errors = (
            y - y[a] - (y[b] - y[a]) / (b - a) * (t - a) for a, b in combinations(t, 2)
        )
        assert fit.abs_error == pytest.approx(
            min(np.abs(error).sum() for error in errors)
        )
        assert fit.abs_error == pytest.approx(
            np.abs(y - fit.intercept - fit.slope * t).sum()
        )


def test_growth_report_derives_date_coverage_from_filtered_sales(spark, shop_of):
    start, end = date(2020, 1, 1), date(2023, 1, 1)
    order_dates = date(2019, 5, 5), start, date(2020, 12, 31), date(2022, 6, 1), end
    toy_lines = [line(1, day, product_id=1, gross=Decimal(10)) for day in order_dates]
    book_line = line(1, date(2022, 12, 31), product_id=2, gross=Decimal(10))
    orphan_line = line(2, date(2022, 12, 31), product_id=1, gross=Decimal(10))
    header = {
        "order_id": 1,
        "placed_at": book_line["loaded_at"],
        "loaded_at": book_line["loaded_at"],
    }
    shop = shop_of(
        order_lines=[*toy_lines, book_line, orphan_line],
        order_headers=[header],
        products=[
            {"product_id": 1, "category": "Toys"},
            {"product_id": 2, "category": "Books"},
        ],
    )
    report_df = jobs.category_growth_report(
        spark, shop, start, end, {"category": ["Toys"]}
    )
    assert sorted(row_counts(report_df)) == [
        (2020, "Toys", 20, None, True),
        (2021, "Toys", 0, -1, True),
        (2022, "Toys", 10, None, False),
    ]


def test_trend_and_forecast_accept_empty_grouping_keys(spark, monthly_shop):
    shop = monthly_shop({"Avo": range(0, 24), "Bela": range(0, 48, 2)})
    assert jobs.linear_trend(spark, shop, keys=[]).first() == pytest.approx(
        (24, 3, 0, 1)
    )
    assert forecasts.forecast_sales(spark, shop, keys=[], horizon=2).count() == 2
