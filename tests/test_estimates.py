"""Approximate jobs must keep estimates within their error bounds and all other values exact."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.helpers import assert_matches_sql, run_sql
from tillwise.plans import charts, cleaning, customers, customers_sql, summaries
from tillwise.plans.shop_sql import HEADLINE, SALES, series


@pytest.fixture(params=["medium_shop", "odd_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def query_rows(shop, query):
    return [tuple(row.values()) for row in run_sql(shop, query).to_pylist()]


def sorted_amounts(shop, group_col):
    amounts = defaultdict(list)
    query = f"WITH {SALES} SELECT {group_col}, gross FROM sales WHERE gross IS NOT NULL ORDER BY 2"
    for group, gross in query_rows(shop, query):
        amounts[group].append(gross)
    return amounts


def assert_close_counts(pairs):
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 3) for estimate, exact in pairs
    )
    num_close = sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    )
    assert num_close >= 0.95 * len(pairs)
    assert all(estimate == 0 for estimate, exact in pairs if exact == 0)


def assert_close_quartiles(quartiles, sorted_values):
    rank_tolerance = 0.001 * len(sorted_values) + 1
    for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def iqr_bounds(row):
    margin = Decimal("1.5") * (row.q3 - row.q1)
    return row.q1 - margin, row.q3 + margin


def test_approx_kpis_are_within_tolerance(spark, shop):
    exact_sql = f"WITH {SALES} SELECT order_year, state_name, {HEADLINE} FROM sales GROUP BY ALL"
    expected = {row[:4]: row[4:] for row in query_rows(shop, exact_sql)}
    estimates = {
        row[:4]: row[4:6] for row in summaries.kpi_summary_approx(spark, shop).collect()
    }
    assert estimates.keys() == expected.keys()
    assert_close_counts(
        [pair for key in expected for pair in zip(estimates[key], expected[key])]
    )


def test_approx_active_customers_are_within_tolerance(spark, shop):
    exact_sql = f"""
        WITH {series("units", "category", partial=True)}
        SELECT g.category, period, count(DISTINCT customer_id) FILTER (order_date >= period) AS a,
               count(DISTINCT customer_id) FILTER (order_date >= period - INTERVAL 11 MONTH) AS b,
               count(DISTINCT customer_id) AS c
        FROM grid g LEFT JOIN sales s
          ON s.category IS NOT DISTINCT FROM g.category AND order_date <= last_day(period)
        GROUP BY ALL
    """
    expected = {row[:2]: row[2:] for row in query_rows(shop, exact_sql)}
    estimates = {
        row[:2]: row[2:]
        for row in customers.active_customers_approx(spark, shop).collect()
    }
    assert estimates.keys() == expected.keys()
    assert_close_counts(
        [pair for key in expected for pair in zip(estimates[key], expected[key])]
    )


def test_box_stats_are_consistent_with_approx_quartiles(spark, shop):
    amounts = sorted_amounts(shop, "brand")
    boxes = charts.box_stats_approx(spark, shop).collect()
    assert Counter(box.brand for box in boxes) == Counter(amounts.keys())
    for box in boxes:
        brand_amounts, (low, high) = amounts[box.brand], iqr_bounds(box)
        inliers = [gross for gross in brand_amounts if low <= gross <= high]
        assert_close_quartiles((box.q1, box.median, box.q3), brand_amounts)
        assert (box.whisker_low, box.whisker_high) == (inliers[0], inliers[-1])
        assert (box.lines, box.outliers) == (
            len(brand_amounts),
            len(brand_amounts) - len(inliers),
        )


def test_amounts_are_imputed_and_capped_using_same_category_quartiles(spark, shop):
    cleaned_df = cleaning.clean_amounts_approx(spark, shop)
    amounts = sorted_amounts(shop, "category")
    source_sql = f"WITH {SALES} SELECT order_id, product_id, category, gross FROM sales"
    assert_matches_sql(cleaned_df.select(cleaned_df.columns[:4]), shop, source_sql)

    rows = cleaned_df.collect()
    all_amounts = sorted(sum(amounts.values(), []))
    quartiles = {(row.category, row.q1, row.median, row.q3) for row in rows}
    assert len(quartiles) == len({row.category for row in rows})
    for category, *category_quartiles in quartiles:
        assert_close_quartiles(category_quartiles, amounts.get(category, all_amounts))
    for row in rows:
        low, high = iqr_bounds(row)
        if row.gross is None:
            assert (row.gross_clean, row.treatment) == (row.median, "filled")
        else:
            assert row.gross_clean == min(max(row.gross, low), high)
            assert row.treatment == (
                "kept" if row.gross_clean == row.gross else "capped"
            )


def test_approx_rfm_score_thresholds_are_near_exact_quintiles(spark, shop):
    scores_df = customers.rfm_scores_approx(spark, shop)
    assert_matches_sql(
        scores_df.select(scores_df.columns[:4]), shop, customers_sql.RFM_MEASURES
    )
    rows = scores_df.collect()
    n = len(rows)
    rank_tolerance = int(0.001 * len(rows) + 1)
    for pairs in (
        sorted((row.recency_days, 6 - row.r_score) for row in rows),
        sorted((row.orders, row.f_score) for row in rows),
        sorted((row.revenue, row.m_score) for row in rows),
    ):
        assert len(set(pairs)) == len(dict(pairs))
        for value, score in pairs:
            min_bucket = sum(
                value > pairs[k * n // 5 - 1 + rank_tolerance][0] for k in (1, 2, 3, 4)
            )
            max_bucket = sum(
                value > pairs[k * n // 5 - 1 - rank_tolerance][0] for k in (1, 2, 3, 4)
            )
            assert min_bucket <= score - 1 <= max_bucket
