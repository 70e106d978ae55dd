"""Test jobs against hand-calculated results on small synthetic datasets."""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.shops import line, month, write_shop
from tillwise.plans import (
    charts,
    cleaning,
    customers,
    forecasts,
    products,
    quality,
    summaries,
    trends,
)

# Fields: order_id, order_date, customer_id, product_id, quantity, gross, discount, days_to_ship, returned.
# Line revenues are 90, 50, 50 and 20 in 2023, and 240, 30, 0 and 5 in 2024.
LINES = [
    (1, date(2023, 1, 1), 1, 1, 2, 100, "0.10", 1, True),
    (1, date(2023, 1, 1), 1, 2, 1, 50, "0.00", 3, False),
    (1, date(2023, 1, 1), 1, 2, 1, 50, "0.00", 3, False),
    (2, date(2023, 4, 11), 2, 3, 1, 20, None, None, None),
    (3, date(2024, 4, 1), 1, 1, 4, 300, "0.20", -1, False),
    (4, date(2024, 4, 11), 1, 2, 1, 30, "0.00", 2, True),
    (5, date(2024, 4, 11), 3, 9, None, None, None, 4, None),
    (6, date(2024, 12, 31), None, None, 1, 10, "0.50", 10, None),
]
YEAR_2023 = date(2023, 1, 1)
YEAR_2024 = date(2024, 1, 1)
APRIL_2024 = date(2024, 4, 1)


def to_decimal(value):
    return None if value is None else Decimal(value)


def make_sale(
    order_id,
    order_date,
    customer_id,
    product_id,
    quantity,
    gross,
    discount,
    days_to_ship=None,
    returned=None,
):
    amounts = {
        "quantity": quantity,
        "gross": to_decimal(gross),
        "discount": to_decimal(discount),
    }
    fulfillment = {
        "ship_date": (
            None if days_to_ship is None else order_date + timedelta(days_to_ship)
        ),
        "returned": returned,
    }
    return line(
        order_id,
        order_date,
        customer_id=customer_id,
        product_id=product_id,
        **amounts,
        **fulfillment,
    )


def header(order_id, year, channel, payment, fee, total):
    placed_at = datetime(year, 6, 1, tzinfo=UTC)
    amounts = {"delivery_fee": to_decimal(fee), "order_total": to_decimal(total)}
    labels = {"sales_channel": channel, "payment_raw": payment}
    return {
        "order_id": order_id,
        "placed_at": placed_at,
        "loaded_at": placed_at,
        **labels,
        **amounts,
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    catalog = [
        (1, "Toys", "Avo"),
        (2, "Toys", "Bela"),
        (3, "Books", "Avo"),
        (4, "Books", "Avo"),
    ]
    accounts = [(1, "Household", 1), (2, "Student", None), (4, "Student", 1)]
    promotions = [
        ("Spring", date(2024, 4, 10), date(2024, 4, 12)),
        ("Flash", date(2024, 4, 11), date(2024, 4, 11)),
        ("Reversed", date(2024, 4, 2), date(2024, 3, 30)),
    ]

    def to_dicts(columns, rows):
        return [dict(zip(columns.split(), row)) for row in rows]

    return write_shop(
        tmp_path_factory.mktemp("by_hand"),
        order_lines=[make_sale(*row) for row in LINES],
        products=to_dicts("product_id category brand", catalog),
        customer_accounts=to_dicts("customer_id segment state_id", accounts),
        states=to_dicts("state_id state_name region_name", [(1, "State 1", "North")]),
        promotions=to_dicts("promo_name start_date end_date", promotions),
        label_aliases=to_dicts("raw_label clean_label", [("CASH ON DELIVERY", "COD")]),
        order_headers=[
            header(1, 2023, "app", " cash  on delivery", 10, "200.01"),
            header(2, 2023, "web", "upi", None, 25),
            header(3, 2024, "app", "UPI", 0, None),
            header(4, 2024, "app", "Upi ", 0, 30),
            header(5, 2024, "app", "upi", 0, 0),
            header(7, 2024, "web", " ", 0, 9),
        ],
    )


def assert_rows(df, columns, expected):
    """Assert that the selected columns match the expected rows, ignoring row order."""

    def normalize_value(value):
        is_number = isinstance(value, int | float | Decimal)
        return f"{float(value):z.6f}" if is_number else repr(value)

    def normalize_rows(rows):
        return sorted([normalize_value(value) for value in row] for row in rows)

    assert normalize_rows(df.select(*columns.split()).collect()) == normalize_rows(
        expected
    )


def test_sales_by_period(spark, shop):
    periods_df = summaries.sales_by_period(spark, shop, grains=["week", "year"], by=[])
    assert_rows(
        periods_df.filter("grain = 'year' OR NOT is_complete"),
        "period revenue units orders customers is_complete",
        [
            (YEAR_2023, 210, 5, 2, 2, True),
            (YEAR_2024, 275, 6, 4, 2, True),
            (date(2022, 12, 26), 190, 4, 1, 1, False),
            (date(2024, 12, 30), 5, 1, 1, 0, False),
        ],
    )


def test_kpi_summary(spark, shop):
    assert_rows(
        summaries.kpi_summary(spark, shop),
        "segment sales_channel revenue orders customers avg_order_value revenue_per_customer",
        [
            ("Household", "app", 460, 3, 1, 460 / 3, 460),
            ("Student", "web", 20, 1, 1, 20, 20),
            (None, "app", 0, 1, 1, 0, 0),
            (None, None, 5, 1, 0, 5, None),
        ],
    )


def test_dashboard_tables(spark, shop):
    assert_rows(
        summaries.dashboard_tables(spark, shop).filter("level >= 6"),
        "level region_name revenue units orders customers",
        [(6, "North", 460, 9, 3, 1), (6, None, 25, 2, 3, 2), (7, None, 485, 11, 6, 3)],
    )


def test_sales_rollup(spark, shop):
    assert_rows(
        summaries.sales_rollup(spark, shop).filter("level > 0"),
        "level category brand revenue",
        [
            *[
                (1, "Toys", "Avo", 330),
                (1, "Toys", "Bela", 130),
                (1, "Books", "Avo", 20),
            ],
            *[(3, "Toys", None, 460), (3, "Books", None, 20)],
            *[(1, None, None, 5), (3, None, None, 5), (7, None, None, 485)],
        ],
    )


def test_discount_bands(spark, shop):
    assert_rows(
        summaries.discount_bands(spark, shop, by=[]),
        "band lines mean_quantity revenue discount_given",
        [(1, 5, 1, 150, 0), (3, 1, 2, 90, 10), (4, 1, 4, 240, 60), (6, 1, 1, 5, 5)],
    )


def test_shipping_and_returns(spark, shop):
    assert_rows(
        summaries.shipping_and_returns(spark, shop, by=["order_year"]),
        "order_year lines unshipped impossible median_days p90_days return_rate",
        [(2023, 4, 1, 0, 3, 3, 1 / 3), (2024, 4, 0, 1, 4, 8.8, 0.5)],
    )


def test_combined_and_standalone_reports_accept_same_filters(spark, shop):
    filters = {
        "start": None,
        "end": date(2024, 4, 11),
        "members": {"region_name": ["North"]},
    }
    assert_rows(
        summaries.filtered_sales_report(
            spark, shop, top_products=1, bin_width=100, **filters
        ),
        "panel label lines revenue orders",
        [
            *[("total", "all", 4, 430, 2), ("category", "Toys", 4, 430, 2)],
            *[("month", "2023-01", 3, 190, 1), ("month", "2024-04", 1, 240, 1)],
            *[("amount_bin", "0", 2, 100, 1), ("amount_bin", "100", 1, 90, 1)],
            *[("amount_bin", "300", 1, 240, 1), ("top_product", "1", 2, 330, 2)],
        ],
    )
    assert_rows(
        summaries.kpi_summary(spark, shop, by=[], **filters), "revenue", [(430,)]
    )
    ranked_df = products.top_n(spark, shop, n=1, by=[], **filters)
    assert_rows(ranked_df, "side revenue", [("best", 330), ("worst", 100)])
    histogram_df = charts.histogram(spark, shop, 0, 100, bins=1, **filters)
    assert_rows(histogram_df, "bin lines", [(0, 0), (1, 2), (2, 2)])


def test_profile_columns(spark, shop):
    profiles_df = quality.profile_columns(spark, shop)
    assert_rows(
        profiles_df.filter("column_name IN ('gross', 'returned', 'order_date')"),
        "column_name row_count null_count distinct_count min_value max_value",
        [
            ("gross", 8, 1, 6, 10, 300),
            ("returned", 8, 3, 2, None, None),
            ("order_date", 8, 0, 5, None, None),
        ],
    )


def test_check_references(spark, shop):
    assert_rows(
        quality.check_references(spark, shop),
        "check_name unmatched_id row_count",
        [
            *[("line_without_header", 6, 1), ("header_without_lines", 7, 1)],
            *[("unknown_product", 9, 1), ("unknown_product", None, 1)],
            *[("unknown_customer", 3, 1), ("unknown_customer", None, 1)],
            *[("product_never_sold", 4, 1), ("customer_never_ordered", 4, 1)],
        ],
    )


def test_reconcile_order_totals(spark, shop):
    assert_rows(
        quality.reconcile_order_totals(spark, shop),
        "order_id problem lines line_revenue difference",
        [
            *[(2, "mismatch", 1, 20, 5), (3, "no_total", 1, 240, None)],
            *[(6, "no_header", 1, 5, None), (7, "no_lines", 0, None, None)],
        ],
    )


def test_moving_stats(spark, shop):
    days = "'2023-01-27', '2023-01-28', '2023-01-29'"
    assert_rows(
        trends.moving_stats(spark, shop).filter(
            f"category = 'Toys' AND period IN ({days})"
        ),
        "moving_mean moving_stddev",
        [(None, None), (190 / 28, 190 / math.sqrt(28)), (0, 0)],
    )


def test_running_total(spark, shop):
    assert_rows(
        trends.running_total(spark, shop).filter(
            "period IN ('2024-04-11', '2024-07-01')"
        ),
        "state_id y total_to_date year_to_date quarter_to_date",
        [
            (1, 30, 460, 270, 270),
            (1, 0, 460, 270, 0),
            (None, 0, 20, 0, 0),
            (None, 0, 20, 0, 0),
        ],
    )


def test_fiscal_year_to_date(spark, shop):
    assert_rows(
        trends.fiscal_year_to_date(spark, shop, keys=[]).filter(
            "month(period) IN (3, 4)"
        ),
        "fiscal_year ytd_revenue prior_ytd_revenue ytd_growth",
        [
            (2022, None, None, None),
            *[(2023, 20, None, None)] * 2,
            (2024, 270, 20, 12.5),
        ],
    )


def test_share_of_total(spark, shop):
    assert_rows(
        trends.share_of_total(spark, shop).filter(
            "brand = 'Avo' AND period < '2023-10-01'"
        ),
        "y share share_change",
        [(90, 9 / 19, None), (20, 1, 10 / 19), (0, None, None)],
    )


def test_payment_mix_trend(spark, shop):
    assert_rows(
        trends.payment_mix_trend(spark, shop),
        "order_year payment_method orders share share_change",
        [
            *[
                (2023, "COD", 1, 0.5, None),
                (2023, "UPI", 1, 0.5, None),
                (2023, None, 0, 0, None),
            ],
            *[
                (2024, "COD", 0, 0, -0.5),
                (2024, "UPI", 3, 0.75, 0.25),
                (2024, None, 1, 0.25, 0.25),
            ],
        ],
    )


def test_tag_periods(spark, shop):
    expected = [
        (order_id, "Flash" if order_id in (4, 5) else None) for order_id, *_ in LINES
    ]
    assert_rows(trends.tag_periods(spark, shop), "order_id promo_name", expected)


def test_promotion_lift(spark, shop):
    assert_rows(
        trends.promotion_lift(spark, shop).filter("category = 'Toys'"),
        "promo_name promo_days baseline_days promo_daily baseline_daily lift",
        [
            ("Spring", 3, 28, 10, 240 / 28, 7 / 6),
            ("Flash", 1, 27, 30, 240 / 27, 27 / 8),
        ],
    )


def test_customer_insights(spark, shop):
    assert_rows(
        customers.customer_insights(spark, shop),
        "customer_id segment orders revenue median_gap_days top_category",
        [
            (1, "Household", 3, 460, (456 + 10) / 2, "Toys"),
            (2, "Student", 1, 20, None, "Books"),
            (3, None, 1, 0, None, None),
        ],
    )


def test_rfm_scores(spark, shop):
    assert_rows(
        customers.rfm_scores(spark, shop),
        "customer_id recency_days r_score f_score m_score",
        [(1, 264, 5, 5, 5), (2, 630, 1, 1, 3), (3, 264, 5, 1, 1)],
    )


def test_cohort_retention(spark, shop_of):
    orders = [
        (1, date(2023, 1, 31)),
        (2, date(2023, 1, 2)),
        (1, date(2023, 2, 1)),
        (3, APRIL_2024),
    ]
    lines = [
        line(n, day, customer_id=customer_id)
        for n, (customer_id, day) in enumerate(orders * 2)
    ]
    assert_rows(
        customers.cohort_retention(spark, shop_of(order_lines=lines)),
        "cohort months_since active_customers cohort_size retention",
        [(YEAR_2023, 0, 2, 2, 1), (YEAR_2023, 1, 1, 2, 0.5), (APRIL_2024, 0, 1, 1, 1)],
    )


def test_customer_lifetime_value(spark, shop_of):
    orders = [(1, YEAR_2023, 30), (2, date(2023, 3, 31), 10), (1, date(2023, 9, 30), 8)]
    lines = [
        make_sale(n, day, customer_id, 1, 1, gross, None)
        for n, (customer_id, day, gross) in enumerate(orders)
    ]
    assert_rows(
        customers.customer_lifetime_value(spark, shop_of(order_lines=lines)),
        "quarters_since cohort_size revenue value_per_customer",
        [(0, 2, 40, 20), (1, 2, 0, 20), (2, 2, 8, 24)],
    )


def test_customer_flow(spark, shop):
    expected = [(1, "retained"), (2, "lost"), (3, "gained")]
    assert_rows(customers.customer_flow(spark, shop), "customer_id flow", expected)


def test_new_and_returning_revenue(spark, shop):
    for dormant_months, buyer_type in ((14, "reactivated"), (15, "returning")):
        monthly_df = customers.new_and_returning_revenue(spark, shop, dormant_months)
        assert_rows(
            monthly_df.filter("year(period) = 2024"),
            "buyer_type customers orders revenue share",
            [(buyer_type, 1, 2, 270, 1), ("new", 1, 1, 0, 0), ("guest", 0, 1, 5, 1)],
        )


def test_abc_migration(spark, shop):
    assert_rows(
        products.abc_migration(spark, shop),
        "order_year class_before class_after products revenue_change",
        [
            (2024, "A", "A", 1, 150),
            (2024, "A", "B", 1, -70),
            (2024, "B", "none", 1, -20),
        ],
    )


def test_top_movers(spark, shop):
    assert_rows(
        products.top_movers(spark, shop),
        "rank_no product_id revenue_before revenue_after revenue_change",
        [
            (1, 1, 90, 240, 150),
            (2, 2, 100, 30, -70),
            (3, 3, 20, 0, -20),
            (4, 9, 0, 0, 0),
        ],
    )


def test_price_volume_bridge(spark, shop):
    assert_rows(
        products.price_volume_bridge(spark, shop),
        "category revenue_before revenue_after volume_effect price_effect range_effect",
        [
            ("Toys", 190, 270, 90 - 50, 60 - 20, 0),
            ("Books", 20, 0, 0, 0, -20),
            (None, 0, 5, 0, 0, 5),
        ],
    )


def test_net_revenue_after_returns(spark, shop):
    ranked_df = products.net_revenue_after_returns(spark, shop)
    assert_rows(
        ranked_df.filter("order_year = 2023 AND dimension <> 'category'"),
        "member revenue returned_revenue unknown_revenue net_revenue loss_rate rank_no",
        [
            *[("Avo", 110, 90, 20, 20, 1, 1), ("Bela", 100, 0, 0, 100, 0, 2)],
            *[("1", 90, 90, 0, 0, 1, 1), ("2", 100, 0, 0, 100, 0, 2)],
            ("3", 20, 0, 20, 20, None, 2),
        ],
    )


def test_classify_demand(spark, monthly_shop):
    demand_series = [
        [2, 2, 2, 2],
        [1, 9, 1, 9],
        [None, 3, None, 3],
        [1, None, None, 9],
        [0],
    ]
    assert_rows(
        products.classify_demand(
            spark, monthly_shop(dict(zip("abcde", demand_series)))
        ),
        "product_id mean_interval size_variation demand_class",
        [(0, 1, 0, "smooth"), (1, 1, 0.64, "erratic")]
        + [(2, 1.5, 0, "intermittent"), (3, 2, 0.64, "lumpy")],
    )


def test_discount_elasticity_recovers_known_within_product_elasticity(spark, shop_of):
    # Halving the price quadruples units sold. Product 3 would bias a pooled estimate.
    sales = [(1, 1, "0"), (1, 4, "0.5"), (1, 16, "0.75"), (2, 50, "0"), (2, 200, "0.5")]
    sales += [(3, 9000, "0.1"), (3, 9000, "0.1"), (1, 0, "0.5"), (1, 7, "1.0")]
    lines = [
        make_sale(1, YEAR_2023, 1, product_id, units, 1, discount)
        for product_id, units, discount in sales
    ]
    result_df = products.discount_elasticity(spark, shop_of(order_lines=lines))
    assert_rows(result_df, "products lines elasticity standard_error", [(3, 7, -2, 0)])


def test_product_life_cycle(spark, shop_of):
    catalog = [
        {"product_id": n, "launch_date": month(n) + timedelta(9)} for n in (0, 1)
    ]
    sales = [
        (0, month(0), 6),
        (0, month(1), 4),
        (1, month(0), 99),
        (1, month(3) - timedelta(1), 2),
    ]
    lines = [
        line(1, day, product_id=product_id, quantity=units)
        for product_id, day, units in sales
    ]
    assert_rows(
        products.product_life_cycle(
            spark, shop_of(products=catalog, order_lines=lines)
        ),
        "months_since_launch products units units_per_product",
        [(0, 2, 6, 3), (1, 2, 6, 3), (2, 1, 0, 0)],
    )


def test_time_splits(spark, monthly_shop):
    shop = monthly_shop({"Avo": [5, None, 7, 8]})
    assert_rows(
        forecasts.time_splits(spark, shop, months_back=[2, 4], horizon=1),
        "origin t y split",
        [
            (month(1), 0, 5, "train"),
            (month(1), 1, 0, "train"),
            (month(1), 2, 7, "test"),
        ],
    )


def test_forecast_intervals(spark, monthly_shop):
    # Month-over-month increases are 1, 2, ..., 12.
    shop = monthly_shop({"Avo": [t * (t + 1) // 2 for t in range(13)]})
    assert_rows(
        forecasts.forecast_intervals(spark, shop, horizon=2),
        "h n yhat yhat_low yhat_high",
        [(1, 12, 78, 78 + 2.1, 78 + 10.9), (2, 11, 78, None, None)],
    )


def test_forecast_top_down(spark, monthly_shop):
    shop = monthly_shop({"Avo": range(0, 72, 3), "Bela": range(24)})
    assert_rows(
        forecasts.forecast_top_down(spark, shop, horizon=1),
        "product_id period share category_yhat yhat",
        [(0, month(24), 0.75, 96, 72), (1, month(24), 0.25, 96, 24)],
    )


def test_repair_order_lines_and_rerun_clears_stale_quarantine_rows(
    spark, shop_of, tmp_path
):
    raw_amounts = [(2, "20.01"), (1, 12), (1, 9), (3, "3000.50"), (4, None), (0, 26)]
    raw_amounts += [(None, None), (-1, 5)]
    lines = [
        make_sale(n, YEAR_2023, 1, 1, *values, None)
        for n, values in enumerate(raw_amounts)
    ]
    lines.append(make_sale(8, YEAR_2024, 1, 1, 1, 0, None))
    repaired_df = cleaning.repair_order_lines(
        spark, shop_of(order_lines=lines), tmp_path
    )
    assert_rows(
        repaired_df.filter("order_id > 1"),
        "quantity gross usual_price repair destination",
        [
            (1, 9, 10.01, None, "curated"),
            (3, 30.01, 10.01, "decimal_point", "curated"),
            (4, 40.04, 10.01, "gross", "curated"),
            (3, 26, 10.01, "quantity", "curated"),
            (None, None, 10.01, None, "quarantine"),
            (-1, 5, 10.01, None, "quarantine"),
            (1, 0, None, None, "quarantine"),
        ],
    )
    cleaning.repair_order_lines(spark, shop_of(order_lines=lines[:5]), tmp_path)
    assert_rows(spark.read.parquet(f"{tmp_path}/quarantine"), "order_id", [(8,)])
    curated_df = spark.read.parquet(f"{tmp_path}/curated").filter("order_id >= 3")
    assert_rows(curated_df, "order_id gross_before", [(3, 3000.5), (4, None)])
