"""Customer analytics jobs covering value, retention, acquisition and churn."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.calendar import MONTH, QUARTER, in_years
from tillwise.operators import customers
from tillwise.operators.customers import RFM_INPUTS
from tillwise.operators.summaries import HEADLINE_INPUTS
from tillwise.plans.shop import CATEGORY, Shop
from tillwise.sources.sinks import write_table
from tillwise.workspace import new_scratch_folder


def customer_insights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``customer_profiles`` with each customer's value, purchase interval and top category.

    One row per customer who has ordered, with or without an account. A rerun overwrites the table.
    """
    output_dir = output_dir or new_scratch_folder(spark, "customers")
    shop = Shop.open(spark, data_dir)
    sales = shop.sales(*RFM_INPUTS)
    spending = shop.sales("customer_id", "category", "revenue")
    top_categories = customers.top_attribute_by_revenue(spending, "category").toDF(
        "customer_id", "top_category"
    )
    profiles = (
        customers.customer_value(sales)
        .join(customers.purchase_intervals(sales), "customer_id")
        .join(top_categories, "customer_id", "left")
        .join(
            shop.table("customer_accounts", "customer_id", "segment"),
            "customer_id",
            "left",
        )
    )
    metrics = (
        "first_order",
        "last_order",
        "orders",
        "revenue",
        "median_gap_days",
        "top_category",
    )
    result = profiles.select("customer_id", "segment", *metrics)
    return write_table(result, f"{output_dir}/customer_profiles")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on recency, frequency and monetary value (RFM) using exact quintiles.

    Scores range from 1 to 5 (best) and are intended for campaign targeting. Recency is measured
    from the latest order date in the data.
    """
    shop = Shop.open(spark, data_dir)
    return customers.rfm_scores(shop.sales(*RFM_INPUTS), shop.coverage.last)


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores using approximate quintiles to avoid sorting all customers."""
    shop = Shop.open(spark, data_dir)
    return customers.rfm_scores(
        shop.sales(*RFM_INPUTS), shop.coverage.last, approx=True
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for cohorts defined by first purchase month.

    Returns one row per ``cohort`` and ``months_since`` with at least one active customer.
    """
    sales = Shop.open(spark, data_dir).sales("customer_id", "order_date")
    retention = customers.cohort_retention(sales, MONTH)
    return retention.withColumnRenamed("periods_since", "months_since")


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per customer for each quarterly acquisition cohort.

    ``value_per_customer`` accumulates over complete quarters, starting with the cohort's first.
    The denominator includes customers who never made a repeat purchase.
    """
    shop = Shop.open(spark, data_dir)
    sales = shop.sales("customer_id", "order_date", "revenue")
    ltv_curves = customers.lifetime_value(sales, shop.coverage.whole(QUARTER))
    return ltv_curves.withColumnRenamed("periods_since", "quarters_since")


def customer_flow(
    spark: SparkSession, data_dir: str, year_before: int = 2023, year_after: int = 2024
) -> DataFrame:
    """Classify customers as retained, lost or gained between two years.

    Orders from other years are ignored, so a gained customer is not necessarily a first-time buyer.
    """
    sales = Shop.open(spark, data_dir).sales("customer_id", "order_date")
    before, after = (
        in_years("order_date", year, year) for year in (year_before, year_after)
    )
    return customers.customer_flow(sales, before, after)


def new_and_returning_revenue(
    spark: SparkSession, data_dir: str, dormant_months: int = 12
) -> DataFrame:
    """Break down monthly revenue by new, returning, reactivated and guest buyers.

    Shows whether growth comes from acquisition or retention. A buyer counts as reactivated when
    they order after more than ``dormant_months`` months of inactivity.
    """
    sales = Shop.open(spark, data_dir).sales("order_date", *HEADLINE_INPUTS)
    breakdown = customers.revenue_by_buyer_type(sales, dormant_months)
    return breakdown.select(
        "period", "buyer_type", "customers", "orders", "revenue", "share"
    )


def active_customers_approx(
    spark: SparkSession, data_dir: str, by: Sequence[str] = CATEGORY
) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct customer counts.

    Returns one row per group and month, with a relative error of about 1%.
    """
    shop = Shop.open(spark, data_dir)
    sales = shop.sales(*by, "customer_id", "order_date")
    window_sizes = {
        "customers_month": 1,
        "customers_12m": 12,
        "customers_to_date": None,
    }
    return customers.active_customers(
        sales, by, shop.coverage.touched(MONTH), window_sizes
    )
