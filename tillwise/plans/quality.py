"""Data quality jobs for the order data."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.frames import union_by_name
from tillwise.functions.calendar import in_years
from tillwise.functions.measures import coalesce_zero
from tillwise.operators import quality
from tillwise.operators.seller_records import TRADING_YEARS
from tillwise.plans.shop import Shop
from tillwise.sources.tables import read_table

# Each entry is (foreign key on order lines, referenced table, check name, reverse check name).
_REFERENCE_CHECKS = (
    ("order_id", "order_headers", "line_without_header", "header_without_lines"),
    ("product_id", "products", "unknown_product", "product_never_sold"),
    ("customer_id", "customer_accounts", "unknown_customer", "customer_never_ordered"),
)


def validate_rows(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = TRADING_YEARS
) -> DataFrame:
    """Annotate each order line with the names of the validation rules it fails.

    No line is dropped, so callers can decide which failures to tolerate. A rule that evaluates to
    null counts as failed.
    """
    columns = (
        "order_id",
        "product_id",
        "order_date",
        "ship_date",
        "quantity",
        "gross",
        "discount",
    )
    rules = {
        "date_in_range": in_years("order_date", *years),
        "discount_in_range": F.col("discount").between(0, 1),
        "gross_positive": F.col("gross") > 0,
        "has_product": F.col("product_id").isNotNull(),
        "quantity_positive": F.col("quantity") > 0,
        "ships_after_order": F.col("ship_date") >= F.col("order_date"),
    }
    return quality.validate_rows(Shop.open(spark, data_dir).sales(*columns), rules)


def profile_columns(
    spark: SparkSession, data_dir: str, table: str = "order_lines"
) -> DataFrame:
    """Compute the null count, distinct count and numeric range of each column in a table.

    Returns one row per column, with exact counts. Useful as a first check on a new load.
    """
    df = read_table(spark, data_dir, table)
    return quality.profile_columns(df, df.columns)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of order, product and customer ids in both directions.

    Returns one row per ``check_name`` and ``unmatched_id``, with the row count for that id. Rows
    without an id are reported under a null ``unmatched_id``.
    """
    shop = Shop.open(spark, data_dir)
    results = [
        quality.unmatched_ids(
            shop.sales(key), shop.table(table, key), key, check, reverse_check
        )
        for key, table, check, reverse_check in _REFERENCE_CHECKS
    ]
    return union_by_name(results)


def reconcile_order_totals(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Find orders that are incomplete or whose charged total does not match their lines.

    Returns one row per order with a ``problem``: no_header, no_lines, no_total or mismatch.
    ``difference`` is the order total minus line revenue and the delivery fee.
    """
    shop = Shop.open(spark, data_dir)
    line_totals = shop.totals(["order_id"], ["lines", "revenue"])
    headers = shop.table("order_headers", "order_id", "order_total", "delivery_fee")
    orders = line_totals.join(
        headers.withColumn("has_header", F.lit(True)), "order_id", "full"
    )
    difference = F.col("order_total") - coalesce_zero("delivery_fee") - F.col("revenue")
    problem = (
        F.when(F.col("has_header").isNull(), "no_header")
        .when(F.col("lines").isNull(), "no_lines")
        .when(F.col("order_total").isNull(), "no_total")
        .when(F.abs(difference) > Decimal(str(tolerance)), "mismatch")
    )
    return orders.filter(problem.isNotNull()).select(
        "order_id",
        problem.alias("problem"),
        coalesce_zero("lines").alias("lines"),
        F.col("revenue").alias("line_revenue"),
        "order_total",
        difference.alias("difference"),
    )
