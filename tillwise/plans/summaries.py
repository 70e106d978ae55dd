"""Jobs that filter and aggregate sales into dashboard metrics.

Jobs that take ``start``, ``end`` and ``members`` filter order lines to the date range
``[start, end)`` and the allowed column values in ``members``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.calendar import GRAINS
from tillwise.functions.measures import coalesce_zero, safe_divide
from tillwise.operators import slicing, summaries
from tillwise.operators.slicing import Members
from tillwise.operators.summaries import HEADLINE_INPUTS
from tillwise.plans.shop import CATEGORY, FISCAL_START_MONTH, Shop
from tillwise.sources.sinks import write_table
from tillwise.workspace import new_scratch_folder, staged

# Lower bounds of the discount bands.
DISCOUNT_EDGES = (0.0, 0.05, 0.10, 0.20, 0.30, 0.50, 1.00)

# Default filters for the dashboard page.
PAGE_MEMBERS = {
    "category": ("Clothing", "Grocery", "Sports, Outdoors"),
    "region_name": ("North", "West"),
}


def filter_sales(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2020, 4, 1),
    end: date = date(2024, 4, 1),
    categories: Sequence[str] = ("Phones", "Home & Kitchen", "Décor"),
    regions: Sequence[str] = ("South", "West"),
) -> DataFrame:
    """Return the order lines in ``[start, end)`` for the given categories and regions.

    This is the drill-down behind a dashboard's filters. Labels must match exactly, and lines with
    an unknown product or region are excluded.
    """
    members = {"category": categories, "region_name": regions}
    id_columns = "order_id", "order_date", "customer_id", "product_id"
    shop = Shop.open(spark, data_dir).sliced(start, end, members)
    return shop.sales(*id_columns, *members, "quantity", "revenue")


def add_calendar(
    spark: SparkSession, data_dir: str, fiscal_start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Add the calendar and fiscal attributes of the order date to each order line.

    Weeks and weekdays follow ISO 8601, and a fiscal year is named by the year in which it starts.
    """
    lines = Shop.open(spark, data_dir).sales("order_id", "product_id", "order_date")
    return slicing.add_calendar(lines, "order_date", fiscal_start_month)


def sales_by_period(
    spark: SparkSession,
    data_dir: str,
    grains: Sequence[str] = tuple(GRAINS),
    by: Sequence[str] = CATEGORY,
    start: date | None = None,
    end: date | None = None,
    members: Members | None = None,
) -> DataFrame:
    """Aggregate revenue, units, orders and customers by day, week, month, quarter and year.

    Returns one row per ``grain``, ``period`` and group with sales. ``is_complete`` is false for a
    period that the data only partially covers.
    """
    shop = Shop.open(spark, data_dir).sliced(start, end, members)
    sales = shop.sales("order_date", *by, *HEADLINE_INPUTS)
    selected_grains = [GRAINS[name] for name in grains]
    return summaries.sales_by_period(
        sales, selected_grains, shop.coverage, by, ids_like=shop.lines
    )


def sales_rollup(
    spark: SparkSession,
    data_dir: str,
    hierarchy: Sequence[str] = ("category", "brand", "product_id"),
    mode: str = "rollup",
    start: date | None = None,
    end: date | None = None,
    members: Members | None = None,
) -> DataFrame:
    """Roll up revenue and units over a hierarchy, with subtotals at every level.

    ``level`` is a bitmask of the rolled-up columns, which distinguishes a subtotal from a null
    dimension value.
    """
    shop = Shop.open(spark, data_dir).sliced(start, end, members)
    leaf_totals = shop.totals(hierarchy, ["revenue", "units"])
    return summaries.sales_rollup(leaf_totals, hierarchy, mode)


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("segment", "sales_channel"),
    start: date | None = None,
    end: date | None = None,
    members: Members | None = None,
) -> DataFrame:
    """Compute exact KPIs per group, including revenue per order and per customer.

    Guest checkouts count toward revenue and orders but not the customer count.
    """
    shop = Shop.open(spark, data_dir).sliced(start, end, members)
    return summaries.kpi_summary(
        shop.sales(*by, *HEADLINE_INPUTS), by, ids_like=shop.lines
    )


def kpi_summary_approx(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("order_year", "state_name"),
    start: date | None = None,
    end: date | None = None,
    members: Members | None = None,
) -> DataFrame:
    """Compute KPIs per group with approximate order and customer counts (about 1% error).

    Revenue and units remain exact. Use this when exact distinct counts are too expensive.
    """
    shop = Shop.open(spark, data_dir).sliced(start, end, members)
    sales = shop.sales(*by, *HEADLINE_INPUTS)
    return summaries.kpi_summary(sales, by, approx=True)


def dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filters: Sequence[str] = ("order_year", "category", "region_name"),
) -> DataFrame:
    """Write the ``dashboard`` table: a KPI cube over every combination of dashboard filters.

    Distinct counts are not additive, so each combination is precomputed as its own row.
    """
    output_dir = output_dir or new_scratch_folder(spark, "dashboard")
    shop = Shop.open(spark, data_dir)
    sales = shop.sales(*filters, *HEADLINE_INPUTS)
    kpi_cube = summaries.headline_cube(sales, filters, ids_like=shop.lines)
    dashboard = kpi_cube.withColumn("avg_order_value", safe_divide("revenue", "orders"))
    return write_table(dashboard, f"{output_dir}/dashboard")


def filtered_sales_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date | None = date(2022, 4, 15),
    end: date | None = date(2025, 4, 15),
    members: Members | None = PAGE_MEMBERS,
    top_products: int = 10,
    bin_width: int = 500,
) -> DataFrame:
    """Write the ``panels`` table: all metrics for a dashboard page, from the same filtered lines.

    Returns one row per ``panel`` and ``label``: the ``total``, each ``month`` and ``category``,
    each ``top_product`` and each ``amount_bin``. A rerun overwrites the table.
    """
    output_dir = output_dir or new_scratch_folder(spark, "dashboard-page")
    shop = Shop.open(spark, data_dir).sliced(start, end, members)
    columns = "order_date", "category", "product_id", "gross", *HEADLINE_INPUTS
    with staged(shop.sales(*columns)) as sales:
        page = summaries.dashboard_page(sales, top_products, bin_width)
        return write_table(page, f"{output_dir}/panels")


def discount_bands(
    spark: SparkSession,
    data_dir: str,
    edges: Sequence[float] = DISCOUNT_EDGES,
    by: Sequence[str] = CATEGORY,
) -> DataFrame:
    """Aggregate quantity, revenue and discount given per discount band.

    ``band`` counts the edges at or below a line's discount, so band 0 holds negative discounts.
    The results are descriptive and do not imply causation.
    """
    totals = Shop.open(spark, data_dir).totals(
        [*by, "band"],
        ["lines", "units", "with_quantity", "revenue", "discount_given"],
        band=summaries.band("discount", edges),
        with_quantity=F.col("quantity").isNotNull().cast("int"),
    )
    mean_quantity = safe_divide("units", "with_quantity").alias("mean_quantity")
    return totals.select(
        *by, "band", "lines", mean_quantity, "revenue", "discount_given"
    )


def shipping_and_returns(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("order_year", "region_name"),
) -> DataFrame:
    """Compute shipping time percentiles and return rates per group.

    Lines shipped before their order date are counted separately. Shipping times are whole days, so
    exact percentiles need only a frequency count per duration.
    """
    counts = Shop.open(spark, data_dir).totals(
        [*by, "ship_days"],
        ["lines", "returns", "decided"],
        returns=F.col("returned").cast("int"),
        decided=F.col("returned").isNotNull().cast("int"),
    )
    ship_days = F.col("ship_days")
    line_count = F.col("lines")
    percentiles = F.percentile(
        F.when(ship_days >= 0, ship_days), [0.5, 0.9], line_count
    )
    return counts.groupBy(*by).agg(
        F.sum(line_count).alias("lines"),
        coalesce_zero(F.sum(F.when(ship_days.isNull(), line_count))).alias("unshipped"),
        coalesce_zero(F.sum(F.when(ship_days < 0, line_count))).alias("impossible"),
        percentiles[0].alias("median_days"),
        percentiles[1].alias("p90_days"),
        safe_divide(F.sum("returns"), F.sum("decided")).alias("return_rate"),
    )
