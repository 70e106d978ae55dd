"""Jobs that aggregate order lines into chart data.

The ``start``, ``end`` and ``members`` parameters filter the input to lines dated in
``[start, end)`` whose columns match the allowed values.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.frames import cast_columns
from tillwise.functions.measures import AMOUNT
from tillwise.operators import charts
from tillwise.operators.quantiles import QUARTILES
from tillwise.operators.slicing import Members
from tillwise.plans.shop import BRAND, CATEGORY, Shop


def histogram(
    spark: SparkSession,
    data_dir: str,
    low: float = 0,
    high: float = 20_000,
    bins: int = 40,
    by: Sequence[str] = CATEGORY,
    start: date | None = None,
    end: date | None = None,
    members: Members | None = None,
) -> DataFrame:
    """Count line amounts in equal-width bins, including empty, underflow and overflow bins.

    Bin 0 holds amounts below ``low``, and the last bin holds amounts at or above ``high``.
    """
    shop = Shop.open(spark, data_dir).sliced(start, end, members)
    amounts = shop.sales(*by, "gross")
    counts = charts.histogram(amounts, "gross", low, high, bins, by)
    return cast_columns(counts, AMOUNT, "bin_low", "bin_high").withColumnRenamed(
        "count", "lines"
    )


def box_stats(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("category", "order_year"),
    start: date | None = None,
    end: date | None = None,
    members: Members | None = None,
) -> DataFrame:
    """Compute box plot statistics for line amounts using exact quartiles.

    Returns one row per group with the line count, quartiles, whiskers and number of outliers beyond
    the whiskers.
    """
    shop = Shop.open(spark, data_dir).sliced(start, end, members)
    stats = charts.box_stats(shop.sales(*by, "gross"), "gross", by)
    return cast_columns(stats, "double", *QUARTILES).withColumnRenamed("count", "lines")


def box_stats_approx(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = BRAND,
    start: date | None = None,
    end: date | None = None,
    members: Members | None = None,
) -> DataFrame:
    """Compute box plot statistics for line amounts using approximate quartiles.

    Each quartile is an observed amount with a small rank error. The other statistics are exact
    given those quartiles.
    """
    shop = Shop.open(spark, data_dir).sliced(start, end, members)
    amounts = shop.sales(*by, "gross")
    return charts.box_stats(amounts, "gross", by, approx=True).withColumnRenamed(
        "count", "lines"
    )


def heatmap(
    spark: SparkSession,
    data_dir: str,
    measure: str = "revenue",
    start: date | None = None,
    end: date | None = None,
    members: Members | None = None,
) -> DataFrame:
    """Pivot ``measure`` into one row per year with month columns ``m01`` to ``m12``.

    Shows growth across years and seasonality across months. Months with no order lines are null.
    """
    shop = Shop.open(spark, data_dir).sliced(start, end, members)
    sales = shop.sales("order_year", measure, month=F.month("order_date"))
    month_cols = {month: f"m{month:02d}" for month in range(1, 13)}
    return charts.heatmap(sales, "order_year", "month", measure, month_cols)


def correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = (
        "quantity",
        "gross",
        "discount",
        "list_price",
        "ship_days",
    ),
    start: date | None = None,
    end: date | None = None,
    members: Members | None = None,
) -> DataFrame:
    """Compute Pearson correlations between the numeric measures of order lines.

    Returns one row per ordered pair (long format, suitable for a heatmap). Each correlation uses
    only the lines where both measures are non-null.
    """
    shop = Shop.open(spark, data_dir).sliced(start, end, members)
    return charts.correlation_matrix(shop.sales(*measures), measures)
