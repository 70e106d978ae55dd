"""Time series analysis jobs for sales data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.calendar import DAY, QUARTER, WEEK, YEAR, Coverage, utc_date
from tillwise.operators import promotions, trends
from tillwise.operators.cleaning import standardize_labels
from tillwise.operators.series import Series
from tillwise.operators.slicing import Members
from tillwise.plans.shop import BRAND, CATEGORY, FISCAL_START_MONTH, PRODUCT, Shop
from tillwise.sources.tables import read_all_columns, read_table
from tillwise.workspace import materialize


def category_growth_report(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    members: Members | None = None,
) -> DataFrame:
    """Compute yearly revenue and growth per category from order lines with a matching header.

    ``is_complete`` is false for partial years, which could otherwise be mistaken for a decline.
    """
    shop = Shop.open(spark, data_dir).confirmed().sliced(start, end, members)
    # Aggregate the min and max dates together with the sums so the joins run only once.
    order_date = F.col("order_date")
    aggs = {"revenue": F.sum, "first": F.min, "last": F.max}
    totals = shop.totals(
        [*CATEGORY, "period"],
        aggs,
        period=YEAR.start(order_date),
        first=order_date,
        last=order_date,
    )
    yearly = materialize(totals.withColumnRenamed("revenue", "y"))
    series = Series(
        yearly, CATEGORY, Coverage.of(yearly, "first", "last").touched(YEAR)
    )
    return trends.period_growth(series, {"yoy": 1}).select(
        F.year("period").alias("order_year"),
        "category",
        F.col("y").alias("revenue"),
        F.col("yoy_growth").alias("yoy"),
        series.is_complete,
    )


def fill_gaps(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = PRODUCT
) -> DataFrame:
    """Return monthly revenue with missing months null-filled, zero-filled and forward-filled.

    Returns one row per key and month over the full date range, including months before the key's
    first sale. A month whose lines sum to 0 is not treated as missing.
    """
    series = Shop.open(spark, data_dir).series("revenue", keys, partial=True)
    filled = series.fill_gaps(
        y_null=("y", "null"), y_zero=("y", "zero"), y_last=("y", "last")
    )
    return filled.select("*", series.is_complete)


def period_growth(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = BRAND
) -> DataFrame:
    """Compute month-over-month and year-over-year changes in monthly revenue.

    Returns one row per key and month. ``*_change`` is the difference in revenue, and ``*_growth``
    is that difference as a fraction of the prior value.
    """
    series = Shop.open(spark, data_dir).series("revenue", keys, partial=True)
    growth = trends.period_growth(series, {"mom": 1, "yoy": 12})
    return growth.drop("t").select("*", series.is_complete)


def moving_stats(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = CATEGORY, days: int = 28
) -> DataFrame:
    """Return daily revenue with its mean and standard deviation over a trailing window.

    A window of whole weeks smooths out day-of-week effects. Both are null until the window is full.
    """
    series = Shop.open(spark, data_dir).series("revenue", keys, DAY)
    return trends.moving_stats(series, days).drop("t")


def running_total(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("state_id",)
) -> DataFrame:
    """Compute all-time, year-to-date and quarter-to-date running totals of daily revenue.

    Returns one row per key and day, including days without sales, for tracking against a target.
    """
    series = Shop.open(spark, data_dir).series("revenue", keys, DAY)
    reset_grains = {
        "total_to_date": None,
        "year_to_date": YEAR,
        "quarter_to_date": QUARTER,
    }
    return trends.running_totals(series, reset_grains).drop("t")


def fiscal_year_to_date(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("category", "region_name"),
    fiscal_start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Compare fiscal year-to-date revenue at each month end with the same period a year earlier.

    Only complete months are reported. Totals are null for a fiscal year that began before the data.
    """
    series = Shop.open(spark, data_dir).series("revenue", keys)
    totals = trends.fiscal_year_to_date(series, fiscal_start_month).drop("t", "y")
    return totals.withColumnsRenamed(
        {"ytd": "ytd_revenue", "prior_ytd": "prior_ytd_revenue"}
    )


def share_of_total(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = BRAND
) -> DataFrame:
    """Compute each key's share of quarterly revenue and its quarter-over-quarter change.

    A rising share means the key is growing faster than the shop overall, regardless of seasonality.
    """
    series = Shop.open(spark, data_dir).series("revenue", keys, QUARTER, partial=True)
    return (
        trends.share_of_total(series).drop("t", "total").select("*", series.is_complete)
    )


def payment_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's share of yearly orders after standardizing the raw labels.

    Returns one row per method and UTC year, with 0 orders for years in which the method was unused.
    """
    headers = read_table(spark, data_dir, "order_headers", ["placed_at", "payment_raw"])
    aliases = read_all_columns(spark, data_dir, "label_aliases")
    # Pre-aggregate so each raw label is standardized once per year instead of once per order.
    year = YEAR.start(utc_date("placed_at")).alias("period")
    raw_counts = materialize(headers.groupBy(year, "payment_raw").count())
    cleaned = standardize_labels(raw_counts, "payment_raw", "payment_method", aliases)
    orders = cleaned.groupBy("payment_method", "period").agg(F.sum("count").alias("y"))
    series = Series(
        orders, ["payment_method"], Coverage.of(raw_counts, "period").touched(YEAR)
    )
    return trends.share_of_total(series).select(
        F.year("period").alias("order_year"),
        "payment_method",
        F.col("y").alias("orders"),
        "share",
        "share_change",
    )


def linear_trend(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = PRODUCT
) -> DataFrame:
    """Fit a least-squares trend line to each key's monthly revenue.

    ``slope`` is the change per month, ``intercept`` is the fitted value in the first complete month
    and ``r2`` is the fraction of variance explained.
    """
    series = Shop.open(spark, data_dir).series("revenue", keys)
    return trends.linear_trend(series).withColumnRenamed("periods", "months")


def robust_trend(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = BRAND
) -> DataFrame:
    """Fit a least absolute deviations trend line to each key's monthly revenue.

    The fit is robust to spikes and mistyped amounts. ``abs_error`` is the sum of absolute errors.
    """
    series = Shop.open(spark, data_dir).series("revenue", keys)
    return trends.robust_trend(series).withColumnRenamed("periods", "months")


def compound_growth(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = BRAND
) -> DataFrame:
    """Compute the compound annual growth rate of revenue from the first to the last complete year.

    ``cagr`` is a fraction, and is null unless the key has positive revenue in both years.
    """
    growth = trends.compound_growth(
        Shop.open(spark, data_dir).series("revenue", keys, YEAR)
    )
    return growth.withColumnsRenamed(
        {"first_value": "first_revenue", "last_value": "last_revenue"}
    )


def seasonal_index(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = BRAND
) -> DataFrame:
    """Compute the seasonal index of units sold for each calendar month.

    An index of 1.2 means 20% above the key's monthly average. The series is not detrended first.
    """
    series = Shop.open(spark, data_dir).series("units", keys)
    return trends.seasonal_index(series).withColumnRenamed("position", "month_of_year")


def decompose(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = BRAND
) -> DataFrame:
    """Decompose monthly units into trend, seasonal and residual components.

    The components sum to ``y``. The trend is a centred 12-month moving average, so it is null for
    the first and last six months.
    """
    return trends.decompose(Shop.open(spark, data_dir).series("units", keys)).drop("t")


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = BRAND,
    weeks: int = 12,
    threshold: float = 3.0,
) -> DataFrame:
    """Flag anomalies in weekly revenue against a rolling baseline of the preceding weeks.

    ``z`` is the z-score relative to the baseline. Only complete Monday-to-Sunday weeks are
    evaluated.
    """
    series = Shop.open(spark, data_dir).series("revenue", keys, WEEK)
    return trends.detect_anomalies(series, weeks, threshold).drop("t")


def tag_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each order line with the promotion active on its order date.

    Overlaps resolve to the promotion with the latest start date, so no line is counted twice.
    """
    shop = Shop.open(spark, data_dir)
    sales = shop.sales("order_id", "product_id", "order_date", "revenue")
    promo_periods = read_all_columns(spark, data_dir, "promotions")
    return promotions.tag_periods(sales, promo_periods, shop.coverage)


def promotion_lift(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = CATEGORY,
    lookback_days: int = 28,
) -> DataFrame:
    """Compare daily revenue during each promotion with a baseline from the preceding days.

    A ``lift`` of 1.5 means 50% above the baseline. Days covered by other promotions are excluded
    from the baseline.
    """
    daily_revenue = Shop.open(spark, data_dir).series("revenue", keys, DAY)
    promo_periods = read_all_columns(spark, data_dir, "promotions")
    return promotions.promotion_lift(daily_revenue, promo_periods, lookback_days)
