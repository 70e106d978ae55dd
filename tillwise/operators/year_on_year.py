"""Year-on-year comparisons of product sales across consecutive complete years.

Both operators take ``yearly_sales``: one row per ``product_id`` and ``order_year`` with sales.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import YEAR, Coverage
from tillwise.functions.measures import coalesce_zero, safe_divide
from tillwise.operators.ranking import ABC_THRESHOLDS, abc_classes
from tillwise.operators.series import Series


def price_volume_bridge(
    yearly_sales: DataFrame, by: Sequence[str], coverage: Coverage
) -> DataFrame:
    """Decompose each group's ``revenue`` change into additive volume, price and range effects.

    For products with positive ``units`` in both years, ``volume_effect`` is the change in units
    times the prior-year price, and ``price_effect`` is the change in price times current-year
    units. ``range_effect`` covers the rest: new products, discontinued products and lines with a
    null ``product_id``.
    """
    pairs = _year_pairs(
        yearly_sales, ["product_id", *by], coverage, revenue="zero", units="zero"
    )
    units_before = F.col("units_before")
    units_after = F.col("units_after")
    price_before = safe_divide("revenue_before", units_before)
    price_after = safe_divide("revenue_after", units_after)
    is_comparable = (
        F.col("product_id").isNotNull() & (units_before > 0) & (units_after > 0)
    )

    def sum_if(condition: Column, effect: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, effect)))

    return pairs.groupBy(*by, "order_year").agg(
        F.sum("revenue_before").alias("revenue_before"),
        F.sum("revenue_after").alias("revenue_after"),
        sum_if(is_comparable, (units_after - units_before) * price_before).alias(
            "volume_effect"
        ),
        sum_if(is_comparable, (price_after - price_before) * units_after).alias(
            "price_effect"
        ),
        sum_if(~is_comparable, F.col("revenue_after") - F.col("revenue_before")).alias(
            "range_effect"
        ),
    )


def abc_migration(
    yearly_sales: DataFrame,
    coverage: Coverage,
    thresholds: Sequence[float] = ABC_THRESHOLDS,
) -> DataFrame:
    """Count ``products`` per ABC class transition from ``class_before`` to ``class_after``.

    A product is classified as ``none`` for any year in which it has no positive ``revenue``.
    """
    clamped = yearly_sales.withColumn("earned", F.greatest("revenue", F.lit(0)))
    ranked = abc_classes(clamped, "product_id", "earned", ["order_year"], thresholds)
    classified = ranked.withColumn(
        "class", F.when(F.col("earned") > 0, F.col("abc_class"))
    )
    fills = {"revenue": "zero", "class": "null"}
    pairs = _year_pairs(classified, ["product_id"], coverage, **fills)
    class_cols = ["class_before", "class_after"]
    transitions = pairs.dropna(how="all", subset=class_cols).fillna(
        "none", subset=class_cols
    )
    return transitions.groupBy("order_year", *class_cols).agg(
        F.count("*").alias("products"),
        F.sum(F.col("revenue_after") - F.col("revenue_before")).alias("revenue_change"),
    )


def _year_pairs(
    yearly_sales: DataFrame, keys: Sequence[str], coverage: Coverage, **fills: str
) -> DataFrame:
    """Return ``<name>_before`` and ``<name>_after`` per key for consecutive complete years."""
    with_period = yearly_sales.withColumn(
        "period", F.make_date("order_year", F.lit(1), F.lit(1))
    )
    series = Series(with_period, keys, coverage.whole(YEAR))
    filled = series.fill_gaps(
        **{f"{name}_after": (name, fill) for name, fill in fills.items()}
    )
    lag_cols = {
        f"{name}_before": F.lag(f"{name}_after").over(series.in_time) for name in fills
    }
    return filled.withColumns(lag_cols | {"order_year": F.year("period")}).filter(
        F.col("t") > 0
    )
