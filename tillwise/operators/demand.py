"""Demand analysis: pattern classification, discount elasticity and product life cycle curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.frames import union_by_name
from tillwise.functions.calendar import Calendar
from tillwise.functions.measures import coalesce_zero, safe_divide
from tillwise.operators.series import Series

# Demand classification thresholds from Syntetos, Boylan and Croston (2005).
INTERVAL_THRESHOLD = 1.32
VARIATION_THRESHOLD = 0.49


def classify_demand(series: Series) -> DataFrame:
    """Classify each series with demand as smooth, erratic, intermittent or lumpy.

    ``mean_interval`` is the average demand interval: periods since the first demand divided by
    periods with demand. ``size_variation`` is the squared coefficient of variation of the positive
    demand sizes. Trend and seasonal models suit the first two classes; the others are mostly zeros
    and are better modeled as a demand rate.
    """
    calendar = series.calendar
    t = calendar.index("period")
    demand_size = F.col("y").cast("decimal(20,4)")
    positive_demand = series.observed.filter(
        t.between(0, calendar.origin()) & (F.col("y") > 0)
    )
    count, total = F.count("*"), F.sum(demand_size)
    variance_numerator = count * F.sum(demand_size * demand_size) - total * total
    demand_stats = positive_demand.groupBy(*series.keys).agg(
        count.alias("demand_periods"),
        safe_divide(calendar.length - F.min(t), count).alias("mean_interval"),
        safe_divide(variance_numerator, total * total).alias("size_variation"),
    )
    is_sparse = F.col("mean_interval") > INTERVAL_THRESHOLD
    is_variable = F.col("size_variation") > VARIATION_THRESHOLD
    sparse_class = F.when(is_variable, "lumpy").otherwise("intermittent")
    frequent_class = F.when(is_variable, "erratic").otherwise("smooth")
    return demand_stats.withColumn(
        "demand_class", F.when(is_sparse, sparse_class).otherwise(frequent_class)
    )


def discount_elasticity(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the percent change in order line quantity per 1% discount-driven change in price.

    Regresses log quantity on ``log(1 - discount)`` with product fixed effects, so only lines of
    the same product are compared. Lines with invalid values are excluded.
    """
    is_valid = (
        (F.col("quantity") > 0) & (F.col("discount") >= 0) & (F.col("discount") < 1)
    )
    valid_lines = sales.filter(is_valid & F.col("product_id").isNotNull())
    log_price = F.log1p(-F.col("discount").cast("double"))
    log_quantity = F.log("quantity")
    # With a constant discount, sxx and sxy are only floating-point error and must be set to 0.
    discount_varies = F.min("discount") < F.max("discount")
    product_stats = valid_lines.groupBy(*by, "product_id").agg(
        F.count("*").alias("lines"),
        F.when(discount_varies, F.regr_sxx(log_quantity, log_price))
        .otherwise(0.0)
        .alias("sxx"),
        F.when(discount_varies, F.regr_sxy(log_quantity, log_price))
        .otherwise(0.0)
        .alias("sxy"),
        F.regr_syy(log_quantity, log_price).alias("syy"),
    )
    elasticity = safe_divide(F.sum("sxy"), F.sum("sxx"))
    residual_ss = F.abs(F.sum("syy") - elasticity * F.sum("sxy"))
    degrees_of_freedom = F.sum("lines") - F.count("*") - 1
    return product_stats.groupBy(*by).agg(
        F.count("*").alias("products"),
        F.sum("lines").alias("lines"),
        elasticity.alias("elasticity"),
        F.sqrt(safe_divide(residual_ss, degrees_of_freedom * F.sum("sxx"))).alias(
            "standard_error"
        ),
    )


def life_cycle(
    unit_sales: DataFrame, catalog: DataFrame, by: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Compute ``units`` sold per product at each ``age``, measured in periods since launch.

    ``unit_sales`` has units by ``launch_date`` and ``period``; ``catalog`` lists the products. The
    denominator, ``products``, counts every product that had that age during the calendar, sold or
    not, so the curve does not decline just because few products are old enough.
    """
    launch_index = calendar.index(calendar.grain.start("launch_date")).alias("launch")
    t = calendar.index("period")
    units_by_age = unit_sales.filter(
        t.between(0, calendar.origin()) & (t >= launch_index)
    ).select(*by, (t - launch_index).alias("age"), "units")
    min_age = F.greatest(-F.col("launch"), F.lit(0))
    max_age = calendar.origin() - F.col("launch")
    cohorts = catalog.groupBy(*by, launch_index).count().filter(min_age <= max_age)
    products_by_age = cohorts.select(
        *by, F.explode(F.sequence(min_age, max_age)).alias("age"), "count"
    )
    totals_by_age = (
        union_by_name([units_by_age, products_by_age])
        .groupBy(*by, "age")
        .agg(
            F.sum("count").alias("products"),
            coalesce_zero(F.sum("units")).alias("units"),
        )
    )
    return totals_by_age.withColumn(
        "units_per_product", safe_divide("units", "products")
    )
