"""Customer behavior over time. Guests (null ``customer_id``) are excluded unless noted.

To limit skew, sales are pre-aggregated by customer and day, month or order before being partitioned
by customer. A high-volume reseller therefore contributes only one row per period or order.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arrays import differences, sorted_quantile
from tillwise.functions.calendar import MONTH, Calendar, Grain
from tillwise.functions.measures import safe_divide
from tillwise.operators.joins import lookup
from tillwise.operators.quantiles import quantiles
from tillwise.operators.ranking import top_n
from tillwise.operators.series import Series
from tillwise.operators.summaries import SKETCH_BITS, headline
from tillwise.workspace import stage

RFM_INPUTS = ("customer_id", "order_id", "order_date", "revenue")
RFM_MEASURES = ("recency_days", "orders", "revenue")
QUINTILE_CUTS = {"cut_1": 0.2, "cut_2": 0.4, "cut_3": 0.6, "cut_4": 0.8}


def filter_known_customers(sales: DataFrame) -> DataFrame:
    """Return sales with a non-null ``customer_id``."""
    return sales.filter(F.col("customer_id").isNotNull())


def customer_value(sales: DataFrame) -> DataFrame:
    """Compute ``first_order``, ``last_order``, distinct ``orders`` and ``revenue`` per customer."""
    return (
        filter_known_customers(sales)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )


def rfm_measures(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute ``recency_days`` at ``as_of``, distinct ``orders`` and ``revenue`` per customer."""
    recency = F.datediff(F.lit(as_of), "last_order").alias("recency_days")
    return customer_value(sales).select("customer_id", recency, "orders", "revenue")


def rfm_scores(sales: DataFrame, as_of: date, approx: bool = False) -> DataFrame:
    """Add ``r_score``, ``f_score`` and ``m_score``, from 1 to 5 (best), to :func:`rfm_measures`.

    Scores are based on the number of quintile cutoffs a value exceeds. Unlike ``ntile``, this gives
    equal values the same score and avoids sorting all customers in a single task.
    """
    customers = stage(rfm_measures(sales, as_of))
    unpivoted = customers.unpivot([], list(RFM_MEASURES), "measure", "value")
    quintiles = quantiles(unpivoted, "value", QUINTILE_CUTS, ["measure"], approx)
    cutoffs = {
        measure: values for measure, *values in quintiles.take(len(RFM_MEASURES))
    }

    def count_cutoffs_exceeded(measure: str) -> Column:
        return sum(
            (
                (F.col(measure) > cutoff).cast("int")
                for cutoff in cutoffs.get(measure, [])
            ),
            F.lit(0),
        )

    return customers.withColumns(
        {
            "r_score": 5 - count_cutoffs_exceeded("recency_days"),
            "f_score": 1 + count_cutoffs_exceeded("orders"),
            "m_score": 1 + count_cutoffs_exceeded("revenue"),
        }
    )


def cohort_retention(sales: DataFrame, grain: Grain) -> DataFrame:
    """Compute active customers and retention by first-purchase ``cohort`` and ``periods_since``."""
    cohort = F.min("period").over(Window.partitionBy("customer_id"))
    periods_since = grain.between("cohort", "period").cast("int").alias("periods_since")
    activity = _active_periods(sales, grain).withColumn("cohort", cohort)
    return (
        activity.groupBy("cohort", periods_since)
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )


def lifetime_value(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute cumulative revenue per customer by ``cohort`` and ``periods_since``."""
    grain = calendar.grain
    grouped_sales = filter_known_customers(sales).groupBy(
        "customer_id", grain.start("order_date").alias("period")
    )
    cohort = F.min("period").over(Window.partitionBy("customer_id"))
    totals = (
        grouped_sales.agg(F.sum("revenue").alias("y"))
        .withColumn("cohort", cohort)
        .groupBy("cohort", "period")
        .agg(F.sum("y").alias("y"), F.count("*").alias("buyers"))
    )
    series = Series(
        totals.filter(F.col("cohort") >= calendar.start), ["cohort"], calendar
    )
    gap_filled = series.fill_gaps(revenue=("y", "zero"), buyers=("buyers", "null"))
    cohort_size = F.first("buyers").over(series.in_time)
    return gap_filled.filter(F.col("period") >= F.col("cohort")).select(
        "cohort",
        grain.between("cohort", "period").cast("int").alias("periods_since"),
        cohort_size.alias("cohort_size"),
        "revenue",
        safe_divide(F.sum("revenue").over(series.in_time), cohort_size).alias(
            "value_per_customer"
        ),
    )


def customer_flow(
    sales: DataFrame, before_filter: Column, after_filter: Column
) -> DataFrame:
    """Label each customer's ``flow`` between two subsets of sales as retained, lost or gained."""
    active_before = F.bool_or(before_filter)
    active_after = F.bool_or(after_filter)
    flow = (
        F.when(active_before & active_after, "retained")
        .when(active_before, "lost")
        .otherwise("gained")
    )
    filtered = filter_known_customers(sales).filter(before_filter | after_filter)
    return filtered.groupBy("customer_id").agg(flow.alias("flow"))


def revenue_by_buyer_type(sales: DataFrame, dormant_months: int = 12) -> DataFrame:
    """Compute monthly headline metrics and revenue ``share`` by ``buyer_type``.

    Customers are ``new`` in their first month, ``reactivated`` if their previous active month was
    over ``dormant_months`` earlier, and ``returning`` otherwise. Anonymous buyers are ``guest``.
    """
    prev_period = F.lag("period").over(
        Window.partitionBy("customer_id").orderBy("period")
    )
    gap_months = MONTH.between(prev_period, "period")
    activation_type = F.when(prev_period.isNull(), "new").when(
        gap_months > dormant_months, "reactivated"
    )
    activations = (
        _active_periods(sales, MONTH).withColumn("arrival", activation_type).dropna()
    )
    sales_with_period = sales.withColumn("period", MONTH.start("order_date"))
    default_type = F.when(F.col("customer_id").isNull(), "guest").otherwise("returning")
    classified = lookup(
        sales_with_period, stage(activations), ["customer_id", "period"]
    ).withColumn("buyer_type", F.coalesce("arrival", default_type))
    share = safe_divide("revenue", F.sum("revenue").over(Window.partitionBy("period")))
    return headline(classified, ["period", "buyer_type"], ids_like=sales).withColumn(
        "share", share
    )


def active_customers(
    sales: DataFrame,
    by: Sequence[str],
    calendar: Calendar,
    window_sizes: Mapping[str, int | None],
) -> DataFrame:
    """Estimate distinct customers per group over rolling windows ending at each ``period``.

    A window size of None gives a cumulative count. One HyperLogLog sketch per group and period is
    shuffled, and the sketches are then merged over each window.
    """
    sketches = sales.groupBy(
        *by, calendar.grain.start("order_date").alias("period")
    ).agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    series = Series(sketches, by, calendar)

    def estimate_distinct(periods: int | None) -> Column:
        start = Window.unboundedPreceding if periods is None else 1 - periods
        merged_sketch = F.hll_union_agg("sketch").over(
            series.in_time.rowsBetween(start, 0)
        )
        return F.hll_sketch_estimate(merged_sketch)

    estimates = [
        estimate_distinct(periods).alias(name) for name, periods in window_sizes.items()
    ]
    return series.fill_gaps(sketch=("sketch", "null")).select(*by, "period", *estimates)


def purchase_intervals(sales: DataFrame) -> DataFrame:
    """Compute ``median_gap_days`` between purchase dates per customer; null with only one date."""
    day = F.unix_date("order_date").alias("day")
    purchase_days = filter_known_customers(sales).select("customer_id", day).distinct()
    return (
        purchase_days.groupBy("customer_id")
        .agg(F.sort_array(F.collect_list("day")).alias("days"))
        .withColumn("gaps", F.sort_array(differences(F.col("days"), F.lit(1))))
        .select(
            "customer_id", sorted_quantile(F.col("gaps"), 0.5).alias("median_gap_days")
        )
    )


def top_attribute_by_revenue(sales: DataFrame, attribute: str) -> DataFrame:
    """Return each customer's top non-null ``attribute`` by revenue (the lowest value on ties)."""
    valid_sales = filter_known_customers(sales).filter(F.col(attribute).isNotNull())
    totals = valid_sales.groupBy("customer_id", attribute).agg(
        F.sum("revenue").alias("revenue")
    )
    top_ranked = top_n(
        totals, [F.desc("revenue"), F.asc(attribute)], 1, ["customer_id"]
    )
    return top_ranked.select("customer_id", attribute)


def _active_periods(sales: DataFrame, grain: Grain) -> DataFrame:
    period = grain.start("order_date").alias("period")
    return filter_known_customers(sales).select("customer_id", period).distinct()
