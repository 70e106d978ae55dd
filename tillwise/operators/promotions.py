"""Sales analysis for promotions, defined by ``promo_name``, ``start_date`` and ``end_date``.

Date ranges are exploded to one row per day within the data's coverage, which turns every range join
into an equi-join on the date. Both bounds are inclusive, and a reversed range is empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import DAY, Coverage
from tillwise.functions.measures import safe_divide
from tillwise.operators.ranking import top_n
from tillwise.operators.series import Series


def tag_periods(
    sales: DataFrame, promotions: DataFrame, coverage: Coverage
) -> DataFrame:
    """Add the ``promo_name`` active on each ``order_date``, choosing by latest start, then name."""
    promo_days = _explode_promotion_days(
        promotions, F.col("start_date"), F.col("end_date"), coverage
    )
    latest_promos = top_n(
        promo_days, [F.desc("start_date"), F.asc("promo_name")], 1, ["period"]
    )
    labels = latest_promos.select(F.col("period").alias("order_date"), "promo_name")
    # Safe to broadcast: there is at most one label per covered day.
    tagged = sales.join(F.broadcast(labels), "order_date", "left")
    return tagged.select(*sales.columns, "promo_name")


def promotion_lift(
    daily: Series, promotions: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Compare each series' daily average during a promotion with its pre-promotion baseline.

    The baseline is the ``lookback_days`` before the start, excluding days with any promotion. The
    ``lift`` is descriptive; it does not show that the promotion caused the difference.
    """
    coverage = daily.calendar.coverage
    start = F.col("start_date")
    promo_days = _explode_promotion_days(promotions, start, F.col("end_date"), coverage)
    prior_days = _explode_promotion_days(
        promotions, F.date_sub(start, lookback_days), F.date_sub(start, 1), coverage
    )
    baseline_days = prior_days.join(promo_days.select("period"), "period", "left_anti")
    days = promo_days.withColumn("is_promo", F.lit(True)).unionByName(
        baseline_days.withColumn("is_promo", F.lit(False))
    )
    is_promo, y = F.col("is_promo"), F.col("y")
    means = (
        daily.rows()
        .join(days, "period")
        .groupBy("promo_name", *daily.keys)
        .agg(
            F.count_if(is_promo).cast("int").alias("promo_days"),
            F.count_if(~is_promo).cast("int").alias("baseline_days"),
            safe_divide(F.sum(F.when(is_promo, y)), F.count_if(is_promo)).alias(
                "promo_daily"
            ),
            safe_divide(F.sum(F.when(~is_promo, y)), F.count_if(~is_promo)).alias(
                "baseline_daily"
            ),
        )
    )
    lift = F.when(
        F.col("baseline_daily") > 0, safe_divide("promo_daily", "baseline_daily")
    )
    return means.filter(F.col("promo_days") > 0).withColumn("lift", lift)


def promoted_days(promotions: DataFrame, date_range: Coverage) -> list[bool]:
    """Return one flag per day in ``date_range``, indicating whether any promotion is active."""
    promo_days = _explode_promotion_days(
        promotions, F.col("start_date"), F.col("end_date"), date_range
    )
    promo_dates = set(promo_days.agg(F.collect_set("period")).first()[0])
    calendar = date_range.touched(DAY)
    return [calendar.first_day(t) in promo_dates for t in range(calendar.length)]


def _explode_promotion_days(
    promotions: DataFrame, first: Column, last: Column, coverage: Coverage
) -> DataFrame:
    """Return one row per promotion and day (``period``) from ``first`` to ``last``, within coverage."""
    start = F.greatest(first, F.lit(coverage.first))
    end = F.least(last, F.lit(coverage.last))
    days = F.explode(F.when((first <= last) & (start <= end), F.sequence(start, end)))
    return promotions.select("promo_name", "start_date", days.alias("period"))
