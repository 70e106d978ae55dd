"""Demand forecasts with automatic method selection per series and 80% prediction intervals.

Series with demand in most periods of the last two seasons, and some earlier demand, use
``holt_winters`` with smoothing parameters tuned on their own history. Series with no demand in the
last season are ``dormant`` and forecast as 0. All others, new or intermittent, use a smoothed
``demand_rate``.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.frames import union_by_name
from tillwise.functions.arrays import array_sum
from tillwise.functions.calendar import Calendar
from tillwise.functions.fitting import tuned_holt_winters
from tillwise.functions.forecasters import demand_rate
from tillwise.operators.demand import INTERVAL_THRESHOLD
from tillwise.operators.series import Series
from tillwise.workspace import stage

# Smoothing parameters for level, trend and seasonality. Low because per-product demand is noisy.
CANDIDATE_WEIGHTS = tuple(
    product((0.05, 0.1, 0.2, 0.4), (0.0, 0.05), (0.05, 0.15, 0.3))
)
RATE_SMOOTHING_WEIGHT = 0.2

# Fraction by which the prediction interval widens with each additional forecast step.
_INTERVAL_WIDENING_RATE = 0.05


def choose_methods(series: Series, origins: Sequence[int], horizon: int) -> DataFrame:
    """Return the ``method``, parameters and ``steps`` for each ``origin`` and series seen by then.

    The smoothing parameters are ``alpha``, ``beta`` and ``gamma``; for ``demand_rate``, the first
    two apply to demand size and demand probability. Each step has ``period``, ``h``, the actual
    ``y``, ``yhat``, ``yhat_low`` and ``yhat_high``. Origins with fewer than three seasons of
    history are skipped, negative values are clipped to 0, and forecasts use no data after their
    origin.
    """
    min_origin = 3 * series.calendar.grain.season - 1
    histories = stage(series.with_first_seen().histories())
    valid_origins = sorted({origin for origin in origins if origin >= min_origin})
    plans = [
        _build_forecast_plan(histories, series.calendar, origin, horizon)
        for origin in valid_origins or [min_origin]
    ]
    combined = union_by_name(plans).filter(F.lit(bool(valid_origins)))
    return combined.select(
        *series.keys, "origin", "method", "alpha", "beta", "gamma", "steps"
    )


def _build_forecast_plan(
    histories: DataFrame, calendar: Calendar, origin: int, horizon: int
) -> DataFrame:
    season = calendar.grain.season
    length = origin + 1
    method = F.col("method")
    demands = F.transform(
        F.slice("history", 1, length), lambda y: F.greatest(y, F.lit(0.0))
    )
    observed = histories.filter(F.col("first_seen") <= origin).withColumn(
        "past", demands
    )
    past_demand = F.col("past")
    classified = observed.withColumn(
        "method", _select_method(past_demand, length, season)
    )

    tuned = tuned_holt_winters(past_demand, season, horizon, CANDIDATE_WEIGHTS).alias(
        "tuned"
    )
    demand_rate_cols = {
        **dict.fromkeys(["alpha", "beta"], F.lit(RATE_SMOOTHING_WEIGHT)),
        "forecasts": demand_rate(RATE_SMOOTHING_WEIGHT, RATE_SMOOTHING_WEIGHT)(
            past_demand, length, season, horizon
        ),
    }
    fitted = union_by_name(
        [
            classified.filter(method == "holt_winters")
            .select("*", tuned)
            .select("*", "tuned.*"),
            classified.filter(method == "demand_rate").withColumns(demand_rate_cols),
            classified.filter(method == "dormant").withColumn(
                "forecasts", F.lit([0.0] * horizon)
            ),
        ]
    )

    def build_step(forecast: Column, offset: Column) -> Column:
        yhat = F.greatest(forecast, F.lit(0.0))
        half_width = (
            F.col("noise") * F.sqrt(yhat) * (1 + _INTERVAL_WIDENING_RATE * offset)
        )
        return F.struct(
            calendar.period(offset + length).alias("period"),
            (offset + 1).cast("bigint").alias("h"),
            F.get("history", offset + length).alias("y"),
            yhat.alias("yhat"),
            F.greatest(yhat - half_width, F.lit(0.0)).alias("yhat_low"),
            (yhat + half_width).alias("yhat_high"),
        )

    return fitted.withColumn("noise", _estimate_noise(past_demand, season)).withColumns(
        {
            "origin": F.lit(calendar.first_day(origin)),
            "steps": F.transform("forecasts", build_step),
        }
    )


def _select_method(past_demand: Column, length: int, season: int) -> Column:
    def count_nonzero(start: int, num_periods: int) -> Column:
        return F.size(F.array_remove(F.slice(past_demand, start, num_periods), 0.0))

    is_established = count_nonzero(1, length - 2 * season + 1) > 0
    is_regular = (
        count_nonzero(-2 * season, 2 * season) * INTERVAL_THRESHOLD >= 2 * season
    )
    active_method = F.when(is_established & is_regular, "holt_winters").otherwise(
        "demand_rate"
    )
    return F.when(count_nonzero(-season, season) == 0, "dormant").otherwise(
        active_method
    )


def _estimate_noise(past_demand: Column, season: int) -> Column:
    """Estimate noise as the recent mean absolute change divided by the square root of the level.

    Square-root scaling suits count data. The mean absolute difference of two independent draws
    approximates the half-width of an 80% interval. Two pseudo-observations of 1 are added so that
    series with almost no demand get roughly Poisson noise.
    """
    pairs = [
        F.slice(past_demand, shift - 2 * season, 2 * season - 1) for shift in (0, 1)
    ]
    abs_diff_sum = array_sum(F.zip_with(*pairs, lambda prev, curr: F.abs(curr - prev)))
    sqrt_level_sum = array_sum(
        F.zip_with(*pairs, lambda prev, curr: F.sqrt((prev + curr) / 2))
    )
    return (abs_diff_sum + 2) / (sqrt_level_sum + 2)
