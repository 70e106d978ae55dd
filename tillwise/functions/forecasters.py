"""Per-series forecasters, implemented as column expressions over an array of historical values.

A forecaster is called as ``forecaster(history, length, season, horizon)``. ``history`` is an array
of ``length`` doubles without gaps, and ``season`` is the number of periods in a cycle. The result
is an array of ``horizon`` forecasts, which are null if the history is too short for the method.
"""

from collections.abc import Callable
from statistics import fmean

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.arrays import array_sum, bind, constant_array

Forecaster = Callable[[Column, int, int, int], Column]


def no_forecast(horizon: int) -> Column:
    """Return an array of ``horizon`` nulls for a series with insufficient history."""
    return F.array_repeat(F.lit(None).cast("double"), horizon)


def naive(history: Column, length: int, season: int, horizon: int) -> Column:
    """Forecast by repeating the last observed value."""
    return seasonal_naive(history, length, 1, horizon)


def seasonal_naive(history: Column, length: int, season: int, horizon: int) -> Column:
    """Forecast by repeating the last seasonal cycle."""
    if length < season:
        return no_forecast(horizon)
    last_season = F.slice(history, length - season + 1, season)
    return F.slice(
        F.flatten(F.array_repeat(last_season, horizon // season + 1)), 1, horizon
    )


def trend_seasonal(history: Column, length: int, season: int, horizon: int) -> Column:
    """Extrapolate a least-squares fit with a shared slope and one intercept per seasonal position.

    The fit has a closed form: the slope comes from regressing the values on time, centered within
    each seasonal position, and each position's line passes through its mean.
    """
    if length < 2 * season:
        return no_forecast(horizon)
    seasonal_groups = [
        range(t % season, length, season) for t in range(length + horizon)
    ]
    centered_times = [t - fmean(group) for t, group in enumerate(seasonal_groups)]
    sum_of_squares = sum(x**2 for x in centered_times[:length])
    past_times = constant_array(centered_times[:length])
    future_times = constant_array(centered_times[length:])

    def seasonal_mean(values: Column, step: Column) -> Column:
        indexes = F.sequence((step + length) % season, F.lit(length - 1), F.lit(season))
        return array_sum(F.transform(indexes, lambda t: values[t])) / F.size(indexes)

    def extrapolate(values: Column) -> Column:
        return bind(
            array_sum(F.zip_with(values, past_times, lambda y, x: y * x))
            / sum_of_squares,
            lambda slope: F.transform(
                future_times, lambda x, step: seasonal_mean(values, step) + slope * x
            ),
        )

    return bind(history, extrapolate)


def demand_rate(
    size_weight: float = 0.2, probability_weight: float = 0.2
) -> Forecaster:
    """Build a TSB forecaster for intermittent demand (Teunter, Syntetos and Babai, 2011).

    Starting at the first positive demand, it smooths the demand probability in every period and the
    demand size in periods with demand. Their product is a flat forecast that decays to zero once an
    item stops selling.
    """

    def update_state(state: Column, y: Column) -> Column:
        size = state["size"]
        probability = state["chance"]
        has_demand = y > 0
        smoothed_state = F.struct(
            F.when(has_demand, size + size_weight * (y - size))
            .otherwise(size)
            .alias("size"),
            (
                probability
                + probability_weight * (has_demand.cast("double") - probability)
            ).alias("chance"),
        )
        first_demand_state = F.struct(y.alias("size"), F.lit(1.0).alias("chance"))
        return F.when(has_demand & (size == 0), first_demand_state).otherwise(
            smoothed_state
        )

    def forecaster(history: Column, length: int, season: int, horizon: int) -> Column:
        initial_state = F.struct(F.lit(0.0).alias("size"), F.lit(0.0).alias("chance"))
        rate = F.aggregate(
            history,
            initial_state,
            update_state,
            lambda state: state["size"] * state["chance"],
        )
        return F.array_repeat(rate, horizon)

    return forecaster
