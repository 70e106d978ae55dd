"""Arithmetic on small array columns, such as the monthly values of one series."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), func)[0]


def constant_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles, sending all values to Spark in a single call."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<double>")


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def differences(values: Column, lag: Column) -> Column:
    """Return ``values[i + lag] - values[i]`` for every ``i`` where both elements exist."""
    count = F.greatest(F.size(values) - lag, F.lit(0))
    current = F.slice(values, lag + 1, count)
    lagged = F.slice(values, F.lit(1), count)
    return F.zip_with(current, lagged, lambda x, y: x - y)


def sorted_quantile(sorted_values: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array, or null if it is empty."""
    position = (F.size(sorted_values) - 1) * quantile
    lower = F.get(sorted_values, F.floor(position).cast("int"))
    upper = F.get(sorted_values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - F.floor(position))
