"""Exact and approximate quantiles per group, without collecting a group's values in one task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import running_sums

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The rank error of an approximate quantile is at most the group size divided by this number.
SKETCH_ACCURACY = 4_000


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``occurrences`` of each non-null value in each group."""
    non_null = df.filter(F.col(column).isNotNull())
    return non_null.groupBy(*by, column).agg(F.count("*").alias("occurrences"))


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    approx: bool = False,
) -> DataFrame:
    """Return one row per group with non-null values, and one column per named quantile.

    Exact quantiles are interpolated linearly at position ``probability * (n - 1)``. Approximate
    ones come from a fixed-size sketch in a single pass and are always values found in the group.
    """
    if not approx:
        return quantiles_from_counts(
            value_counts(df, column, by), column, probabilities, by
        )
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by)
        .agg(*approx_quantile_aggs(column, probabilities))
    )


def approx_quantile_aggs(
    column: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Build aggregate expressions that estimate the named quantiles from one shared sketch."""
    sketch = F.percentile_approx(column, list(probabilities.values()), SKETCH_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(probabilities)]


def quantiles_from_counts(
    counts: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles from :func:`value_counts`. Integers and decimals give exact decimals.

    Cumulative counts give the sorted positions of each distinct value. A quantile is the weighted
    sum of the one or two values adjacent to its position.
    """
    weights = {name: _interpolation_weight(p) for name, p in probabilities.items()}
    has_weight = reduce(or_, [weight.isNotNull() for weight in weights.values()])
    weighted_sums = [
        F.sum(F.col(column) * weight).alias(name) for name, weight in weights.items()
    ]
    return (
        _with_sorted_positions(counts, column, by, has_weight)
        .groupBy(*by)
        .agg(*weighted_sums)
    )


def lower_medians(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's lower median, so the result is always a value found in the data."""
    offset = F.floor((F.col("_count_total") - 1) / 2) - F.col("_count_before")
    is_median = (offset >= 0) & (offset < F.col("_count"))
    return _with_sorted_positions(
        value_counts(df, column, by), column, by, is_median
    ).select(*by, column)


def with_fences(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Add Tukey's ``lower_fence`` and ``upper_fence``, ``k`` times the IQR beyond the quartiles."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1) * Decimal(str(k))
    return quartiles.withColumns(
        {"lower_fence": q1 - margin, "upper_fence": q3 + margin}
    )


def crossed_fence(column: str) -> Column:
    """Return the fence from :func:`with_fences` that the value is strictly outside, or null."""
    value = F.col(column)
    lower = F.col("lower_fence")
    upper = F.col("upper_fence")
    return F.when(value < lower, lower).when(value > upper, upper)


def _with_sorted_positions(
    counts: DataFrame, column: str, by: Sequence[str], predicate: Column
) -> DataFrame:
    cumulative = running_sums(
        counts, by, [F.asc(column)], {"_count": F.col("occurrences")}, predicate
    )
    return cumulative.withColumnRenamed("occurrences", "_count")


def _interpolation_weight(probability: float) -> Column:
    """Return a row's interpolation weight for the quantile, or null if it does not contribute.

    The weight falls from 1 to 0 with the value's distance from the quantile's position. Positions
    are scaled by the probability's decimal places, so all comparisons use integer arithmetic.
    """
    exact_probability = Decimal(str(probability))
    digits = max(-exact_probability.as_tuple().exponent, 0)
    scale = 10**digits
    position = (F.col("_count_total") - 1) * int(exact_probability * scale)
    first = F.col("_count_before") * scale
    last = first + (F.col("_count") - 1) * scale
    scaled_weight = scale - F.greatest(first - position, position - last, F.lit(0))
    return F.when(
        scaled_weight > 0,
        scaled_weight.cast(f"decimal({digits + 1},0)") * (1 / Decimal(scale)),
    )
