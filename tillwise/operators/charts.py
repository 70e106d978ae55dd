"""Aggregations that reduce large DataFrames to small summary tables for charts."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.measures import coalesce_zero, safe_divide
from tillwise.operators.joins import lookup
from tillwise.operators.quantiles import (
    QUARTILES,
    crossed_fence,
    quantiles,
    quantiles_from_counts,
    value_counts,
    with_fences,
)
from tillwise.workspace import materialize, stage


def histogram(
    df: DataFrame,
    column: str,
    low: float,
    high: float,
    bins: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``count`` of values in each equal-width ``bin``, ``[bin_low, bin_high)``.

    Every group gets all bins, including empty ones. Bin 0 holds values below ``low`` and bin
    ``bins + 1`` holds values at or above ``high``. Nulls are not counted.
    """
    if not (low < high and bins > 0):
        raise ValueError("a histogram needs low < high and at least one bin")
    bin_expr = F.width_bucket(F.col(column), F.lit(low), F.lit(high), bins).cast("int")
    bin_no = F.col("bin")
    bin_counts = df.groupBy(*by, bin_expr.alias("bin")).count()
    entries = F.collect_list(F.when(bin_no.isNotNull(), F.struct("bin", "count")))
    per_group = bin_counts.groupBy(*by).agg(F.map_from_entries(entries).alias("counts"))
    start = Decimal(str(low))
    extent = Decimal(str(high)) - Decimal(str(low))
    return per_group.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins + 1)))
    ).select(
        *by,
        "bin",
        F.when(bin_no > 0, (bin_no - 1) * extent / bins + start).alias("bin_low"),
        F.when(bin_no <= bins, bin_no * extent / bins + start).alias("bin_high"),
        coalesce_zero(F.col("counts")[bin_no]).alias("count"),
    )


def box_stats(
    df: DataFrame, column: str, by: Sequence[str] = (), approx: bool = False
) -> DataFrame:
    """Compute ``count``, quartiles, whiskers and number of ``outliers`` for each group with values.

    The whiskers are the furthest values within 1.5 interquartile ranges of the box. With
    ``approx``, the quartiles are approximate and the other statistics are exact relative to them.
    """
    value = F.col(column)
    if approx:
        values = df.filter(value.isNotNull())
        weight = F.lit(1)
        quartiles = quantiles(df, column, QUARTILES, by, approx=True)
    else:
        values = stage(value_counts(df, column, by))
        weight = F.col("occurrences")
        quartiles = quantiles_from_counts(values, column, QUARTILES, by)
    fences = materialize(with_fences(quartiles))
    is_inlier = crossed_fence(column).isNull()
    stats = (
        lookup(values, fences, by, match_nulls=True)
        .groupBy(*by, *QUARTILES)
        .agg(
            F.sum(weight).alias("count"),
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(weight)).alias("outliers"),
        )
    )
    return stats.select(
        *by, "count", *QUARTILES, "whisker_low", "whisker_high", "outliers"
    )


def heatmap(
    df: DataFrame,
    row_col: str,
    pivot_col: str,
    value_col: str,
    labels: Mapping[object, str],
) -> DataFrame:
    """Build a pivot table of sums. ``labels`` maps each ``pivot_col`` value to an output column.

    Cells with no matching rows are null.
    """
    matrix = df.groupBy(row_col).pivot(pivot_col, list(labels)).sum(value_col)
    return matrix.toDF(row_col, *labels.values())


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of ``column_a`` and ``column_b`` over non-null ``pairs``.

    The correlation is null if there are fewer than two pairs or either column is constant in them.
    """
    numeric_df = df.select(*[F.col(name).cast("double") for name in columns])
    agg_exprs, cells_by_pair = [], {}
    for index, pair in enumerate(combinations_with_replacement(columns, 2)):
        is_complete = F.col(pair[0]).isNotNull() & F.col(pair[1]).isNotNull()
        a, b = (F.when(is_complete, F.col(name)) for name in pair)
        # Floating-point error can give a constant column nonzero variance, so compare min and max.
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        correlation = safe_divide(
            F.covar_pop(a, b), F.sqrt(F.var_pop(a) * F.var_pop(b))
        )
        stats = F.count(a).alias("pairs"), F.when(both_vary, correlation).alias(
            "correlation"
        )
        agg_exprs.append(F.struct(*stats).alias(f"cell_{index}"))
        cells_by_pair |= {
            key: F.col(f"cell_{index}").alias("cell") for key in (pair, pair[::-1])
        }
    matrix = [
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), cell)
        for (a, b), cell in cells_by_pair.items()
    ]
    unpivoted = numeric_df.agg(*agg_exprs).select(F.inline(F.array(*matrix)))
    return unpivoted.select("column_a", "column_b", "cell.*")
