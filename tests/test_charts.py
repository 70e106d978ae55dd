from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts, column
from tillwise.frames import union_by_name
from tillwise.operators import charts
from tillwise.operators.demand import discount_elasticity


def make_values_df(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "value int")


def test_histogram_bins_include_lower_bound_and_exclude_nulls(spark):
    bins_df = charts.histogram(
        make_values_df(spark, -1, 0, 4, 10, None), "value", 0, 10, 2
    )
    assert sorted(row_counts(bins_df)) == [
        (0, None, 0, 1),
        (1, 0, 5, 2),
        (2, 5, 10, 0),
        (3, 10, None, 1),
    ]


@pytest.mark.parametrize("approx", [False, True])
def test_whiskers_are_min_and_max_within_iqr_bounds(spark, approx):
    stats_df = charts.box_stats(
        make_values_df(spark, 1, 2, 3, 4, 100, None), "value", approx=approx
    )
    assert row_counts(stats_df) == {(5, 2, 3, 4, 1, 4, 1): 1}


def test_heatmap_distinguishes_empty_cell_from_zero_sum(spark):
    df = spark.createDataFrame(
        [(2020, 1, 5), (2020, 1, -5)], "year int, month int, value int"
    )
    heatmap_df = charts.heatmap(df, "year", "month", "value", {1: "a", 2: "b"})
    assert row_counts(heatmap_df) == {(2020, 0, None): 1}


def test_correlation_is_null_when_column_is_constant_over_non_null_pairs(spark):
    df = spark.createDataFrame(
        [(0.1, 1.0), (0.1, 2.0), (9.0, None)], "x double, y double"
    )
    x_corr_df = charts.correlation_matrix(df, ["x", "y"]).filter("column_a = 'x'")
    assert column(x_corr_df, "pairs", "column_b") == [3, 2]
    assert column(x_corr_df, "correlation", "column_b") == pytest.approx([1, None])


@pytest.mark.parametrize(
    "sizes", [(3001, 6003, 12288, 7000), (3, 5, 7, 11, 13), (999,) * 4]
)
def test_constant_column_is_detected_regardless_of_partitioning(spark, sizes):
    ids_df = union_by_name(spark.range(size, numPartitions=1) for size in sizes)
    sales_df = ids_df.select(
        F.lit(1).alias("product_id"),
        (F.col("id") % 7 + F.col("id") / 100 + 1).alias("quantity"),
        F.when(F.col("id") >= 0, Decimal("0.10")).alias("discount"),
    )
    corr_df = charts.correlation_matrix(sales_df, ["discount", "quantity"])
    assert column(
        corr_df.filter("column_a = 'discount'"), "correlation", "column_b"
    ) == [None, None]
    assert row_counts(discount_elasticity(sales_df, []).select("elasticity")) == {
        (None,): 1
    }
