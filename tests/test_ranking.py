import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import row_counts, column
from tillwise.operators.quantiles import quantiles
from tillwise.operators.ranking import abc_classes, running_sums, top_n

QUANTILE_LEVELS = {
    "least": 0,
    "eighth": 0.125,
    "fifth": 0.2,
    "median": 0.5,
    "high": 0.99,
    "greatest": 1,
}


@pytest.fixture(scope="module")
def values(spark):
    """Skewed data: one dominant group with many ties, a large null group and a few tiny groups."""
    rng = random.Random(1)
    groups = ["huge"] * 3000 + [None] * 900 + ["pair"] * 2 + ["single"] + ["few"] * 7
    rows = [
        (
            row_id,
            group,
            rng.choice((None, 5, 5, *(rng.randrange(-999, 999) for _ in range(9)))),
        )
        for row_id, group in enumerate(groups)
    ]
    return spark.createDataFrame(rows, "id int, group string, value bigint")


@pytest.mark.parametrize("by", [["group"], []])
def test_distributed_running_sums_match_window_function(values, as_if_large, by):
    df = values.dropna(subset="value")
    order_by = [F.desc("value"), F.asc("id")]
    window = Window.partitionBy(*by)
    preceding_sum = F.sum("value").over(window.orderBy(*order_by)) - F.col("value")
    expected = df.select("*", preceding_sum, F.sum("value").over(window))
    assert row_counts(
        running_sums(df, by, order_by, {"sum": F.col("value")})
    ) == row_counts(expected)


def test_running_sums_position_filter_matches_post_filter(values, as_if_large):
    order_by = [F.desc("value"), F.asc("id")]
    weights = {"rows": F.lit(1)}
    position = F.floor(F.col("rows_total") / 3)
    at_position = position.between(
        F.col("rows_before"), F.col("rows_before") + F.col("rows") - 1
    )
    actual = row_counts(
        running_sums(values, ["group"], order_by, weights, only=at_position)
    )
    expected = running_sums(values, ["group"], order_by, weights).filter(
        F.col("rows_before") == position
    )
    assert actual == row_counts(expected) and actual.total() == 5


def test_quantiles_interpolate_across_partition_boundaries(spark, as_if_large):
    levels = {f"at_{step}": step / 20 for step in range(21)}
    squares = spark.range(8).select((F.col("id") * F.col("id")).alias("value"))
    expected = np.quantile(np.arange(8) ** 2, list(levels.values()))
    assert list(
        map(float, quantiles(squares, "value", levels).first())
    ) == pytest.approx(expected)


def test_top_n_above_group_limit_threshold_matches_window_function(
    values, as_if_large, configure
):
    order_by = [F.desc("value"), F.asc("id")]
    window_result = row_counts(top_n(values, order_by, 700, ["group"]))
    configure("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    assert row_counts(top_n(values, order_by, 700, ["group"])) == window_result


def test_exact_quantiles_match_numpy(values, as_if_large):
    non_null_rows = values.dropna(subset="value").collect()
    actual = quantiles(values, "value", QUANTILE_LEVELS, ["group"]).collect()
    assert {row.group for row in actual} == {row.group for row in non_null_rows}
    for group, *results in actual:
        group_values = [row.value for row in non_null_rows if row.group == group]
        assert list(map(float, results)) == pytest.approx(
            np.quantile(group_values, list(QUANTILE_LEVELS.values()))
        )


def test_decimal_quantiles_preserve_precision(spark):
    amounts = [(Decimal("9999999999999999.98"),), (Decimal("9999999999999999.99"),)]
    df = spark.createDataFrame(amounts, "amount decimal(18,2)")
    assert quantiles(df, "amount", {"q1": 0.25}).first().q1 == Decimal(
        "9999999999999999.9825"
    )


def test_cumulative_share_at_threshold_starts_next_abc_class(spark):
    rows = [
        (1, "x", "0.8"),
        (2, "x", "0.15"),
        (3, "x", "0.05"),
        (4, "y", "1"),
        (5, "y", "-1"),
    ]
    totals = spark.createDataFrame(
        [(item, group, Decimal(value)) for item, group, value in rows],
        "item int, group string, value decimal(38,4)",
    )
    classes = abc_classes(totals, "item", "value", ["group"])
    assert column(classes, "abc_class", "item") == ["A", "B", "C", None, None]
