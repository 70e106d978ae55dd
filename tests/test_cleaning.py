from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts, column
from tillwise.operators import cleaning
from tillwise.operators.quality import validate_rows


def make_grouped_df(spark, values_by_group):
    pairs = [
        (group, value) for group, values in values_by_group.items() for value in values
    ]
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "id int, group string, value int")


@pytest.mark.parametrize(
    "strategy, own, overall",
    [("median", 2, 3), ("mean", 2, 14 / 3), ("mode", 1, 1), ("approx_median", 1, 3)],
)
def test_impute_falls_back_to_global_statistic_for_all_null_group(
    spark, strategy, own, overall
):
    df = make_grouped_df(spark, {None: [1, 3, None], "b": [None], "c": [10]})
    imputed_rows = (
        cleaning.impute_missing(df, {"value": strategy}, ["group"])
        .orderBy("id")
        .collect()
    )
    assert [float(row.value) for row in imputed_rows] == pytest.approx(
        [1, 3, own, overall, 10]
    )
    assert [row.value_imputed for row in imputed_rows] == [
        False,
        False,
        True,
        True,
        False,
    ]


def test_impute_leaves_all_null_column_unchanged(spark):
    imputed_df = cleaning.impute_missing(
        make_grouped_df(spark, {"a": [None]}), {"value": "median"}
    )
    assert row_counts(imputed_df) == {(0, "a", None, False): 1}


def test_impute_fills_nulls_with_literal(spark):
    imputed_df = cleaning.impute_missing(
        make_grouped_df(spark, {"a": [4, None]}), {"value": F.lit(0)}
    )
    assert column(imputed_df, "value", "id") == [4, 0]


def test_outliers_are_strictly_outside_iqr_bounds(spark):
    df = make_grouped_df(
        spark, {"a": [1, 2, 3, 4, 100, None], "on the fence": [1, 2, 3, 4, 7]}
    )
    capped_df = cleaning.treat_outliers(df, "value", ["group"], action="cap")
    assert row_counts(capped_df.select("lower_fence", "upper_fence")) == {(-1, 7): 11}
    assert row_counts(
        capped_df.filter("is_outlier").select("value", "value_capped")
    ) == {(100, 7): 1}
    filtered_df = cleaning.treat_outliers(
        df, "value", ["group"], action="drop", approx=True
    )
    assert row_counts(df) - row_counts(filtered_df) == {(4, "a", 100): 1}


def test_deduplicate_keeps_latest_record_with_nulls_as_oldest(spark):
    df = make_grouped_df(spark, {"a": [2, None, 2, 1], None: [None]})
    latest_df = cleaning.deduplicate(df.union(df), ["group"], ["value", "id"])
    assert row_counts(latest_df) == Counter([(2, "a", 2), (4, None, None)])
    assert row_counts(cleaning.deduplicate(df.union(df))) == row_counts(df)


def test_label_aliases_are_not_chained(spark):
    aliases_df = spark.createDataFrame(
        [("A", "B"), ("B", "C")], ["raw_label", "clean_label"]
    )
    df = make_grouped_df(spark, {" a": [1], "b": [1], "z": [1], "": [1]})
    standardized_df = cleaning.standardize_labels(df, "group", "label", aliases_df)
    assert column(standardized_df, "label", "id") == ["B", "C", "Z", None]


def test_validation_rule_fails_on_null(spark):
    rules = {"small": F.col("value") < 5, "positive": F.col("value") > 0}
    validated_df = validate_rows(make_grouped_df(spark, {"a": [1, 9, None]}), rules)
    assert column(validated_df, "failed_rules", "id") == [
        [],
        ["small"],
        ["positive", "small"],
    ]


def test_invalid_arguments_raise_value_error(spark):
    df = make_grouped_df(spark, {"a": [1]})
    with pytest.raises(ValueError, match="newest_by"):
        cleaning.deduplicate(df, ["group"])
    with pytest.raises(ValueError, match="unknown strategy"):
        cleaning.impute_missing(df, {"value": "guess"})
    with pytest.raises(ValueError, match="action"):
        cleaning.treat_outliers(df, "value", action="hide")


@pytest.mark.parametrize("unused", [0, 500])
def test_small_and_large_alias_tables_give_same_labels(spark, unused):
    pairs = [("HI", "HIGH"), ("HIGH", "TOP"), *((f"X{n}", "X") for n in range(unused))]
    aliases_df = spark.createDataFrame(pairs, "raw_label string, clean_label string")
    raw_df = spark.createDataFrame([(" hi",), ("low",), (None,)], "raw string")
    standardized_df = cleaning.standardize_labels(raw_df, "raw", "label", aliases_df)
    assert dict(standardized_df.collect()) == {" hi": "HIGH", "low": "LOW", None: None}
