from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts, get_executed_plan
from tillwise.operators.joins import aggregate_with_dimension, fits_broadcast, lookup
from tillwise.operators.quality import check_references


@pytest.fixture
def facts(spark):
    """Skewed facts: a third of the rows are duplicates of one hot key, a third have a null key."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 7).when(bucket == 1, F.col("id") % 1000)
    return spark.range(48_000, numPartitions=16).select(
        key.alias("key"), bucket.alias("value")
    )


@pytest.fixture
def dimension(spark):
    key = F.nullif(F.col("id").cast("int"), F.lit(500))
    return spark.range(900).select(key.alias("key"), (F.col("id") % 4).alias("label"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, dimension, as_if_large, how):
    assert row_counts(lookup(facts, dimension, ["key"], how)) == row_counts(
        facts.join(dimension, "key", how)
    )


def test_null_safe_lookup_matches_null_keys(facts, dimension, as_if_large):
    joined = lookup(facts, dimension, ["key"], match_nulls=True)
    assert row_counts(joined.filter(F.col("key").isNull())) == {(None, 2, 0): 16_000}


def test_hot_and_null_keys_are_spread_across_partitions(
    facts, dimension, as_if_large, configure
):
    def get_max_partition_share(df):
        return (
            max(
                row_counts(
                    df.select(F.spark_partition_id(), "label").drop("label")
                ).values()
            )
            / 48_000
        )

    configure("spark.sql.shuffle.partitions", "32")
    assert get_max_partition_share(facts.join(dimension, "key", "left")) > 0.33
    assert get_max_partition_share(lookup(facts, dimension, ["key"])) < 0.12


@pytest.mark.parametrize(
    "limit, is_broadcast", [("1m", True), ("10KB", False), ("-1", False)]
)
def test_fits_broadcast_respects_threshold(dimension, configure, limit, is_broadcast):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    assert fits_broadcast(dimension) is is_broadcast


def test_broadcast_size_includes_string_length(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    assert not fits_broadcast(
        spark.range(3).select(F.repeat(F.lit("x"), 400_000).alias("text"))
    )


def test_facts_are_aggregated_before_joining_large_dimension(
    facts, dimension, as_if_large, capsys
):
    totals = aggregate_with_dimension(
        facts, dimension, "key", ["label"], {"value": F.sum}
    )
    assert row_counts(totals) == row_counts(
        facts.join(dimension, "key", "left").groupBy("label").sum("value")
    )
    plan = get_executed_plan(totals, capsys)
    assert "partial_sum" in plan[plan.index("Join") :]


def test_check_references_treats_null_keys_as_unmatched(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key int")
    reference_df = spark.createDataFrame([(1,), (1,), (None,)], "key int")
    assert row_counts(check_references(df, reference_df, ["key"])) == Counter(
        [(2,), (None,)]
    )
    assert row_counts(check_references(df, reference_df, ["key"], keep="matched")) == {
        (1,): 2
    }


def test_broadcast_size_includes_map_contents_with_dotted_column_name(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")

    def make_map_df(value_length):
        map_col = F.create_map("id", F.repeat(F.lit("x"), value_length))
        return spark.range(10).select(map_col.alias("with.dot"))

    assert fits_broadcast(make_map_df(10)) and not fits_broadcast(make_map_df(10_000))
