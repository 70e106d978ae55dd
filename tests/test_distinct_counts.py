"""Distinct counts must stay exact and scale by adding tasks rather than growing partitions."""

import re
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, get_executed_plan
from tests.shops import line, make_edge_case_tables, write_shop
from tillwise.operators import joins
from tillwise.operators import summaries as operators
from tillwise.plans import summaries, summaries_sql
from tillwise.plans.shop import Shop

NUM_LINES = 6000
WORDS_PER_TASK = 1000


@pytest.fixture(scope="module")
def lopsided_shop(tmp_path_factory):
    """Write a skewed dataset.

    One order and one customer each account for a third of the order lines, and guests
    (null customer IDs) for a sixth.
    """
    start_date = date(2023, 12, 1)
    lines = [
        line(
            7 if n % 3 == 0 else n // 2 * 11 - 500,
            start_date + timedelta(n % 50),
            customer_id=(1, 1, None, n % 70, n % 900 * 17, -n)[n % 6],
            product_id=n % 13,
            quantity=n % 5,
            gross=Decimal(n % 97),
        )
        for n in range(NUM_LINES)
    ]
    tables = make_edge_case_tables(start_date, 440, 150) | {"order_lines": lines}
    return write_shop(tmp_path_factory.mktemp("lopsided"), **tables)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, as_if_large):
    monkeypatch.setattr(operators, "WORDS_PER_TASK", WORDS_PER_TASK)


def assert_merges_in_small_tasks(plan, copies):
    """Assert that the shuffle is sized by bitmap word count, with no hash aggregation before it."""
    exchange = re.search(
        r"Exchange hashpartitioning\(_is_order.*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert exchange and int(exchange[1]) == 2 * NUM_LINES * copies / WORDS_PER_TASK
    assert "Aggregate" not in plan[exchange.end() :]
    assert not re.search("Exchange .*_route", plan[: exchange.start()])


def test_sales_by_period_uses_bounded_partitions(spark, lopsided_shop, capsys):
    periods_df = summaries.sales_by_period(spark, lopsided_shop)
    assert_merges_in_small_tasks(get_executed_plan(periods_df, capsys), copies=5)
    assert_matches_sql(periods_df, lopsided_shop, summaries_sql.HEADLINE_BY_PERIOD)


def test_only_hot_key_bitmap_words_are_split_across_partitions(spark, lopsided_shop):
    sales_df = Shop.open(spark, lopsided_shop).sales(
        "order_date", *operators.HEADLINE_INPUTS
    )
    bitmaps_df = operators._build_id_bitmaps(
        sales_df.repartition(8, "order_date"), [], ids_like=sales_df
    )
    hot_words_df = bitmaps_df.withColumn("task", F.spark_partition_id()).dropna(
        subset="_hot_word"
    )
    is_split_df = hot_words_df.groupBy("_is_order", "_hot_word").agg(
        F.count_distinct("task") > 2
    )
    assert sorted(is_split_df.collect()) == [(False, 0, True), (True, 0, True)]


def test_dashboard_cube_uses_bounded_partitions(
    spark, lopsided_shop, monkeypatch, capsys
):
    monkeypatch.setattr(summaries, "write_table", lambda df, path: df)
    cube_df = summaries.dashboard_tables(spark, lopsided_shop)
    assert_merges_in_small_tasks(get_executed_plan(cube_df, capsys), copies=8)
    assert_matches_sql(cube_df, lopsided_shop, summaries_sql.DASHBOARD_CUBE)


def test_kpi_summary_uses_bounded_partitions(spark, lopsided_shop, capsys):
    kpis_df = summaries.kpi_summary(spark, lopsided_shop)
    assert_merges_in_small_tasks(get_executed_plan(kpis_df, capsys), copies=1)
    assert_matches_sql(
        kpis_df, lopsided_shop, summaries_sql.KPIS_BY_SEGMENT_AND_CHANNEL
    )


def test_large_tables_use_shuffled_hash_join_without_sort(
    spark, odd_shop, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "HASHED_ROWS_PER_TASK", 20)
    kpis_df = summaries.kpi_summary(spark, odd_shop)
    plan = get_executed_plan(kpis_df, capsys)
    assert plan.count("ShuffledHashJoin") == 2 and "Sort" not in plan
    num_headers = Shop.open(spark, odd_shop).table("order_headers", "order_id").count()
    partition_counts = re.findall(r"hashpartitioning\(order_id.*, (\d+)\)", plan)
    assert len(partition_counts) == 2 and all(
        num_headers / int(count) <= 20 for count in partition_counts
    )
    assert_matches_sql(kpis_df, odd_shop, summaries_sql.KPIS_BY_SEGMENT_AND_CHANNEL)
