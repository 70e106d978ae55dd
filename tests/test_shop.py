from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts, get_executed_plan
from tillwise.operators.slicing import filter_sales
from tillwise.plans.ingestion import build_sales_fact
from tillwise.plans.shop import Shop


@pytest.mark.parametrize(
    "by",
    [
        [],
        ["brand"],
        ["customer_id", "category"],
        ["sales_channel", "region_name", "brand"],
    ],
)
def test_totals_match_sums_of_joined_order_lines(spark, odd_shop, as_if_large, by):
    shop = Shop.open(spark, odd_shop)
    expected = (
        shop.sales(*by, "revenue").groupBy(*by).agg(F.sum("revenue"), F.count("*"))
    )
    assert row_counts(shop.totals(by, ["revenue", "lines"])) == row_counts(expected)


def test_chained_slices_intersect_filters(spark, odd_shop):
    first = Shop.open(spark, odd_shop).sliced(members={"category": ["Phones", "Décor"]})
    second = first.sliced(members={"category": ["Décor", "é"], "order_year": [2021]})
    assert set(row_counts(second.sales("category", "order_year"))) == {("Décor", 2021)}


def test_date_filter_prunes_sales_fact_partitions(spark, small_shop, capsys):
    sales = filter_sales(
        build_sales_fact(spark, small_shop), date(2020, 4, 1), date(2021, 4, 1)
    )
    partition_filters = (
        get_executed_plan(sales, capsys).split("PartitionFilters: ")[1].split("]")[0]
    )
    assert ">= 2020" in partition_filters and "<= 2021" in partition_filters
