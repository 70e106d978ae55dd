import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts
from tillwise.operators.baskets import find_frequent_pairs

BASKET_SCHEMA = "order_id bigint, product_id bigint"


@pytest.mark.parametrize("min_orders, bulk_size", [(3, 4), (3, 8), (2, 1), (1, 6)])
def test_pair_counts_with_bulk_orders_match_brute_force(spark, min_orders, bulk_size):
    rng = random.Random(min_orders)
    baskets = [
        rng.sample(range(40), rng.choice((1, 2, 3, 4, 9, 9, 25))) for _ in range(50)
    ]
    lines = [
        (order_id, item)
        for order_id, basket in enumerate(baskets)
        for item in [*basket, None]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )

    pairs_df = find_frequent_pairs(
        spark.createDataFrame(lines * 2, BASKET_SCHEMA), min_orders, bulk_size
    )
    expected = Counter((*pair, n) for pair, n in pair_counts.items() if n >= min_orders)
    assert (
        row_counts(pairs_df.select("product_a", "product_b", "orders_both")) == expected
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_pruning_infrequent_products_preserves_total_order_count(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    # Product 5 meets the minimum support of three orders only if the final bulk order is counted.
    baskets = [[1, 3, 5], [3, 4, 5], [3, 9], [1, 9], [2, 3, 5, 6, 7]]
    lines = [
        (order_id, item) for order_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        spark.createDataFrame(lines, BASKET_SCHEMA), bulk_size=4
    )
    assert row_counts(pairs_df) == {(3, 5, 3, 4, 3, 0.75, 1, 0.75 * (5 / 3)): 1}


def test_full_catalog_orders_are_counted_without_pair_explosion(spark):
    bulk_df = spark.range(200_000).select(F.col("id") % 2, F.floor(F.col("id") / 2))
    regular_df = spark.createDataFrame([(2, 10), (2, 20), (3, 30)], BASKET_SCHEMA)
    assert row_counts(find_frequent_pairs(regular_df.union(bulk_df))) == {
        (10, 20, 3, 3, 3, 1, 1, 4 / 3): 1
    }
