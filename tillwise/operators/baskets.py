"""Market basket analysis of products frequently bought together.

Pair generation is quadratic in basket size, so only baskets up to a size limit are expanded within
a single task. For larger (bulk) orders, prefix filtering (Chaudhuri, Ganti and Kaushik, 2006)
avoids that cost without missing a pair: each product defers its ``min_orders - 1`` largest bulk
orders. Two products that share ``min_orders`` orders still co-occur in one that neither defers, so
deferred orders only need to be checked for the resulting candidate pairs. Even an order that
contains the whole catalog therefore generates no candidates by itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.measures import safe_divide
from tillwise.operators.joins import aggregate, fits_broadcast, lookup
from tillwise.operators.ranking import top_n
from tillwise.workspace import stage

_ITEM_KEYS = ["order_id", "product_id"]
_PAIR_KEYS = ["product_a", "product_b"]


def find_frequent_pairs(
    sales: DataFrame, min_orders: int = 3, bulk_size: int = 256
) -> DataFrame:
    """Find all pairs ``product_a < product_b`` that co-occur in at least ``min_orders`` orders.

    Returns ``orders_both``, the per-product counts ``orders_a`` and ``orders_b``, the confidence in
    each direction and the ``lift``. Orders with more than ``bulk_size`` lines are processed as bulk
    orders; this threshold affects only performance, never the result.
    """
    lines = sales.select(*_ITEM_KEYS).dropna()
    bulk_orders = stage(
        lines.groupBy("order_id").count().filter(F.col("count") > bulk_size)
    )
    non_bulk = lookup(lines, bulk_orders, ["order_id"], "left_anti").groupBy("order_id")
    baskets = stage(
        non_bulk.agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    )
    items = baskets.select(F.explode("products").alias("product_id"))
    if bulk_count := bulk_orders.count():
        bulk_items = stage(
            lookup(lines, bulk_orders, ["order_id"], "left_semi").distinct()
        )
        items = items.union(bulk_items.select("product_id"))
    item_counts = stage(items.groupBy("product_id").count())

    pairs = _generate_pairs(
        baskets, item_counts.filter(F.col("count") < min_orders).drop("count")
    )
    pair_counts = (
        _count_pairs_with_bulk_orders(pairs, bulk_items, min_orders, bulk_size)
        if bulk_count
        else _count(pairs)
    )
    frequent_pairs = stage(pair_counts.filter(F.col("orders_both") >= min_orders))
    return _with_association_metrics(
        frequent_pairs, item_counts, baskets.count() + bulk_count
    )


def _with_association_metrics(
    pairs: DataFrame, item_counts: DataFrame, num_orders: int
) -> DataFrame:
    joined = pairs
    for product_col, count_col in zip(_PAIR_KEYS, ("orders_a", "orders_b")):
        joined = lookup(
            joined,
            item_counts.toDF(product_col, count_col),
            [product_col],
            keys_like=pairs,
        )
    return joined.select(
        *_PAIR_KEYS,
        "orders_both",
        "orders_a",
        "orders_b",
        safe_divide("orders_both", "orders_a").alias("confidence_a_to_b"),
        safe_divide("orders_both", "orders_b").alias("confidence_b_to_a"),
        (
            safe_divide("orders_both", "orders_a")
            * safe_divide(F.lit(num_orders), "orders_b")
        ).alias("lift"),
    )


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_KEYS).agg(F.count("*").alias("orders_both"))


def _generate_pairs(baskets: DataFrame, infrequent_items: DataFrame) -> DataFrame:
    """Generate the product pairs in each basket.

    Pairs containing an infrequent product cannot reach minimum support. They are pruned here if a
    broadcast anti join can do so without a shuffle; otherwise they are filtered out after counting.
    """
    can_prune = fits_broadcast(infrequent_items)

    def prune(df: DataFrame, product_col: str) -> DataFrame:
        if not can_prune:
            return df
        return df.join(
            F.broadcast(infrequent_items.toDF(product_col)), product_col, "left_anti"
        )

    exploded = baskets.select(
        "products", F.posexplode("products").alias("position", "product_a")
    )
    remaining = F.slice("products", F.col("position") + 2, F.size("products"))
    pairs = prune(exploded, "product_a").select(
        "product_a", F.explode(remaining).alias("product_b")
    )
    return prune(pairs, "product_b").select(*_PAIR_KEYS)


def _count_pairs_with_bulk_orders(
    pairs: DataFrame, bulk_items: DataFrame, min_orders: int, tile_size: int
) -> DataFrame:
    """Count co-occurrences in non-bulk and bulk orders for pairs that can reach ``min_orders``."""
    order_sizes = stage(bulk_items.groupBy("order_id").agg(F.count("*").alias("size")))
    items = lookup(bulk_items, order_sizes, ["order_id"])
    deferred = top_n(
        items, [F.desc("size"), F.asc("order_id")], min_orders - 1, ["product_id"]
    )
    prefix_items = items.join(deferred, _ITEM_KEYS, "left_anti")
    candidate_counts = stage(
        _count(pairs.union(_generate_tiled_pairs(prefix_items, tile_size)))
    )
    deferred_counts = _count(
        _match_deferred_pairs(candidate_counts, deferred, bulk_items)
    )
    return aggregate(
        candidate_counts.union(deferred_counts), _PAIR_KEYS, {"orders_both": F.sum}
    )


def _generate_tiled_pairs(items: DataFrame, tile_size: int) -> DataFrame:
    """Self-join each order's items in tiles of about ``tile_size`` squared, spread across tasks."""
    num_tiles = F.ceil(F.col("size") / tile_size)
    tile_id = F.pmod(F.xxhash64("product_id"), num_tiles)
    all_tile_ids = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    left = items.select(*_ITEM_KEYS, tile_id, all_tile_ids).toDF(
        "order_id", "product_a", "row", "column"
    )
    right = items.select(*_ITEM_KEYS, all_tile_ids, tile_id).toDF(
        "order_id", "product_b", "row", "column"
    )
    joined = left.join(right, ["order_id", "row", "column"])
    return joined.filter(F.col("product_a") < F.col("product_b")).select(*_PAIR_KEYS)


def _match_deferred_pairs(
    pairs: DataFrame, deferred: DataFrame, bulk_items: DataFrame
) -> DataFrame:
    """Return one row per pair and order that contains both products and is deferred by either."""
    deferred_orders = stage(
        deferred.groupBy("product_id").agg(F.collect_list("order_id").alias("held"))
    )
    joined = pairs
    for product_col, orders_col in zip(_PAIR_KEYS, ("held_a", "held_b")):
        joined = lookup(
            joined,
            deferred_orders.toDF(product_col, orders_col),
            [product_col],
            keys_like=pairs,
        )
    deferred_a, deferred_b = (
        F.coalesce(name, F.array()) for name in ("held_a", "held_b")
    )
    other_product = F.when(
        F.array_contains(deferred_a, F.col("order_id")), F.col("product_b")
    )
    candidates = joined.withColumn(
        "order_id", F.explode(F.array_union(deferred_a, deferred_b))
    ).select(
        *_PAIR_KEYS,
        "order_id",
        other_product.otherwise(F.col("product_a")).alias("product_id"),
    )
    return lookup(candidates, bulk_items, _ITEM_KEYS, "left_semi")
