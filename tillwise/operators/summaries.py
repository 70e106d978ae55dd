"""Headline metrics: revenue, units, orders and customers, with subtotals and approximate counts."""

from collections.abc import Sequence
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import Coverage, Grain
from tillwise.functions.measures import coalesce_zero, safe_divide
from tillwise.operators.joins import HotKeys, aggregate

# The sales columns required to compute the headline metrics.
HEADLINE_INPUTS = ("order_id", "customer_id", "revenue", "units")

# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14

# Target number of 64-bit bitmaps per task, so larger inputs use more tasks rather than more memory.
WORDS_PER_TASK = 3_000_000

_SUM_COLUMNS = ("revenue", "units")
_BITMAP_KEYS = ("_is_order", "_route", "_hot_word")


def headline(
    sales: DataFrame,
    by: Sequence[str] = (),
    approx: bool = False,
    *,
    ids_like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``revenue``, ``units`` and distinct ``orders`` and ``customers`` for each group.

    With ``approx`` the distinct counts come from HyperLogLog sketches, and no ids are shuffled.
    Otherwise the sales are first counted and sampled for hot ids. If they are expensive to
    recompute, pass ``ids_like``, such as the order lines before any join. It only affects
    partitioning.
    """
    if not approx:
        return _count_ids(_build_id_bitmaps(sales, by, ids_like=ids_like), by)
    return sales.groupBy(*by).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", SKETCH_BITS)).alias(
            "orders"
        ),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_BITS)).alias(
            "customers"
        ),
    )


def kpi_summary(
    sales: DataFrame,
    by: Sequence[str] = (),
    approx: bool = False,
    *,
    ids_like: DataFrame | None = None,
) -> DataFrame:
    """The :func:`headline` figures with ``avg_order_value`` and ``revenue_per_customer``."""
    return headline(sales, by, approx, ids_like=ids_like).withColumns(
        {
            "avg_order_value": safe_divide("revenue", "orders"),
            "revenue_per_customer": safe_divide("revenue", "customers"),
        }
    )


def headline_cube(
    sales: DataFrame, dimensions: Sequence[str], *, ids_like: DataFrame | None = None
) -> DataFrame:
    """Compute exact :func:`headline` metrics for every subset of the dimensions.

    ``level`` is the grouping id: one bit is set per rolled-up dimension, with the first dimension
    as the most significant bit.
    """

    def build_grouping_set(level: int) -> Column:
        bitmask = f"{level:0{len(dimensions)}b}"
        dimension_cols = [
            F.when(F.lit(bit == "0"), F.col(name)).alias(name)
            for name, bit in zip(dimensions, bitmask)
        ]
        return F.struct(F.lit(level).alias("level"), *dimension_cols)

    grouping_sets = [build_grouping_set(level) for level in range(2 ** len(dimensions))]
    bitmaps = _build_id_bitmaps(
        sales, dimensions, copies=len(grouping_sets), ids_like=ids_like
    )
    return _roll_up_bitmaps(bitmaps, grouping_sets, ["level", *dimensions])


def sales_by_period(
    sales: DataFrame,
    grains: Sequence[Grain],
    coverage: Coverage,
    by: Sequence[str] = (),
    *,
    ids_like: DataFrame | None = None,
) -> DataFrame:
    """Compute exact :func:`headline` metrics per ``grain`` and ``period``, with ``is_complete``."""
    periods = [
        F.struct(
            F.lit(grain.name).alias("grain"),
            grain.start("order_date").alias("period"),
            *by,
        )
        for grain in grains
    ]
    bitmaps = _build_id_bitmaps(
        sales, ["order_date", *by], copies=len(periods), ids_like=ids_like
    )
    metrics = _roll_up_bitmaps(bitmaps, periods, ["grain", "period", *by])
    coverage_checks = [
        F.when(F.col("grain") == g.name, coverage.holds(g, "period")) for g in grains
    ]
    return metrics.withColumn("is_complete", F.coalesce(*coverage_checks))


def dashboard_page(sales: DataFrame, top_products: int, bin_width: int) -> DataFrame:
    """Compute ``lines`` and exact :func:`headline` metrics per dashboard ``panel`` and ``label``.

    Products are ranked by revenue, with ties broken by lowest id. Bins are labelled by lower bound.
    """
    product = F.col("product_id")
    by_product = aggregate(
        sales.filter(product.isNotNull()), ["product_id"], {"revenue": F.sum}
    )
    top_ids = [
        key
        for key, _ in by_product.orderBy(F.desc("revenue"), product).take(top_products)
    ]
    labels = {
        "total": F.lit("all"),
        "month": F.format_string(
            "%04d-%02d", F.year("order_date"), F.month("order_date")
        ),
        "category": F.col("category"),
        "top_product": F.when(product.isin(top_ids), product.cast("string")),
        "amount_bin": (F.floor(F.col("gross") / bin_width) * bin_width).cast("string"),
    }
    panels = [
        F.struct(F.lit(name).alias("panel"), F.col(name).alias("label"))
        for name in labels
    ]
    sum_cols = ["lines", *_SUM_COLUMNS]
    labelled = sales.withColumns({**labels, "lines": F.lit(1)})
    bitmaps = _build_id_bitmaps(labelled, list(labels), sum_cols, copies=len(panels))
    metrics = _roll_up_bitmaps(bitmaps, panels, ["panel", "label"], sum_cols)
    return metrics.filter(
        (F.col("panel") != "top_product") | F.col("label").isNotNull()
    )


def sales_rollup(
    sales: DataFrame, dimensions: Sequence[str], mode: str = "rollup"
) -> DataFrame:
    """Aggregate revenue and units with ``rollup`` or ``cube`` subtotals.

    ``level`` is as in :func:`headline_cube` and distinguishes subtotal nulls from missing labels.
    """
    grouped = {"rollup": sales.rollup, "cube": sales.cube}[mode](*dimensions)
    totals = grouped.agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
    )
    return totals.select("level", *dimensions, "revenue", "units")


def band(value: Column | str, edges: Sequence[float]) -> Column:
    """Return a decimal's bin index: the number of edges at or below it. Null is treated as 0."""
    return sum(
        (coalesce_zero(value) >= Decimal(str(edge))).cast("int") for edge in edges
    )


def _build_id_bitmaps(
    sales: DataFrame,
    by: Sequence[str],
    sum_cols: Sequence[str] = _SUM_COLUMNS,
    *,
    copies: int = 1,
    ids_like: DataFrame | None = None,
) -> DataFrame:
    """Encode each group's order and customer ids as 64-bit bitmaps, one bit per id.

    Unlike distinct counts, bitmaps can be rolled up exactly, and adjacent ids share a row. The
    ``sum_cols`` are aggregated on the order bitmap rows, so the sales are computed only once.

    Bitmaps are shuffled before merging, into enough partitions to allow replicating each one
    ``copies`` times. ``_route`` is the bitmap index, which co-locates matching bitmaps and spreads
    a large group over all partitions. A hot index (``_hot_word``) would cause skew, so it is routed
    by input partition id instead.
    """
    ids = sales if ids_like is None else ids_like
    min_partitions = ceil(2 * ids.count() * copies / WORDS_PER_TASK)
    is_hot = (
        _is_hot(ids, WORDS_PER_TASK // copies // 4)
        if min_partitions > 1
        else F.lit(False)
    )
    is_order = F.col("_is_order")
    entity_id = F.when(is_order, F.col("order_id")).otherwise(F.col("customer_id"))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), entity_id.bitwiseAND(63).cast("int")
    )
    exploded = sales.withColumn("_is_order", F.explode(F.lit([True, False])))
    bitmaps = exploded.filter(is_order | entity_id.isNotNull()).select(
        *by,
        "_is_order",
        F.when(is_hot, F.spark_partition_id())
        .otherwise(_bitmap_index(entity_id))
        .alias("_route"),
        F.when(is_hot, _bitmap_index(entity_id)).alias("_hot_word"),
        bit.alias("_bits"),
        *[F.when(is_order, F.col(name)).alias(name) for name in sum_cols],
    )
    num_partitions = max(
        min_partitions, sales.sparkSession.sparkContext.defaultParallelism
    )
    return _merge_bitmaps(
        bitmaps.repartition(num_partitions, "_is_order", "_route"), by, sum_cols
    )


def _bitmap_index(entity_id: Column) -> Column:
    return F.shiftright(entity_id, 6).cast("bigint")


def _is_hot(ids: DataFrame, min_rows: int) -> Column:
    """Flag rows whose order or customer bitmap index has an estimated count above ``min_rows``."""
    keys = {
        name: F.xxhash64(_bitmap_index(F.col(name)))
        for name in ("order_id", "customer_id")
    }
    hot_keys = HotKeys(ids, keys, min_rows)
    is_hot_order, is_hot_customer = (
        key.isin(hot_keys[name]) for name, key in keys.items()
    )
    return F.when(F.col("_is_order"), is_hot_order).otherwise(is_hot_customer)


def _merge_bitmaps(
    bitmaps: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    agg_funcs = {"_bits": F.bit_or, **dict.fromkeys(sum_cols, F.sum)}
    return aggregate(bitmaps, [*by, *_BITMAP_KEYS], agg_funcs)


def _count_ids(
    bitmaps: DataFrame, by: Sequence[str], sum_cols: Sequence[str] = _SUM_COLUMNS
) -> DataFrame:
    """Count distinct ids from the set bits, first merging the partial bitmaps of each hot index."""
    bits = F.col("_bits")
    is_order = F.col("_is_order")
    is_hot = F.col("_hot_word").isNotNull()
    merged = bitmaps.groupBy(*by, "_is_order", "_hot_word").agg(
        *[F.sum(name).alias(name) for name in sum_cols],
        F.sum(F.when(~is_hot, F.bit_count(bits))).alias("_counted"),
        F.bit_or(F.when(is_hot, bits)).alias("_bits"),
    )
    id_count = F.coalesce("_counted", F.bit_count(bits))
    return merged.groupBy(*by).agg(
        *[F.sum(name).alias(name) for name in sum_cols],
        coalesce_zero(F.sum(F.when(is_order, id_count))).alias("orders"),
        coalesce_zero(F.sum(F.when(~is_order, id_count))).alias("customers"),
    )


def _roll_up_bitmaps(
    bitmaps: DataFrame,
    grouping_sets: Sequence[Column],
    group_cols: Sequence[str],
    sum_cols: Sequence[str] = _SUM_COLUMNS,
) -> DataFrame:
    """Roll up bitmaps into metrics for several grouping sets, given as structs of ``group_cols``.

    Matching bitmaps are already co-located, so they are replicated and merged without a shuffle.
    """
    expanded = bitmaps.select(
        F.inline(F.array(*grouping_sets)), *_BITMAP_KEYS, "_bits", *sum_cols
    )
    return _count_ids(
        _merge_bitmaps(expanded, group_cols, sum_cols), group_cols, sum_cols
    )
