"""Rankings and running sums over groups that may be far too large for one task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.frames import cast_columns
from tillwise.functions.measures import coalesce_zero, safe_divide
from tillwise.operators.joins import join_groups, lookup
from tillwise.workspace import stage

# An item is class A if higher-ranked items account for under 80% of the value, and B if under 95%.
ABC_THRESHOLDS = (0.80, 0.95)


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    weights: Mapping[str, Column],
    only: Column | None = None,
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each weight: its sum over the group's preceding
    rows and over the whole group. ``order`` must have no ties, and a weight must not be null or
    share its name with an existing column.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    into roughly equal sizes and each partition is summed independently. A group that spans several
    partitions then adds the subtotals of its other partitions.

    ``only`` is a row filter on ``<name>_before``, ``<name>_total`` and the row's weight ``<name>``.
    If it is true for a row, it must also be true for any contiguous range containing that row,
    aggregated into one. This allows a large group's partitions to be pruned before sorting.
    """
    only = F.lit(True) if only is None else only
    partitioned = df.repartitionByRange(*by, *order)
    staged = stage(partitioned.withColumn("_slice", F.spark_partition_id()))
    partition_keys = [*by, "_slice"]

    group_window = Window.partitionBy(*by)
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = Window.partitionBy(*partition_keys).orderBy(*order)
    preceding_rows = local_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_exprs, sum_exprs = {}, {}
    for name, weight in weights.items():
        before_col = f"{name}_before"
        total_col = f"{name}_total"
        offset_exprs[before_col] = coalesce_zero(F.sum(name).over(preceding_partitions))
        offset_exprs[total_col] = F.sum(name).over(group_window)
        sum_exprs[before_col] = coalesce_zero(before_col) + coalesce_zero(
            F.sum(weight).over(preceding_rows)
        )
        sum_exprs[total_col] = F.coalesce(total_col, F.sum(weight).over(all_rows))

    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    offsets = (
        staged.groupBy(*partition_keys)
        .agg(*[F.sum(weight).alias(name) for name, weight in weights.items()])
        .withColumns({**offset_exprs, "_slices": F.count("*").over(group_window)})
        .filter(F.col("_slices") > 1)
        .select(*partition_keys, *offset_exprs, only.alias("_needed"))
    )
    joined = join_groups(staged, F.broadcast(offsets), partition_keys)
    summed = joined.filter(F.coalesce("_needed", F.lit(True))).withColumns(
        {**sum_exprs, **weights}
    )
    return summed.filter(only).drop("_slice", "_needed", *weights)


def with_ranks(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_no`` per group by descending value, as SQL ``RANK``. ``df`` is read repeatedly."""
    tie_counts = df.groupBy(*by, value_col).agg(F.count("*").alias("_ties"))
    cumulative = running_sums(
        tie_counts, by, [F.desc(value_col)], {"_rows": F.col("_ties")}
    )
    ranks = stage(
        cumulative.select(*by, value_col, (F.col("_rows_before") + 1).alias("rank_no"))
    )
    return lookup(df, ranks, [*by, value_col], match_nulls=True)


def abc_classes(
    totals: DataFrame,
    item_col: str,
    value_col: str,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = ABC_THRESHOLDS,
) -> DataFrame:
    """Rank the items of each group by value and add ``rank_no``, ``share_before``, ``abc_class``.

    ``totals`` has one row per group and item. Classification uses exact decimal arithmetic. Shares
    and classes are null where the group's total is not positive.
    """
    weights = {"_items": F.lit(1), "_value": F.col(value_col)}
    ranked = running_sums(totals, by, [F.desc(value_col), F.asc(item_col)], weights)
    value_before = F.col("_value_before")
    total = F.col("_value_total")
    a_limit, b_limit = (total * Decimal(str(threshold)) for threshold in thresholds)
    label = (
        F.when(value_before < a_limit, "A")
        .when(value_before < b_limit, "B")
        .otherwise("C")
    )
    return ranked.select(
        *totals.columns,
        (F.col("_items_before") + 1).alias("rank_no"),
        F.when(total > 0, safe_divide(value_before, total)).alias("share_before"),
        F.when(total > 0, label).alias("abc_class"),
    )


def top_n(
    df: DataFrame, order: Sequence[Column], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered by ``rank_no``. ``order`` must have no ties.

    Spark also applies a small limit on the map side, so each task shuffles at most ``n`` rows per
    group. For a larger ``n`` it would sort each group in one task, so running sums are used instead.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank_no = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    else:
        df = running_sums(df, by, order, {"_rows": F.lit(1)}).drop("_rows_total")
        rank_no = F.col("_rows_before") + 1
    top_rows = df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= n)
    return cast_columns(top_rows, "int", "rank_no").drop("_rows_before")


def top_movers(
    sales: DataFrame, item_col: str, before_filter: Column, after_filter: Column, n: int
) -> DataFrame:
    """Return the ``n`` items with the largest absolute revenue change between two sets of sales."""
    revenues = (
        sales.filter(before_filter | after_filter)
        .groupBy(item_col)
        .agg(
            coalesce_zero(F.sum(F.when(before_filter, F.col("revenue")))).alias(
                "revenue_before"
            ),
            coalesce_zero(F.sum(F.when(after_filter, F.col("revenue")))).alias(
                "revenue_after"
            ),
        )
    )
    changes = revenues.withColumn(
        "revenue_change", F.col("revenue_after") - F.col("revenue_before")
    )
    return top_n(changes, [F.abs("revenue_change").desc(), F.asc(item_col)], n)
