"""Data cleaning: label standardization, deduplication, imputation and outlier handling."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.frames import union_by_name
from tillwise.functions.parsing import normalize_label
from tillwise.operators.joins import aggregate, lookup
from tillwise.operators.quantiles import (
    QUARTILES,
    crossed_fence,
    approx_quantile_aggs,
    quantiles,
    quantiles_from_counts,
    with_fences,
)
from tillwise.workspace import materialize, stage

LEARNED_STRATEGIES = ("mean", "median", "approx_median", "mode")
OUTLIER_ACTIONS = ("flag", "cap", "drop")

# Inline up to this many aliases in the query plan as a map literal to avoid a join.
_INLINE_ALIASES = 100


def standardize_labels(
    df: DataFrame, column: str, output_col: str, aliases: DataFrame
) -> DataFrame:
    """Add ``output_col`` with the normalized label, mapped through ``aliases`` non-recursively."""
    normalized = df.withColumn(output_col, normalize_label(column))
    alias_lookup = aliases.select(
        F.col("raw_label").alias(output_col), F.col("clean_label").alias("_clean")
    )
    alias_rows = alias_lookup.take(_INLINE_ALIASES + 1)
    if len(alias_rows) <= _INLINE_ALIASES:
        alias_map = F.create_map(
            *[F.lit(label) for pair in alias_rows for label in pair]
        )
        labelled = normalized.withColumn(
            "_clean", F.try_element_at(alias_map, output_col)
        )
    else:
        labelled = lookup(normalized, alias_lookup, [output_col])
    return labelled.withColumn(output_col, F.coalesce("_clean", output_col)).select(
        *normalized.columns
    )


def deduplicate(
    df: DataFrame, keys: Sequence[Column | str] = (), newest_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest row per key, ordered by ``newest_by`` descending with nulls last.

    Without keys, only exact duplicates are dropped. In both cases each task deduplicates before the
    shuffle, so a hot key does not cause partition skew.
    """
    if not keys:
        return df.distinct()
    if not newest_by:
        raise ValueError("newest_by is needed to decide which row of a key to keep")
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, newest_by))
    ranked = df.withColumn("_age", F.row_number().over(window))
    return ranked.filter(F.col("_age") == 1).drop("_age")


def impute_missing(
    df: DataFrame, strategies: Mapping[str, str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls in the given columns and flag imputed values in ``<column>_imputed``.

    A strategy is a Column to fill with, or the group's ``mean``, ``median``, ``approx_median`` or
    ``mode`` (the lowest on ties). All-null groups fall back to the overall statistic.
    """
    fill_values = {
        name: strategy
        for name, strategy in strategies.items()
        if isinstance(strategy, Column)
    }
    learned_strategies = {
        name: strategy
        for name, strategy in strategies.items()
        if name not in fill_values
    }
    with_stats = (
        _with_statistics(df, learned_strategies, by) if learned_strategies else df
    )
    fill_values |= {
        name: F.coalesce(f"_own_{name}", f"_overall_{name}")
        for name in learned_strategies
    }
    flag_cols = {
        f"{name}_imputed": F.col(name).isNull() & fill_values[name].isNotNull()
        for name in strategies
    }
    imputed_cols = {name: F.coalesce(name, fill_values[name]) for name in strategies}
    return with_stats.withColumns(flag_cols | imputed_cols).select(
        *df.columns, *flag_cols
    )


def treat_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    k: float = 1.5,
    action: str = "flag",
    approx: bool = False,
) -> DataFrame:
    """Handle values more than ``k`` interquartile ranges outside their group's quartiles.

    ``flag`` adds ``lower_fence``, ``upper_fence`` and ``is_outlier``; ``cap`` also adds
    ``<column>_capped``; ``drop`` removes the rows. Nulls are never treated as outliers.
    """
    if action not in OUTLIER_ACTIONS:
        raise ValueError(
            f"action must be one of {', '.join(OUTLIER_ACTIONS)}, not {action!r}"
        )
    quartiles = quantiles(df, column, {"q1": 0.25, "q3": 0.75}, by, approx)
    fences = with_fences(quartiles, k).drop("q1", "q3")
    joined = lookup(df, materialize(fences), by, match_nulls=True)

    exceeded_fence = crossed_fence(column)
    if action == "drop":
        return joined.filter(exceeded_fence.isNull()).select(*df.columns)
    flagged = joined.withColumn("is_outlier", exceeded_fence.isNotNull())
    if action == "cap":
        return flagged.withColumn(
            f"{column}_capped", F.coalesce(exceeded_fence, column)
        )
    return flagged


def fill_and_cap(
    df: DataFrame, column: str, by: Sequence[str], k: float = 1.5
) -> DataFrame:
    """Fill nulls with the median and cap outliers, using one pass of approximate quartiles.

    Adds ``q1``, ``median``, ``q3``, ``<column>_clean`` and a ``treatment`` of filled, capped or
    kept. All-null groups fall back to the overall quartiles.
    """
    quartiles = materialize(
        df.groupBy(*by).agg(*approx_quantile_aggs(column, QUARTILES))
    )
    all_null_groups = quartiles.filter(F.col("median").isNull()).select(*by)
    if not all_null_groups.isEmpty():
        fallback = lookup(
            all_null_groups, quantiles(df, column, QUARTILES, approx=True), []
        )
        quartiles = quartiles.filter(F.col("median").isNotNull()).unionByName(fallback)

    exceeded_fence = crossed_fence(column)
    was_filled = F.col(column).isNull() & F.col("median").isNotNull()
    treatment = (
        F.when(was_filled, "filled")
        .when(exceeded_fence.isNotNull(), "capped")
        .otherwise("kept")
    )
    return lookup(df, with_fences(quartiles, k), by, match_nulls=True).select(
        *df.columns,
        *QUARTILES,
        F.coalesce(exceeded_fence, column, "median").alias(f"{column}_clean"),
        treatment.alias("treatment"),
    )


def _with_statistics(
    df: DataFrame, strategies: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Add per-group (``_own_<column>``) and overall (``_overall_<column>``) statistics.

    Only rows with a null to impute are joined. All other rows pass through without a shuffle.
    """
    if unknown := set(strategies.values()) - set(LEARNED_STRATEGIES):
        raise ValueError(f"unknown strategy {unknown.pop()!r}")
    exact_cols = [
        name for name, strategy in strategies.items() if strategy != "approx_median"
    ]
    value_counts = stage(_count_values(df, exact_cols, by)) if exact_cols else None
    column_stats = [
        (
            _compute_exact_statistic(value_counts, name, strategy, by)
            if name in exact_cols
            else _median_sketch(df, name, by)
        )
        for name, strategy in strategies.items()
    ]
    merge_aggs = {f"_own_{name}": F.max for name in strategies}
    statistics = stage(
        aggregate(union_by_name(column_stats), ["_overall", *by], merge_aggs)
    )
    per_group = statistics.filter(~F.col("_overall")).drop("_overall")
    overall = statistics.filter("_overall").select(
        *[F.col(f"_own_{name}").alias(f"_overall_{name}") for name in strategies]
    )
    has_null = reduce(or_, [F.col(name).isNull() for name in strategies])
    joined = lookup(
        lookup(df.filter(has_null), per_group, by, match_nulls=True), overall, []
    )
    return union_by_name([df.filter(~has_null), joined])


def _count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count the ``occurrences`` of each column's values per group in a single scan.

    At most one of ``columns`` is non-null in each output row.
    """
    exploded = df.withColumn("_column", F.explode(F.lit(list(range(len(columns))))))
    masked_cols = [
        F.when(F.col("_column") == i, F.col(c)).alias(c) for i, c in enumerate(columns)
    ]
    return exploded.groupBy(*by, *masked_cols).agg(F.count("*").alias("occurrences"))


def _compute_exact_statistic(
    value_counts: DataFrame, column: str, strategy: str, by: Sequence[str]
) -> DataFrame:
    group_counts = value_counts.select(*by, column, "occurrences").filter(
        F.col(column).isNotNull()
    )
    counts = _union_group_and_overall(
        group_counts, aggregate(group_counts, [column], {"occurrences": F.sum})
    )
    group_cols = ["_overall", *by]
    output_col = f"_own_{column}"
    occurrences = F.col("occurrences")
    if strategy == "median":
        return quantiles_from_counts(counts, column, {output_col: 0.5}, group_cols)
    strategy_aggs = {
        "mean": F.sum(F.col(column).cast("double") * occurrences) / F.sum(occurrences),
        "mode": F.min(F.struct((-occurrences).alias("_rarity"), column))[column],
    }
    return counts.groupBy(*group_cols).agg(strategy_aggs[strategy].alias(output_col))


def _median_sketch(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    median_aggs = approx_quantile_aggs(column, {f"_own_{column}": 0.5})
    return _union_group_and_overall(
        df.groupBy(*by).agg(*median_aggs), df.agg(*median_aggs)
    )


def _union_group_and_overall(per_group: DataFrame, overall: DataFrame) -> DataFrame:
    """Union per-group and overall aggregates, flagging the latter with ``_overall``."""
    flagged = per_group.withColumn("_overall", F.lit(False))
    return union_by_name([flagged, overall.withColumn("_overall", F.lit(True))])
