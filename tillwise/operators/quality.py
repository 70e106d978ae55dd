"""Data quality checks that report on data without modifying it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillwise.frames import union_by_name
from tillwise.functions.measures import MONEY, coalesce_zero
from tillwise.operators.joins import lookup


def validate_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a sorted ``failed_rules`` array and ``is_valid``. A rule that evaluates to null fails."""
    failures = [F.when(~rules[name].eqNullSafe(True), name) for name in sorted(rules)]
    validated = df.withColumn("failed_rules", F.array_compact(F.array(*failures)))
    return validated.withColumn("is_valid", F.size("failed_rules") == 0)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row, null and exact distinct counts, plus its min and max if numeric.

    Each column is scanned and aggregated separately. On columnar files this reads no more data than
    a single scan, and it avoids replicating every row once per distinct count.
    """

    def profile_column(name: str) -> DataFrame:
        value, row_count = F.col("value"), F.col("count")
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        numeric_value = value if is_numeric else F.lit(None).cast(MONEY)
        return (
            df.groupBy(F.col(name).alias("value"))
            .count()
            .agg(
                F.lit(name).alias("column_name"),
                coalesce_zero(F.sum(row_count)).alias("row_count"),
                coalesce_zero(F.sum(F.when(value.isNull(), row_count))).alias(
                    "null_count"
                ),
                F.count(value).alias("distinct_count"),
                F.min(numeric_value).try_cast(MONEY).alias("min_value"),
                F.max(numeric_value).try_cast(MONEY).alias("max_value"),
            )
        )

    return union_by_name(map(profile_column, columns))


def check_references(
    df: DataFrame, reference_df: DataFrame, on: Sequence[str], keep: str = "unmatched"
) -> DataFrame:
    """Return the rows that are ``unmatched`` or ``matched`` in ``reference_df``. Nulls never match."""
    how = {"unmatched": "left_anti", "matched": "left_semi"}[keep]
    return lookup(df, reference_df.select(*on).distinct(), on, how).select(*df.columns)


def unmatched_ids(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_only_label: str,
    right_only_label: str,
) -> DataFrame:
    """Return each ``unmatched_id`` found in only one of two tables, with its ``row_count`` there.

    ``check_name`` is ``left_only_label`` or ``right_only_label``. Both sides are pre-aggregated by
    id, so a single full outer join checks both directions without skew.
    """
    left_counts = left.groupBy(key).agg(F.count("*").alias("in_left"))
    right_counts = right.groupBy(key).agg(F.count("*").alias("in_right"))
    is_unmatched = F.col("in_left").isNull() | F.col("in_right").isNull()
    return (
        left_counts.join(right_counts, key, "full")
        .filter(is_unmatched)
        .select(
            F.when(F.col("in_right").isNull(), left_only_label)
            .otherwise(right_only_label)
            .alias("check_name"),
            F.col(key).alias("unmatched_id"),
            F.coalesce("in_left", "in_right").alias("row_count"),
        )
    )
