"""Skew-tolerant joins of a large fact table to a dimension, even if one key has a third of the rows.

A dimension is broadcast only after its size is checked against the session's broadcast threshold.
Above the threshold, the fact table is either pre-aggregated by key or has its hot keys salted.
"""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillwise.frames import quoted

_log = logging.getLogger(__name__)

# An aggregate function, such as sum, min or max, that can also merge its own partial results.
Merge = Callable[[str], Column]

# Target number of dimension rows per task in a shuffle hash join.
HASHED_ROWS_PER_TASK = 1_000_000

# Only the most frequent keys are salted. Any other key accounts for at most about 0.2% of the rows.
_HOT_KEY_COUNT = 500
_HOT_KEY_SAMPLE_FRACTION = 0.01
_ROW_OVERHEAD_BYTES = 16


class HotKeys:
    """The most frequent values of several ``keys``, estimated lazily from a single sample.

    A value is hot only if its estimated row count exceeds ``min_rows``. The estimate affects only
    partitioning, never which rows match.
    """

    def __init__(self, rows: DataFrame, keys: Mapping[str, Column], min_rows: int = 0):
        self._rows, self._keys = rows, keys
        self._min_probed = max(1, int(min_rows * _HOT_KEY_SAMPLE_FRACTION))

    def __getitem__(self, name: str) -> list[int]:
        return [row.value for row in self._commonest if row.key == name]

    @cached_property
    def _commonest(self) -> list[Row]:
        hashes = self._rows.select(
            *[key.alias(name) for name, key in self._keys.items()]
        )
        sample = hashes.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).unpivot(
            [], None, "key", "value"
        )
        frequent = (
            sample.groupBy("key", "value")
            .count()
            .filter(F.col("count") > self._min_probed)
        )
        return frequent.orderBy(F.desc("count")).take(_HOT_KEY_COUNT * len(self._keys))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows, measured uncompressed, fit ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    if threshold <= 0:
        return False
    # Counting a stored table reads only its file footers, which cheaply rules out a large table.
    likely_large = (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        > threshold
    )
    if (
        likely_large
        and df.count() * (_ROW_OVERHEAD_BYTES + 8 * len(df.columns)) > threshold
    ):
        return False
    row_bytes = sum(map(_field_bytes, df.schema), F.lit(_ROW_OVERHEAD_BYTES))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def prune_dimension(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Drop unreferenced rows of a large dimension with a broadcast semi join, if the fact keys fit."""
    fact_keys = facts.select(key).distinct()
    if fits_broadcast(dimension) or not fits_broadcast(fact_keys):
        return dimension
    return dimension.join(F.broadcast(fact_keys), key, "left_semi")


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on grouping keys with null-safe equality, keeping the left side's key columns.

    Without keys there is just one group, and the right side's single row is added to every row.
    """
    if not keys:
        return _with_constants(left, right)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    keys_like: DataFrame | HotKeys | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join facts to a dimension that has at most one row per key.

    ``how`` is left, inner, left_semi or left_anti. ``match_nulls`` makes the join null-safe.
    Without keys, the dimension's single row is added to every fact. If the facts are expensive to
    recompute, pass ``keys_like`` to use for hot key detection instead.

    Set ``hashed`` for a narrow dimension that is cheap to count. If it has many rows, a shuffle
    hash join then builds one hash table per task and streams the facts instead of sorting them.
    """
    if not keys:
        return join_groups(facts, dimension, keys)
    join = join_groups if match_nulls else DataFrame.join
    if fits_broadcast(dimension):
        return join(facts, F.broadcast(dimension), list(keys), how)

    key_hash = F.xxhash64(
        *[F.col(key).cast(facts.schema[key].dataType) for key in keys]
    )
    key_name = ", ".join(keys)
    if not isinstance(keys_like, HotKeys):
        keys_like = HotKeys(
            facts if keys_like is None else keys_like, {key_name: key_hash}
        )
    hot_hashes = keys_like[key_name]
    _log.info(
        "join on %s is too large to broadcast; salting %d keys",
        key_name,
        len(hot_hashes),
    )
    is_hot = key_hash.isin(hot_hashes)
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salt by input partition id: unlike a row hash, it also spreads exact duplicates, and unlike a
    # random number, it is stable across task retries.
    fact_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    dimension_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted = facts.withColumn("_salt", fact_salt), dimension.withColumn(
        "_salt", dimension_salt
    )
    if (
        hashed
        and (num_partitions := ceil(dimension.count() / HASHED_ROWS_PER_TASK)) > 1
    ):
        if num_partitions > num_salts:
            salted = [
                side.repartition(num_partitions, *keys, "_salt") for side in salted
            ]
        # The hint also stops Spark from broadcasting a table that has many rows but small files.
        salted = salted[0], salted[1].hint("shuffle_hash")
    return join(*salted, [*keys, "_salt"], how).drop("_salt")


def aggregate(
    df: DataFrame, by: Sequence[str], agg_funcs: Mapping[str, Merge]
) -> DataFrame:
    """Group by ``by`` and apply each column's aggregate function, keeping the column name."""
    return df.groupBy(*by).agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )


def aggregate_with_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    by: Sequence[str],
    agg_funcs: Mapping[str, Merge],
    how: str = "left",
) -> DataFrame:
    """Aggregate facts, grouping by any mix of fact and dimension columns.

    If the dimension is too large to broadcast, the facts are pre-aggregated by join key, so a hot
    key contributes only one row for each combination of the fact columns in ``by``.
    """
    if fits_broadcast(dimension):
        return aggregate(facts.join(F.broadcast(dimension), key, how), by, agg_funcs)
    fact_cols = [name for name in by if name in facts.columns and name != key]
    return aggregate(
        aggregate(facts, [key, *fact_cols], agg_funcs).join(dimension, key, how),
        by,
        agg_funcs,
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _field_bytes(field: StructField) -> Column:
    if isinstance(
        field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
    ):
        return 16 + F.coalesce(
            F.octet_length(quoted(field.name).cast("string")), F.lit(0)
        )
    return F.lit(24 if isinstance(field.dataType, DecimalType) else 8)


def _with_constants(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    row = single_row_df.first() or [None] * len(single_row_df.columns)
    fields = zip(single_row_df.schema, row)
    constants = {
        field.name: F.lit(value).cast(field.dataType) for field, value in fields
    }
    return df.withColumns(constants)
