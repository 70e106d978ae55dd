"""Find 64-bit values within a small Hamming distance using a binary trie self-join.

The traversal starts with the root paired with itself and descends both sides of a pair together. It
accumulates the Hamming distance between the two prefixes and prunes pairs that exceed the limit.
Spark traverses the top of the trie as a table of node pairs until both subtries of a pair fit in a
task, which traverses the rest. Skewed prefixes are split further, so the result is exact.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.frames import union_by_name
from tillwise.llm.components import EDGE_SCHEMA, spanning_edges, union_sets
from tillwise.llm.rows import get_shuffle_partitions
from tillwise.operators.joins import lookup
from tillwise.workspace import stage

_LEAST_STEP_BITS, _MOST_STEP_BITS = 4, 8
_PAIRS_PER_BATCH = 1 << 16


def find_near_edges(
    values: DataFrame, max_distance: int, subtrie_size: int
) -> DataFrame:
    """Return edges that connect all ``node`` values within Hamming distance ``max_distance``.

    The values must be distinct. Tasks emit a spanning forest of their matches rather than every
    pair. A task holds two subtries of up to ``subtrie_size`` values at a time.
    """
    if subtrie_size < 1 << _LEAST_STEP_BITS:
        raise ValueError(
            f"a subtrie must be able to hold {1 << _LEAST_STEP_BITS} values"
        )
    zero = F.col("id")
    pairs = (
        values.sparkSession.range(0, 1, 1, 1)
        .select(zero, zero, zero)
        .toDF("a", "b", "errors")
    )
    values, depth, largest_size, task_dfs = (
        values.select("node"),
        0,
        max(values.count(), 1),
        [],
    )
    while largest_size:
        bits_needed = math.ceil(math.log2(largest_size / subtrie_size))
        step = min(max(bits_needed, _LEAST_STEP_BITS), _MOST_STEP_BITS)
        depth += step
        values = values.withColumn("prefix", F.shiftrightunsigned("node", 64 - depth))
        pairs = stage(
            _descend(pairs, values.groupBy("prefix").count(), step, max_distance)
        )
        fits_in_task = F.col("larger") <= subtrie_size
        task_dfs.append(_with_subtries(pairs.filter(fits_in_task), values))
        pairs = pairs.filter(~fits_in_task)
        if largest_size := pairs.agg(F.max("larger")).first()[0]:
            values = stage(_filter_by_prefix(pairs, values))
    tasks = union_by_name(task_dfs).repartition(
        get_shuffle_partitions(values), "a", "b"
    )
    return tasks.mapInArrow(
        partial(_compare_subtries, budget=max_distance), EDGE_SCHEMA
    )


def find_near_pairs(a: np.ndarray, b: np.ndarray, budget: int) -> Iterator[np.ndarray]:
    """Yield index pairs of values in ``a`` and ``b`` that differ in 1 to ``budget`` bits.

    Each array must be sorted and distinct, and is treated as a trie whose nodes are index ranges.
    Node pairs are expanded depth-first in batches to bound memory. If ``b`` is ``a``, each pair is
    yielded once.
    """
    stack = [(63, np.array([[0], [len(a)], [0], [len(b)], [0]], np.int32))]
    while stack:
        bit, pairs = stack.pop()
        a_start, a_end, b_start, b_end, _ = pairs
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        leaves = pairs[[0, 2]].compress(is_leaf_pair, axis=1)
        distance = np.bitwise_count(a[leaves[0]] ^ b[leaves[1]])
        yield leaves.compress((distance > 0) & (distance <= budget), axis=1)
        if is_leaf_pair.all():
            continue

        a_start, a_end, b_start, b_end, parent_distance = pairs.compress(
            ~is_leaf_pair, axis=1
        )
        b_children = _child_ranges(b, b_start, b_end, bit)
        children = []
        for a_bit, (a_low, a_high) in enumerate(_child_ranges(a, a_start, a_end, bit)):
            for b_bit, (b_low, b_high) in enumerate(b_children):
                child_distance = parent_distance + (a_bit ^ b_bit)
                is_candidate = (
                    (a_low < a_high) & (b_low < b_high) & (child_distance <= budget)
                )
                if b is a:
                    is_candidate &= a_low <= b_low
                children.append(
                    np.stack([a_low, a_high, b_low, b_high, child_distance]).compress(
                        is_candidate, 1
                    )
                )
        child_pairs = np.concatenate(children, axis=1)
        for offset in range(0, child_pairs.shape[1], _PAIRS_PER_BATCH):
            stack.append((bit - 1, child_pairs[:, offset : offset + _PAIRS_PER_BATCH]))


def _child_ranges(values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int):
    """Split each node's index range into the child ranges with a 0 and a 1 at ``bit``."""
    cumulative_ones = np.zeros(len(values) + 1, np.int32)
    np.cumsum((values >> bit) & 1, dtype=np.int32, out=cumulative_ones[1:])
    split = high - (cumulative_ones.take(high) - cumulative_ones.take(low))
    return (low, split), (split, high)


def _descend(pairs: DataFrame, nodes: DataFrame, step: int, budget: int) -> DataFrame:
    """Expand ``pairs`` by ``step`` bits into pairs of ``nodes`` at most ``budget`` bits apart."""
    flip_masks = [mask for mask in range(1 << step) if mask.bit_count() <= budget]
    a_nodes = nodes.toDF("a", "a_size")
    b_nodes = nodes.toDF("b", "b_size")
    parents = pairs.select(
        F.col("a").alias("a_parent"), F.col("b").alias("b_parent"), "errors"
    )
    b_suffix = F.col("a").bitwiseAND((1 << step) - 1).bitwiseXOR(F.col("flip"))
    return (
        a_nodes.join(parents, F.shiftrightunsigned("a", step) == F.col("a_parent"))
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .withColumn("errors", F.col("errors") + F.bit_count("flip"))
        .withColumn("b", F.shiftleft("b_parent", step).bitwiseOR(b_suffix))
        .filter((F.col("errors") <= budget) & (F.col("a") <= F.col("b")))
        .join(b_nodes, "b")
        .select("a", "b", "errors", F.greatest("a_size", "b_size").alias("larger"))
    )


def _filter_by_prefix(pairs: DataFrame, values: DataFrame) -> DataFrame:
    prefixes = pairs.select(F.explode(F.array("a", "b")).alias("prefix")).distinct()
    return lookup(values, prefixes, ["prefix"], "left_semi")


def _with_subtries(pairs: DataFrame, values: DataFrame) -> DataFrame:
    subtries = (
        _filter_by_prefix(pairs, values).groupBy("prefix").agg(F.collect_list("node"))
    )
    with_a = pairs.select("a", "b").join(subtries.toDF("a", "a_values"), "a")
    return with_a.join(subtries.toDF("b", "b_values"), "b")


def _compare_subtries(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for subtries in zip(batch["a_values"], batch["b_values"]):
            a, b = (
                np.sort(subtrie.values.to_numpy().view(np.uint64))
                for subtrie in subtries
            )
            is_self_pair = a[0] == b[0]
            nodes = a if is_self_pair else np.concatenate([a, b])
            roots = np.arange(len(nodes))
            for left, right in find_near_pairs(a, a if is_self_pair else b, budget):
                union_sets(roots, left, right + (len(nodes) - len(b)))
            yield spanning_edges(nodes.view(np.int64), roots)
