"""Assign exact per-source block quotas to shards, emulating a global shuffle without running one.

If all blocks were shuffled and split into equal shards, the per-source counts in the first half of
the shards would follow a multivariate hypergeometric distribution. Sampling those counts
recursively within each half yields per-shard quotas that sum exactly to the totals. Each tree node
has its own seed, so any task can expand any subtree deterministically.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.arrays import make_rng, concat_ranges, hash_int64
from tillwise.llm.rows import get_shuffle_partitions

# NumPy's exact hypergeometric sampling requires a population below one billion.
MAX_BLOCKS = 10**9 - 1

_NODE_SCHEMA = "low bigint, high bigint, firsts array<bigint>, quotas array<bigint>"
_LEVELS_PER_TASK = 8
_FEISTEL_PASSES = 4


class Node(NamedTuple):
    """Shard range ``[low, high)`` with per-source ``quotas`` and start offsets (``firsts``)."""

    low: int
    high: int
    firsts: np.ndarray
    quotas: np.ndarray


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every ``block`` index below the quota of each ``source_no``.

    Shard sizes differ by at most one block. Each shard takes a disjoint range of each source's
    permuted blocks, so every block is assigned exactly once.
    """
    root = Node(0, shards, np.zeros(len(quotas), np.int64), np.array(quotas, np.int64))
    nodes_df = spark.createDataFrame(
        pa.Table.from_batches([_node_to_batch(root)]), _NODE_SCHEMA
    )

    def expand_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_node_to_batch, _iter_descendants(batches, seed))

    for _ in range(_LEVELS_PER_TASK, (shards - 1).bit_length(), _LEVELS_PER_TASK):
        nodes_df = nodes_df.mapInArrow(expand_nodes, _NODE_SCHEMA).repartition(
            get_shuffle_partitions(nodes_df), "low"
        )
    draw_blocks = partial(_draw_blocks, totals=root.quotas, seed=seed)
    return nodes_df.mapInArrow(
        draw_blocks, "source_no bigint, block bigint, shard bigint"
    )


def split(node: Node, levels: int, seed: int) -> Iterator[Node]:
    """Yield the descendants ``levels`` below ``node``, stopping early at single-shard leaves."""
    low, high, offsets, quotas = node
    if not levels or high - low == 1:
        yield node
        return
    middle = (low + high) // 2
    left_size = int(quotas.sum()) * (middle - low) // (high - low)
    left_quotas = make_rng(seed, low, high).multivariate_hypergeometric(
        quotas, left_size
    )
    yield from split(Node(low, middle, offsets, left_quotas), levels - 1, seed)
    yield from split(
        Node(middle, high, offsets + left_quotas, quotas - left_quotas),
        levels - 1,
        seed,
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = np.ceil(np.log2(sizes + 1) / 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_PASSES):
            left, right = right, left ^ (
                hash_int64(right ^ keys[pending], round_idx) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _node_to_batch(node: Node) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in node._asdict().items()})


def _iter_descendants(batches: Iterable[pa.RecordBatch], seed: int) -> Iterator[Node]:
    for batch in batches:
        for low, high, offsets, quotas in zip(*batch.columns):
            node = Node(
                low.as_py(),
                high.as_py(),
                np.array(offsets.values),
                np.array(quotas.values),
            )
            yield from split(node, _LEVELS_PER_TASK, seed)


def _draw_blocks(
    batches: Iterable[pa.RecordBatch], totals: np.ndarray, seed: int
) -> Iterator[pa.RecordBatch]:
    for shard, _, offsets, quotas in _iter_descendants(batches, seed):
        sources = np.repeat(np.arange(len(quotas)), quotas)
        blocks = permute(
            concat_ranges(offsets, quotas), totals[sources], hash_int64(sources, seed)
        )
        shards = np.full(len(blocks), shard)
        yield pa.record_batch({"source_no": sources, "block": blocks, "shard": shards})
