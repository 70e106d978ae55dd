"""Distributed connected components for graphs too large for a single machine.

Each task runs union-find on its edges, one bounded block at a time, and labels each local component
with one of its nodes. When a node receives several labels, those labels are joined by edges, which
forms a smaller graph for the next level. Each node emits one row per block, whatever its degree.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import hash_int64
from tillwise.operators.joins import lookup
from tillwise.workspace import stage

EDGE_SCHEMA = "left bigint, right bigint"

_EDGES_PER_BLOCK = 1 << 20


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``nodes``: the minimum ``least_id`` in each connected component.

    ``nodes`` has one row per bigint ``node``. ``edges`` pairs them as ``left`` and ``right``, in
    any order and with duplicates allowed. An isolated node keeps its own ``least_id``. Since ids
    may be duplicated or null, a ``label`` that uniquely identifies the component is added too.
    """
    labels = _label_components(stage(edges))
    labelled = stage(nodes.select("node", "least_id").join(labels, "node"))
    min_ids = stage(
        labelled.groupBy("label").agg(F.min("least_id").alias("component_id"))
    )
    component_ids = lookup(labelled, min_ids, ["label"]).select(
        "node", "label", "component_id"
    )
    isolated_node_defaults = {
        "label": F.coalesce("label", "node"),
        "component_id": F.coalesce("component_id", "least_id"),
    }
    return nodes.join(component_ids, "node", "left").withColumns(isolated_node_defaults)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. ``roots`` maps an index to its set's minimum."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def spanning_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, which preserves connectivity."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"left": nodes[non_roots], "right": nodes[roots[non_roots]]})


def _label_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return each ``node`` in ``edges`` with a ``label`` unique to its connected component."""
    local_labels = edges.mapInArrow(
        partial(_label_local_components, seed=level), "node bigint, name bigint"
    )
    label_sets = stage(
        local_labels.groupBy("node").agg(F.collect_set("name").alias("names"))
    )
    min_label = F.array_min("names")
    labels = label_sets.select("node", min_label.alias("label"))
    other_labels = F.explode(F.array_remove("names", min_label))
    label_edges = label_sets.select(
        min_label.alias("left"), other_labels.alias("right")
    )
    if label_edges.isEmpty():
        return labels
    merged = stage(_label_components(label_edges, level + 1).toDF("label", "merged"))
    relabelled = lookup(labels, merged, ["label"])
    return relabelled.select("node", F.coalesce("merged", "label").alias("label"))


def _label_local_components(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    for block in _coalesce_batches(batches):
        endpoints = np.concatenate(
            [block["left"].to_numpy(), block["right"].to_numpy()]
        )
        # A new random node order at each level shortens long chains by a constant factor.
        _, unique_idx, inverse = np.unique(
            hash_int64(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[unique_idx]
        roots = np.arange(len(unique_idx))
        union_sets(roots, *np.split(inverse, 2))
        yield pa.record_batch({"node": nodes, "name": nodes[roots]})


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _EDGES_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
