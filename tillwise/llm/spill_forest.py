"""Vector similarity search using random-projection trees with overlapping splits (spill trees).

Each split projects a node's vectors onto a random direction and partitions them at the median.
Vectors closest to the median *spill* into both children, so similar pairs are rarely separated in
one tree and almost never in all of them. Nodes too large for one task are split by Spark, several
levels per pass. A node that fits in one task is a *cell*; that task splits it down to leaves and
compares all pairs within each leaf.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import make_rng, hash_int64
from tillwise.llm.components import EDGE_SCHEMA, spanning_edges, union_sets
from tillwise.llm.rows import get_shuffle_partitions, uniform
from tillwise.operators.joins import lookup
from tillwise.workspace import stage

_LEVELS_PER_PASS = 8
# Far below any meaningful distance, but enough to break ties between vectors of the same direction.
_JITTER = 1e-9


@dataclass(frozen=True)
class SpillForest:
    """A forest of ``trees`` trees whose splits send a ``spill`` fraction to both children.

    Leaves hold up to ``leaf_size`` vectors and cells up to ``cell_size``. Above the cell level,
    split thresholds are fitted on a sample of about ``cut_sample`` vectors per node, then applied
    to all of its vectors. At cosine similarity 0.98, the defaults separate a pair in about 1 in 45
    splits, giving 99% recall for such pairs even at a tree depth of 30.
    """

    trees: int = 8
    spill: float = 0.06
    leaf_size: int = 256
    cell_size: int = 4096
    cut_sample: int = 1000
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.spill <= 0.3 and min(self.leaf_size, self.cell_size) >= 8):
            raise ValueError(
                "spill must be from 0 to 0.3, and leaves and cells of size 8 or more"
            )

    def links(self, vectors: DataFrame, min_cosine: float) -> DataFrame:
        """Return verified edges within each ``group``, given ``node`` and ``vector`` columns.

        Each cell emits a spanning forest of its matching pairs rather than every pair.
        """
        members = self.cells(vectors.select("node", "vector", "group"))
        search_cell = _make_cell_searcher(
            min_cosine, self.leaf_size, self.spill, self.seed
        )
        with_sort_key = members.withColumn("place", F.xxhash64("vector"))
        cells = with_sort_key.repartition(
            get_shuffle_partitions(members), "group", "cell"
        )
        return cells.groupBy("group", "cell").applyInArrow(search_cell, EDGE_SCHEMA)

    def cells(self, vectors: DataFrame) -> DataFrame:
        """Return each row once per ``tree`` and ``cell`` it is assigned to within its ``group``."""
        tree = F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
        members = vectors.withColumn("tree", tree).withColumn(
            "cell", F.xxhash64("tree")
        )
        pass_index = 0
        while not (oversized := self._overfull(members)).isEmpty():
            members = self._descend(members, oversized, pass_index)
            pass_index = pass_index + 1
        return members

    def _overfull(self, members: DataFrame) -> DataFrame:
        sizes = members.groupBy("group", "cell").agg(F.count("*").alias("size"))
        return stage(sizes.filter(F.col("size") > self.cell_size))

    def _descend(
        self, members: DataFrame, oversized: DataFrame, pass_index: int
    ) -> DataFrame:
        """Split oversized nodes by the number of levels expected to bring them within ``cell_size``."""
        keys, size = ["group", "cell"], F.col("size")
        sample = lookup(members, oversized, keys, "inner")
        sample = sample.filter(
            uniform("vector", "cell", F.lit(pass_index)) * size <= self.cut_sample
        )
        quantiles = [0.5 - self.spill / 2, 0.5 + self.spill / 2]
        spill_bands = [
            F.percentile(F.col("heights")[level], quantiles)
            for level in range(_LEVELS_PER_PASS)
        ]
        projected = sample.withColumn(
            "heights", _random_projections(self.seed, pass_index)
        )
        thresholds = stage(
            projected.groupBy(*keys, "size").agg(F.array(*spill_bands).alias("bands"))
        )

        routed = lookup(members, thresholds, keys).withColumn(
            "heights", _random_projections(self.seed, pass_index)
        )
        for level in range(_LEVELS_PER_PASS):
            projection = F.col("heights")[level]
            bounds = F.col("bands")[level]
            left_child = F.when(projection <= bounds[1], F.xxhash64("cell", F.lit(0)))
            right_child = F.when(projection > bounds[0], F.xxhash64("cell", F.lit(1)))
            should_split = size * quantiles[1] ** level > self.cell_size / 2
            children = F.when(should_split, F.array(left_child, right_child)).otherwise(
                F.array("cell")
            )
            routed = routed.withColumn("cell", F.explode(children)).dropna(
                subset="cell"
            )
        return routed.select(*members.columns)


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return L2-normalized float64 rows. Vectors must be finite, nonzero and of equal dimension."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _random_projections(seed: int, pass_index: int) -> Column:
    """Project each vector onto the random directions that its tree uses in this pass."""

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array, trees: pa.Array, hashes: pa.Array) -> pa.Array:
        group_keys = np.column_stack(
            [trees.to_numpy(), vectors.value_lengths().to_numpy()]
        )
        levels = range(
            pass_index * _LEVELS_PER_PASS, (pass_index + 1) * _LEVELS_PER_PASS
        )
        noise = np.column_stack(
            [hash_int64(hashes.to_numpy(), level) for level in levels]
        )
        projections = noise * (_JITTER / 2.0**64)
        for tree, dimensions in np.unique(group_keys, axis=0):
            indices = np.flatnonzero((group_keys == (tree, dimensions)).all(axis=1))
            rng = make_rng(seed, tree, pass_index)
            directions = rng.standard_normal((dimensions, _LEVELS_PER_PASS))
            projections[indices] += (
                normalize_vectors(vectors.take(indices)) @ directions
            )
        offsets = np.arange(len(projections) + 1, dtype=np.int32) * _LEVELS_PER_PASS
        return pa.ListArray.from_arrays(offsets, projections.ravel())

    return project("vector", "tree", F.xxhash64("vector", "tree"))


def _make_cell_searcher(
    min_cosine: float, leaf_size: int, spill: float, seed: int
) -> Callable:
    """Return a function that builds a cell's subtree and merges each leaf's matches by union-find."""

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("place")
        points = normalize_vectors(cell["vector"])
        roots = np.arange(len(cell))
        rng = make_rng(seed, cell["cell"][0].as_py())
        stack = [np.arange(len(cell))]
        while stack:
            indices = stack.pop()
            node_points = points[indices]
            if len(indices) <= leaf_size:
                left, right = np.nonzero(node_points @ node_points.T >= min_cosine)
                union_sets(roots, indices[left], indices[right])
            else:
                projections = node_points @ rng.standard_normal(node_points.shape[1])
                sorted_indices = indices[
                    np.argsort(projections + _JITTER * rng.random(len(indices)))
                ]
                child_size = math.ceil(len(indices) * (1 + spill) / 2)
                stack += [sorted_indices[:child_size], sorted_indices[-child_size:]]
        return pa.Table.from_batches([spanning_edges(cell["node"].to_numpy(), roots)])

    return search_cell
