"""Exact per-vector link counts within each group, computed without materializing the edges.

Small groups are compared all-pairs. Large groups are split into a *core* (vectors within half the
threshold angle of the group mean, which are therefore all linked) and a *rim* (all other vectors).
A random-projection tree partitions both into blocks of nearby vectors, each with a bounding ball.
The balls often prove that none or all of the vectors in two blocks are linked. Only the remaining
block pairs, called *tiles*, are compared, each independently.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwise.frames import union_by_name
from tillwise.llm.rows import get_shuffle_partitions
from tillwise.llm.spill_forest import SpillForest, normalize_vectors
from tillwise.operators.joins import aggregate, lookup
from tillwise.operators.ranking import running_sums
from tillwise.workspace import stage

# Batch small groups into bundles of about this many vectors to avoid one UDF call per group.
_VECTORS_PER_BUNDLE = 256
# Anything this close to a bound is compared explicitly, so rounding errors cannot affect pruning.
_ROUNDING_MARGIN = 1e-6
_CELL_KEYS = ["label", "is_core", "cell"]
_BALL_SCHEMA = "label bigint, is_core boolean, cell bigint, centre array<double>, radius double, rows bigint"


def count_links(members: DataFrame, min_cosine: float, tile_size: int) -> DataFrame:
    """Count the rows linked to each ``node``, including its own, as ``reached``.

    Each member has a ``vector`` representing ``copies`` rows, plus its group's ``label`` and
    ``size``. Blocks hold about ``tile_size`` vectors, and at most twice that.
    """
    small_df, large_df = (
        members.filter((F.col("size") > tile_size) == is_large)
        for is_large in (False, True)
    )
    num_bundles = math.ceil((members.count() + 1) / _VECTORS_PER_BUNDLE)
    bundled = small_df.withColumns(
        {"bundle": F.pmod(F.xxhash64("label"), num_bundles), "block": F.lit(0)}
    )
    small_counts = _compare_tiles(bundled.groupBy("bundle"), min_cosine)
    if large_df.isEmpty():
        return small_counts

    block_members = assign_blocks(large_df, min_cosine, tile_size)
    tiles, implied_counts = plan_tiles(block_members, min_cosine)
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    tile_members = block_members.join(tiles, _CELL_KEYS).withColumns(tile_keys)
    repartitioned = tile_members.repartition(
        get_shuffle_partitions(members), "label", *tile_keys
    )
    tile_counts = _compare_tiles(repartitioned.groupBy("label", *tile_keys), min_cosine)
    partial_counts = tile_counts.unionByName(
        block_members.join(implied_counts, _CELL_KEYS).select("node", "reached")
    )
    return small_counts.unionByName(
        aggregate(partial_counts, ["node"], {"reached": F.sum})
    )


def assign_blocks(members: DataFrame, min_cosine: float, tile_size: int) -> DataFrame:
    """Assign each member to one block, keyed by ``label`` and the added ``is_core`` and ``cell``."""
    flagged = _with_core_flag(
        members.select("node", "label", "copies", "vector"), min_cosine
    )
    keyed = stage(flagged.withColumn("group", F.struct("label", "is_core")))
    tree = SpillForest(trees=1, spill=0, cell_size=2 * tile_size)
    return stage(tree.cells(keyed).drop("group", "tree"))


def plan_tiles(
    block_members: DataFrame, min_cosine: float
) -> tuple[DataFrame, DataFrame]:
    """Return the ``block``/``partner`` pairs to compare and each block's implied ``reached`` count.

    Each tile appears once for each of its blocks. Two core blocks are never paired.
    """
    balls = _compute_bounding_balls(block_members)
    is_core = F.col("is_core")
    max_partner = (
        F.when(is_core, F.col("rim_blocks_total")).otherwise(F.col("blocks_total")) - 1
    )
    candidates = (
        balls.filter(max_partner >= 0)
        .repartition(get_shuffle_partitions(block_members), *_CELL_KEYS)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), max_partner)))
    )
    partners = balls.select(
        "label", F.col("block").alias("partner"), F.struct("*").alias("other")
    )
    offset = F.zip_with("centre", "other.centre", lambda x, y: x - y)
    distance = F.sqrt(_dot(offset, offset))
    radius_sum = F.col("radius") + F.col("other.radius")
    max_distance = math.sqrt(2 - 2 * min_cosine)
    pairs = candidates.join(partners, ["label", "partner"]).filter(
        distance - radius_sum <= max_distance + _ROUNDING_MARGIN
    )
    all_linked = (distance + radius_sum < max_distance - _ROUNDING_MARGIN).alias(
        "all_linked"
    )
    near_pairs = stage(
        pairs.select(*_CELL_KEYS, "block", "partner", "other.rows", all_linked)
    )

    implied_counts = [
        near_pairs.filter("all_linked").select(
            *_CELL_KEYS, F.col("rows").alias("reached")
        ),
        balls.filter(is_core).select(
            *_CELL_KEYS, F.col("core_rows_total").alias("reached")
        ),
    ]
    tiles = near_pairs.filter(~F.col("all_linked")).select(
        *_CELL_KEYS, "block", "partner"
    )
    return tiles, aggregate(
        union_by_name(implied_counts), _CELL_KEYS, {"reached": F.sum}
    )


def _compute_bounding_balls(block_members: DataFrame) -> DataFrame:
    """Compute each block's bounding ball and number each group's blocks from 0, rim first."""

    def compute_ball(block: pa.Table) -> pa.Table:
        points = normalize_vectors(block["vector"])
        centroid = points.mean(axis=0)
        row_count = block["copies"].to_numpy().sum()
        radius = np.linalg.norm(points - centroid, axis=1).max()
        keys = {name: block[name][:1] for name in _CELL_KEYS}
        return pa.table(
            {**keys, "centre": [centroid], "radius": [radius], "rows": [row_count]}
        )

    balls = stage(
        block_members.groupBy(*_CELL_KEYS).applyInArrow(compute_ball, _BALL_SCHEMA)
    )
    core_flag = F.col("is_core").cast("int")
    weights = {
        "blocks": F.lit(1),
        "rim_blocks": 1 - core_flag,
        "core_rows": core_flag * F.col("rows"),
    }
    numbered = running_sums(
        balls, ["label"], [F.col("is_core"), F.col("cell")], weights
    )
    return stage(numbered.withColumnRenamed("blocks_before", "block"))


def _compare_tiles(grouped: GroupedData, min_cosine: float) -> DataFrame:
    def count_bundle_links(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by("label").combine_chunks()
        _, offsets, lengths = np.unique(
            bundle["label"], return_index=True, return_counts=True
        )
        counts = [
            _count_in_tile(bundle.slice(*span), min_cosine)
            for span in zip(offsets, lengths)
        ]
        return pa.table({"node": bundle["node"], "reached": np.concatenate(counts)})

    return grouped.applyInArrow(count_bundle_links, "node bigint, reached bigint")


def _count_in_tile(tile: pa.Table, min_cosine: float) -> np.ndarray:
    """Count each vector's linked rows in the other block, or in its own for a single-block tile."""
    points = normalize_vectors(tile["vector"])
    copies = tile["copies"].to_numpy()
    is_left = tile["block"].to_numpy() == tile["block"][0].as_py()
    if is_left.all():
        return (
            (points @ points.T >= min_cosine) | np.eye(len(points), dtype=bool)
        ) @ copies
    is_linked = points[is_left] @ points[~is_left].T >= min_cosine
    counts = np.empty_like(copies)
    counts[is_left], counts[~is_left] = (
        is_linked @ copies[~is_left],
        copies[is_left] @ is_linked,
    )
    return counts


def _with_core_flag(members: DataFrame, min_cosine: float) -> DataFrame:
    norm = F.sqrt(_dot("vector", "vector"))
    exploded = members.withColumn("length", norm).select(
        "label", "length", F.posexplode("vector")
    )
    sums = exploded.groupBy("label", "pos").agg(
        F.sum(F.try_divide("col", "length")).alias("sum")
    )
    centre = F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
    with_centre = lookup(members, stage(sums.groupBy("label").agg(centre)), ["label"])
    cosine = F.try_divide(
        _dot("vector", "centre"), norm * F.sqrt(_dot("centre", "centre"))
    )
    is_core = cosine.between(
        math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN, 1 + _ROUNDING_MARGIN
    )
    return with_centre.withColumn("is_core", F.coalesce(is_core, F.lit(False))).drop(
        "centre"
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
