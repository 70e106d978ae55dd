"""Weighted source mixing into shuffled shards that each reflect the overall source proportions.

Each source's documents are concatenated in random order for as many epochs as its target requires.
The stream is split into blocks, and the block count is the source's exact quota. A splitting tree
(:mod:`tillwise.llm.splitting_tree`) assigns blocks to shards, and each shard is shuffled
independently. Planning uses only document sizes; the texts are joined back at the end.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.frames import union_by_name
from tillwise.llm.rows import pack_rows
from tillwise.llm.splitting_tree import MAX_BLOCKS, assign_blocks_to_shards
from tillwise.operators.joins import join_groups
from tillwise.operators.ranking import running_sums, top_n
from tillwise.workspace import stage

# Weights by source, or a function returning them for all sources (code point order, null last).
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# Sources are treated as configuration and planned on the driver, so larger counts are rejected.
MAX_SOURCES = 100_000

_ADDED_COLUMNS = (
    "size",
    "source_size",
    "target",
    "copies",
    "taken",
    "epoch",
    "shard",
    "position",
)


@dataclass(frozen=True)
class Mix:
    """A planned data mix. Both of its views preserve all document columns."""

    _rows: DataFrame
    _draws: DataFrame

    def examples(self) -> DataFrame:
        """Return one row per sampled document copy, with ``epoch``, ``shard`` and ``position``."""
        window = Window.partitionBy("shard").orderBy("luck", "row", "epoch")
        positions = self._draws.withColumn(
            "position", F.row_number().over(window).cast("bigint") - 1
        )
        joined = self._rows.join(positions.hint("shuffle_hash"), "row")
        return joined.select("record.*", "epoch", "shard", "position")

    def report(self) -> DataFrame:
        """Return each document with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``."""
        counts = self._draws.groupBy("row").count()
        copies = F.coalesce("count", F.lit(0))
        usage_cols = copies.alias("copies"), (copies * F.col("size")).alias("taken")
        joined = self._rows.join(counts.hint("shuffle_hash"), "row", "left")
        return joined.select("record.*", "size", "source_size", "target", *usage_cols)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 4096,
    min_shards: int = 64,
    shard_size: int = 50_000_000,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the total corpus ``size``, allocated to sources by weight.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    by weight. Documents are never split, so a source misses its target by at most half a document.
    No document is repeated until all others in its source have been sampled. The shard count is
    chosen so that each holds about ``shard_size``, with a minimum of ``min_shards``. The plan is
    deterministic given the ids, sources, sizes and ``seed``.

    Null is treated as its own source, and sources missing from a weight mapping get weight 0. Null
    or negative sizes count as 0, and those documents are never sampled. Duplicate rows are separate
    documents, and ids may be null or duplicated; rows with the same id, source and size are
    interchangeable. Input columns that collide with the added columns are dropped. Empty input
    produces an empty mix.
    """
    size = F.greatest(size.cast("bigint"), F.lit(0))
    sort_key = F.xxhash64(F.lit(seed), id_col)
    packed = pack_rows(
        docs,
        _ADDED_COLUMNS,
        source=F.col(source_col).cast("string"),
        size=size,
        place=sort_key,
    )
    names, sizes = _collect_source_sizes(packed)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = capped_targets(sizes, source_weights, budget * sum(sizes), max_epochs)

    block_size = max(block_size, math.ceil(sum(targets) / (MAX_BLOCKS - MAX_SOURCES)))
    quotas = [math.ceil(target / block_size) for target in targets]
    num_shards = max(min_shards, math.ceil(sum(targets) / shard_size))
    blocks = stage(assign_blocks_to_shards(docs.sparkSession, quotas, num_shards, seed))

    columns = [pa.array(names, pa.string()), range(len(names)), sizes, targets]
    schema = "source string, source_no bigint, source_size bigint, target double"
    table = pa.table(columns, ["source", "source_no", "source_size", "target"])
    sources = docs.sparkSession.createDataFrame(table, schema)
    packed = join_groups(packed, F.broadcast(sources), ["source"])
    samples = _sample_to_targets(packed, block_size).join(
        blocks, ["source_no", "block"]
    )
    return Mix(
        packed, samples.select("row", "epoch", "luck", F.col("shard").cast("int"))
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size."""
    if min(weights, default=0) < 0:
        raise ValueError("weights must not be negative")
    nonzero_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    targets = [0.0] * len(sizes)
    remaining = Fraction(total)
    remaining_weight = sum(nonzero_weights.values())
    # Process capped sources first so that later sources receive their full share of the excess.
    for source in sorted(
        nonzero_weights, key=lambda source: sizes[source] / nonzero_weights[source]
    ):
        target = min(
            remaining * nonzero_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - nonzero_weights[source]
    return targets


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def _collect_source_sizes(df: DataFrame) -> tuple[list[str | None], list[int]]:
    totals = df.groupBy("source").agg(F.sum("size").alias("size"))
    rows = totals.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix takes up to {MAX_SOURCES} sources; group them first")
    return [row.source for row in rows], [row.size for row in rows]


def _sample_to_targets(df: DataFrame, block_size: int) -> DataFrame:
    """Return each sampled ``row`` and ``epoch`` with the ``block`` containing its midpoint.

    Documents are selected in order while they fit the target, then the best fit fills the gap.
    """
    size, source_size, target, start = map(
        F.col, ("size", "source_size", "target", "start")
    )
    non_empty = df.filter(size > 0).drop("record", "source")
    with_offsets = running_sums(
        non_empty, ["source_no"], [F.col("place"), size, F.col("row")], {"laid": size}
    )
    epochs = F.sequence(F.lit(0), F.floor(target / source_size).cast("int"))
    candidates = stage(with_offsets).withColumn("epoch", F.explode(epochs))
    candidates = candidates.withColumn(
        "start", F.col("epoch") * source_size + F.col("laid_before")
    )

    fits_target = start + size <= target
    gap = target - F.col("gap_start")
    gaps = candidates.filter((start < target) & ~fits_target).select(
        "source_no", start.alias("gap_start")
    )
    gap_candidates = (
        candidates.filter(~fits_target)
        .join(F.broadcast(gaps), "source_no")
        .filter(size < 2 * gap)
    )
    best_fits = top_n(gap_candidates, [F.abs(size - gap), start], 1, ["source_no"])
    sampled = union_by_name(
        [
            candidates.filter(fits_target),
            best_fits.withColumn("start", F.col("gap_start")),
        ]
    )
    sort_key = F.xxhash64("place", "source_no", start)
    block = F.floor((start + size / 2) / block_size)
    return sampled.select(
        "row", "epoch", "source_no", sort_key.alias("luck"), block.alias("block")
    )
