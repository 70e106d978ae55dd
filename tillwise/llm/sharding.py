"""Cutting records into shards of near-equal size that each hold one range of a key.

The whole table starts as one range. A sample weighted by size gives quantile splitters for it, the
resulting ranges are measured exactly, and those that are overfull are sampled and split again.
Consecutive ranges then make up the shards. Only keys and sizes are read until the one shuffle that
moves the records, and there a task gets a range, never a whole shard.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwise.llm.rows import pack_rows, uniform
from tillwise.llm.texts import get_bytes_and_offsets
from tillwise.operators.joins import lookup

_MAX_SPLITS_PER_RANGE = 32
_SAMPLE_PER_RANGE = 512
_MIN_RANGES_PER_SHARD = 4
# A record's sort key is its key, a hash of its id, and its row number, at 8 bytes each.
_SORT_KEY_DTYPE = np.dtype("S24")


def assign_shards(
    records: DataFrame,
    shards: int,
    key: Column,
    size: Column,
    id_col: str = "doc_id",
    *,
    tolerance: float = 0.005,
    max_range_size: int = 1 << 32,
    shuffle_slots: bool = False,
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, gapless from 0 in each shard; both rise with ``key``.

    ``key`` is an integer, such as an id or a hash of the text. Each shard ends within ``tolerance``
    times the mean shard size, or else half the largest record, of where it ideally would. Records
    with one key stay together unless that would break this bound. No task sorts more than
    ``max_range_size`` of one range. Without repeated ids the result does not depend on how the
    input is laid out. With ``shuffle_slots``, the records of each range fill its slots in a fixed
    random order, so that a reader does not meet repeated rows back to back.

    Null keys sort as 0, and a size that is null or below 1 counts as 1. Ids may be null or repeat,
    and repeated rows each get a slot. A record is never cut, so a few huge ones can leave shards
    empty. Input columns named ``shard`` or ``slot`` are replaced, and all others are kept. An
    empty table gives no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key = F.coalesce(key.cast("bigint"), F.lit(0))
    size = F.greatest(size.cast("bigint"), F.lit(1))
    stored = pack_rows(
        records, ("shard", "slot"), key=key, size=size, tie=F.xxhash64(id_col)
    )
    rows = stored.withColumn(
        "sort_key", F.concat(*map(_sortable_bytes, ("key", "tie", "row")))
    )

    splitters: list[bytes] = []
    is_stuck = False
    for attempt in count():
        ranged = rows.withColumn("range", _range_index(splitters))
        ranges = _collect_range_stats(ranged)
        overfull = _overfull(ranges, shards, tolerance, max_range_size)
        if not overfull:
            break
        # Row numbers follow the layout, so they enter a draw only to set repeated rows apart.
        row = F.when(
            (F.col("width") == _SORT_KEY_DTYPE.itemsize) | is_stuck, F.col("row")
        )
        drawn = set(
            _sample_splitters(
                ranged, overfull, uniform(F.lit(attempt), "key", "tie", row)
            )
        )
        is_stuck = drawn <= set(splitters)
        splitters = sorted(drawn.union(splitters))

    places = _create_lookup_df(
        records, "range shard first_slot", _assign_ranges_to_shards(ranges, shards)
    )
    placed = lookup(ranged, places, ["range"])
    in_range = Window.partitionBy("range")
    if shuffle_slots:
        by_record = in_range.orderBy("key", "tie")
        copy_no = F.row_number().over(by_record) - F.rank().over(by_record)
        placed = placed.withColumn("key", F.xxhash64("key", "tie", copy_no))
    slot = (
        F.col("first_slot")
        + F.row_number().over(in_range.orderBy("key", "tie", "row"))
        - 1
    )
    return placed.select("record.*", F.col("shard").cast("int"), slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, whose files, taken by name, hold the slots in order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _sortable_bytes(name: str) -> Column:
    return F.unhex(F.lpad(F.hex(F.col(name).bitwiseXOR(-(2**63))), 16, "0"))


def _range_index(splitters: Sequence[bytes]) -> Column:
    bounds = np.array(splitters, _SORT_KEY_DTYPE)

    @F.arrow_udf("bigint")
    def find_range(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            bounds.searchsorted(
                get_bytes_and_offsets(sort_keys)[0].view(_SORT_KEY_DTYPE), "right"
            )
        )

    # Known not to be null, the range is not computed a second time for a join's null check.
    return F.coalesce(find_range("sort_key"), F.lit(0))


def _collect_range_stats(ranged: DataFrame) -> list[Row]:
    """The ranges in order. Their number follows from the shards and the largest range allowed.

    ``width`` is how many bytes of the sort key it takes to tell some rows of a range apart.
    """
    has_keys, has_ids = (F.min(name) < F.max(name) for name in ("key", "tie"))
    measured = ranged.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        F.count("*").alias("rows"),
        (~has_keys).alias("has_one_key"),
        F.when(has_keys, 8).when(has_ids, 16).otherwise(24).alias("width"),
    )
    return sorted(measured.collect())


def _overfull(
    ranges: Sequence[Row], shards: int, tolerance: float, max_range_size: int
) -> list[tuple[int, ...]]:
    """The ranges that are too large, or reach too far over a shard's end, with their pieces."""
    shard_size = sum(found.size for found in ranges) / shards
    limit = min(shard_size / _MIN_RANGES_PER_SHARD, max_range_size)
    largest = max((found.largest for found in ranges), default=0)
    overfull = []
    for found, end in zip(ranges, accumulate(found.size for found in ranges)):
        start = end - found.size
        boundary = round((start + end) / 2 / shard_size) * shard_size
        slack = max(tolerance * shard_size, largest / 2 * found.has_one_key)
        overhangs = min(boundary - start, end - boundary) > slack
        is_large = found.size > (max_range_size if found.has_one_key else limit)
        if found.rows > 1 and (overhangs or is_large):
            pieces = (
                _MAX_SPLITS_PER_RANGE
                if overhangs
                else min(_MAX_SPLITS_PER_RANGE, 2 * found.size / limit)
            )
            overfull.append((found.range, found.size, math.ceil(pieces), found.width))
    return overfull


def _sample_splitters(
    ranged: DataFrame, overfull: Sequence[tuple[int, ...]], draw: Column
) -> Iterator[bytes]:
    """Quantiles of a sample of each overfull range, in which a row's chance follows its size."""
    wanted = _create_lookup_df(ranged, "range range_size pieces width", overfull)
    members = lookup(ranged.drop("record"), wanted, ["range"], "inner").withColumn(
        "draw", draw
    )
    certain = F.ceil(F.col("range_size") / _SAMPLE_PER_RANGE)
    drawn = members.filter(F.col("draw") * certain <= F.col("size"))
    sample = drawn.groupBy("range", "pieces", "width", "draw").agg(
        F.min("sort_key").alias("sort_key"),
        F.sum(F.greatest("size", certain)).alias("weight"),
    )

    whole = Window.partitionBy("range")
    middle = F.sum("weight").over(whole.orderBy("sort_key")) - F.col("weight") / 2
    piece = F.floor(middle / F.sum("weight").over(whole) * F.col("pieces"))
    pieces = sample.withColumn("piece", piece).groupBy("range", "width", "piece")
    firsts = pieces.agg(F.min("sort_key").alias("first")).groupBy("range", "width")
    for _, width, sort_keys in firsts.agg(F.collect_list("first")).collect():
        yield from _choose_split_points(sort_keys, width)


def _choose_split_points(sort_keys: Sequence[bytes], width: int) -> list[bytes]:
    """Cut between the distinct values of the first ``width`` bytes, or else around the only one."""
    values = sorted({int.from_bytes(sort_key[:width]) for sort_key in sort_keys})
    cuts = values[1:] or [values[0], min(values[0] + 1, 256**width - 1)]
    return [cut.to_bytes(width).ljust(_SORT_KEY_DTYPE.itemsize, b"\0") for cut in cuts]


def _assign_ranges_to_shards(
    ranges: Sequence[Row], shards: int
) -> list[tuple[int, ...]]:
    """Give each range to the shard that its middle falls in, after the slots taken so far."""
    total = sum(found.size for found in ranges)
    filled = [0] * shards
    places = []
    for found, end in zip(ranges, accumulate(found.size for found in ranges)):
        shard = (2 * end - found.size) * shards // (2 * total)
        places.append((found.range, shard, filled[shard]))
        filled[shard] += found.rows
    return places


def _create_lookup_df(
    like: DataFrame, names: str, rows: Sequence[tuple[int, ...]]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names.split())).T
    return like.sparkSession.createDataFrame(pa.table(list(columns), names.split()))
