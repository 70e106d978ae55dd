"""Exact substring deduplication across documents, using a distributed suffix array.

Sampled splitters range-partition the suffixes into buckets by their leading bytes. Each bucket is
sorted and compared in one task (see :mod:`tillwise.llm.suffixes`). To avoid skew, a splitter may
fall between equal suffixes, so a passage shared by a third of the corpus is spread over many
buckets. Windows at bucket boundaries are then compared across buckets.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.frames import union_by_name
from tillwise.llm.arrays import run_starts
from tillwise.llm.rows import get_shuffle_partitions, uniform
from tillwise.llm.suffixes import MATCH_SCHEMA, SuffixLayout, as_binary
from tillwise.llm.texts import get_bytes_and_offsets
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import running_sums
from tillwise.workspace import stage

_log = logging.getLogger(__name__)

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_MAX_ID = 2**63 - 1
_SAMPLE_SPANS_PER_BUCKET = 16
_WINDOWS_PER_SAMPLE_SPAN = 6
# Caps the size of the splitters sent to every task: 25 MB when ``min_length`` is 50.
_MAX_BUCKETS_PER_PASS = 1 << 18
_SUFFIX_BYTES_PER_BATCH = 1 << 23
# A UTF-8 character has up to four bytes, and its continuation bytes fall in this range.
_LONGEST_CHARACTER = 4
_CONTINUATIONS = (b"\x80", b"\xbf")
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_duplicate_substrings(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    min_length: int = 50,
    as_text: bool = False,
    bucket_bytes: int = 1 << 22,
    passes: int = 3,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that occur in a text with a smaller id.

    Texts are compared as UTF-8 bytes, before any removal. Returns one row per input row: its
    integer id, ``n_bytes``, ``spans`` (the maximal removed ranges as ``start`` and exclusive
    ``end``) and ``kept`` (the remaining bytes). A span can split a character, so ``kept`` is
    binary. With ``as_text`` it is a string, and any split character is removed entirely.

    Each task sorts the suffixes of about ``bucket_bytes`` of text and uses roughly 30 times that
    much memory. The suffixes are about four times the size of the text. They are shuffled in
    ``passes`` sequential key ranges; each pass rescans the texts and needs only its share of that
    scratch space. Neither setting affects the result.

    Null text is treated as empty, and long texts are not truncated. Duplicates within a document
    are kept, as are those between rows with the same id, including duplicate rows. Null ids sort
    last. Other columns are ignored, and empty input returns no rows.
    """
    layout = SuffixLayout(min_length)
    content = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts_df = docs_df.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(_MAX_ID)).alias("doc"),
        F.hash(content).alias("version"),
        content.alias("bytes"),
    )
    total_bytes = texts_df.agg(F.sum(F.length("bytes"))).first()[0] or 1
    target_buckets = max(
        get_shuffle_partitions(docs_df), math.ceil(total_bytes / bucket_bytes)
    )
    passes = max(passes, math.ceil(target_buckets / _MAX_BUCKETS_PER_PASS))
    buckets_per_pass = math.ceil(target_buckets / passes)
    _log.info("sorting suffixes in %d passes of %d buckets", passes, buckets_per_pass)

    splitters = _choose_splitters(
        texts_df, layout, passes * buckets_per_pass, total_bytes
    )
    matches_df = union_by_name(
        _compare_buckets(
            texts_df, layout, splitters, range(start, start + buckets_per_pass)
        )
        for start in range(0, passes * buckets_per_pass, buckets_per_pass)
    )
    confirmed_df = matches_df.filter(F.col("window").isNull())
    duplicates_df = confirmed_df.unionByName(
        _compare_across_buckets(matches_df.filter(F.col("window").isNotNull()))
    )
    packed_span = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("end")
    merged_spans = F.arrow_udf(_merge_spans, _SPANS_TYPE)(
        F.collect_set(packed_span)
    ).alias("spans")
    spans_df = duplicates_df.groupBy("doc", "version").agg(merged_spans)

    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return texts_df.join(
        spans_df.hint("shuffle_hash"), ["doc", "version"], "left"
    ).select(
        F.col("id").alias(id_col),
        F.length("bytes").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(F.col("bytes"), spans, as_text).alias("kept"),
    )


def _choose_splitters(
    texts_df: DataFrame, layout: SuffixLayout, num_buckets: int, total_bytes: int
) -> DataFrame:
    """Return the lower-bound ``key`` of each ``bucket``, from quantiles of sampled suffixes.

    The sample only affects partitioning. Every suffix gets a bucket, regardless of its content.
    """
    span_bytes = _WINDOWS_PER_SAMPLE_SPAN * layout.length
    sample_rate = num_buckets * _SAMPLE_SPANS_PER_BUCKET * span_bytes / total_bytes
    starts = F.sequence(F.lit(0), F.length("bytes"), F.lit(span_bytes))
    sampled_starts = F.filter(
        starts, lambda start: uniform("doc", "version", start) <= sample_rate
    )
    sampled_spans = F.transform(
        sampled_starts, lambda start: F.substring("bytes", start + 1, span_bytes)
    )

    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys in layout.suffixes(batch):
                yield pa.record_batch({"key": as_binary(keys)})

    sample_df = texts_df.select(
        "doc", "version", F.explode(sampled_spans).alias("bytes")
    )
    keys_df = stage(sample_df.mapInArrow(extract_keys, "key binary"))
    ranked_df = running_sums(keys_df, [], [F.col("key")], {"keys": F.lit(1)})
    bucket = F.floor(F.col("keys_before") * num_buckets / F.col("keys_total")).alias(
        "bucket"
    )
    return stage(ranked_df.groupBy(bucket).agg(F.min("key").alias("key")))


def _compare_buckets(
    texts_df: DataFrame, layout: SuffixLayout, splitters: DataFrame, buckets: range
) -> DataFrame:
    """Shuffle the suffixes for a range of buckets and stage the matches found in each bucket."""
    bucket = F.col("bucket")
    splitter_rows = splitters.filter(
        bucket.between(max(buckets.start, 1), buckets.stop - 1)
    ).collect()
    lower_bounds = sorted(
        [b""] * (buckets.start == 0) + [bytes(row.key) for row in splitter_rows]
    )
    next_splitter = (
        splitters.filter(bucket >= buckets.stop).agg(F.min("key")).first()[0]
    )
    upper_bound = bytes(next_splitter or b"\xff" * layout.dtype.itemsize)
    if not lower_bounds:
        return texts_df.sparkSession.createDataFrame([], MATCH_SCHEMA)

    def find_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        for batch in batches:
            buffer += get_bytes_and_offsets(batch["suffixes"])[0].data
        if buffer:
            yield pa.concat_batches(
                list(layout.compare(np.frombuffer(buffer, np.uint8)))
            )

    route = partial(_route, layout=layout, splitters=[*lower_bounds, upper_bound])
    packed_df = texts_df.drop("id").mapInArrow(route, "bucket int, suffixes binary")
    with _eager_shuffle_cleanup(texts_df.sparkSession):
        partitioned_df = packed_df.repartitionById(len(lower_bounds), "bucket")
        return stage(partitioned_df.mapInArrow(find_matches, MATCH_SCHEMA))


def _route(
    batches: Iterable[pa.RecordBatch], layout: SuffixLayout, splitters: list[bytes]
) -> Iterator[pa.RecordBatch]:
    """Pack the suffixes between the first and last splitter into binary payloads by bucket."""
    bounds = np.array(splitters, layout.sort_key)

    def pack_by_bucket(suffixes: np.ndarray) -> pa.RecordBatch:
        bucket_ids = np.searchsorted(bounds, suffixes, "right").astype(np.int32) - 1
        in_range = np.flatnonzero((bucket_ids >= 0) & (bucket_ids < len(bounds) - 1))
        order = in_range[np.argsort(bucket_ids[in_range], kind="stable")]
        starts = np.flatnonzero(run_starts(bucket_ids[order]))
        payloads = as_binary(suffixes.take(order), starts)
        return pa.record_batch(
            {"bucket": bucket_ids[order[starts]], "suffixes": payloads}
        )

    buffer, buffered_bytes = [], 0
    for batch in batches:
        for suffixes in layout.suffixes(batch, splitters[0], splitters[-1]):
            buffer.append(suffixes)
            buffered_bytes += suffixes.nbytes
            if buffered_bytes >= _SUFFIX_BYTES_PER_BATCH:
                yield pack_by_bucket(np.concatenate(buffer))
                buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield pack_by_bucket(np.concatenate(buffer))


def _compare_across_buckets(boundary_df: DataFrame) -> DataFrame:
    """Return the boundary windows that also occur in another bucket with a smaller document id."""
    id_ranges_df = boundary_df.groupBy("window").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")
    )
    shared_df = stage(id_ranges_df.filter(F.col("first") < F.col("last")).drop("last"))
    matched_df = lookup(boundary_df, shared_df, ["window"], "inner")
    return matched_df.filter(F.col("doc") > F.col("first")).drop("first")


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Merge each row's overlapping or adjacent spans, given as ``start << 32 | end``."""
    packed = spans.flatten().to_numpy()
    # Put the row index in the high bits so that spans never merge across rows.
    row_bits = np.repeat(np.arange(len(spans)) << 32, spans.value_lengths().to_numpy())
    starts = np.sort(row_bits | packed >> 32)
    ends = np.sort(row_bits | packed & 0xFFFFFFFF)
    is_run_start = np.append(True, starts[1:] > ends[:-1])
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    offsets = np.searchsorted(starts >> 32, np.arange(len(spans) + 1)).astype(np.int32)
    merged = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return pa.ListArray.from_arrays(offsets, merged)


def _remove_spans(content: Column, spans: Column, as_text: bool) -> Column:
    """Remove sorted spans from ``content``. Casting to string and back preserves any bytes."""

    def concat_gaps(text: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
        ends = F.array_append(spans["start"], F.length(text).cast("bigint"))
        if as_text:
            starts = F.transform(
                starts, lambda start: _align_to_char_boundary(text, start, 1)
            )
            ends = F.transform(ends, lambda end: _align_to_char_boundary(text, end, -1))
        gaps = F.zip_with(
            starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
        )
        return F.array_join(gaps.cast("array<string>"), "").cast(
            "string" if as_text else "binary"
        )

    # Bind the text to a lambda variable so it is copied from the row once, not once per gap.
    return F.transform(F.array(content), concat_gaps)[0]


def _align_to_char_boundary(
    content: Column, position: Column, direction: int
) -> Column:
    """Return the nearest UTF-8 character boundary in the given direction."""
    candidates = [
        position + direction * distance for distance in range(_LONGEST_CHARACTER)
    ]
    is_continuation = [
        F.substr(content, pos + 1, F.lit(1)).between(*_CONTINUATIONS)
        for pos in candidates
    ]
    return F.coalesce(
        *[
            F.when(~splits_char, pos)
            for splits_char, pos in zip(is_continuation, candidates)
        ],
        position,
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
