"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.arrays import concat_ranges
from tillwise.llm.components import with_component_ids
from tillwise.llm.hamming_trie import find_near_edges
from tillwise.llm.texts import get_bytes_and_offsets, iter_chunks
from tillwise.operators.joins import aggregate, lookup
from tillwise.workspace import stage

SHINGLE_SEED = 42

_SHINGLES_PER_BATCH = 1 << 16
_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtrie_size: int = 1 << 18,
) -> DataFrame:
    """Return each input row's id, bigint ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Fingerprints are deduplicated
    before the search. ``subtrie_size`` bounds per-task memory and does not affect the result.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Long texts are not
    truncated. Duplicate rows and rows sharing an id each produce an output row. Null ids are
    ignored when taking the minimum, so ``component_id`` is null only if every id in the group is
    null. Other columns are ignored, and empty input returns no rows.
    """
    node = fingerprint(text_col, shingle_words).alias("node")
    labelled = _assign_duplicate_groups(
        docs.select(F.col(id_col).alias("id"), node), max_distance, subtrie_size
    )
    return labelled.select("id", "node", "component_id").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtrie_size: int = 1 << 18,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`simhash_groups` group, preserving all columns.

    The row with the smallest id is kept. If several rows share that id, or all ids are null, the
    text hash breaks the tie. Only one copy of an exact duplicate is kept.
    """
    hashes = F.xxhash64(text_col).alias("text_hash"), F.xxhash64(id_col).alias(
        "id_hash"
    )
    join_keys = ["text_hash", "id_hash"]
    node = fingerprint(text_col, shingle_words).alias("node")
    hashed = docs.select(F.col(id_col).alias("id"), *hashes, node)
    labelled = _assign_duplicate_groups(hashed, max_distance, subtrie_size)
    min_id_rows = labelled.filter(F.col("id").eqNullSafe(F.col("component_id")))
    canonical_keys = aggregate(min_id_rows, ["label"], dict.fromkeys(join_keys, F.min))

    # Spark also applies this window limit before the shuffle, so heavily duplicated rows do not
    # cause skew. The join then reuses the window's partitioning on the join keys.
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys))
    records = docs.select(*hashes, F.struct("*").alias("record")).withColumn(
        "copy_no", row_number
    )
    return (
        records.filter(F.col("copy_no") == 1)
        .join(canonical_keys, join_keys, "left_semi")
        .select("record.*")
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a bigint.

    The text is tokenized on ASCII whitespace, with A-Z lowercased. Each shingle of
    ``shingle_words`` words (or the whole text, if shorter) is joined with spaces and hashed with
    XXH64. A fingerprint bit is set if it is set in over half of the hashes, counting duplicates.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in iter_chunks(texts):
            fingerprints[chunk] = _majority_bits(
                *_shingle_hashes(texts[chunk], shingle_words)
            )
        return pa.array(fingerprints)

    return simhash(text)


def _assign_duplicate_groups(
    df: DataFrame, max_distance: int, subtrie_size: int
) -> DataFrame:
    df = stage(df)
    nodes = stage(df.groupBy("node").agg(F.min("id").alias("least_id")))
    components = with_component_ids(
        nodes, find_near_edges(nodes, max_distance, subtrie_size)
    )
    return lookup(df, stage(components.drop("least_id")), ["node"])


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, concatenated in text order, and the shingle count per text."""
    data, offsets = get_bytes_and_offsets(texts)
    data = np.insert(data, offsets[1:], ord(" "))
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_word_end = is_space & ~np.roll(is_space, 1)
    text_bounds = np.searchsorted(
        np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
    )

    # Normalize to exactly one space after each word so that every shingle is a contiguous slice.
    normalized = np.where(is_space, np.uint8(ord(" ")), data)[~is_space | is_word_end]
    word_starts = np.concatenate([[0], np.flatnonzero(normalized == ord(" ")) + 1])
    word_counts = np.diff(text_bounds)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(text_bounds[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, shingle_counts)] - 1

    lowercased = normalized.tobytes().lower()
    digest = xxhash.xxh64_intdigest
    hashes = np.empty(len(starts), "<u8")
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes[batch] = [
            digest(lowercased[start:end], SHINGLE_SEED) for start, end in spans
        ]
    return hashes, shingle_counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(counts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
