"""A BM25 inverted index that uses block-max WAND to find all entries meeting a score threshold.

Scores are normalized by each entry's maximum score, so one threshold works for any entry length.
The search follows Ding and Suel (2011). Blocks are aligned by entry ID, as in Dimopoulos,
Nepomnyachiy and Suel (2013), so their upper bounds can be summed for a whole batch of queries at
once, and the cursors visit only the blocks that those bounds do not prune.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, pairwise
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.arrays import reduce_runs, concat_ranges, run_starts
from tillwise.operators.joins import lookup
from tillwise.workspace import stage

POSTING_BLOCK_SIZE = 4

_EXHAUSTED = 2**62
_BOUNDS_PER_BATCH = 1 << 20
# Tolerance for floating-point error when the same impacts are summed in a different order.
_ROUNDING_TOLERANCE = 1e-9


def bm25_postings(tokens_df: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Build postings with an ``impact`` from one row per occurrence of a ``term`` in an ``entry``.

    Impacts are BM25 term weights, normalized to sum to 1 within each entry.
    """
    term_freq_df = stage(
        tokens_df.groupBy("entry", "term").agg(F.count("*").alias("tf"))
    )
    num_entries, num_tokens = term_freq_df.agg(
        F.count_distinct("entry"), F.sum("tf")
    ).first()
    doc_freq_df = stage(term_freq_df.groupBy("term").agg(F.count("*").alias("df")))
    term_freq = F.col("tf")
    doc_freq = F.col("df")
    entry_window = Window.partitionBy("entry")
    relative_length = (
        F.sum(term_freq).over(entry_window) * num_entries / (num_tokens or 1)
    )
    idf = F.log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = (
        idf * term_freq * (k1 + 1) / (term_freq + k1 * (1 - b + b * relative_length))
    )
    weighted_df = lookup(term_freq_df, doc_freq_df, ["term"]).withColumn(
        "weight", weight
    )
    impact = F.col("weight") / F.sum("weight").over(entry_window)
    return weighted_df.select("entry", "term", impact.alias("impact"))


class BlockMaxIndex:
    """An inverted index that stores the maximum impact of each posting list and each block.

    It is built from parallel arrays with one term hash, entry ID and impact per posting.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        threshold: float,
    ):
        self.threshold = threshold - _ROUNDING_TOLERANCE
        order = np.lexsort((entries, terms))
        hashes, term_ids = np.unique(terms[order], return_inverse=True)
        self.vocabulary = pd.Index(hashes)
        self.entries = entries[order]
        self.impacts = impacts[order]
        self.starts = np.searchsorted(term_ids, np.arange(len(hashes) + 1))
        self.list_maxima = np.maximum.reduceat(self.impacts, self.starts[:-1])
        self._block_count = int(entries.max(initial=0)) // POSTING_BLOCK_SIZE + 1
        block_keys = term_ids * self._block_count + self.entries // POSTING_BLOCK_SIZE
        self.block_maxima = reduce_runs(
            np.maximum, self.impacts, run_starts(block_keys)
        )

        # Frequent terms have the longest posting lists and the lowest impact. Batch bounds assume
        # each entry's lowest-impact terms match, so they scan only the short high-impact lists.
        self._granted = threshold / 3
        is_high_impact = _cumulative_impacts(self.entries, self.impacts) > self._granted
        block_starts = np.flatnonzero(run_starts(block_keys[is_high_impact]))
        high_impact_terms, self._strong_blocks = np.divmod(
            block_keys[is_high_impact][block_starts], self._block_count
        )
        self._strong_maxima = np.maximum.reduceat(
            self.impacts[is_high_impact], block_starts
        )
        self._strong_starts = np.searchsorted(
            high_impact_terms, np.arange(len(hashes) + 1)
        )

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query_id, entry_id, score)`` for every match that meets the threshold.

        Query ``query_ids[i]`` contains the hashed term ``terms[i]``. Duplicate terms count once.
        """
        term_ids = self.vocabulary.get_indexer(terms)
        pairs = np.sort((query_ids << 32 | term_ids).compress(term_ids >= 0))
        pairs = pairs.compress(run_starts(pairs))
        query_ids = pairs >> 32
        term_ids = pairs & 0xFFFFFFFF
        batch_ids = query_ids // max(1, _BOUNDS_PER_BATCH // self._block_count)
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(batch_ids)), len(pairs)]
        ):
            for query_id, blocks in self._live_blocks(
                query_ids[start:end], term_ids[start:end]
            ):
                query_term_ids = term_ids[
                    slice(*query_ids.searchsorted([query_id, query_id + 1]))
                ]
                for entry_id, score in self._wand(query_term_ids.tolist(), blocks):
                    yield query_id, entry_id, score

    def _live_blocks(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, list]]:
        """Yield each query with the blocks whose upper bound meets the threshold, if it has any."""
        starts = self._strong_starts[term_ids]
        sizes = self._strong_starts[term_ids + 1] - starts
        positions = concat_ranges(starts, sizes)
        rows = np.repeat((query_ids - query_ids[0]) * self._block_count, sizes)
        upper_bounds = np.bincount(
            rows + self._strong_blocks[positions], self._strong_maxima[positions]
        )
        candidates = np.flatnonzero(upper_bounds >= self.threshold - self._granted)
        rows, blocks = np.divmod(candidates, self._block_count)
        for start, end in pairwise([*np.flatnonzero(run_starts(rows)), len(rows)]):
            yield int(query_ids[0] + rows[start]), blocks[start:end].tolist()

    def _wand(
        self, term_ids: list[int], candidate_blocks: list[int]
    ) -> Iterator[tuple[int, float]]:
        cursors = [_PostingCursor(self, term_id) for term_id in term_ids]
        target = 0
        while (
            block_pos := bisect_left(candidate_blocks, target // POSTING_BLOCK_SIZE)
        ) < len(candidate_blocks):
            target = max(target, candidate_blocks[block_pos] * POSTING_BLOCK_SIZE)
            for cursor in cursors:
                if cursor.entry < target:
                    cursor.seek(target)
            cursors.sort(key=attrgetter("entry"))

            # Entries before the pivot appear in too few posting lists to reach the threshold.
            upper_bounds = list(accumulate(cursor.list_max for cursor in cursors))
            pivot_pos = bisect_left(upper_bounds, self.threshold)
            if (
                pivot_pos == len(cursors)
                or (pivot := cursors[pivot_pos].entry) == _EXHAUSTED
            ):
                return
            leading_cursors = [cursor for cursor in cursors if cursor.entry <= pivot]
            block = pivot // POSTING_BLOCK_SIZE
            if (
                sum(cursor.block_max(block) for cursor in leading_cursors)
                < self.threshold
            ):
                next_entries = [
                    cursor.entry for cursor in cursors[len(leading_cursors) :][:1]
                ]
                target = min([(block + 1) * POSTING_BLOCK_SIZE, *next_entries])
            elif cursors[0].entry < pivot:
                target = pivot
            else:
                if (
                    score := sum(cursor.impact() for cursor in leading_cursors)
                ) >= self.threshold:
                    yield pivot, min(score, 1.0)
                target = pivot + 1


class _PostingCursor:
    """A forward-only cursor over one term's posting list."""

    def __init__(self, index: BlockMaxIndex, term_id: int):
        self._index = index
        self._entries = index.entries.data
        self._at = index.starts.item(term_id)
        self._end = index.starts.item(term_id + 1)
        self.list_max = index.list_maxima.item(term_id)
        self.entry = self._entries[self._at]

    def seek(self, target: int) -> None:
        self._at = bisect_left(self._entries, target, self._at, self._end)
        self.entry = self._entries[self._at] if self._at < self._end else _EXHAUSTED

    def block_max(self, block: int) -> float:
        pos = bisect_left(
            self._entries, block * POSTING_BLOCK_SIZE, self._at, self._end
        )
        has_block = (
            pos < self._end and self._entries[pos] // POSTING_BLOCK_SIZE == block
        )
        return self._index.block_maxima.item(pos) if has_block else 0.0

    def impact(self) -> float:
        return self._index.impacts.item(self._at)


def _cumulative_impacts(entries: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Return each posting's cumulative impact within its entry, summed from lowest to highest."""
    sorted_impacts = pd.Series(impacts).sort_values(kind="stable")
    return (
        sorted_impacts.groupby(entries[sorted_impacts.index])
        .cumsum()
        .sort_index()
        .to_numpy()
    )
