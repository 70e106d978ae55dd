"""Record layout for a sparse suffix array, and duplicate detection within a single bucket.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: the
position, among its first positions, whose following bytes hash lowest. Equal windows select the
same anchor, and adjacent windows usually share one. Sorting only the suffixes at anchors (about one
in sixteen for 50-byte windows) therefore still groups all equal windows together. Each suffix
record stores the bytes of all windows that selected it, so matching uses bytes, never hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillwise.llm.arrays import reduce_runs, run_starts
from tillwise.llm.string_sort import multikey_quicksort
from tillwise.llm.texts import get_bytes_and_offsets

# A null ``window`` marks a confirmed duplicate; other spans still need a cross-bucket comparison.
MATCH_SCHEMA = "doc bigint, version int, start int, end int, window binary"

_WINDOW_BITS = 16
_POSITION_MASK = np.uint64(2**24 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SuffixLayout:
    """Fixed-width suffix records for windows of a given ``length``, sorted by their raw bytes.

    ``ahead`` holds the bytes from the anchor onward and ``behind`` those before it, zeroed where no
    window covers them. Windows start between ``nearest`` and ``farthest`` bytes before the anchor,
    and all of them contain the first ``lead`` bytes of ``ahead``.
    """

    def __init__(self, length: int):
        if not 10 <= length <= 1000:
            raise ValueError("the shortest repeat must be from 10 to 1000 bytes long")
        self.length = length
        self.lead = max(8, 2 * length // 5)
        self.reach = length - self.lead
        content_fields = [("ahead", "u1", (length,)), ("behind", "u1", (self.reach,))]
        extent_fields = [
            (name, np.min_scalar_type(self.reach)) for name in ("nearest", "farthest")
        ]
        source_fields = [("doc", "<i8"), ("version", "<i4"), ("position", "<i4")]
        self.dtype = np.dtype([*content_fields, *extent_fields, *source_fields])
        self.sort_key = np.dtype(f"S{self.dtype.itemsize}")

    def suffixes(
        self,
        docs: pa.RecordBatch,
        lower_bound: bytes = b"",
        upper_bound: bytes = b"\xff" * 8,
    ) -> Iterator[np.ndarray]:
        """Yield the anchored suffixes within the inclusive bounds, comparing 8-byte prefixes."""
        data, offsets = get_bytes_and_offsets(docs["bytes"])
        doc_ids = docs["doc"].to_numpy()
        versions = docs["version"].to_numpy()
        min_prefix, max_prefix = (
            np.uint64(int.from_bytes(key[:8])) for key in (lower_bound, upper_bound)
        )
        ahead_masks = np.tri(self.length + 1, self.length, -1, np.uint8)[
            ::-1
        ] * np.uint8(255)
        behind_masks = np.tri(self.reach + 1, self.reach, -1, np.uint8)[
            :, ::-1
        ] * np.uint8(255)

        for chunk_start in range(0, len(data) - self.length + 1, 1 << _WINDOW_BITS):
            chunk = data[
                chunk_start : chunk_start + (1 << _WINDOW_BITS) + self.length - 1
            ]
            words = np.ndarray(len(chunk) - 7, ">u8", chunk, strides=(1,)).astype(
                np.uint64
            )
            runs = self._anchor_runs(words, len(chunk) - self.length + 1)
            prefixes = words[runs[0]]
            anchor, first, last = runs.compress(
                (prefixes >= min_prefix) & (prefixes <= max_prefix), axis=1
            )

            # The texts are concatenated, so exclude windows that cross a document boundary.
            row = np.searchsorted(offsets, chunk_start + anchor, "right") - 1
            first = np.maximum(first, offsets[row] - chunk_start)
            last = np.minimum(last, offsets[row + 1] - chunk_start - self.length)
            anchor, first, last, row = np.stack([anchor, first, last, row])[
                :, first <= last
            ]

            padded = np.pad(chunk, self.reach)
            context = sliding_window_view(padded, self.reach + self.length)[anchor]
            records = np.empty(len(anchor), self.dtype)
            records["nearest"], records["farthest"] = anchor - last, anchor - first
            records["ahead"] = context[:, self.reach :] & ahead_masks.take(
                anchor - last, axis=0
            )
            records["behind"] = context[:, : self.reach] & behind_masks.take(
                anchor - first, axis=0
            )
            records["doc"], records["version"] = doc_ids[row], versions[row]
            records["position"] = chunk_start + anchor - offsets[row]
            yield records.view(self.sort_key)

    def compare(self, data: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Sort one bucket's records and yield the spans that also occur under a smaller id.

        Only the bucket's first and last ``lead`` prefixes can continue into another bucket. Their
        windows that are not duplicates here are emitted with their bytes for cross-bucket matching.
        """
        matrix = data.reshape(-1, self.dtype.itemsize)
        order, is_run_start = multikey_quicksort(
            matrix[:, : self.dtype.fields["doc"][1]]
        )
        records = data.view(self.dtype)
        doc_ids = records["doc"][order]
        is_duplicate = doc_ids > reduce_runs(np.minimum, doc_ids, is_run_start)
        duplicates = records.take(order[is_duplicate])
        remaining = records.take(order[~is_duplicate])
        starts = duplicates["position"] - duplicates["farthest"]
        yield _build_match_batch(
            duplicates,
            starts,
            duplicates["position"] - duplicates["nearest"] + self.length,
        )

        is_new_prefix = run_starts(remaining["ahead"][:, : self.lead])
        prefix_ids = np.cumsum(is_new_prefix)
        at_boundary = (prefix_ids == 1) | (prefix_ids == prefix_ids[-1])
        min_doc, max_doc = (
            reduce_runs(ufunc, remaining["doc"], is_new_prefix)
            for ufunc in (np.minimum, np.maximum)
        )
        candidates = np.flatnonzero(at_boundary | (min_doc < max_doc))
        yield from self._compare_windows(
            remaining.take(candidates), at_boundary[candidates]
        )

    def _anchor_runs(self, words: np.ndarray, num_windows: int) -> np.ndarray:
        """Return three rows: the anchors, and the first and last window that selects each."""
        min_hashes = words * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
            len(words), dtype=np.uint64
        )
        covered = 1
        while covered <= self.reach:
            step = min(covered, self.reach + 1 - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        first = np.flatnonzero(run_starts(min_hashes[:num_windows]))
        anchor = (min_hashes[first] & _POSITION_MASK).astype(np.int64)
        return np.stack([anchor, first, np.append(first[1:], num_windows) - 1])

    def _compare_windows(
        self, records: np.ndarray, at_boundary: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Compare windows at each offset from the anchor, since unequal suffixes can share some."""
        context = np.hstack([records["behind"], records["ahead"]])
        for offset in range(self.reach + 1):
            rows = np.flatnonzero(
                (records["nearest"] <= offset) & (offset <= records["farthest"])
            )
            windows = context[:, self.reach - offset :][:, : self.length]
            order, is_run_start = multikey_quicksort(windows[rows])
            rows = rows[order]
            doc_ids = records["doc"][rows]
            is_duplicate = doc_ids > reduce_runs(np.minimum, doc_ids, is_run_start)
            unresolved = rows[~is_duplicate & at_boundary[rows]]
            for selected, content in (
                (rows[is_duplicate], None),
                (unresolved, windows[unresolved]),
            ):
                starts = records["position"][selected] - offset
                yield _build_match_batch(
                    records.take(selected), starts, starts + self.length, content
                )


def as_binary(records: np.ndarray, starts: np.ndarray | None = None) -> pa.Array:
    """Serialize an array to one binary value per row, or per run of rows given by ``starts``."""
    starts = np.arange(len(records)) if starts is None else starts
    offsets = (np.append(starts, len(records)) * records[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _build_match_batch(
    records: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    windows: np.ndarray | None = None,
) -> pa.RecordBatch:
    content = (
        pa.nulls(len(records), pa.binary()) if windows is None else as_binary(windows)
    )
    key_columns = {name: records[name].copy() for name in ("doc", "version")}
    return pa.record_batch(
        {**key_columns, "start": starts, "end": ends, "window": content}
    )
