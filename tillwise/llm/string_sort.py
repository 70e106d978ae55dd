"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorized across all active partitions."""

import numpy as np

from tillwise.llm.arrays import make_rng, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix's row sort order and a mask of where each run of equal rows starts.

    Each partition is split three ways by comparing one 8-byte key with that of a random pivot. Only
    the equal partition advances to the next key, so a shared prefix is never compared twice.
    """
    row_count, width = strings.shape
    key_count = -(-width // 8)
    padded = np.zeros((row_count, key_count * 8), np.uint8)
    padded[:, :width] = strings
    keys = padded.view(">u8").T.astype(np.uint64, order="C").ravel()

    order = np.empty(row_count, np.int64)
    is_run_start = np.zeros(row_count, bool)
    rng = make_rng(row_count)
    # Active partitions are stored contiguously in ``rows``. Each has a size, an offset in the
    # output and a depth (the number of leading keys its strings are known to share).
    rows = np.arange(row_count)
    sizes, offsets, depths = np.array([[row_count], [0], [0]])
    while len(rows):
        starts = np.cumsum(sizes) - sizes
        row_keys = keys.take(rows + np.repeat(depths * row_count, sizes))
        pivots = np.repeat(row_keys[starts + rng.integers(sizes)], sizes)
        splits = [
            np.flatnonzero(mask)
            for mask in (row_keys < pivots, row_keys == pivots, row_keys > pivots)
        ]
        num_less, num_equal = (
            np.diff(split.searchsorted(starts), append=len(split))
            for split in splits[:2]
        )
        rows = rows.take(np.concatenate(splits))
        sizes = np.concatenate([num_less, num_equal, sizes - num_less - num_equal])
        offsets = np.concatenate(
            [offsets, offsets + num_less, offsets + num_less + num_equal]
        )
        depths = np.concatenate([depths, depths + 1, depths])

        is_active = (sizes > 1) & (depths < key_count)
        finished = np.flatnonzero(~is_active & (sizes > 0))
        active = np.flatnonzero(is_active)
        is_active_row = np.repeat(is_active, sizes)
        order[concat_ranges(offsets[finished], sizes[finished])] = rows[~is_active_row]
        is_run_start[offsets[finished]] = True
        rows = rows[is_active_row]
        sizes = sizes[active]
        offsets = offsets[active]
        depths = depths[active]
    return order, is_run_start
