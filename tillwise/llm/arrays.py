"""NumPy utilities for ragged arrays, shared by code that runs on executors."""

import numpy as np


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values or matrix rows."""
    differs = values[1:] != values[:-1]
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = differs if differs.ndim == 1 else differs.any(axis=1)
    return is_run_start


def reduce_runs(
    reducer: np.ufunc, values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Reduce each run marked by ``is_run_start`` and repeat the result for each of its elements."""
    return reducer.reduceat(values, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def hash_int64(values: np.ndarray, seed: int) -> np.ndarray:
    """Compute a seeded bijective hash of 64-bit integers using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def make_rng(*seeds: int) -> np.random.Generator:
    """Create a random generator that depends only on ``seeds``, making retries deterministic."""
    return np.random.default_rng([int(seed) % 2**64 for seed in seeds])
