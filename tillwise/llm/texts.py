"""Vectorized conversion of text batches to NumPy arrays of bytes or word hashes."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import run_starts

# Sized so that a chunk's working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

_ROW_BYTES = 64
_WORDS_PER_BATCH = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
# Kana and ideographs are written without spaces, so each counts as a word.
_FIRST_UNSPACED, _LAST_UNSPACED = 0x3040, 0x9FFF
# Maps Basic Multilingual Plane letters, marks and digits to lowercase, and everything else to 0.
_CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) * (category(char)[0] in "LMN")
        for char in map(chr, range(1 << 16))
    ],
    np.uint16,
)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(run_starts(np.cumsum(sizes) // CHUNK_BYTES))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


class TokenizedTexts:
    """Texts tokenized into case-insensitive alphanumeric words. Nulls are treated as empty.

    ``characters`` holds the code points of all texts, each text followed by a newline, and
    ``origins`` holds each text's start offset. Word ``i`` is ``characters[starts[i]:ends[i]]``, and
    text ``j`` contains the words from ``bounds[j]`` up to ``bounds[j + 1]``.
    """

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        decoded = [text.decode(errors="replace") for text in encoded]
        self.characters = np.frombuffer(
            "\n".join([*decoded, ""]).encode("utf-32-le"), np.uint32
        )
        self.origins = np.cumsum([0, *(len(text) + 1 for text in decoded)])
        self._folded = _CASE_FOLD_TABLE.take(self.characters, mode="clip")

        in_word = self._folded != 0
        in_spaced_word = in_word & (
            (self._folded < _FIRST_UNSPACED) | (self._folded > _LAST_UNSPACED)
        )
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = ~(in_spaced_word[:-1] & in_spaced_word[1:])
        self.starts = np.flatnonzero(in_word & is_boundary[:-1])
        self.ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.origins)

    def text_of_word(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word."""
        return self.stem_hashes([len(self.characters)])[0]

    def stem_hashes(self, lengths: Sequence[int]) -> np.ndarray:
        """Return one row per length, with the hash of every word truncated to that length."""
        hashes = np.empty((len(lengths), len(self.starts)), np.uint64)
        for batch_start in range(0, len(self.starts), _WORDS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
            offset = self.starts[batch_start]
            start = self.starts[batch] - offset
            end = self.ends[batch] - offset
            powers = np.full(end[-1], _HASH_BASE, np.uint64).cumprod()
            prefix_sums = np.zeros(end[-1] + 1, np.uint64)
            np.cumsum(
                self._folded[offset : offset + end[-1]] * powers, out=prefix_sums[1:]
            )
            # Make hashes position-independent: scale each to the same power, then divide it out.
            inverse_powers = powers[::-1][start] * np.uint64(
                pow(int(powers[-1]), -1, 2**64)
            )
            stem_ends = np.minimum(end, start + np.array(lengths)[:, None])
            hashes[:, batch] = (
                prefix_sums.take(stem_ends) - prefix_sums.take(start)
            ) * inverse_powers
        return hashes.view(np.int64)
