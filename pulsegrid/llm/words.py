"""Batched word tokenization and n-gram hashing with NumPy."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Process texts in chunks of roughly this size so that intermediate arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 18
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def build_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a byte table that maps an ASCII character class to spaces and optionally lowercases."""
    table = re.sub(f"[{separators}]".encode(), b" ", bytes(range(256)))
    return table.lower() if fold_case else table


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class TokenizedTexts:
    """A batch of tokenized UTF-8 texts, with words indexed across the whole batch.

    Text ``t`` covers word indices ``bounds[t]:bounds[t + 1]``. Word ``w`` is
    ``data[starts[w]:ends[w]]``, and ``room[w]`` counts the words left in its text, including ``w``.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(t) + 1 for t in texts])
        )
        self.counts = np.diff(self.bounds)
        self.room = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(self.starts)
        )

        # Prefix sums of a polynomial hash give the hash of any n-gram in constant time.
        powers = np.cumprod(np.full(len(self.starts), _HASH_MULTIPLIER, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(self.starts), pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self._word_hashes() * powers, out=self._sums[1:])

    def _word_hashes(self) -> np.ndarray:
        """Hash words by summing 8-byte blocks, each mixed with its distance from the word's end."""
        n_blocks = (self.ends - self.starts + 7) >> 3
        block_offsets = lengths_to_offsets(n_blocks)
        byte_offsets = np.repeat(
            self.starts - 8 * block_offsets[:-1], n_blocks
        ) + 8 * np.arange(block_offsets[-1])
        remaining_bytes = (np.repeat(self.ends, n_blocks) - byte_offsets).view(
            np.uint64
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        blocks = uint64_view[byte_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            mix64(blocks + remaining_bytes * _HASH_MULTIPLIER), block_offsets[:-1]
        )

    def hashes(
        self, start_indices: np.ndarray, lengths: int | np.ndarray
    ) -> np.ndarray:
        """Return a 64-bit hash of the n-gram of ``lengths`` words at each of ``start_indices``."""
        sums = self._sums[start_indices + lengths] - self._sums[start_indices]
        return mix64(sums * self._inverses[start_indices])

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        return np.flatnonzero(self.room >= length)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle start indices and lengths. A shorter, non-empty text forms one shingle."""
        is_start = self.room >= length
        is_start[self.bounds[:-1][self.counts > 0]] = True
        start_indices = np.flatnonzero(is_start)
        return start_indices, np.minimum(self.room[start_indices], length)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, side="right") - 1


def tokenize_in_chunks(
    texts: pa.Array, translation_table: bytes
) -> Iterator[TokenizedTexts]:
    """Tokenize a binary array in chunks of whole texts. The array must not contain nulls."""
    chunk, chunk_bytes = [], 0
    for text in texts:
        if chunk_bytes >= _CHUNK_BYTES:
            yield TokenizedTexts(chunk, translation_table)
            chunk, chunk_bytes = [], 0
        chunk.append(text.as_py())
        chunk_bytes += len(chunk[-1])
    yield TokenizedTexts(chunk, translation_table)
