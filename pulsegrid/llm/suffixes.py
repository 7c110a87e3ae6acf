"""NumPy routines for a sparse suffix array: suffix sampling and match extension."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pulsegrid.llm.columns import argsort_document_keys
from pulsegrid.llm.words import TokenizedTexts

_POSITION_MASK = 0xFFFFFFFF


def minimisers(
    words: TokenizedTexts, min_words: int, anchor_words: int
) -> pa.ListArray:
    """Return each text's minimisers, which mark the suffixes to index.

    Each window of ``min_words`` selects its n-gram of ``anchor_words`` with the smallest hash, so
    identical windows select the same n-gram regardless of position. Each entry holds the n-gram's
    hash (``anchor``), its position (``at``), and the ``first`` and ``last`` window to select it.
    """
    positions = np.arange(max(len(words.starts) - anchor_words + 1, 0))
    hashes = words.hashes(positions, anchor_words)
    # Compute a sliding minimum by doubling. The position is packed in the low bits and breaks ties.
    minima = (hashes << 32) | positions.view(np.uint64)
    width = 1
    n_candidates = min_words - anchor_words + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    windows = words.window_starts(min_words)
    selected = (minima[windows] & _POSITION_MASK).view(np.int64)
    is_run_start = np.diff(selected, prepend=-1) != 0
    is_run_end = np.diff(selected, append=-1) != 0
    anchor_pos = selected[is_run_start]
    text_starts = words.bounds[words.text_of(anchor_pos)]
    relative_pos = [
        (p - text_starts).astype(np.int32)
        for p in (anchor_pos, windows[is_run_start], windows[is_run_end])
    ]
    entries = pa.StructArray.from_arrays(
        [hashes[anchor_pos].view(np.int64), *relative_pos],
        ["anchor", "at", "first", "last"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(anchor_pos, words.bounds).astype(np.int32), entries
    )


def rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``anchor`` so that no anchor is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        split_index = int(np.searchsorted(anchors, anchors[-1]))
        pending = [batch.slice(split_index)]
        if split_index:
            yield batch.slice(0, split_index)
    yield from pending


def extend_matches(
    suffixes: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans shared across documents, then those that are ``later`` occurrences.

    ``suffixes`` must be sorted. ``right`` holds the words from the anchor onward, and ``left`` the
    preceding words in reverse order. Rows with the same next n words form a contiguous run, found
    by comparing adjacent rows; a second sort does the same for the left context. A match extending
    ``lookback`` words to the left needs the rest of ``min_words`` on the right, so matching rows
    share both runs.
    """
    right, n_right = _to_padded_matrix(suffixes["right"], min_words)
    left, n_left = _to_padded_matrix(suffixes["left"], min_words)
    left_order = np.argsort(left.view(f"V{left.strides[0]}").ravel())
    left_rank = np.argsort(left_order)
    right_lcp = _common_prefix_lengths(right)
    left_lcp = _common_prefix_lengths(left[left_order])

    anchor_pos = suffixes["at"].to_numpy()
    text_ids = suffixes["number"].to_numpy()
    doc_order = argsort_document_keys(suffixes["document"])
    starts, ends = np.zeros((2, 2, len(suffixes)), np.int32)
    for lookback in range(n_left.max() + 1):
        rows = doc_order[
            ((n_left >= lookback) & (n_right >= min_words - lookback))[doc_order]
        ]
        right_run = np.cumsum(right_lcp < min_words - lookback)[rows]
        left_run = np.cumsum(left_lcp < lookback)[left_rank[rows]]
        _, first_indices, group_ids = np.unique(right_run << 32 | left_run, True, True)
        is_later = text_ids[rows] != text_ids[rows[first_indices]][group_ids]
        is_shared = np.bincount(group_ids, is_later)[group_ids] > 0
        for kind, matched in enumerate((rows[is_shared], rows[is_later])):
            starts[kind, matched] = anchor_pos[matched] - lookback
            ends[kind, matched] = np.maximum(
                ends[kind, matched], anchor_pos[matched] - lookback + min_words
            )

    for is_later, start, end in zip((False, True), starts, ends, strict=True):
        spans = {"document": suffixes["document"], "start": start, "end": end}
        yield pa.record_batch(spans | {"later": np.full(len(end), is_later)}).filter(
            end > 0
        )


def _to_padded_matrix(lists: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), width), np.int32)
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix, lengths


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    prefix_matches = np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1)
    return np.concatenate([[0], prefix_matches.sum(axis=1)])
