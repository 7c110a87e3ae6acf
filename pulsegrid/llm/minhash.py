"""MinHash signatures of word shingles, Bayesian candidate pruning, and exact verification.

The pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search".
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pulsegrid.llm.columns import WHITESPACE
from pulsegrid.llm.components import local_connected_components
from pulsegrid.llm.words import TokenizedTexts, build_translation_table, mix64

TRANSLATION_TABLE = build_translation_table(WHITESPACE, fold_case=True)
# 16-bit values collide with probability 1/65,536, which can add candidates but never drop one.
SIGNATURE_DTYPE = np.dtype("<u2")
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and recall settings for MinHash LSH.

    Signatures have ``n_hashes`` values, compared ``step`` at a time. ``tolerance`` bounds both the
    probability that a pair at the threshold shares no band and the posterior probability that a
    pruned pair meets the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 128
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self):
        if (
            not 0 < self.threshold < 1
            or min(self.shingle_words, self.n_hashes, self.step) < 1
        ):
            raise ValueError(
                "the threshold must lie between 0 and 1, and all sizes be positive"
            )
        if not self.band_width:
            raise ValueError("this threshold and tolerance need more hashes")

    @cached_property
    def band_width(self) -> int:
        """The largest band width whose miss rate at the threshold is within ``tolerance``."""

        def miss_rate(width: int) -> float:
            return (1 - self.threshold**width) ** (self.n_hashes // width)

        widths = range(1, self.n_hashes + 1)
        return max(
            (width for width in widths if miss_rate(width) <= self.tolerance), default=0
        )

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability that a pair meets the threshold.

        Assumes a uniform prior and evaluates the beta tail as a binomial sum.
        """
        t, n = self.threshold, n_compared + 1
        return sum(
            math.comb(n, k) * t**k * (1 - t) ** (n - k) for k in range(n_matches + 1)
        )

    def hurdles(self) -> list[tuple[int, int]]:
        """Return the pruning checkpoints as (values compared, minimum matches) tuples."""
        checkpoints = [*range(self.step, self.n_hashes, self.step), self.n_hashes]
        return [
            (
                n,
                next(
                    (m for m in range(n) if self.posterior(m, n) >= self.tolerance), n
                ),
            )
            for n in checkpoints
        ]

    def signatures(self, tokens: TokenizedTexts) -> list[bytes | None]:
        """Return one MinHash signature per text, or ``None`` for a text without words."""
        starts, lengths = tokens.shingles(self.shingle_words)
        shingles = tokens.hashes(starts, lengths).astype(np.uint32)
        offsets = np.searchsorted(starts, tokens.bounds[:-1][tokens.counts > 0])
        factors = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        min_hashes = [
            np.minimum.reduceat(shingles * factor, offsets) for factor in factors
        ]
        rows = iter(
            mix64(np.column_stack(min_hashes).astype(np.uint64)).astype(SIGNATURE_DTYPE)
        )
        return [next(rows).tobytes() if count else None for count in tokens.counts]

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        tokens = TokenizedTexts(texts, TRANSLATION_TABLE)
        starts, lengths = tokens.shingles(self.shingle_words)
        offsets = np.searchsorted(starts, tokens.bounds[1:-1])
        return [
            np.unique(hashes)
            for hashes in np.split(tokens.hashes(starts, lengths), offsets)
        ]

    def consensus(self, texts: Sequence[bytes]) -> bytes:
        """Return the serialized hashes of the shingles found in more than half of the texts."""
        shingles, counts = np.unique(
            np.concatenate(self.shingle_sets(texts)), return_counts=True
        )
        return shingles[2 * counts > len(texts)].tobytes()

    def hugs(self, text: bytes, consensus: bytes) -> bool:
        """Check if a text is so close to the consensus that any two such texts meet the threshold.

        In the worst case, two texts are missing different consensus shingles and have different
        extra ones, so each may use only half of the margin that the threshold allows.
        """
        (shingles,), majority = self.shingle_sets([text]), np.frombuffer(
            consensus, np.uint64
        )
        n_shared = len(np.intersect1d(shingles, majority, assume_unique=True))
        n_missing = len(majority) - n_shared
        n_extra = len(shingles) - n_shared
        return (len(majority) - 2 * n_missing) / (
            len(majority) + 2 * n_extra
        ) >= self.threshold

    def verify(
        self, texts: Sequence[bytes], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose exact Jaccard similarity meets the threshold."""
        sets = self.shingle_sets(texts)
        n_shared = np.zeros(len(left))
        labels = local_connected_components(len(texts), left, right)
        pair_labels = labels[left]
        for label in np.unique(pair_labels):
            members, pair_mask = np.flatnonzero(labels == label), pair_labels == label
            overlaps = _intersection_sizes([sets[member] for member in members])
            local_idx = np.cumsum(labels == label) - 1
            n_shared[pair_mask] = overlaps[
                local_idx[left[pair_mask]], local_idx[right[pair_mask]]
            ]
        sizes = np.array([len(shingles) for shingles in sets])
        return n_shared / (sizes[left] + sizes[right] - n_shared) >= self.threshold


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    checkpoints: Sequence[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that pass every checkpoint. Pruned pairs are not compared further."""
    n_matches = np.zeros(len(left), np.int32)
    offset = 0
    for n_compared, min_matches in checkpoints:
        values = np.ascontiguousarray(signatures[:, offset:n_compared])
        n_matches += (values.take(left, 0) == values.take(right, 0)).sum(
            axis=1, dtype=np.int32
        )
        passed = n_matches >= min_matches
        left = left[passed]
        right = right[passed]
        n_matches = n_matches[passed]
        offset = n_compared
    return left, right


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices.

    Only the off-diagonal entries are valid.
    """
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, items, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = rows[is_shared[items]]
    columns = (np.cumsum(is_shared) - 1)[items[is_shared[items]]]
    block_ids, columns = np.divmod(columns, _MATRIX_COLUMNS)
    overlaps = np.zeros((len(sets), len(sets)))
    for block_id in range(block_ids.max(initial=-1) + 1):
        incidence = np.zeros((len(sets), _MATRIX_COLUMNS), np.float32)
        incidence[rows[block_ids == block_id], columns[block_ids == block_id]] = 1
        overlaps += incidence @ incidence.T
    return overlaps
