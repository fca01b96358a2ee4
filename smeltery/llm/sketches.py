"""Shingle sets, bottom-k sketches and vectorized pairwise similarity checks.

A shingle set is a sorted array of hashes, and its sketch is the k smallest. All sets use the same
hash function, so their sketches are coordinated samples (Broder, 1997; Cohen and Kaplan, 2007).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import mix64, row_sums, to_binary_array
from smeltery.llm.words import NON_SPACE, distinct_per_text, split_words

_COLUMNS_PER_MATMUL = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent. Sketches hold ``k`` hashes. Their false negative rate is about
    ``miss_rate`` for a pair exactly at the threshold, and lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    k: int = 128
    miss_rate: float = 1e-9

    @cached_property
    def min_shared(self) -> int:
        """Minimum overlap of a matching pair in its union's sketch, allowing for ``miss_rate``."""
        k, threshold = self.k, self.percent / 100
        pmf = (
            math.comb(k, n) * threshold**n * (1 - threshold) ** (k - n)
            for n in range(k)
        )
        return max(sum(cdf <= self.miss_rate for cdf in accumulate(pmf)), 1)

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle sets of ``texts`` as flat hashes and per-text offsets.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        words = split_words(texts, NON_SPACE)
        shingle_sizes = np.repeat(
            np.minimum(words.counts, self.shingle_words), words.counts
        )
        valid_starts = np.flatnonzero(words.remaining() >= shingle_sizes)
        shingles = words.shingles(self.shingle_words)[valid_starts]
        return distinct_per_text(shingles, valid_starts.searchsorted(words.bounds))

    def may_link(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the sketch pairs that are candidate matches.

        Two sketches contain every hash of both sets up to the smaller of their maxima. That range
        is a sketch of the union, and the fraction found in both estimates the Jaccard similarity.
        """
        shared = intersection_sizes(left, right)
        left_counts = self._values_below(left, right)
        right_counts = left_counts if left is right else self._values_below(right, left)
        return shared * self.k >= self.min_shared * (
            left_counts + right_counts.T - shared
        )

    def links(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the pairs of full sets whose Jaccard similarity meets the threshold."""
        shared = intersection_sizes(left, right)
        return 100 * shared >= self.percent * (
            np.add.outer(_set_sizes(left), _set_sizes(right)) - shared
        )

    def _values_below(
        self, sketches: list[np.ndarray], others: list[np.ndarray]
    ) -> np.ndarray:
        """Count the hashes of each sketch within the range covered by each of ``others``."""
        limits = np.array(
            [other[-1] if len(other) == self.k else 2**63 - 1 for other in others]
        )
        return np.array([sketch.searchsorted(limits, "right") for sketch in sketches])


def compute_fingerprints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit fingerprint for each set. Equal sets have equal fingerprints."""
    sums = np.stack(
        [row_sums(values, offsets), row_sums(mix64(values), offsets)], axis=1
    )
    return to_binary_array(sums.ravel(), 2 * np.arange(len(offsets)))


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices."""
    sets = left if left is right else left + right
    values = np.concatenate(sets)
    order = values.argsort()
    values = values[order]
    rows = np.repeat(np.arange(len(sets)), _set_sizes(sets))[order]

    # Only values that occur more than once need a column.
    is_duplicate = np.zeros(len(values) + 1, bool)
    np.equal(values[1:], values[:-1], out=is_duplicate[1:-1])
    is_shared = is_duplicate[1:] | is_duplicate[:-1]
    rows = rows[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_MATMUL):
        chunk = slice(*columns.searchsorted([start, start + _COLUMNS_PER_MATMUL]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        counts += (incidence[: len(left)] @ incidence[-len(right) :].T).astype(np.int64)
    if left is right:
        np.fill_diagonal(counts, _set_sizes(left))
    return counts


def _set_sizes(sets: list[np.ndarray]) -> list[int]:
    return [len(values) for values in sets]
