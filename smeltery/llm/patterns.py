"""Histogram-based planning for sequence packing.

The cost depends on the sequence length, not on the number of pieces (Krell, Kosec, Perez and
Fitzgibbon, 2021).
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np

# A pattern whose total residual is below this many pieces would gain nothing after rounding.
_TOLERANCE = 0.5

# The active-set method needs about two steps per length. The limit guards against cycling.
_STEPS_PER_LENGTH = 6


@dataclass(frozen=True)
class PackingPattern:
    """A sequence layout of ordered (length, piece count) ``runs``, used ``repeats`` times."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[length]`` pieces of each positive length.

    Sequence capacity is ``len(histogram) - 1`` tokens. Repeat counts of the exact-fit patterns are
    fitted to the histogram and rounded down. Remaining pieces are packed with best-fit decreasing.
    """
    remaining, planned = histogram.copy(), []
    candidates = enumerate_exact_fits(histogram)
    repeats = fit_repeats(candidates, histogram)
    for index in sorted(np.flatnonzero(repeats), key=lambda index: -repeats[index]):
        runs = Counter(length for length in candidates[:, index].tolist() if length)
        max_repeats = min(
            remaining[length] // num_pieces for length, num_pieces in runs.items()
        )
        if count := int(min(np.floor(repeats[index] + 1e-6), max_repeats)):
            planned.append(PackingPattern(tuple(runs.items()), count))
            remaining[list(runs)] -= count * np.array(list(runs.values()))
    return planned + best_fit_decreasing(remaining)


def enumerate_exact_fits(histogram: np.ndarray) -> np.ndarray:
    """Return every combination of up to three observed lengths that exactly fills a sequence.

    Each column is one combination, sorted in descending order and padded with 0.
    """
    capacity = len(histogram) - 1
    usable = np.r_[True, histogram[1:] > 0]
    columns = [np.empty((3, 0), np.int64)]
    for longest in np.flatnonzero(histogram)[::-1]:
        remaining = capacity - longest
        second = np.arange(min(longest, remaining), (remaining - 1) // 2, -1)
        second = second[usable[second] & usable[remaining - second]]
        columns.append(
            np.stack([np.full_like(second, longest), second, remaining - second])
        )
    return np.concatenate(columns, axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts for ``patterns`` that best approximate ``histogram``.

    Uses the active-set method for non-negative least squares (Lawson and Hanson, 1974). It selects
    no more patterns than there are lengths, which keeps the rounding loss small.
    """
    target = np.r_[0.0, histogram[1:]]
    tolerance = max(_TOLERANCE, 1e-9 * target[:-1].max())
    # Normalize by piece count to avoid using up short pieces in triples when a pair fits as well.
    piece_counts = np.count_nonzero(patterns, axis=0)
    active = _ActivePatterns(patterns, target)
    for _ in range(_STEPS_PER_LENGTH * len(histogram) if patterns.size else 0):
        residual_sums = active.residual()[patterns].sum(axis=0)
        best = np.argmax(residual_sums / piece_counts)
        if residual_sums[best] <= tolerance or not active.add(best):
            break
        active.refit()
    return np.bincount(active.indices, active.repeats, patterns.shape[1])


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence with enough free space.

    Sequences with the same pattern are processed together.
    """
    capacity = len(histogram) - 1
    by_free_space: list[list[PackingPattern]] = [[] for _ in range(capacity)]
    by_free_space.append([PackingPattern((), int(histogram.sum()))])
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        free_space = length
        while remaining:
            while not by_free_space[free_space]:
                free_space += 1
            pattern = by_free_space[free_space].pop()
            num_pieces = min(free_space // length, remaining)
            used = min(pattern.repeats, remaining // num_pieces)
            by_free_space[free_space - num_pieces * length].append(
                PackingPattern((*pattern.runs, (length, num_pieces)), used)
            )
            if used < pattern.repeats:
                by_free_space[free_space].append(
                    PackingPattern(pattern.runs, pattern.repeats - used)
                )
            remaining -= used * num_pieces
    return [pattern for patterns in by_free_space[:capacity] for pattern in patterns]


class _ActivePatterns:
    """The patterns with positive repeat counts, and the inverse of their Gram matrix.

    Updating the inverse on each addition or removal is far cheaper than recomputing it.
    """

    def __init__(self, patterns: np.ndarray, target: np.ndarray):
        self._patterns, self._wanted = patterns, target
        self._space = np.zeros((len(target), len(target)))
        self.indices = np.empty(0, np.int64)
        self.repeats = np.empty(0)

    @property
    def _inverse(self) -> np.ndarray:
        return self._space[: len(self.indices), : len(self.indices)]

    def residual(self) -> np.ndarray:
        """Return the number of pieces of each length not covered by the current repeat counts."""
        lengths = self._patterns[:, self.indices].ravel()
        used = np.bincount(lengths, np.tile(self.repeats, 3), len(self._wanted))
        return np.r_[0.0, (self._wanted - used)[1:]]

    def add(self, index: int) -> bool:
        """Add a pattern if it is linearly independent of the others; return whether it was added."""
        column = np.r_[
            0, np.bincount(self._patterns[:, index], minlength=len(self._wanted))[1:]
        ]
        dot_products = self._products(column)
        projection = self._inverse @ dot_products
        schur_complement = column @ column - dot_products @ projection
        if schur_complement < 1e-9:
            return False
        self.indices, self.repeats = (
            np.r_[self.indices, index],
            np.r_[self.repeats, 0.0],
        )
        inverse = self._inverse
        border = np.r_[projection, -1.0]
        inverse[-1], inverse[:, -1] = 0, 0
        inverse += np.outer(border, border / schur_complement)
        return True

    def refit(self) -> None:
        """Step to the least-squares solution, dropping patterns whose repeat count reaches zero."""
        while True:
            step = self._inverse @ self._products(self.residual())
            infeasible = np.flatnonzero(self.repeats + step < 0)
            if not infeasible.size:
                self.repeats += step
                return
            step_sizes = self.repeats[infeasible] / -step[infeasible]
            self.repeats = np.maximum(self.repeats + step_sizes.min() * step, 0)
            self._drop(infeasible[step_sizes.argmin()])

    def _products(self, by_length: np.ndarray) -> np.ndarray:
        return by_length[self._patterns[:, self.indices]].sum(axis=0, dtype=float)

    def _drop(self, position: int) -> None:
        inverse = self._inverse
        inverse -= np.outer(
            inverse[position], inverse[position] / inverse[position, position]
        )
        inverse[position] = inverse[-1]
        inverse[:, position] = inverse[:, -1]
        self.indices[position], self.repeats[position] = (
            self.indices[-1],
            self.repeats[-1],
        )
        self.indices, self.repeats = self.indices[:-1], self.repeats[:-1]
