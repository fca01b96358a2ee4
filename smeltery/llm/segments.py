"""Finding all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from smeltery.llm.arrays import lengths_to_offsets


class _Segment(NamedTuple):
    start: int
    end: int
    total_before: int
    total_after: int
    # Index of the nearest preceding segment with a lower total_before, or -1 if there is none.
    lower: int


def find_maximal_segments(
    scores: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal segments of each row of integer ``scores``, and their row offsets.

    Each segment is a (start, end, score) row with indices into the flat array. The highest-scoring
    segment is maximal, as are, recursively, the best positive-scoring segments on either side of it.
    """
    prefix_sums = lengths_to_offsets(scores)
    positive_indices = np.flatnonzero(scores > 0)
    positive_offsets = positive_indices.searchsorted(offsets)
    results = []
    counts = np.zeros(len(offsets) - 1, np.int64)
    for row in np.flatnonzero(np.diff(positive_offsets)):
        positions = positive_indices[positive_offsets[row] : positive_offsets[row + 1]]
        segments = _scan(
            positions.tolist(),
            prefix_sums[positions].tolist(),
            prefix_sums[positions + 1].tolist(),
        )
        results += [(s.start, s.end, s.total_after - s.total_before) for s in segments]
        counts[row] = len(segments)
    return np.array(results, np.int64).reshape(-1, 3), lengths_to_offsets(counts)


def _scan(
    positions: list[int], totals_before: list[int], totals_after: list[int]
) -> list[_Segment]:
    """Merge positive scores into maximal segments using the prefix sums before and after each."""
    segments: list[_Segment] = []
    for position, before, after in zip(positions, totals_before, totals_after):
        start, lower = position, len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].total_before >= before:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].total_after >= after:
                break
            merged = segments[lower]
            del segments[lower:]
            start = merged.start
            before = merged.total_before
            lower = merged.lower
        segments.append(_Segment(start, position + 1, before, after, lower))
    return segments
