"""A Bloom filter of bounded size, which lets tasks skip rows that a later join would not match."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod

# Capped at 32 MB. More keys than words cause more false positives, but never false negatives.
MAX_WORDS = 2**22
MIN_WORDS = 2**14

# A key's low bits select a 64-bit word. The six bits at each of these shifts select one bit
# within that word.
_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes. Lookups may return false positives."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> BloomFilter:
        """Build a filter from the single bigint column of ``keys``.

        ``keys`` is evaluated twice, so it should be cheap to read.
        """
        num_words = min(max(1 << keys.count().bit_length(), MIN_WORDS), MAX_WORDS)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(key >> {shift} & 63))" for shift in _BIT_SHIFTS
        )
        word_masks = (
            keys.toDF("key")
            .groupBy(pmod("key", lit(num_words)))
            .agg(bit_or(expr(mask_expr)))
        )
        indices, masks = (column.to_numpy() for column in word_masks.toArrow().columns)
        words = np.zeros(num_words, np.int64)
        words[indices] = masks
        return cls(words)

    def places_of_members(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the ``keys`` that match the filter, including false positives."""
        words = self.words[keys & (len(self.words) - 1)]
        indices = np.flatnonzero(words)
        for shift in _BIT_SHIFTS:
            indices = indices[words[indices] >> (keys[indices] >> shift & 63) & 1 == 1]
        return indices
