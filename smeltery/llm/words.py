"""Vectorized tokenization of text batches into hashed words and shingles.

A lookup table maps each byte to a character class. A word is a maximal run of bytes of the same
non-zero class. Non-ASCII bytes count as letters, so multi-byte characters are never split. Only A to Z
are lower-cased. Words and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import (
    lengths_to_offsets,
    from_string_array,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    sliding_int64_view,
)


def _build_char_class_table(other_ascii: int) -> bytes:
    """Build a byte-to-class table that maps whitespace to 0, and letters and digits to 1."""
    classes = bytearray([other_ascii] * 128 + [1] * 128)
    for character in string.ascii_letters + string.digits:
        classes[ord(character)] = 1
    for character in string.whitespace:
        classes[ord(character)] = 0
    return bytes(classes)


ALPHANUMERIC = _build_char_class_table(other_ascii=0)
NON_SPACE = _build_char_class_table(other_ascii=1)
WORDS_AND_PUNCTUATION = _build_char_class_table(other_ascii=2)

# The multiplier of Knuth's 64-bit linear congruential generator.
_HASH_MULTIPLIER = 6364136223846793005
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(8)] + [-1])


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text ``i`` span ``bounds[i]`` to ``bounds[i + 1]``.

    ``starts`` and ``lengths`` are byte offsets and lengths in the concatenated texts, and
    ``text_starts`` holds the byte offset of each text. ``heads`` holds each word's first eight bytes.
    """

    hashes: np.ndarray
    heads: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def shingles(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.hashes)) + (size - 1) * offsets_to_row_indices(
            self.bounds
        )
        length = len(self.hashes) + (size - 1) * len(self.counts)
        padded = np.zeros(length + size - 1, np.int64)
        padded[positions] = self.hashes
        shingle_hashes = padded[:length].copy()
        for offset in range(1, size):
            shingle_hashes *= _HASH_MULTIPLIER
            shingle_hashes += padded[offset : offset + length]
        return mix64(shingle_hashes[positions])

    def stems(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each word. ``size`` must be at most eight."""
        return mix64(mix64(self.heads & _PREFIX_BYTE_MASKS[size]) + size)


def split_words(texts: pa.Array, char_class_table: bytes) -> Words:
    """Tokenize ``texts`` into lower-cased words. A null text yields no words."""
    content, text_bounds = from_string_array(texts)
    classes = np.frombuffer(content.translate(char_class_table), np.uint8)
    is_boundary = np.empty(len(content) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[run_bounds[:-1]])
    starts = run_bounds[word_runs]
    lengths = run_bounds[word_runs + 1] - starts

    int64_view = sliding_int64_view(content.lower() + bytes(8))
    heads = int64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths * _HASH_MULTIPLIER)
    long_words = np.flatnonzero(lengths > 8)
    hashes[long_words] += _tail_hashes(
        int64_view, starts[long_words], lengths[long_words]
    )
    return Words(
        hashes,
        heads,
        starts,
        lengths,
        starts.searchsorted(text_bounds),
        text_bounds[:-1],
    )


def distinct_per_text(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each text, and return them with their new bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:-1])
    is_first[bounds] = True
    positions = np.flatnonzero(is_first[:-1])
    return values[positions], positions.searchsorted(bounds)


def _tail_hashes(
    int64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash everything after the first eight bytes of each word."""
    chunk_counts = (lengths - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
    chunk_sizes = np.minimum(np.repeat(lengths, chunk_counts) - offsets, 8)
    chunks = (
        int64_view[np.repeat(starts, chunk_counts) + offsets]
        & _PREFIX_BYTE_MASKS[chunk_sizes]
    )
    return row_sums(
        mix64(chunks - offsets * _HASH_MULTIPLIER), lengths_to_offsets(chunk_counts)
    )
