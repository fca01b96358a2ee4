"""Elias-Fano encoding of sorted integers, with vectorized successor search (Vigna, 2013)."""

from __future__ import annotations

import struct

import numpy as np

from smeltery.llm.arrays import lengths_to_offsets, sliding_int64_view

# Header fields: value count, low bits per value, and size of the low-bits section in bytes.
_HEADER = struct.Struct("<3q")


class EliasFano:
    """A view that reads encoded values in place, for example from a memory-mapped file.

    The low bits of the values are bit-packed, and the high bits are stored as unary-coded gaps.
    This takes about ``2 + log2(max_value / count)`` bits per value. The constructor builds an index
    of the high bits only.
    """

    def __init__(self, encoded: bytes | memoryview):
        self._count, self._low_bits, low_nbytes = _HEADER.unpack_from(encoded)
        payload = np.frombuffer(encoded, np.uint8, offset=_HEADER.size)
        self._low_words = sliding_int64_view(payload[:low_nbytes])
        set_bit_positions = np.flatnonzero(
            np.unpackbits(payload[low_nbytes:]).view(bool)
        )
        self._high = (set_bit_positions - np.arange(self._count)).astype(np.uint32)
        self._first_with_high = lengths_to_offsets(np.bincount(self._high)).astype(
            np.uint32
        )

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode non-decreasing integers in the range [0, 2**57)."""
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        value_bytes = values.astype("<i8").view(np.uint8).reshape(count, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
        packed_low = np.packbits(bits, bitorder="little").tobytes() + bytes(8)
        unary = np.zeros(count + (max_value >> low_bits), bool)
        unary[(values >> low_bits) + np.arange(count)] = True
        return (
            _HEADER.pack(count, low_bits, len(packed_low))
            + packed_low
            + np.packbits(unary).tobytes()
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._high[indices].astype(np.int64) << self._low_bits | self._low(
            indices
        )

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or ``len(self)`` if there is none.

        The high bits select a small bucket of values, which is then binary searched by low bits.
        """
        high = targets >> self._low_bits
        low = targets & (1 << self._low_bits) - 1
        indices = self._first_with_high.take(high, mode="clip").astype(np.int64)
        bucket_ends = self._first_with_high.take(high + 1, mode="clip")
        pending = np.flatnonzero(indices < bucket_ends)
        start = indices[pending]
        end = bucket_ends[pending]
        low = low[pending]
        while pending.size:
            middle = (start + end) >> 1
            is_below = self._low(middle) < low
            start = np.where(is_below, middle + 1, start)
            end = np.where(is_below, end, middle)
            indices[pending] = start
            active = np.flatnonzero(start < end)
            pending = pending[active]
            start = start[active]
            end = end[active]
            low = low[active]
        return indices

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_bits
        return (
            self._low_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )
