"""Compression codecs for integer arrays."""

from __future__ import annotations

import struct
from collections.abc import Iterable

import numpy as np
import zstandard

# For each control byte, which of the 16 bytes of its four little-endian values are stored.
_VBYTE_MASKS = np.array(
    [
        [byte % 4 <= control >> 2 * (byte // 4) & 3 for byte in range(16)]
        for control in range(256)
    ]
)

# Packed column header: value count, minimum value, and byte width of the value range.
_COLUMN_HEADER = struct.Struct("<IqB")


def encode_vbyte(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as Stream VByte control and data bytes (Lemire, Kurz and Rupp, 2018).

    Each value takes one to four data bytes. A control byte stores ``length - 1`` for four values,
    starting at its lowest two bits. The last group of four is zero-padded.
    """
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3)).reshape(
        -1, 4
    )
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, padded.view(np.uint8)[_VBYTE_MASKS.take(control, axis=0).ravel()]


def decode_vbyte(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` values from :func:`encode_vbyte`, using a lookup table of byte positions."""
    decoded_bytes = np.zeros(16 * len(control), np.uint8)
    decoded_bytes[_VBYTE_MASKS.take(control, axis=0).ravel()] = data
    return decoded_bytes.view("<u4")[:count]


def pack_columns(columns: Iterable[np.ndarray]) -> bytes:
    """Compress integer arrays into one binary value that Spark can store or shuffle.

    Values are split into byte planes: all first bytes are compressed together, then all second
    bytes, and so on. Frequency-ranked IDs then compress to nearly their entropy.
    """
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for column in columns:
        min_value, max_value = (
            (int(column.min()), int(column.max())) if len(column) else (0, 0)
        )
        width = ((max_value - min_value).bit_length() + 7) // 8
        residuals = column - min_value
        chunks.append(
            compressor.compress(_COLUMN_HEADER.pack(len(column), min_value, width))
        )
        for byte in range(width):
            chunks.append(compressor.compress((residuals >> 8 * byte).astype(np.uint8)))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack_columns(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of :func:`pack_columns` into int64 arrays."""
    content = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    columns, offset = [], 0
    while offset < len(content):
        count, min_value, width = _COLUMN_HEADER.unpack_from(content, offset)
        offset += _COLUMN_HEADER.size
        decoded_bytes = np.zeros((count, 8), np.uint8)
        for byte in range(width):
            decoded_bytes[:, byte] = np.frombuffer(content, np.uint8, count, offset)
            offset += count
        columns.append(decoded_bytes.view("<i8").ravel() + min_value)
    return columns
