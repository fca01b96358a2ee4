"""Fast tokenization of full texts, using the ``tokenizers`` library and a fragment cache.

Most words in a corpus are repeats. Texts are therefore split at positions that no token can span,
the library encodes each distinct fragment once, and Arrow reassembles the token ids. The rare text
that contains an added token, such as ``<|endoftext|>``, is passed to the library unsplit.
"""

from __future__ import annotations

import json
import os
import string
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from smeltery.llm.arrays import (
    from_list_array,
    from_string_array,
    to_binary_array,
    to_list_array,
)

ID_TYPE = np.dtype("<u4")

# Cache limits on fragment count and size, which come to about 40 MB per Python worker.
_MAX_CACHED_FRAGMENTS = 1_000_000
_MAX_CACHED_FRAGMENT_BYTES = 32
_FRAGMENTS_PER_CALL = 128

# Normalizer and pre-tokenizer configs whose tokens never span a split point: byte-level BPE, and
# lowercase BPE with end-of-word suffixes.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]
_SPLITTABLE_CONFIGS = [
    (None, {**_BYTE_LEVEL, "use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS},
        {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS},
    ),
]

_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = string.punctuation.encode()
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
# In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_NON_SPACE_LEAD_BYTES = _VISIBLE_ASCII + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])


@dataclass(frozen=True)
class TokenEncoder:
    """A tokenizer's JSON definition and its end-of-document token id.

    The encoder is serialized with each task, so executors do not need the tokenizer file. As in the
    library, a special token that appears literally in a document is encoded as that token's id.
    """

    definition: str = field(repr=False, compare=False)
    end_id: int
    _identity: uuid.UUID = field(default_factory=uuid.uuid4, repr=False)

    @classmethod
    def from_file(
        cls, filename: str, end_id: int, folder: str | None = None
    ) -> TokenEncoder:
        """Load the tokenizer ``filename`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` appended to each text, and per-text offsets."""
        tokenizer = _get_caching_tokenizer(self)
        content, text_offsets = from_string_array(texts)
        split_mask = (
            _safe_split_mask(content)
            if tokenizer.cuttable
            else np.zeros(len(content) + 1, bool)
        )
        for start, end in _find_texts_containing(
            tokenizer.added_tokens, content, text_offsets
        ):
            split_mask[start:end] = False
        split_mask[text_offsets] = True
        split_points = np.flatnonzero(split_mask)
        fragments = to_binary_array(
            np.frombuffer(content, np.uint8), split_points
        ).dictionary_encode()
        fragment_ids = tokenizer.of(fragments.dictionary).take(fragments.indices)
        ids, fragment_offsets = from_list_array(fragment_ids)
        offsets = fragment_offsets[split_points.searchsorted(text_offsets)]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingTokenizer:
    """A loaded tokenizer that caches the token ids of short fragments."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        added = config["added_tokens"]
        self.added_tokens = [
            token["content"].encode() for token in added if token["content"]
        ]
        # Tokens that are matched after normalization cannot be found by searching the raw bytes.
        all_verbatim = all(
            token["special"] and not token["normalized"] for token in added
        )
        self.cuttable = (
            all_verbatim
            and (config["normalizer"], config["pre_tokenizer"]) in _SPLITTABLE_CONFIGS
        )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Two Arrow arrays use a quarter of the memory of a Python dict.
        self._fragments = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def of(self, fragments: pa.Array) -> pa.ListArray:
        """Return the token ids of the distinct ``fragments``, encoding only the cache misses."""
        match_indices = pc.index_in(self._fragments, fragments)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(fragments)), hits)
        cached_ids = self._ids.filter(match_indices.is_valid())
        new_fragments = fragments.take(misses)
        new_ids = self._encoded(new_fragments.cast(pa.large_string()).to_pylist())
        if len(self._fragments) < _MAX_CACHED_FRAGMENTS:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_fragments), _MAX_CACHED_FRAGMENT_BYTES
            )
            self._fragments, self._ids = (
                pa.concat_arrays([self._fragments, new_fragments.filter(is_cacheable)]),
                pa.concat_arrays([self._ids, new_ids.filter(is_cacheable)]),
            )
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.r_[hits, misses].argsort()
        )

    def _encoded(self, fragments: list[str]) -> pa.ListArray:
        ids = [np.empty(0, ID_TYPE)]
        fragment_indices = [np.empty(0, np.int64)]
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = fragments[start : start + _FRAGMENTS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            fragment_indices.append(start + np.array(encoding.word_ids, np.int64))
        offsets = np.concatenate(fragment_indices).searchsorted(
            np.arange(len(fragments) + 1)
        )
        return to_list_array(np.concatenate(ids), offsets)


@lru_cache(maxsize=1)
def _get_caching_tokenizer(encoder: TokenEncoder) -> _CachingTokenizer:
    """Return the tokenizer for ``encoder``, reused across tasks on the same Python worker."""
    return _CachingTokenizer(encoder.definition)


def _find_texts_containing(
    tokens: Sequence[bytes], content: bytes, offsets: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each text in which one of ``tokens`` begins."""
    for token in tokens:
        end = 0
        while (match_start := content.find(token, end)) >= 0:
            end_idx = offsets.searchsorted(match_start, "right")
            start = offsets[end_idx - 1]
            end = offsets[end_idx]
            yield start, end


def _safe_split_mask(content: bytes) -> np.ndarray:
    """Return a mask of the byte offsets, from 0 through ``len(content)``, that no token can span."""

    def byte_mask(members: bytes) -> np.ndarray:
        return np.frombuffer(
            content.translate(bytes(b in members for b in range(256))), bool
        )

    split_mask = np.zeros(len(content) + 1, bool)
    split_mask[:-2] = byte_mask(b" ")[:-1] & byte_mask(_NON_SPACE_LEAD_BYTES)[1:]
    split_mask[1:-1] |= byte_mask(_VISIBLE_ASCII)[:-1] & byte_mask(b"\t\n\r ")[1:]
    split_mask[1:-1] |= byte_mask(_LETTERS)[:-1] & byte_mask(_PUNCTUATION)[1:]
    return split_mask
