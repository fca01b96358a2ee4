"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2019).

A trigram is (prefix, context, word), and the contexts are the roots::

    context ──► followers: word              log10 P(word | context)
        └─────► histories: prefix            back-off weight of (prefix, context)
                    └─► trigrams: word      log10 P(word | prefix, context)

A trigram's word is stored as its index among the context's followers, which is much smaller than
its id. Probabilities use interpolated Kneser-Ney smoothing and are quantized to one byte.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import lengths_to_offsets
from smeltery.llm.elias_fano import EliasFano

DISCOUNT = 0.75

_LEVELS = ("followers", "histories", "trigrams")
_QUANTIZATION_STEPS = 255


class MergedCounts(NamedTuple):
    """Corpus-wide bigram counts for contexts that hold only a subset of a word's trigrams.

    The rows of ``followers`` are context, word and continuation count, covering at least the
    bigrams of those trigrams. The rows of ``contexts`` are context, distinct follower count and
    total continuation count.
    """

    followers: np.ndarray = np.empty((3, 0), np.int64)
    contexts: np.ndarray = np.empty((3, 0), np.int64)


def continuation_counts(
    trigrams: tuple[np.ndarray, np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context, word and number of distinct preceding words for each distinct bigram."""
    prefix, context, word = trigrams
    follower_root, follower_word, follower_inverse = _distinct_pairs(context, word)
    follower_idx, _, _ = _distinct_pairs(follower_inverse, prefix)
    return follower_root, follower_word, np.bincount(follower_idx)


def write_trie(
    stream: pa.NativeFile,
    n_roots: int,
    trigrams: tuple[np.ndarray, np.ndarray, np.ndarray],
    counts: np.ndarray,
    get_unigram_probs: Callable[[np.ndarray], np.ndarray],
    merged: MergedCounts = MergedCounts(),
) -> int:
    """Estimate probabilities, write the trie and return the number of distinct trigrams.

    ``trigrams`` may contain duplicates. ``get_unigram_probs`` maps words to unigram probabilities.
    """
    prefix, context, word = trigrams
    merged_context, merged_word, merged_continuations = merged.followers
    follower_root, follower_word, follower_inverse = _distinct_pairs(
        np.r_[context, merged_context], np.r_[word, merged_word]
    )
    follower_inverse, merged_inverse = np.split(follower_inverse, [len(word)])
    history_root, history_word, history_inverse = _distinct_pairs(context, prefix)
    history_idx, follower_idx, trigram_inverse = _distinct_pairs(
        history_inverse, follower_inverse
    )

    # A bigram's continuation count is the number of distinct words that precede it.
    continuations = np.bincount(follower_idx, minlength=len(follower_root))
    continuations[merged_inverse] = merged_continuations
    parent_stats = _aggregate_by_parent(follower_root, n_roots, continuations)
    parent_stats[:, merged.contexts[0]] = merged.contexts[1:]
    bigram_probs, root_backoff = _interpolate_probabilities(
        follower_root, parent_stats, continuations, get_unigram_probs(follower_word)
    )
    occurrences = np.bincount(trigram_inverse, counts, len(history_idx))
    parent_stats = _aggregate_by_parent(history_idx, len(history_root), occurrences)
    trigram_probs, history_backoff = _interpolate_probabilities(
        history_idx, parent_stats, occurrences, bigram_probs[follower_idx]
    )

    sibling_idx = (
        follower_idx
        - lengths_to_offsets(np.bincount(follower_root))[follower_root[follower_idx]]
    )
    levels = (
        _TrieLevel.encode(follower_root, n_roots, follower_word, bigram_probs),
        _TrieLevel.encode(history_root, n_roots, history_word, history_backoff),
        _TrieLevel.encode(history_idx, len(history_root), sibling_idx, trigram_probs),
    )
    buffers = {"root_weights": _QuantizedLogProbs.encode(root_backoff)}
    for name, level in zip(_LEVELS, levels):
        buffers |= {f"{name}.{field}": buffer for field, buffer in level.items()}
    table = pa.table(
        {
            name: pa.array([buffer], pa.large_binary())
            for name, buffer in buffers.items()
        }
    )
    with pa.ipc.new_file(stream, table.schema) as writer:
        writer.write(table)
    return len(history_idx)


class Trie:
    """A trie that is queried in place from a file written by :func:`write_trie`."""

    def __init__(self, file: pa.NativeFile):
        batch = pa.ipc.open_file(file).get_batch(0)
        buffers = {
            name: memoryview(batch[name].buffers()[2]) for name in batch.column_names
        }
        self._root_weights = _QuantizedLogProbs(buffers["root_weights"])
        self._followers, self._histories, self._trigrams = (
            _TrieLevel(buffers, name) for name in _LEVELS
        )

    def log_probabilities(
        self,
        trigrams: tuple[np.ndarray, np.ndarray, np.ndarray],
        log_unigrams: np.ndarray,
    ) -> np.ndarray:
        """Return log10 P(word | prefix, context), given each word's log10 unigram probability."""
        return self.search(trigrams, log_unigrams)[0]

    def search(
        self,
        trigrams: tuple[np.ndarray, np.ndarray, np.ndarray],
        log_unigrams: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return :meth:`log_probabilities`, log10 P(word | context) and a mask of bigrams found."""
        prefix, context, word = trigrams
        log_bigrams = self._root_weights[context] + log_unigrams
        follower_idx, sibling_idx = self._followers.find(context, word)
        has_bigram = follower_idx >= 0
        log_bigrams[has_bigram] = self._followers.values[follower_idx[has_bigram]]

        log_trigrams = log_bigrams.copy()
        history_idx, _ = self._histories.find(context, prefix)
        log_trigrams[history_idx >= 0] += self._histories.values[
            history_idx[history_idx >= 0]
        ]
        candidates = np.flatnonzero(has_bigram & (history_idx >= 0))
        trigram_idx, _ = self._trigrams.find(
            history_idx[candidates], sibling_idx[candidates]
        )
        log_trigrams[candidates[trigram_idx >= 0]] = self._trigrams.values[
            trigram_idx[trigram_idx >= 0]
        ]
        return log_trigrams, log_bigrams, has_bigram


class _TrieLevel:
    """One trie level, holding a key and a value for every child node.

    ``pointers`` holds the start offset of each parent's children. Each key is offset by the last
    stored key of the preceding parents plus one, so that keys increase across the whole level.
    """

    def __init__(self, buffers: Mapping[str, memoryview], name: str):
        self._pointers = EliasFano(buffers[f"{name}.pointers"])
        self._keys = EliasFano(buffers[f"{name}.keys"])
        self.values = _QuantizedLogProbs(buffers[f"{name}.values"])

    @staticmethod
    def encode(
        parent_idx: np.ndarray,
        n_parents: int,
        keys: np.ndarray,
        probabilities: np.ndarray,
    ) -> dict[str, bytes]:
        """Encode a level as named buffers. Children must be sorted by parent, then by key."""
        is_first_child = np.diff(parent_idx, prepend=-1) > 0
        gaps = np.where(is_first_child, keys + 1, np.diff(keys, prepend=0))
        return {
            "pointers": EliasFano.encode(
                lengths_to_offsets(np.bincount(parent_idx, minlength=n_parents))
            ),
            "keys": EliasFano.encode(lengths_to_offsets(gaps)),
            "values": _QuantizedLogProbs.encode(probabilities),
        }

    def find(
        self, parent_idx: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each child's index in the level (-1 if missing) and its index among siblings."""
        n_parents = len(self._pointers) - 1
        if n_parents < len(parent_idx):
            # With more queries than parents, it is cheaper to decode every parent once.
            start, end, base = (
                array.take(parent_idx) for array in self._children(np.arange(n_parents))
            )
        else:
            start, end, base = self._children(parent_idx)
        # Deduplicate lookups, since common words repeat. Sorting also improves memory locality.
        targets, inverse = np.unique(base + keys + 1, return_inverse=True)
        indices = np.minimum(self._keys.successor(targets), len(self._keys) - 1)
        child_idx = np.where(self._keys[indices] == targets, indices - 1, -1).take(
            inverse
        )
        return np.where(child_idx < end, child_idx, -1), child_idx - start

    def _children(
        self, parent_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end of each parent's child range, and the preceding stored key."""
        start = self._pointers[parent_idx]
        # The keys have a leading 0, so the key of child n is at index n + 1.
        return start, self._pointers[parent_idx + 1], self._keys[start]


class _QuantizedLogProbs:
    """Log10 probabilities, uniformly quantized from 0 down to their minimum."""

    def __init__(self, encoded: memoryview):
        self._step = np.frombuffer(encoded, "<f8", 1)[0]
        self._codes = np.frombuffer(encoded, np.uint8, offset=8)

    @staticmethod
    def encode(probabilities: np.ndarray) -> bytes:
        log_probs = np.log10(probabilities)
        step = log_probs.min(initial=-1.0) / _QUANTIZATION_STEPS
        return (
            step.astype("<f8").tobytes()
            + np.rint(log_probs / step).astype(np.uint8).tobytes()
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._codes[indices] * self._step


def _distinct_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs as two arrays, and the inverse index of each input pair."""
    base = minor.max(initial=0) + 1
    keys = np.ravel_multi_index((major, minor), (major.max(initial=0) + 1, base))
    distinct, inverse = np.unique(keys, return_inverse=True)
    return *np.divmod(distinct, base), inverse


def _aggregate_by_parent(
    parent_idx: np.ndarray, n_parents: int, counts: np.ndarray
) -> np.ndarray:
    """Return two rows: the number of children per parent, and the sum of their ``counts``."""
    return np.stack(
        [
            np.bincount(parent_idx, minlength=n_parents),
            np.bincount(parent_idx, counts, n_parents),
        ]
    )


def _interpolate_probabilities(
    parent_idx: np.ndarray,
    parent_stats: np.ndarray,
    counts: np.ndarray,
    lower_order_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each child's interpolated probability and each parent's back-off weight."""
    n_children, totals = parent_stats
    backoff = np.divide(
        DISCOUNT * n_children, totals, out=np.ones(len(totals)), where=totals > 0
    )
    return (counts - DISCOUNT) / totals[parent_idx] + backoff[
        parent_idx
    ] * lower_order_probs, backoff
