"""Encode a corpus as blocks of frequency-ranked word ids, for a vocabulary of any size.

The vocabulary is a DataFrame that is never collected or broadcast. Each block of documents looks up
each of its distinct words once. Ids are assigned by descending count, so the counts can be run-length
encoded in fewer than ``sqrt(2 * tokens)`` runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    desc,
    inline,
    posexplode,
    struct,
    when,
)

from smeltery.llm.arrays import lengths_to_offsets, to_single_row_list_array
from smeltery.llm.codecs import pack_columns, unpack_columns
from smeltery.llm.frames import (
    Batches,
    Columns,
    map_batches,
    unique_row_id,
    rebatch_by_text_size,
)
from smeltery.llm.words import NON_SPACE, split_words
from smeltery.operators import lookup, number_rows

# Sentinel hash for the end-of-sequence (EOS) token appended to each document.
EOS_ID = 0

_BLOCK_TEXT_BYTES = 2**23

# Run indices are precomputed for this many of the most frequent ids. The rest use binary search.
_LISTED_IDS = 2**18


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded training counts for all word ids.

    Each id in the run starting at ``first_ids[n]`` occurs ``counts[n]`` times. The last run holds the
    single id shared by all out-of-vocabulary words, with a count of 0.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> Unigrams:
        """Collect run-length encoded counts from the output of :func:`build_vocabulary`."""
        runs = sorted(vocabulary.groupBy("occurrences").count().collect(), reverse=True)
        counts, run_lengths = np.array(runs, np.int64).reshape(-1, 2).T
        return cls(lengths_to_offsets(run_lengths), np.r_[counts, 0])

    @property
    def unknown_id(self) -> int:
        """The id for out-of-vocabulary words, equal to the vocabulary size."""
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def step_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the index of the run that contains each id."""
        run_indices = self._listed_steps.take(ids, mode="clip")
        rare = np.flatnonzero(ids >= _LISTED_IDS)
        run_indices[rare] = self.first_ids.searchsorted(ids[rare], "right") - 1
        return run_indices

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's probability with add-one smoothing, which also covers the unknown id."""
        return ((self.counts + 1) / (self.tokens + self.unknown_id + 1))[
            self.step_of(ids)
        ]

    @cached_property
    def _listed_steps(self) -> np.ndarray:
        return self.first_ids.searchsorted(np.arange(_LISTED_IDS), "right") - 1


@dataclass(frozen=True)
class Block:
    """Consecutive documents, numbered from ``first_row``. Each document ends with the EOS token."""

    first_row: int
    doc_ids: pa.Array
    is_training: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


def build_word_blocks(docs: DataFrame, training_filter: Column) -> DataFrame:
    """Tokenize documents into blocks, each with its distinct ``words`` and training ``occurrences``.

    Materialize the result before reusing it.
    """

    def tokenize(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, _BLOCK_TEXT_BYTES):
            tokens, lengths = [], []
            for chunk in rebatch_by_text_size(iter([batch])):
                words = split_words(chunk["text"], NON_SPACE)
                tokens.append(np.insert(words.hashes, words.bounds[1:], EOS_ID))
                lengths.append(words.counts + 1)
            codes, uniques = pd.factorize(np.concatenate(tokens))
            lengths = np.concatenate(lengths)
            is_training = batch["is_training"].to_numpy()
            training_codes = codes[np.repeat(is_training == 1, lengths)]
            yield {
                "first_row": batch["row_no"][:1],
                "doc_ids": to_single_row_list_array(batch["doc_id"]),
                "content": [pack_columns([is_training, lengths, codes])],
                "words": to_single_row_list_array(uniques),
                "occurrences": to_single_row_list_array(
                    np.bincount(training_codes, minlength=len(uniques))
                ),
            }

    training_flag = when(training_filter, 1).otherwise(0).alias("is_training")
    schema = (
        "first_row bigint, doc_ids array<bigint>, content binary, "
        "words array<bigint>, occurrences array<bigint>"
    )
    return map_batches(
        docs.select(unique_row_id(), "doc_id", training_flag, "text"), tokenize, schema
    )


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each hashed training ``word`` with its ``occurrences`` and ``id`` (0 is most frequent)."""
    block_counts = blocks.select(inline(arrays_zip("words", "occurrences"))).toDF(
        "word", "n"
    )
    word_counts = (
        block_counts.where("n > 0").groupBy("word").agg(F.sum("n").alias("occurrences"))
    )
    return number_rows(word_counts, [desc("occurrences"), "word"], "id", first=0)


def encode_blocks(
    blocks: DataFrame, vocabulary: DataFrame, unknown_id: int
) -> DataFrame:
    """Encode the materialized output of :func:`build_word_blocks` with ``vocabulary`` ids.

    Read the result with :func:`unpack_blocks`.
    """

    def encode(batches: Batches) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            is_training, lengths, codes = unpack_columns(row["content"].as_py())
            code_to_id = np.full(codes.max() + 1, unknown_id)
            if row["known"].is_valid:
                known_codes, known_ids = row["known"].values.flatten()
                code_to_id[known_codes.to_numpy()] = known_ids.to_numpy()
            yield {
                "first_row": [row["first_row"].as_py()],
                "doc_ids": to_single_row_list_array(row["doc_ids"].values),
                "content": [pack_columns([is_training, lengths, code_to_id[codes]])],
            }

    block_words = blocks.select("first_row", posexplode("words").alias("code", "word"))
    matched_words = lookup(
        block_words, vocabulary.select("word", "id"), ["word"], how="inner"
    )
    code_id_pairs = collect_list(struct("code", "id")).alias("known")
    mappings = matched_words.groupBy("first_row").agg(code_id_pairs)
    joined = blocks.select("first_row", "doc_ids", "content").join(
        mappings, "first_row", "left"
    )
    return map_batches(
        joined, encode, "first_row bigint, doc_ids array<bigint>, content binary"
    )


def unpack_blocks(batches: Batches) -> Iterator[Block]:
    """Deserialize the blocks in one partition of :func:`encode_blocks` output."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        is_training, lengths, ids = unpack_columns(row["content"].as_py())
        first_row = row["first_row"].as_py()
        doc_ids = row["doc_ids"].values
        yield Block(
            first_row, doc_ids, is_training == 1, ids, lengths_to_offsets(lengths)
        )
