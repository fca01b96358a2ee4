"""Packing tokenized documents into as few fixed-length sequences as possible.

Spark computes a histogram of piece lengths, which :mod:`~smeltery.llm.patterns` turns into packing
patterns with repeat counts. The n-th piece of each length is then assigned to the n-th slot of that
length in the patterns, so pieces from anywhere in the corpus can share a sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    isnull,
    struct,
    when,
)

from smeltery.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_binary_array,
)
from smeltery.llm.frames import (
    Batches,
    Columns,
    pack_passthrough_columns,
    map_batches,
    unique_row_id,
    rebatch_by_text_size,
    unpack_passthrough_columns,
)
from smeltery.llm.patterns import PackingPattern, plan_patterns
from smeltery.llm.tokenizing import TokenEncoder
from smeltery.operators import number_rows
from smeltery.sources.scratch import materialize


def split_into_pieces(
    docs: DataFrame, encoder: TokenEncoder, capacity: int
) -> DataFrame:
    """Tokenize documents, splitting only those longer than ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (little-endian uint32). Every piece of a document except the first has exactly
    ``capacity`` tokens. Null or empty text produces a single piece containing only the EOS token.
    """

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            token_ids, doc_offsets = encoder.encode(batch["text"])
            counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = offsets_to_row_indices(lengths_to_offsets(counts))
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            piece_offsets = np.r_[
                0,
                doc_offsets[doc_idx + 1] - capacity * (counts[doc_idx] - 1 - piece_idx),
            ]
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                "length": np.diff(piece_offsets),
                "token_ids": to_binary_array(token_ids, piece_offsets),
            }

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return map_batches(docs.select("doc_id", "text"), tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns
    are passed through. An invalid length raises ``ValueError``. Pieces of equal length are assigned
    in ``doc_id`` and ``piece`` order, and duplicate rows each get their own slot. Only the length
    histogram is collected to the driver.
    """
    sort_cols = ["length", "doc_id", "piece", "row_no"]
    stored = materialize(
        pieces.select(
            pack_passthrough_columns(pieces.columns), *sort_cols[:-1], unique_row_id()
        )
    )
    has_invalid_length = ~col("length").between(1, capacity) | isnull("length")
    histogram = np.zeros(capacity + 1, np.int64)
    by_length = stored.groupBy(when(has_invalid_length, 0).otherwise(col("length")))
    for length, count in by_length.count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )

    ranked = number_rows(stored.select(*sort_cols), sort_cols, "rank", first=0).select(
        "row_no", "rank"
    )
    packed = stored.join(
        _assign_sequence_positions(ranked, plan_patterns(histogram)), "row_no"
    )
    return unpack_passthrough_columns(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``token_ids``, ``doc_ids`` and ``lengths`` per ``sequence_id``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            expr("aggregate(parts.token_ids, X'', (a, b) -> a || b) AS token_ids"),
        )
    )


def _assign_sequence_positions(
    ranked: DataFrame, patterns: list[PackingPattern]
) -> DataFrame:
    """Map each ``row_no`` to a sequence and offset using its global ``rank`` by length."""
    runs, num_sequences = [], 0
    for pattern in patterns:
        offset = 0
        for length, num_pieces in pattern.runs:
            runs.append((length, num_sequences, offset, num_pieces, pattern.repeats))
            offset += length * num_pieces
        num_sequences += pattern.repeats
    run_table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    lengths, first_sequences, first_offsets, pieces_per_sequence, repeats = run_table.T
    first_ranks = lengths_to_offsets(pieces_per_sequence * repeats)

    def assign_positions(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rank = batch["rank"].to_numpy()
            run = first_ranks.searchsorted(rank, "right") - 1
            repeat, position = np.divmod(
                rank - first_ranks[run], pieces_per_sequence[run]
            )
            yield {
                "row_no": batch["row_no"],
                "sequence_id": first_sequences[run] + repeat,
                "offset": first_offsets[run] + position * lengths[run],
            }

    return map_batches(
        ranked, assign_positions, "sequence_id bigint, offset bigint", ["row_no"]
    )
