"""Test that token files and packed sequences contain exactly the IDs the tokenizer produces."""

from __future__ import annotations

import json
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PySparkException

from smeltery.llm import queries, token_files
from smeltery.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from smeltery.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from smeltery.llm.token_files import MANIFEST, read_token_files, write_token_files
from smeltery.llm.tokenizing import TokenEncoder
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    reference_token_ids,
    generate_text,
    table,
)
from tests.support import (
    assert_same_rows,
    generated_source_dir,
    with_task_failures,
    collect_tuples,
)

ROWS = [
    *((7 * n % 200 - 50, generate_text(n, n % 60)) for n in range(200)),
    *edge_case_rows(2**40),
]


def ids_in(content):
    return tuple(np.frombuffer(content, "<u4").tolist())


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def expected_documents(tokenizer, rows):
    all_ids = reference_token_ids(tokenizer, (text for _, text in rows))
    return [(doc_id, tuple(ids)) for (doc_id, _), ids in zip(rows, all_ids)]


def test_token_files_round_trip_in_order_despite_task_failures(
    as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "_BLOCK_TEXT_BYTES", 2_000)
    output_dir = tmp_path / "with space"
    docs_df = with_task_failures(make_documents(as_if_large, ROWS).drop("a.b"))
    write_token_files(
        docs_df, TokenEncoder.from_file(WORD_TOKENIZER, 2), str(output_dir)
    )
    stored_rows = collect_tuples(
        read_token_files(as_if_large, str(output_dir)).orderBy("start")
    )
    doc_ids, starts, lengths, contents = zip(*stored_rows)

    expected = expected_documents(WORD_TOKENIZER, ROWS)
    assert Counter(zip(doc_ids, map(ids_in, contents))) == Counter(expected)
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))

    counts = Counter(token for _, ids in expected for token in ids)
    ids_by_rank = sorted(counts, key=lambda token: (-counts[token], token))
    assert json.loads((output_dir / MANIFEST).read_text())["ids_by_rank"] == ids_by_rank
    files = list(output_dir.glob("*.svb"))
    assert (
        len(files) > 1
        and sum(file.stat().st_size for file in files) < 1.4 * counts.total()
    )


def test_token_files_raise_on_overwrite_and_truncation(spark, tmp_path):
    docs_df = make_documents(spark, ROWS[:9])
    encoder = TokenEncoder.from_file(WORD_TOKENIZER, 2)
    write_token_files(docs_df, encoder, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, encoder, str(tmp_path))
    # Simulate corruption by truncating a file.
    file = next(tmp_path.glob("*.svb"))
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PySparkException, match="ends early"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_tokens_or_sequences(spark, tmp_path):
    empty_df = make_documents(spark, [])
    encoder = TokenEncoder.from_file(BYTE_TOKENIZER, 2)
    write_token_files(empty_df, encoder, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert (
        assemble_sequences(
            pack_pieces(split_into_pieces(empty_df, encoder, 64), 64)
        ).count()
        == 0
    )


def expected_pieces(documents, capacity):
    for doc_id, ids in documents:
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, end in enumerate(ends):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, ids[start:end]


def test_packed_sequences_contain_each_piece_once_without_gaps(as_if_large):
    encoder = TokenEncoder.from_file(BYTE_TOKENIZER, 2)
    packed_df = pack_pieces(
        with_task_failures(
            split_into_pieces(make_documents(as_if_large, ROWS), encoder, 64)
        ),
        64,
    )
    rows = collect_tuples(packed_df.orderBy("sequence_id", "offset"))
    expected = list(expected_pieces(expected_documents(BYTE_TOKENIZER, ROWS), 64))
    assert Counter((*row[:4], ids_in(row[4])) for row in rows) == Counter(expected)

    sequences = {}
    for *_, content, sequence_id, offset in rows:
        assert 4 * offset == len(sequences.get(sequence_id, b""))
        sequences[sequence_id] = sequences.get(sequence_id, b"") + content
    assert list(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= sum(piece[3] for piece in expected) / 64 + 4
    assembled_df = assemble_sequences(packed_df).select("sequence_id", "token_ids")
    assert_same_rows(assembled_df, sequences.items())


def test_packing_equal_length_pieces_fills_sequences_and_preserves_columns(spark):
    pieces_df = table(
        spark, [(1, 0, 3)] * 300, "doc_id bigint, piece int, length bigint"
    )
    packed_df = pack_pieces(pieces_df.withColumn("offset", pieces_df.piece), 10)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    expected = [
        (sequence_id, offset) for sequence_id in range(100) for offset in (0, 3, 6)
    ]
    assert_same_rows(packed_df.select("sequence_id", "offset"), expected)


def test_packing_rejects_invalid_piece_lengths(spark):
    rows = [(1, 0, length) for length in (None, 0, 5, 11)]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, rows, "doc_id bigint, piece int, length bigint"), 10)


def test_generated_document_checksums_match_reference(spark):
    source_dir = generated_source_dir("sf0.001")
    rows = sorted(
        collect_tuples(
            queries.read_table(spark, source_dir, "documents").select("doc_id", "text")
        )
    )
    documents = expected_documents(WORD_TOKENIZER, rows)
    starts = accumulate((len(ids) for _, ids in documents), initial=0)
    expected_index = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(documents, starts)
    ]
    assert_same_rows(queries.token_file_index(spark, source_dir), expected_index)

    pieces = expected_pieces(expected_documents(BYTE_TOKENIZER, rows), 1024)
    packed_df = queries.packed_pieces(spark, source_dir).drop("sequence_id", "offset")
    assert_same_rows(packed_df, [(*piece, checksum(ids)) for *piece, ids in pieces])
