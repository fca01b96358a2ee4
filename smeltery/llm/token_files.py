"""Read and write a corpus as binary files of token ids, sorted by ascending ``doc_id``.

Token ids are replaced by their frequency rank in the corpus, so the 256 most frequent take one
byte. Ranks use a byte-aligned variable-length encoding with separate control bytes.

The folder contains ``manifest.json``, which is written last. It maps ranks to token ids and lists
the files in order with their token counts. Each file is a sequence of little-endian blocks::

    "SVB1", then the number of documents, control bytes and data bytes as three uint32
    one array each of doc_id (int64), its null flag (uint8) and token count (uint32)
    the control bytes
    the data bytes
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    inline,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from smeltery.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    to_single_row_list_array,
)
from smeltery.llm.codecs import decode_vbyte, encode_vbyte, pack_columns, unpack_columns
from smeltery.llm.frames import Batches, Columns, map_batches, rebatch_by_text_size
from smeltery.llm.storage import create_empty_folder, open_input_file, written_whole
from smeltery.llm.tokenizing import ID_TYPE, TokenEncoder
from smeltery.session import shuffle_partitions, create_small_dataframe
from smeltery.sources.files import HadoopFileSystem
from smeltery.sources.scratch import workspace

MANIFEST = "manifest.json"

_MAGIC = b"SVB1"
_BLOCK_HEADER = struct.Struct("<4s3I")
_BLOCK_TEXT_BYTES = 2**22


def write_token_files(docs: DataFrame, encoder: TokenEncoder, path: str) -> None:
    """Tokenize every document once, and write the files to the new or empty folder ``path``.

    A null or empty text is encoded as just the end-of-document id. Null ``doc_id`` values sort
    first. Documents with duplicate ids are all written, ordered by text hash. Frequency ties are
    broken by ascending token id. Only per-token and per-file counts are collected to the driver.
    """
    spark = docs.sparkSession
    folder = create_empty_folder(spark, path)
    with workspace(spark) as materialize:
        blocks = materialize(_tokenize_to_blocks(_sort_documents(docs), encoder))
        counts = blocks.select(inline(arrays_zip("token", "occurrences")))
        totals = counts.groupBy("token").sum("occurrences").collect()
        ids_by_rank = [
            token for token, _ in sorted(totals, key=lambda row: (-row[1], row[0]))
        ]
        files = sorted(_write_block_files(blocks, ids_by_rank, folder).collect())
    manifest = {"ids_by_rank": ids_by_rank, "files": [file.asDict() for file in files]}
    HadoopFileSystem(spark, folder).create_text(folder, MANIFEST, json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of token files into a DataFrame with one row per document.

    Returns ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and ``token_ids``,
    which are little-endian unsigned 32-bit integers and include the end-of-document id.
    """
    filesystem = HadoopFileSystem(spark, path)
    folder = filesystem.qualified(path)
    manifest = json.loads(filesystem.read_text(f"{path}/{MANIFEST}"))
    ids_by_rank = np.array(manifest["ids_by_rank"], ID_TYPE)
    files = manifest["files"]

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            start = file["start"]
            with open_input_file(folder, file["name"]) as stream:
                while start < file["start"] + file["n_tokens"]:
                    doc_ids, ranks, offsets = _read_block(stream)
                    yield {
                        "doc_id": doc_ids,
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_binary_array(ids_by_rank[ranks], offsets),
                    }
                    start += len(ranks)

    starts = accumulate((file["n_tokens"] for file in files), initial=0)
    rows = [
        (file["name"], file["n_tokens"], start) for file, start in zip(files, starts)
    ]
    files_df = create_small_dataframe(
        spark, rows, "name string, n_tokens bigint, start bigint"
    )
    n_partitions = max(min(len(files), shuffle_partitions(spark)), 1)
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return map_batches(files_df.repartition(n_partitions), read_partition, schema)


def _sort_documents(docs: DataFrame) -> DataFrame:
    # The input partition id is the last range key, so duplicate rows can span multiple partitions.
    keyed = docs.select(
        "doc_id",
        "text",
        xxhash64("text").alias("hash"),
        spark_partition_id().alias("origin"),
    )
    partitioned = keyed.repartitionByRange("doc_id", "hash", "origin")
    return partitioned.sortWithinPartitions("doc_id", "hash").select("doc_id", "text")


def _tokenize_to_blocks(docs: DataFrame, encoder: TokenEncoder) -> DataFrame:
    """Tokenize documents into one row per block. ``block_no`` is consecutive within a partition."""

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, _BLOCK_TEXT_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            counts = np.bincount(ids)
            yield {
                "doc_ids": to_single_row_list_array(batch["doc_id"]),
                "content": [pack_columns([np.diff(offsets), ids])],
                "token": to_single_row_list_array(np.flatnonzero(counts)),
                "occurrences": to_single_row_list_array(counts[counts > 0]),
            }

    schema = "doc_ids array<bigint>, content binary, token array<bigint>, occurrences array<bigint>"
    blocks = map_batches(docs, tokenize_partition, schema)
    return blocks.withColumn("block_no", monotonically_increasing_id())


def _write_block_files(
    blocks: DataFrame, ids_by_rank: list[int], folder: str
) -> DataFrame:
    """Write one file per run of consecutive blocks. File names sort in block order."""
    rank_by_id = np.zeros(max(ids_by_rank, default=0) + 1, ID_TYPE)
    rank_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = enumerate(
            block for batch in batches for block in batch.to_struct_array()
        )
        blocks_written = 0
        for block_offset, group in groupby(
            rows, lambda row: row[1]["block_no"].as_py() - row[0]
        ):
            name = f"tokens-{block_offset + blocks_written:016x}.svb"
            n_tokens = 0
            with written_whole(folder, name) as stream:
                for _, block in group:
                    lengths, ids = unpack_columns(block["content"].as_py())
                    _write_block(
                        stream, block["doc_ids"].values, lengths, rank_by_id[ids]
                    )
                    blocks_written, n_tokens = blocks_written + 1, n_tokens + len(ids)
            yield {"name": [name], "n_tokens": [n_tokens]}

    content = blocks.select("block_no", "doc_ids", "content")
    return map_batches(content, write_partition, "name string, n_tokens bigint")


def _write_block(
    stream: pa.NativeFile, doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray
) -> None:
    control, data = encode_vbyte(ranks)
    stream.write(_BLOCK_HEADER.pack(_MAGIC, len(doc_ids), len(control), len(data)))
    stream.write(doc_ids.fill_null(0).to_numpy().astype("<i8"))
    stream.write(doc_ids.is_null().cast(pa.uint8()).to_numpy())
    for array in (lengths.astype("<u4"), control, data):
        stream.write(array)


def _read_block(stream: pa.NativeFile) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Read the next block and return its document ids, token ranks and per-document offsets."""

    def read_array(dtype: str, count: int) -> np.ndarray:
        size = count * np.dtype(dtype).itemsize
        buffer = stream.read_buffer(size)
        if len(buffer) < size:
            raise ValueError("A token file ends early")
        return np.frombuffer(buffer, dtype)

    header = read_array("u1", _BLOCK_HEADER.size)
    magic, n_docs, control_size, data_size = _BLOCK_HEADER.unpack(header)
    if magic != _MAGIC:
        raise ValueError("A token file is damaged or of another format")
    doc_ids = pa.array(read_array("<i8", n_docs).copy(), mask=read_array("?", n_docs))
    offsets = lengths_to_offsets(read_array("<u4", n_docs))
    ranks = decode_vbyte(
        read_array("u1", control_size), read_array("u1", data_size), offsets[-1]
    )
    return doc_ids, ranks, offsets
