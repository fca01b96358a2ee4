"""A corpus stored as numbered shards, each an ordered list of Parquet files.

A manifest lists the files. Commits are atomic: data files are written before the new manifest, so
readers never see a partial write and a failure leaves the corpus unchanged. Files are never deleted.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from smeltery.functions import ColumnOrName
from smeltery.llm.storage import create_empty_folder
from smeltery.operators.skew import broadcast_if_small, hot_keys, is_hot
from smeltery.session import settings, create_small_dataframe
from smeltery.sources.files import HadoopFileSystem
from smeltery.sources.scratch import SHUFFLE_CLEANUP_CONF, materialized

# Per-row overhead in bytes, in addition to the text.
ROW_BYTES = 16

FILE_BYTES = 2**28

# Columns with these names are replaced or dropped on write.
RESERVED_COLUMNS = ("size", "shard", "slot", "_piece", "_file", "_row", "_metadata")


@dataclass(frozen=True)
class ShardFile:
    """A manifest entry: a file's shard, path relative to the corpus, row count and total row size."""

    shard: int
    name: str
    rows: int
    size: int


@dataclass(frozen=True)
class ShardedCorpus:
    """One version of the sharded corpus in ``folder``."""

    spark: SparkSession
    folder: str
    schema: StructType
    version: int = 0
    files: tuple[ShardFile, ...] = ()

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ShardedCorpus:
        """Open the latest version of the corpus."""
        fs = HadoopFileSystem(spark, folder)
        manifest_dir = f"{folder}/_manifests"
        latest = fs.last_name(manifest_dir)
        if latest is None:
            raise FileNotFoundError(f"{folder} holds no shards")
        manifest = json.loads(fs.read_text(f"{manifest_dir}/{latest}"))
        files = tuple(ShardFile(*file) for file in manifest["files"])
        schema = StructType.fromJson(manifest["schema"])
        return cls(spark, folder, schema, manifest["version"], files)

    def sizes(self) -> Counter[int]:
        """Return the total size in bytes of each non-empty shard."""
        sizes: Counter[int] = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def read(self) -> DataFrame:
        """Read all rows with their ``size``, ``shard`` and ``slot`` (contiguous from 0 per shard)."""
        file_offsets, row_counts = [], Counter()
        for file in self.files:
            file_offsets.append((file.name, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        offsets_df = create_small_dataframe(
            self.spark, file_offsets, "_file string, shard int, slot bigint"
        )
        rows = self.scan(self.files).join(
            broadcast_if_small(offsets_df, len(file_offsets)), "_file"
        )
        return rows.withColumn("slot", col("slot") + col("_row")).drop("_file", "_row")

    def scan(self, files: Sequence[ShardFile]) -> DataFrame:
        """Read ``files``, adding the file name as ``_file`` and the row index in it as ``_row``."""
        if not files:
            empty_df = self.spark.createDataFrame([], self.schema)
            return empty_df.withColumns(
                {"_file": lit(""), "_row": lit(0).cast("bigint")}
            )
        return self._scan_paths([f"{self.folder}/{file.name}" for file in files])

    def changed(
        self,
        retained_files: Sequence[ShardFile],
        rows: DataFrame,
        sort_cols: Sequence[ColumnOrName],
    ) -> ShardedCorpus:
        """Commit the next version, consisting of ``retained_files`` followed by ``rows``.

        ``rows`` must have ``shard`` and ``_piece`` columns. Each piece is written to its own files,
        sorted by ``sort_cols``. The write does not require a shuffle.
        """
        write_dir = f"write-{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        ordered = rows.sortWithinPartitions("shard", "_piece", *sort_cols).drop(
            "_file", "_row"
        )
        with settings(self.spark, SHUFFLE_CLEANUP_CONF):
            ordered.write.parquet(
                f"{self.folder}/{write_dir}", partitionBy=["shard", "_piece"]
            )

        by_file = self._scan_paths([f"{self.folder}/{write_dir}"]).groupBy("_file")
        written = []
        for file, count, size in by_file.agg(F.count("*"), F.sum("size")).collect():
            shard, piece = map(int, re.findall(r"=(\d+)/", file))
            written.append((shard, piece, file, count, size))
        files = [
            *retained_files,
            *(ShardFile(shard, *rest) for shard, _, *rest in sorted(written)),
        ]

        manifest = {
            "version": self.version + 1,
            "schema": self.schema.jsonValue(),
            "files": [astuple(file) for file in files],
        }
        HadoopFileSystem(self.spark, self.folder).create_text(
            f"{self.folder}/_manifests",
            f"{self.version + 1:06d}.json",
            json.dumps(manifest),
        )
        return ShardedCorpus(
            self.spark, self.folder, self.schema, self.version + 1, tuple(files)
        )

    def _scan_paths(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        relative_path = substring_index("_metadata.file_path", "/", -4)
        metadata_cols = {"_file": relative_path, "_row": col("_metadata.row_index")}
        return reader.parquet(*paths).withColumns(metadata_cols)


def write_shards(
    docs: DataFrame, folder: str, num_shards: int, file_bytes: int = FILE_BYTES
) -> ShardedCorpus:
    """Hash-partition documents by text into ``num_shards`` shards in a new or empty folder.

    A row's ``size`` is the UTF-8 byte length of its text (0 if null) plus ``ROW_BYTES``. Duplicate
    texts are stored adjacently in one file, unless they exceed a quarter of a file, in which case
    they are salted across files. Shard sizes are only roughly equal; use
    :func:`~smeltery.llm.resharding.reshard` to rebalance them.
    """
    folder = create_empty_folder(docs.sparkSession, folder)
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_BYTES
    sized_docs = docs.drop(*RESERVED_COLUMNS).withColumn("size", size)
    text_hash = xxhash64("text")
    groups = sized_docs.groupBy(text_hash.alias("hash")).agg(
        F.sum("size").alias("size")
    )
    with materialized(groups) as groups:
        total_bytes = groups.select(F.sum("size")).first()[0] or 0
        num_files = num_shards * max(
            math.ceil(total_bytes / num_shards / file_bytes), 1
        )
        # Safe to collect: there are fewer than four hot hashes per file.
        hot_hashes = [
            row.hash
            for row in groups.filter(
                col("size") > total_bytes / num_files / 4
            ).collect()
        ]

    # Salt hot ids by read position, the only thing that distinguishes fully duplicate rows.
    salt = when(
        is_hot(["doc_id"], hot_keys(docs, "doc_id")), monotonically_increasing_id()
    )
    salted_hash = xxhash64("text", "doc_id", salt)
    partition_hash = when(is_hot(["text"], hot_hashes), salted_hash).otherwise(
        text_hash
    )
    pieces = sized_docs.withColumn(
        "_piece", pmod(partition_hash, lit(num_files)).cast("int")
    )
    partitioned = pieces.repartitionById(num_files, "_piece")
    empty_corpus = ShardedCorpus(docs.sparkSession, folder, sized_docs.schema)
    sharded = partitioned.withColumn("shard", col("_piece") % num_shards)
    return empty_corpus.changed([], sharded, [text_hash, "doc_id"])
