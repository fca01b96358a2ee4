"""Read and write deliveries (directories of CSV files) as raw text lines.

Spark's CSV reader is not used because it treats the first non-blank line as the header and silently
drops tab-only lines, whereas ingestion must account for every line.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from smeltery.operators.rows import with_source_labels, union_all
from smeltery.sources.extracts import MICRO_BATCH_BYTES, read_line_archive
from smeltery.sources.feeds import FEEDS, Feed
from smeltery.sources.files import HadoopFileSystem
from smeltery.sources.scratch import scratch_path

logger = logging.getLogger(__name__)

LINES_PER_PART = 2_000_000

# Matches the .csv extension, optionally followed by a compression suffix that Spark supports.
_CSV_EXTENSION_GLOB = ".[cC][sS][vV]{,.gz,.bz2,.zst,.deflate,.lz4,.snappy}"


def read_delivery(spark: SparkSession, delivery_dir: str, feed: Feed) -> DataFrame:
    """Read one feed's files as lines with columns ``feed, file_name, raw_line, is_header``.

    For example, a file belongs to ``erp_loc_a101`` if it is under ``feed=erp_loc_a101``, starts
    with ``erp_loc_a101``, or starts with ``loc_a101`` in a directory whose name ends in ``erp``.
    Files matched by prefix must end in ``.csv``, with an optional compression suffix. Others, such
    as backups, are logged and skipped. Raises ``FileNotFoundError`` if no file or directory
    matches, so a missing file never empties a table.
    """
    fs = HadoopFileSystem(spark, delivery_dir)
    prefix_glob = f"{delivery_dir}/{_file_prefix_glob(feed)}"
    paths = fs.matching(f"{delivery_dir}/feed={feed.name}") + fs.matching(
        prefix_glob + _CSV_EXTENSION_GLOB
    )
    for skipped_path in sorted(set(fs.matching(prefix_glob)).difference(paths)):
        logger.warning(
            "%s is named like a file of %s, but is no CSV file", skipped_path, feed.name
        )
    if not paths:
        raise FileNotFoundError(
            f"{delivery_dir} holds no files of the feed {feed.name}"
        )
    return _to_feed_lines(spark.read.text(paths, lineSep="\n"), feed)


def read_delivery_stream(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Stream the lines of all feeds as files arrive, matching files to feeds by name.

    A file must be fully written before it appears in ``delivery_dir``.
    """

    def read_feed_stream(feed: Feed) -> DataFrame:
        reader = spark.readStream.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        pattern = f"{delivery_dir}/{_file_prefix_glob(feed)}{_CSV_EXTENSION_GLOB}"
        return _to_feed_lines(reader.text(pattern, lineSep="\n"), feed)

    return union_all(map(read_feed_stream, FEEDS))


def write_delivery(
    lines: DataFrame, delivery_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived lines to a new ``delivery_dir``, partitioned by feed, file and part.

    Large files are split into parts for parallelism. Readers skip the first line of every part, so
    a part without a header starts with an empty placeholder line.
    """
    partition_cols = ["feed", "file_name", "part"]
    known_feed_lines = lines.filter(col("feed").isin([feed.name for feed in FEEDS]))
    lines_with_part = known_feed_lines.selectExpr(
        "*", f"line_no DIV {lines_per_part} AS part"
    )
    header_lines = lines_with_part.groupBy(*partition_cols).agg(
        expr("1L AS line_no"), expr("max(IF(is_header, raw_line, '')) AS raw_line")
    )
    data_lines = lines_with_part.filter("NOT is_header").select(
        *partition_cols, "line_no", "raw_line"
    )
    (
        header_lines.union(data_lines)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .text(delivery_dir, lineSep="\n")
    )
    fs = HadoopFileSystem(lines.sparkSession, delivery_dir)
    for feed in FEEDS:
        fs.make_folder(f"{delivery_dir}/feed={feed.name}")


def unpack_archive(spark: SparkSession, source_dir: str) -> str:
    """Write the line archive in ``source_dir`` as a scratch delivery and return its path."""
    delivery_dir = scratch_path(spark, "delivery")
    write_delivery(read_line_archive(spark, source_dir), delivery_dir)
    return delivery_dir


def _file_prefix_glob(feed: Feed) -> str:
    """Build a glob that matches the feed's files by name prefix."""
    system, entity = feed.name.split("_", 1)
    return f"{{{_case_insensitive_glob(feed.name)},*{system}/{_case_insensitive_glob(entity)}}}*"


def _to_feed_lines(text_df: DataFrame, feed: Feed) -> DataFrame:
    file_name_col = (
        "file_name" if "file_name" in text_df.columns else "_metadata.file_name"
    )
    lines = text_df.select(
        col(file_name_col).cast("string").alias("file_name"),
        col("value").alias("raw_line"),
        _is_first_line().alias("is_header"),
    )
    return with_source_labels(lines, feed=feed.name)


def _is_first_line() -> Column:
    """Flag the first line of each file during the file scan.

    A task reads its splits sequentially, so the header is the first line of the split at offset 0.
    A window function would give the same result but shuffle the whole delivery. Only one split ID
    per line is sent to the Python worker, never the text.
    """

    @arrow_udf("boolean")
    def is_split_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_split_id = None
        for split_ids in (batch.to_numpy() for batch in batches):
            yield pa.array(
                np.r_[split_ids[0] != prev_split_id, split_ids[1:] != split_ids[:-1]]
            )
            prev_split_id = split_ids[-1]

    split_offset = col("_metadata.file_block_start")
    split_id = xxhash64("_metadata.file_path", split_offset)
    return is_split_start.asNondeterministic()(split_id) & (split_offset == 0)


def _case_insensitive_glob(name: str) -> str:
    return "".join(
        f"[{char}{char.upper()}]" if char.isalpha() else char for char in name
    )
