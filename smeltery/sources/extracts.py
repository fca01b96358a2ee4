"""Readers for a source directory, which contains one Parquet file or directory per table.

* ``<feed>.parquet``: the full extract of a feed, with all columns as strings.
* ``<delta>.parquet``: rows delivered after the extract, with delivery metadata columns.
* ``feed_lines.parquet``: an archive of delivered CSV files, one row per raw line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.sources.feeds import Feed, Layer

DELIVERY_SCHEMA = "change_id bigint, batch_no int, received_at timestamp_ntz"
LINE_ARCHIVE = "feed_lines"
LINE_SCHEMA = "feed string, file_name string, line_no bigint, raw_line string"

# Process a backlog in micro-batches of this size, so a restart reprocesses at most one batch.
MICRO_BATCH_BYTES = 256 * 2**30


def read_extracts(spark: SparkSession, source_dir: str) -> Layer:
    """Read the six full extracts as a bronze layer."""
    return Layer(lambda feed: _read(spark, source_dir, feed.name, feed.bronze_schema))


def read_extracts_with_deltas(spark: SparkSession, source_dir: str) -> Layer:
    """Return a bronze layer that unions each full extract with its delta, if it has one."""
    extracts = read_extracts(spark, source_dir)

    def union_with_delta(feed: Feed) -> DataFrame:
        if feed.delta is None:
            return extracts[feed]
        return extracts[feed].union(
            read_delta(spark, source_dir, feed).select(*feed.columns)
        )

    return Layer(union_with_delta)


def read_delta(
    spark: SparkSession, source_dir: str, feed: Feed, *, stream: bool = False
) -> DataFrame:
    """Read a CRM feed's incremental changes as a batch or streaming DataFrame."""
    return _read(
        spark,
        source_dir,
        feed.delta,
        f"{DELIVERY_SCHEMA}, {feed.bronze_schema}",
        stream,
    )


def read_line_archive(
    spark: SparkSession, source_dir: str, *, stream: bool = False
) -> DataFrame:
    """Read the archived CSV lines, with ``is_header`` marking the first line of each file."""
    lines = _read(spark, source_dir, LINE_ARCHIVE, LINE_SCHEMA, stream)
    return lines.selectExpr("*", "line_no = 1 AS is_header")


def _read(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    schema: str,
    stream: bool = False,
) -> DataFrame:
    if stream:
        reader = spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", MICRO_BATCH_BYTES
        )
        # File streams require a directory or a glob. A single-name glob also matches a plain file.
        return reader.parquet(f"{source_dir}/{{{table_name}}}.parquet")
    return spark.read.schema(schema).parquet(f"{source_dir}/{table_name}.parquet")
