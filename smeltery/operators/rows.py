"""Operators that filter, deduplicate, replicate, union and unpivot rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from smeltery.functions import ColumnOrName, as_column

COPIES_PER_CHUNK = 100_000


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number in ``rank_col``.

    For a ``limit`` up to 1,000, Spark applies a window group limit before the shuffle, so even a
    hot key shuffles only ``limit`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order_by`` order. See :func:`top_per_key`."""
    return top_per_key(df, key_cols, order_by, 1, "_rank").drop("_rank")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter by ``condition`` without predicate pushdown, so expensive columns are computed once.

    Spark pushes a filter below a projection by inlining the projected expressions. For rules built
    on parsed columns, that means dozens of parses per row. A no-op dependency on the partition ID
    blocks this optimization. Upstream filters are still pushed down.
    """
    predicate = condition | (spark_partition_id() < 0)
    return df.withColumn("_passes", predicate).filter("_passes").drop("_passes")


def deduplicate_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return the distinct rows, with the number of occurrences of each in ``count_col``."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def repeat_rows(
    df: DataFrame,
    num_copies: ColumnOrName,
    partition_cols: Sequence[str],
    chunk: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Replicate each row ``num_copies`` times, numbering the copies from 1 in ``copy_no``.

    Large counts are split into chunks, which are repartitioned by ``partition_cols`` and their
    start offset before being exploded, so no single task has to produce all copies of a row.
    """
    num_copies = as_column(num_copies).cast("bigint")
    first_copy = col("_first_copy")
    chunk_starts = sequence(lit(1), num_copies, lit(chunk))
    return (
        df.filter(num_copies > 0)
        .withColumn("_first_copy", explode(chunk_starts))
        .repartition(*partition_cols, first_copy)
        .withColumn(
            "copy_no",
            explode(sequence(first_copy, least(first_copy + chunk - 1, num_copies))),
        )
        .drop("_first_copy")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def with_source_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify the source of the rows."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def cells(df: DataFrame, columns: Sequence[str], value_col: str) -> DataFrame:
    """Unpivot ``columns`` into one row per cell, with ``column_name`` and ``value_col`` columns."""
    return df.unpivot([], list(columns), "column_name", value_col)
