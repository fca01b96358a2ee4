"""Consecutive, globally ordered row numbers without shuffling all rows to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from smeltery.functions import ColumnOrName
from smeltery.operators.joins import lookup
from smeltery.sources.scratch import materialize

# monotonically_increasing_id stores the position within a partition in its lower 33 bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, first: int = 1
) -> DataFrame:
    """Prepend the bigint row number ``output_col``, starting at ``first`` in ``order_by`` order.

    Rows are range partitioned, sorted and materialized to the shared scratch directory, so a task
    retry cannot change their numbers. Only the partition sizes are collected to the driver. Tied
    rows get consecutive numbers and may span multiple partitions.
    """
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn("_position", monotonically_increasing_id() % 2**_POSITION_BITS)
    )
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=first)
    )
    row_number = expr(f"array({offsets})[_range] + _position").alias(output_col)
    return sorted_df.select(row_number, "*").drop("_range", "_position")


def rank_descending(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, the SQL ``RANK`` by descending ``score_col``, which must not be null."""
    numbered_df = number_rows(df, [desc(score_col)], "_row_no")
    ranks = numbered_df.groupBy(score_col).agg(F.min("_row_no").alias(output_col))
    return lookup(numbered_df.drop("_row_no"), ranks, [score_col], hot_in=numbered_df)
