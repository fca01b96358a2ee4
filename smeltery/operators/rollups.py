"""Hierarchical rollups with exact distinct counts, shuffling the input rows only once."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    isnull,
    lag,
    row_number,
    spark_partition_id,
    when,
)

from smeltery.functions import total
from smeltery.operators.skew import is_hot


def distinct_rollup(
    df: DataFrame,
    hierarchy: Sequence[str],
    distinct_col: str,
    sum_cols: Sequence[str],
    hot_key_hashes: Collection[int] = (),
) -> DataFrame:
    """Return each ``hierarchy`` node with its ``depth``, ``distinct_count`` and ``sum_cols`` totals.

    The grand total has depth 0. The count covers the distinct non-null values of ``distinct_col``.
    Spark's built-in rollup would shuffle each value once per level. Here rows are shuffled by value
    once, and the first occurrence under each node is flagged, which makes the counts additive.
    Nulls and hot keys are salted by input partition, and only they go through ``count_distinct``.
    """
    is_salted = isnull(distinct_col) | is_hot([distinct_col], hot_key_hashes)
    salt = when(is_salted, spark_partition_id()).alias("_salt")
    window = Window.partitionBy(distinct_col, "_salt").orderBy(*hierarchy)
    first_flags = [row_number().over(window) == 1]
    for level in hierarchy:
        first_flags.append(
            first_flags[-1] | ~lag(level).over(window).eqNullSafe(col(level))
        )
    flag_cols = {
        f"_firsts_{depth}": is_first & ~is_salted
        for depth, is_first in enumerate(first_flags)
    }

    leaf_totals = (
        df.select(*hierarchy, distinct_col, *sum_cols, salt)
        .withColumns(flag_cols)
        .groupBy(*hierarchy, when(is_salted, col(distinct_col)).alias("_spread"))
        .agg(
            *(count_if(name).alias(name) for name in flag_cols),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    rollup_df = leaf_totals.rollup(*hierarchy).agg(
        (len(hierarchy) - bit_count(grouping_id())).alias("depth"),
        array(*map(F.sum, flag_cols)).alias("_firsts"),
        count_distinct("_spread").alias("_spread"),
        *(total(name).alias(name) for name in sum_cols),
    )
    distinct_count = expr("_firsts[depth] + _spread AS distinct_count")
    return rollup_df.select(*hierarchy, "depth", distinct_count, *sum_cols)
