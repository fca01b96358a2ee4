"""Derive validity intervals from start dates and perform point-in-time joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    isnull,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from smeltery.operators.joins import lookup
from smeltery.operators.skew import hot_keys
from smeltery.sources.scratch import materialize

# Up to this many versions per key, comparing a row with each is cheaper than sorting the rows.
SHORT_HISTORY = 64


def close_intervals(
    df: DataFrame, key: str, start_col: str, end_col: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Set ``end_col`` to the day before the key's next row starts, or null for its last row.

    Rows are ordered by ``start_col``, then ``tie_breakers``, nulls first. Null keys form one group.

    Uses a single window per key, unless that would sort a hot key in one task. In that case, rows
    followed by another with the same start date are closed first, since their end date is already
    known: within each input partition, then across partitions. This leaves one row per key and
    calendar day for the final window.
    """

    def get_next_value(column: Column, *partition_cols: str) -> Column:
        return lead(column).over(
            Window.partitionBy(key, *partition_cols).orderBy(start_col, *tie_breakers)
        )

    if not hot_keys(df, key):
        return df.withColumn(end_col, date_sub(get_next_value(col(start_col)), 1))

    source_partition = col("_origin")
    resolved_partition = col("_settled_in")
    df = df.withColumns({"_origin": spark_partition_id(), "_settled_in": lit(None)})
    for partition_col in ("_origin", "_settled_in"):
        has_next = get_next_value(lit(True), start_col, partition_col)
        df = df.withColumn(
            "_settled_in",
            when(has_next, source_partition).otherwise(resolved_partition),
        )
    next_start = when(
        resolved_partition.isNull(), get_next_value(col(start_col), "_settled_in")
    )
    end_date = date_sub(next_start.otherwise(col(start_col)), 1)
    return df.withColumn(end_col, end_date).drop("_origin", "_settled_in")


def current_only(versions: DataFrame, end_col: str) -> DataFrame:
    """Return the versions with a null ``end_col``, and drop that column."""
    return versions.filter(isnull(end_col)).drop(end_col)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    short_history_limit: int = SHORT_HISTORY,
) -> DataFrame:
    """Add the key's latest ``version`` starting on or before each row's date, or null if none.

    ``versions`` has the columns ``key``, ``date_col`` (the start date) and ``version``. If several
    versions start on the same date, the greatest is used. No rows are dropped or duplicated.

    If all histories are short, this is a single range join on the key and validity interval.
    Otherwise each distinct key and date is resolved first, to avoid a Cartesian product for keys
    with many rows and many versions. In both cases a window holds at most two rows per date.
    """
    date_window = Window.partitionBy(key).orderBy(date_col)
    valid_versions = versions.dropna(subset=[key, date_col])
    daily_versions = valid_versions.groupBy(key, date_col).agg(
        F.max("version").alias("version")
    )
    window_cols = {
        "_until": lead(date_col).over(date_window),
        "_version_no": row_number().over(date_window),
    }
    intervals = materialize(daily_versions.withColumns(window_cols))

    if intervals.filter(col("_version_no") > short_history_limit).isEmpty():
        intervals = intervals.withColumnRenamed(date_col, "_since").drop("_version_no")
        as_of_date = col(date_col)
        in_interval = (as_of_date >= col("_since")) & (
            isnull("_until") | (as_of_date < col("_until"))
        )
        joined = lookup(df, intervals, [key], condition=in_interval, hot_in=df)
        return joined.drop("_since", "_until")

    lookup_dates = (
        df.select(key, date_col).dropna().distinct().withColumn("_is_point", lit(True))
    )
    timeline = lookup_dates.unionByName(intervals, allowMissingColumns=True)
    forward_filled = timeline.withColumn(
        "version", last("version", ignorenulls=True).over(date_window)
    )
    resolved = (
        forward_filled.filter("_is_point").select(key, date_col, "version").dropna()
    )
    return lookup(df, resolved, [key, date_col], hot_in=df)
