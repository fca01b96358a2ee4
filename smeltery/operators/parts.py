"""Bucketed lookups that avoid shuffling a large materialized table.

A regular join shuffles every column, once for each lookup table. When the table is stored in parts,
only each part's distinct keys are shuffled, and the matches are shuffled back to that part. A part
is a Spark bucket, filled in input order without a shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    struct,
)

from smeltery.operators.joins import lookup
from smeltery.operators.skew import can_broadcast, estimate_task_count
from smeltery.sources.scratch import COMPACT_PARQUET_OPTIONS

PART = "_part"

# Leave headroom, because a part is sorted together with its lookup matches.
_GROWTH_FACTOR = 1.5

# A task with more rows than this writes to several parts, spaced _STRIDE apart.
_RUN_ROWS = 2**20
_STRIDE = 100_003

# Candidate labels per bucket: enough that almost every bucket has a label that hashes to it.
_LABEL_CANDIDATES = 20


def in_parts(df: DataFrame) -> DataFrame:
    """Add the ``PART`` column for :func:`write_parts`. The part count scales with input size."""
    num_parts = estimate_task_count(df, _GROWTH_FACTOR)
    # Consecutive labels would cause hash collisions and skew the bucket sizes.
    candidate_labels = df.sparkSession.range(num_parts * _LABEL_CANDIDATES)
    bucket_labels = candidate_labels.groupBy(pmod(F.hash("id"), lit(num_parts))).agg(
        F.min("id")
    )
    labels = [f"{label}L" for _, label in bucket_labels.collect()]
    chunk_index = f"monotonically_increasing_id() % {2**33} DIV {_RUN_ROWS}"
    label_index = (
        f"(spark_partition_id() + ({chunk_index}) * {_STRIDE}) % {len(labels)}"
    )
    label = expr(f"array({', '.join(labels)})[{label_index}]")
    return df.select("*", label.alias(PART, metadata={"count": num_parts}))


def part_count(df: DataFrame) -> int:
    """Return the number of parts set by :func:`in_parts`, or 0 if none were assigned."""
    return df.schema[PART].metadata.get("count", 0) if PART in df.columns else 0


def write_parts(df: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`in_parts` to a new directory and return it bucketed.

    Spark only supports bucketing for tables, so one is temporarily created in the current database.
    """
    spark = df.sparkSession
    table_name = (
        f"`{spark.catalog.currentDatabase()}`.smeltery_parts_{uuid.uuid4().hex}"
    )
    writer = df.write.options(**COMPACT_PARQUET_OPTIONS).bucketBy(part_count(df), PART)
    writer.saveAsTable(table_name, format="parquet", path=path)
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def lookup_by_part(
    bucketed_df: DataFrame, join_specs: Sequence[tuple[DataFrame, str, str]]
) -> DataFrame:
    """Left join the output of :func:`write_parts` to each ``(table, key, table_key)`` given.

    The lookup tables' key columns are dropped. A hot key is shuffled only once per part, so it
    needs no salting.
    """
    num_parts = part_count(bucketed_df)
    # A union preserves bucketing only if the bucket column is not qualified by a table name.
    df = bucketed_df = bucketed_df.withColumnRenamed(PART, "_home")
    for table, key, table_key in join_specs:
        if can_broadcast(table):
            df = lookup(df, table, {key: table_key}).drop(table_key)
            continue
        distinct_keys = (
            bucketed_df.select("_home", key).filter(isnotnull(key)).distinct()
        )
        joined = lookup(distinct_keys, table, {key: table_key}, tasks=num_parts)
        match = struct(*table.drop(table_key).columns).alias("_match")
        matches_by_part = joined.repartition(num_parts, "_home").select(
            "_home", key, match
        )
        # A join would shuffle both sides on both columns, whereas a window reuses the bucketing.
        matches = collect_list("_match").over(Window.partitionBy(key, "_home"))
        df = (
            df.unionByName(matches_by_part, allowMissingColumns=True)
            .withColumn("_matches", matches)
            .filter("_match IS NULL")
            .select(*df.columns, inline_outer("_matches"))
        )
    return df.drop("_home")
