"""Table size estimation, broadcast checks and key skew detection.

Keys are reported as hashes. They only affect how work is distributed across tasks, never results.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, desc, lit, posexplode, xxhash64

from smeltery.functions import ColumnOrName, any_null
from smeltery.session import shuffle_partitions

HOT_KEY_FRACTION = 0.002
_MAX_HOT_KEYS = int(1 / HOT_KEY_FRACTION)

MAX_BROADCAST_KEYS = 1_000_000

# Skip skew detection for key columns up to this estimated size, as they cannot overload a task.
MIN_BYTES_SETTING = "spark.smeltery.skew.minBytes"
DEFAULT_MIN_BYTES = 2**18

# With at least this many rows for a key, join fan-out may overload a task even for a small table.
MIN_COPIES_SETTING = "spark.smeltery.skew.minCopies"
DEFAULT_MIN_COPIES = 100

# About 100,000 keys of a compressed Parquet table.
_SAMPLE_BYTES = 2**17

# Approximate ratio of in-memory size, when sorting or hashing, to size in Parquet.
_EXPANSION_FACTOR = 16
_MAX_TASKS = 100_000

# Spark reports at least this many bytes for a table of unknown size.
_UNKNOWN_BYTES = 2**62


def can_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is within the session's broadcast join threshold. Reads no data."""
    return (
        _estimated_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_task_count(rows: DataFrame, growth: float = 1) -> int:
    """Estimate the tasks needed to sort or group ``growth`` times the input size without spilling.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions.
    This estimate instead targets about ``spark.sql.files.maxPartitionBytes`` in memory per task,
    regardless of input size. Reads no data.
    """
    spark = rows.sparkSession
    size_bytes = max_input_bytes(rows)
    if size_bytes >= _UNKNOWN_BYTES:
        return shuffle_partitions(spark)
    required_tasks = math.ceil(
        size_bytes * growth * _EXPANSION_FACTOR / spark._jconf.filesMaxPartitionBytes()
    )
    min_tasks = min(
        shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    return max(min_tasks, min(required_tasks, _MAX_TASKS))


def broadcast_if_small(keys: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most ``MAX_BROADCAST_KEYS`` rows.

    Use this where a shuffle would move far more data than the keys, such as large text columns.
    """
    is_small = (keys.count() if count is None else count) <= MAX_BROADCAST_KEYS
    return broadcast(keys) if is_small else keys


def hot_keys(rows: DataFrame, *key: ColumnOrName) -> list[int]:
    """Return hashes of the keys (at most 500) with at least ``HOT_KEY_FRACTION`` of sampled rows.

    This evaluates the key columns once, so ``rows`` should be cheap to read.
    """
    return hot_keys_per_column(rows, key)[0]


def hot_keys_per_column(
    rows: DataFrame, *keys: Sequence[ColumnOrName]
) -> list[list[int]]:
    """Return the :func:`hot_keys` for each of ``keys`` in a single pass over the table."""
    hashes = rows.select(
        *(xxhash64(*key).alias(f"hash_{n}") for n, key in enumerate(keys))
    )
    # Spark estimates a join's size as the product of its inputs, which would make the sample empty.
    size_bytes = min(_estimated_bytes(hashes), max_input_bytes(hashes))
    if size_bytes <= int(
        rows.sparkSession.conf.get(MIN_BYTES_SETTING, str(DEFAULT_MIN_BYTES))
    ):
        return [[] for _ in keys]
    sample = hashes.sample(min(_SAMPLE_BYTES / size_bytes, 1.0), seed=0)
    # Append a null sentinel to each row, so that its count gives the sample size.
    counts = (
        sample.select(posexplode(array("*", lit(None)))).groupBy("pos", "col").count()
    )
    top_counts = counts.orderBy(desc("count")).take(len(keys) * _MAX_HOT_KEYS + 1)
    threshold = max(HOT_KEY_FRACTION * top_counts[0]["count"], 2) if top_counts else 0
    return [
        [
            key_hash
            for key_index, key_hash, count in top_counts
            if key_index == n and count >= threshold
        ]
        for n in range(len(keys))
    ]


def high_fanout_keys(table: DataFrame, *key: ColumnOrName) -> list[int]:
    """Return hashes of up to 500 non-null keys with the highest join fan-out, by exact count."""
    threshold = int(
        table.sparkSession.conf.get(MIN_COPIES_SETTING, str(DEFAULT_MIN_COPIES))
    )
    hashes = table.filter(~any_null(key)).select(xxhash64(*key).alias("key_hash"))
    counts = hashes.groupBy("key_hash").count().filter(col("count") >= threshold)
    return [row.key_hash for row in counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)]


def is_hot(key: Sequence[ColumnOrName], hot: Collection[int]) -> Column:
    """Return a predicate that is true where the hash of the ``key`` columns is in ``hot``."""
    return xxhash64(*key).isin(sorted(hot)) if hot else lit(False)


def max_input_bytes(rows: DataFrame) -> int:
    """Return the estimated size of the largest source table in the query plan of ``rows``."""
    plan_leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(
        int(plan_leaves.apply(index).stats().sizeInBytes())
        for index in range(plan_leaves.size())
    )


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``. PySpark has no public API for it."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
