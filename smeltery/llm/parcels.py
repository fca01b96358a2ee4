"""Shuffling large numbers of small integer records as compressed payloads instead of single rows.

Records are the columns of a 2D array whose first row holds the target shard ids. Each task buckets
its records into at most ``FAN_OUT`` payloads. When there are more shards than that, payloads are
first routed to shard ranges and then bucketed again, so they stay large regardless of the shard
count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltery.llm.arrays import lengths_to_offsets
from smeltery.llm.codecs import pack_columns, unpack_columns
from smeltery.llm.frames import Batches, Columns, map_batches
from smeltery.session import shuffle_partitions

FAN_OUT = 256

# A task unpacks about this many records at a time.
RECORDS_PER_BATCH = 2**18

_SCHEMA = "shard bigint, parcel binary"


def build_shard_payloads(
    df: DataFrame,
    records_of: Callable[[Batches], Iterator[np.ndarray]],
    num_shards: int,
    combine: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Pack the records from each partition of ``df`` into (``shard``, ``parcel``) rows.

    ``combine`` can pre-aggregate records before each shuffle stage.
    """
    span = 1
    while span * FAN_OUT < num_shards:
        span *= FAN_OUT
    payloads = map_batches(
        df, partial(_pack_payloads, records_of, combine, span), _SCHEMA
    )
    while span > 1:
        span //= FAN_OUT
        payloads = map_batches(
            rebalance_by_shard(payloads),
            partial(_pack_payloads, _iter_records, combine, span),
            _SCHEMA,
        )
    return payloads


def repartition_by_shard(payloads: DataFrame, num_shards: int) -> DataFrame:
    """Assign whole shards to partitions round-robin, including shards that have no payloads."""
    placeholders = payloads.sparkSession.range(num_shards).selectExpr(
        "id", "CAST(NULL AS binary)"
    )
    num_partitions = max(min(num_shards, shuffle_partitions(payloads.sparkSession)), 1)
    partitioned = payloads.union(placeholders).repartitionById(
        num_partitions, (col("shard") % num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shard")


def rebalance_by_shard(payloads: DataFrame) -> DataFrame:
    """Co-locate payloads by shard, allowing a skewed shard to span multiple partitions."""
    return payloads.hint("rebalance", "shard").sortWithinPartitions("shard")


def iter_shard_records(batches: Batches) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each shard of a shard-sorted partition, with its records in batches of bounded size."""

    def unpack_batches(shard_rows: Iterator[tuple]) -> Iterator[np.ndarray]:
        pending, count = [], 0
        for payload in (payload for _, payload in shard_rows if payload.is_valid):
            pending.append(np.stack(unpack_columns(payload.as_py())))
            count += pending[-1].shape[1]
            if count >= RECORDS_PER_BATCH:
                yield np.concatenate(pending, axis=1)
                pending, count = [], 0
        if pending:
            yield np.concatenate(pending, axis=1)

    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["parcel"])
    )
    for shard, shard_rows in groupby(rows, key=lambda row: row[0]):
        yield shard, unpack_batches(shard_rows)


def _iter_records(batches: Batches) -> Iterator[np.ndarray]:
    return (
        records
        for _, record_batches in iter_shard_records(batches)
        for records in record_batches
    )


def _pack_payloads(
    records_of: Callable[[Batches], Iterator[np.ndarray]],
    combine: Callable[[np.ndarray], np.ndarray],
    span: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Pack one payload per range of ``span`` shards, keyed by the first shard in the range."""
    for records in map(combine, records_of(batches)):
        if not records.size:
            continue
        first_bucket = records[0].min() // span
        buckets = (records[0] // span - first_bucket).astype(np.uint16)
        order, sizes = buckets.argsort(kind="stable"), np.bincount(buckets)
        bounds = pairwise(lengths_to_offsets(sizes[sizes > 0]))
        yield {
            "shard": (first_bucket + np.flatnonzero(sizes)) * span,
            "parcel": [
                pack_columns(records.take(order[start:end], axis=1))
                for start, end in bounds
            ],
        }
