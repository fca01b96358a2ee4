"""Shared streaming utilities for starting queries and deduplicating redelivered changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators.joins import anti_join_existing
from smeltery.sources.scratch import materialized
from smeltery.warehouse import StoredTable, Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch of ``stream`` and its ID.

    The checkpoint is stored in the warehouse under ``name``, so a restarted query resumes from it.
    Each micro-batch is first staged as Parquet, so it is computed once and its joins are planned
    with accurate size statistics.
    """

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # Rebind the batch to the warehouse session; the stream's own session may have AQE disabled.
        with materialized(batch_df, warehouse.spark) as staged_df:
            process_batch(staged_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.folder}/streams/{name}/checkpoint")
        .foreachBatch(stage_and_process)
        .trigger(**trigger)
        .start()
    )


def deduplicate_changes(changes: DataFrame, seen_table: StoredTable) -> DataFrame:
    """Return distinct changes whose ``change_id`` is not in ``seen_table``, adding ``received_on``.

    A redelivered row is an exact duplicate, so only stored rows with the same ``received_on`` dates
    need to be read, however old. ``seen_table`` must contain ``change_id`` and ``received_on``.
    """
    incoming = changes.distinct().withColumn("received_on", to_date("received_at"))
    if not seen_table.exists:
        return incoming
    dates = [
        date for (date,) in changes.select(to_date("received_at")).distinct().collect()
    ]
    return anti_join_existing(
        seen_table.read().filter(col("received_on").isin(dates)), incoming, "change_id"
    )
