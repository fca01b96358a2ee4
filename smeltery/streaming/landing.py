"""Streaming ingestion of CSV lines into the bronze layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators.rows import with_source_labels, union_all
from smeltery.plans.bronze import (
    WELL_FORMED,
    filter_data_lines,
    get_rejected_lines,
    parse_fields,
)
from smeltery.session import run_in_parallel
from smeltery.sources.feeds import FEEDS, Feed
from smeltery.streaming.runner import start
from smeltery.warehouse import AUDIT, BRONZE, StoredTable, Warehouse
from smeltery.warehouse.loads import REJECTED_LINES


def ingest_lines(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append well-formed lines to their bronze tables, with file names, and quarantine the rest."""

    def append_idempotently(table: StoredTable, df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            table.append(df, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        targets = {warehouse.table(AUDIT, REJECTED_LINES): get_rejected_lines(batch_df)}
        for feed in FEEDS:
            parsed = parse_fields(batch_df.filter(WELL_FORMED), feed)
            table = warehouse.table(BRONZE, feed.name)
            targets[table] = parsed.select(*feed.columns, "file_name")
        appends = (
            partial(append_idempotently, table, df, batch_id)
            for table, df in targets.items()
        )
        run_in_parallel(warehouse.spark, *appends)

    return start(warehouse, "landing", filter_data_lines(lines), process_batch, every)


def summarize_ingested_files(warehouse: Warehouse) -> DataFrame:
    """Count loaded rows, null fields and rejected lines for each file the stream ingested."""

    def count_nulls_per_row(feed: Feed) -> DataFrame:
        null_count_sql = " + ".join(f"int({column} IS NULL)" for column in feed.columns)
        df = warehouse.table(BRONZE, feed.name).read()
        null_counts = df.selectExpr(
            "file_name", "true AS landed", f"{null_count_sql} AS nulls"
        )
        return with_source_labels(null_counts, feed=feed.name)

    quarantine = warehouse.table(AUDIT, REJECTED_LINES).read()
    rejected = quarantine.selectExpr(
        "feed", "file_name", "false AS landed", "0 AS nulls"
    )
    return (
        union_all([*map(count_nulls_per_row, FEEDS), rejected])
        .groupBy("feed", "file_name")
        .agg(
            count_if("landed").alias("landed_rows"),
            F.sum("nulls").alias("null_fields"),
            expr("count_if(NOT landed) AS rejected_lines"),
        )
    )
