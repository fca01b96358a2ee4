"""Jobs that stream all available delta files and return the stored results.

When rerun against the same warehouse, a job reads only the files added since the last run.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans import gold
from smeltery.plans.silver import LOAD_TIME, cleanse
from smeltery.sources.extracts import read_delta, read_extracts, read_line_archive
from smeltery.sources.feeds import CUSTOMERS, SALES
from smeltery.streaming import customers, landing, sales
from smeltery.warehouse import AUDIT, GOLD, SILVER, Warehouse


def stream_file_landing(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest each incoming CSV line exactly once, and summarize the ingested lines per file."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = read_line_archive(spark, source_dir, stream=True)
    landing.ingest_lines(warehouse, lines).awaitTermination()
    return landing.summarize_ingested_files(warehouse)


def stream_silver_sales(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cleanse and store incoming sales lines, deduplicating redelivered changes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    delta = read_delta(spark, source_dir, SALES, stream=True)
    sales.append_changes(warehouse, delta).awaitTermination()
    changes = warehouse.table(SILVER, sales.SALES_CHANGES).read()
    return changes.select("change_id", "received_at", *SALES.columns)


def stream_fact_sales(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Convert incoming sales lines to fact rows, using dimension keys from the full extracts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dimensions = gold.build_dimensions(cleanse(read_extracts(spark, source_dir)))
    delta = read_delta(spark, source_dir, SALES, stream=True)
    sales.append_facts(warehouse, delta, *dimensions).awaitTermination()
    return warehouse.table(GOLD, sales.FACT_CHANGES).read().drop("received_on")


def stream_daily_sales(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain daily sales totals, adding late-arriving lines and retracting superseded ones."""
    warehouse = warehouse or Warehouse.scratch(spark)
    delta = read_delta(spark, source_dir, SALES, stream=True)
    sales.maintain_daily_totals(warehouse, delta).awaitTermination()
    return warehouse.table(GOLD, sales.DAILY_SALES).read()


def stream_quality_monitor(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count redelivered and invalid sales lines by arrival hour."""
    warehouse = warehouse or Warehouse.scratch(spark)
    delta = read_delta(spark, source_dir, SALES, stream=True)
    sales.monitor_quality(warehouse, delta).awaitTermination()
    return warehouse.table(AUDIT, sales.HOURLY_QUALITY).read()


def stream_latest_customers(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each customer's latest cleansed record, handling out-of-order changes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    delta = read_delta(spark, source_dir, CUSTOMERS, stream=True)
    customers.upsert_latest_customers(warehouse, delta).awaitTermination()
    return warehouse.table(SILVER, customers.CURRENT_CUSTOMERS).read().drop(LOAD_TIME)


def stream_early_sales_match(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    max_wait: timedelta = customers.MAX_WAIT,
) -> DataFrame:
    """Buffer sales for unknown customers until the customer record arrives or ``max_wait`` elapses.

    A sale that is still waiting when both streams end is reported as expired.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    customers.match_early_sales(
        warehouse,
        read_delta(spark, source_dir, SALES, stream=True),
        read_delta(spark, source_dir, CUSTOMERS, stream=True),
        cleanse(read_extracts(spark, source_dir))[CUSTOMERS],
        max_wait,
    ).awaitTermination()
    matches = warehouse.table(SILVER, customers.EARLY_SALES).read()
    return matches.replace("waiting", "expired", "status")
