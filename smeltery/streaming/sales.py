"""Streaming jobs that process sales changes. The input may contain duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions import breaks_amount_rule
from smeltery.incremental.merges import SALES_KEY
from smeltery.incremental.totals import apply_batch_to_totals
from smeltery.operators.joins import lookup, prefilter_by_keys
from smeltery.operators.rows import first_per_key
from smeltery.plans.gold import build_sales_fact
from smeltery.plans.silver import cleanse_sales, with_load_time
from smeltery.quality.checks import (
    HAS_MISSING_DATE,
    HAS_INVALID_DATE_ORDER,
    SALES_MEASURES,
)
from smeltery.sources.scratch import materialized
from smeltery.streaming.runner import deduplicate_changes, start
from smeltery.warehouse import AUDIT, GOLD, SILVER, Warehouse

SALES_CHANGES = "sales_changes"
FACT_CHANGES = "fact_sales_changes"
DAILY_SALES = "daily_sales"
HOURLY_QUALITY = "hourly_sales_quality"


def append_changes(
    warehouse: Warehouse, delta: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated, cleansed changes to the silver table ``SALES_CHANGES``."""
    table = warehouse.table(SILVER, SALES_CHANGES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            table.append(
                with_load_time(cleanse_sales(deduplicate_changes(batch_df, table))),
                batch_id,
            )

    return start(warehouse, SALES_CHANGES, delta, process_batch, every)


def append_facts(
    warehouse: Warehouse,
    delta: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append deduplicated changes with their dimension keys to the gold table ``FACT_CHANGES``."""
    table = warehouse.table(GOLD, FACT_CHANGES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        batch_customers = prefilter_by_keys(
            customers, cleanse_sales(batch_df).selectExpr("sls_cust_id AS customer_id")
        )
        batch_products = prefilter_by_keys(
            products, batch_df.selectExpr("sls_prd_key AS product_number")
        )
        lines = cleanse_sales(deduplicate_changes(batch_df, table))
        table.append(
            build_sales_fact(
                lines, batch_customers, batch_products, "change_id", "received_on"
            ),
            batch_id,
        )

    return start(warehouse, FACT_CHANGES, delta, process_batch, every)


def maintain_daily_totals(
    warehouse: Warehouse, delta: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update totals per order date in the gold table ``DAILY_SALES``.

    Only the latest row received for each order and product is counted. A state table stores that
    row so that its contribution can be retracted when a correction arrives.
    """
    totals_table = warehouse.table(GOLD, DAILY_SALES)
    state_table = warehouse.table(SILVER, f"{DAILY_SALES}_lines")

    def select_measures(df: DataFrame, struct_col: str) -> DataFrame:
        return df.filter(f"{struct_col} IS NOT NULL").selectExpr(
            f"{struct_col}.sls_order_dt AS order_date",
            "1 AS line_count",
            f"{struct_col}.sls_sales AS sales_amount",
            f"int(date({struct_col}.received_at) > {struct_col}.sls_order_dt) AS late_lines",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        latest = first_per_key(batch_df, SALES_KEY, [desc("line")])
        batch_keys = batch_df.select(*SALES_KEY).distinct()
        existing = (
            state_table.read(having=batch_keys)
            if state_table.exists
            else latest.limit(0)
        )
        joined = lookup(
            latest, existing.withColumnRenamed("line", "replaced"), SALES_KEY
        )
        with materialized(
            joined.filter("replaced IS NULL OR line > replaced")
        ) as updates:
            additions = select_measures(updates, "line")
            retractions = select_measures(updates, "replaced")
            apply_batch_to_totals(
                totals_table, ["order_date"], batch_id, additions, retractions
            )
            state_table.merge(updates.drop("replaced"), SALES_KEY, batch_id)

    lines = cleanse_sales(delta.dropna(subset=list(SALES_KEY))).selectExpr(
        *SALES_KEY, "struct(received_at, change_id, sls_order_dt, sls_sales) AS line"
    )
    return start(warehouse, DAILY_SALES, lines, process_batch, every)


def monitor_quality(
    warehouse: Warehouse, delta: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count delivered and invalid rows per hour of arrival in the audit table ``HOURLY_QUALITY``.

    ``delivered_rows`` includes duplicates; all other counts are computed after deduplication.
    """
    totals_table = warehouse.table(AUDIT, HOURLY_QUALITY)
    seen_table = warehouse.table(AUDIT, f"{HOURLY_QUALITY}_changes")
    # Unlike date_trunc, this does not depend on the session time zone.
    hour_sql = "timestampadd(HOUR, hour(received_at), date(received_at)::timestamp_ntz) AS window_start"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if seen_table.has_batch(batch_id):
            return
        new_changes = deduplicate_changes(batch_df, seen_table)
        lines = cleanse_sales(new_changes).withColumn(
            "bad_amount", breaks_amount_rule(*SALES_MEASURES)
        )
        quality_flags = lines.selectExpr(
            hour_sql,
            "1 AS line_count",
            f"int({HAS_MISSING_DATE}) AS bad_date_lines",
            f"int({HAS_INVALID_DATE_ORDER}) AS date_order_lines",
            "int(bad_amount) AS bad_amount_lines",
        )
        delivered = batch_df.selectExpr(hour_sql, "1 AS delivered_rows")
        counts = delivered.unionByName(quality_flags, allowMissingColumns=True)
        apply_batch_to_totals(totals_table, ["window_start"], batch_id, counts)
        seen_table.append(new_changes.select("change_id", "received_on"), batch_id)

    return start(warehouse, HOURLY_QUALITY, delta, process_batch, every)
