"""Streaming jobs that process customer changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    min_by,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions import to_bigint
from smeltery.operators.joins import (
    lacking_keys,
    lookup,
    prefilter_by_keys,
    anti_join_existing,
)
from smeltery.operators.rows import union_all
from smeltery.plans.silver import CUSTOMER_ATTRIBUTES, cleanse_customers, with_load_time
from smeltery.sources.scratch import materialize, materialized
from smeltery.streaming.runner import start
from smeltery.warehouse import SILVER, Warehouse

CURRENT_CUSTOMERS = "current_customers"
EARLY_SALES = "early_sales"
MAX_WAIT = timedelta(hours=48)

_WAIT_SECONDS_SQL = """
    CASE status WHEN 'known' THEN 0
                WHEN 'waited' THEN bigint(arrived_at - received_at)
    END AS wait_s
"""


def upsert_latest_customers(
    warehouse: Warehouse, delta: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each customer into the silver table ``CURRENT_CUSTOMERS``.

    The state holds one row per customer, and each micro-batch writes only the affected customers.
    """
    table = warehouse.table(SILVER, CURRENT_CUSTOMERS)
    # Encode customer_precedence as a single sort key for min_by. Structs sort nulls first, so each
    # value is preceded by an is-null flag to sort them last.
    sort_cols = (-unix_date("cst_create_date"), *CUSTOMER_ATTRIBUTES)
    precedence = struct(
        *(field for column in sort_cols for field in (isnull(column), column))
    )
    record = struct(*CUSTOMER_ATTRIBUTES, "cst_create_date")
    latest = (
        cleanse_customers(delta)
        .filter("cst_id IS NOT NULL")
        .groupBy("cst_id")
        .agg(
            min_by(record, precedence).alias("winner"),
            count("*").alias("rows_seen"),
            F.max("received_at").alias("last_received_at"),
        )
        .select("cst_id", "winner.*", "rows_seen", "last_received_at")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            table.merge(with_load_time(batch_df), ["cst_id"], batch_id)

    return start(warehouse, CURRENT_CUSTOMERS, latest, process_batch, every)


def match_early_sales(
    warehouse: Warehouse,
    sales_delta: DataFrame,
    customer_delta: DataFrame,
    known_customers: DataFrame,
    max_wait: timedelta = MAX_WAIT,
    every: str | None = None,
) -> StreamingQuery:
    """Match each sale whose customer is not in ``known_customers`` to that customer's first record.

    The silver table ``EARLY_SALES`` stores a status for each such sale: ``known`` if the customer
    record arrived no later than the sale, ``waited`` if it arrived within ``max_wait``, ``expired``
    if it missed that deadline, and ``waiting`` otherwise. Status is based only on event time
    (``received_at``), so it is updated when a customer record is processed late.
    """
    matches_table = warehouse.table(SILVER, EARLY_SALES)
    arrivals_table = warehouse.table(SILVER, "customer_arrivals")
    known_ids = materialize(known_customers.selectExpr("cst_id AS customer_id"))
    sale_cols = ("change_id", "customer_id", "received_at")
    deadline = col("received_at") + make_dt_interval(secs=lit(max_wait.total_seconds()))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if matches_table.has_batch(batch_id):
            return
        customer_rows = batch_df.filter("NOT is_sale").withColumnRenamed(
            "received_at", "arrived_at"
        )
        batch_arrivals = _first_arrivals(customer_rows)
        if not arrivals_table.has_batch(batch_id):
            arrivals_table.append(batch_arrivals, batch_id)

        is_overdue = deadline < batch_df.selectExpr("max(received_at)").scalar()
        early_sales = anti_join_existing(
            known_ids, batch_df.filter("is_sale"), "customer_id"
        )
        candidates = [early_sales]
        if matches_table.exists:
            redelivered = matches_table.read(
                having=early_sales.select("change_id").distinct()
            )
            candidates = [
                lacking_keys(early_sales, redelivered.select("change_id")),
                matches_table.read(having=batch_arrivals.select("customer_id")),
                matches_table.read().filter("status = 'waiting'").filter(is_overdue),
            ]
        status = (
            when(expr("arrived_at <= received_at"), "known")
            .when(col("arrived_at") <= deadline, "waited")
            .when(isnotnull("arrived_at") | is_overdue, "expired")
            .otherwise("waiting")
        )
        with materialized(
            union_all(df.select(*sale_cols) for df in candidates).distinct()
        ) as sales:
            arrivals = _first_arrivals(
                prefilter_by_keys(arrivals_table.read(), sales.select("customer_id"))
            )
            joined = lookup(sales, arrivals, ["customer_id"], hot_in=sales)
            updates = joined.withColumn("status", status).selectExpr(
                *sale_cols, "status", _WAIT_SECONDS_SQL
            )
            matches_table.merge(updates, ["change_id"], batch_id)

    sale_events = _to_events(sales_delta, "sls_cust_id", is_sale=True)
    customer_events = _to_events(customer_delta, "cst_id", is_sale=False)
    return start(
        warehouse, EARLY_SALES, sale_events.union(customer_events), process_batch, every
    )


def _to_events(delta: DataFrame, customer_id_col: str, *, is_sale: bool) -> DataFrame:
    events = delta.withColumn("customer_id", to_bigint(customer_id_col)).filter(
        "customer_id IS NOT NULL"
    )
    return events.selectExpr(
        "change_id", "customer_id", "received_at", f"{is_sale} AS is_sale"
    )


def _first_arrivals(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(F.min("arrived_at").alias("arrived_at"))
