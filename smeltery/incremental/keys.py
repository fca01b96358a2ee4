"""Stable customer surrogate keys, and key backfills for sales with late-arriving customers.

The star schema regenerates its keys on every load. Stable keys are for systems that persist them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions import to_bigint
from smeltery.incremental.batches import Deliveries, LateDelivery
from smeltery.operators.joins import lookup, anti_join_existing
from smeltery.operators.numbering import number_rows
from smeltery.sources.feeds import SALES
from smeltery.sources.scratch import materialize
from smeltery.warehouse import GOLD, StoredTable, Warehouse

CUSTOMER_KEYS = "customer_keys"
KEYED_SALES = "keyed_sales"

_KEY_COLUMNS = ("customer_id", "customer_key", "batch_no AS first_batch")


def assign_customer_keys(
    warehouse: Warehouse,
    extract: DataFrame,
    deliveries: Deliveries,
    *,
    accept_late: bool = False,
) -> StoredTable:
    """Assign surrogate keys to new customer ids, first from the extract and then batch by batch.

    Keys are immutable, so a late batch cannot receive the keys it would have had in batch order.
    It raises ``LateDelivery`` unless ``accept_late`` is set, in which case its new ids get the
    next available keys.
    """
    keys = warehouse.table(GOLD, CUSTOMER_KEYS)
    late = [batch for batch in deliveries.pending(keys) if keys.is_late(batch)]
    if late and not accept_late:
        raise LateDelivery(
            f"Batches {late} came after later ones got their keys; see accept_late"
        )
    if not keys.exists:
        initial_ids = extract.selectExpr("cst_id", "int(NULL) AS batch_no")
        keys.append(_generate_new_keys(keys, initial_ids).selectExpr(*_KEY_COLUMNS))
    for batch, new_keys in deliveries.prepared(keys, partial(_generate_new_keys, keys)):
        keys.append(new_keys.selectExpr(*_KEY_COLUMNS), batch)
    return keys


def resolve_late_arriving_customers(
    warehouse: Warehouse, sales: DataFrame, extract: DataFrame, deliveries: Deliveries
) -> StoredTable:
    """Store cleansed ``sales`` with stable keys, and backfill missing keys as customers arrive.

    Backfilled lines record the batch in ``resolved_batch``. Each batch processes only orphaned
    lines and rewrites only those it resolves.
    """
    join_key = ["sls_cust_id"]
    keys = assign_customer_keys(warehouse, extract, deliveries).read()
    keys = keys.toDF(*join_key, "customer_key", "resolved_batch")
    table = warehouse.table(GOLD, KEYED_SALES)
    if not table.exists:
        initial_keys = keys.filter("resolved_batch IS NULL")
        table.replace(lookup(sales, initial_keys, join_key, hot_in=sales), key=join_key)

    if pending_batches := deliveries.pending(table):
        orphans = materialize(
            table.read().filter("customer_key IS NULL").select(*SALES.columns)
        )
        for batch in pending_batches:
            batch_keys = keys.filter(f"resolved_batch = {batch}")
            resolved = lookup(
                orphans, batch_keys, join_key, how="inner", hot_in=orphans
            )
            table.merge(resolved, join_key, batch)
    return table


def _generate_new_keys(keys: StoredTable, raw: DataFrame) -> DataFrame:
    """Generate sequential keys for ids not yet in ``keys``, ordered by first batch and then id."""
    ids = (
        raw.groupBy(to_bigint("cst_id").alias("customer_id"))
        .agg(F.min("batch_no").alias("batch_no"))
        .filter("customer_id IS NOT NULL")
    )
    if keys.exists:
        ids = anti_join_existing(keys.read(), ids, "customer_id")
    return number_rows(
        ids, ["batch_no", "customer_id"], "customer_key", keys.row_count() + 1
    )
