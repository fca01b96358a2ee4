"""Incrementally maintain aggregate tables by adding new rows and retracting replaced rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, isnotnull

from smeltery.functions import month_of, total
from smeltery.incremental.batches import MERGED_BATCH
from smeltery.incremental.merges import SALES_KEY, merge_sales
from smeltery.sources.feeds import SALES
from smeltery.sources.scratch import materialize, materialized
from smeltery.warehouse import GOLD, SILVER, StoredTable, Warehouse
from smeltery.warehouse.tables import TOMBSTONE_COLUMN

MONTHLY_PRODUCT_SALES = "monthly_product_sales"

_MONTHLY_KEY = ("order_month", "product_number")
_MONTHLY_MEASURES = ("line_count", "quantity", "sales_amount")


def apply_batch_to_totals(
    totals: StoredTable,
    key: Sequence[str],
    batch: int,
    added: DataFrame,
    taken_back: DataFrame | None = None,
    *,
    so_far: DataFrame | None = None,
) -> None:
    """Idempotently apply one batch to ``totals``, rewriting only the affected groups.

    ``added`` and ``taken_back`` (the retractions) contain ``key`` and the measures to sum. The
    first measure is a row count; a group is deleted when it reaches zero. Call this before writing
    the underlying rows, so that a restart between the two writes still finds the rows to retract.

    To avoid scanning ``totals``, pass the current totals of the batch's groups as ``so_far``.
    """
    if totals.has_batch(batch):
        return
    measures = [name for name in added.columns if name not in key]
    changes = added.select(*key, *measures)
    if taken_back is not None:
        negated = (f"-bigint({name})" for name in measures)
        changes = changes.union(taken_back.selectExpr(*key, *negated))

    def upsert_totals(df: DataFrame) -> None:
        groups = _sum_measures(df, key).selectExpr(
            "*", f"{measures[0]} = 0 AS {TOMBSTONE_COLUMN}"
        )
        totals.merge(groups, key, batch)

    if not totals.exists:
        upsert_totals(changes)
    elif so_far is not None:
        upsert_totals(changes.unionByName(so_far))
    else:
        with materialized(_sum_measures(changes, key)) as net_changes:
            upsert_totals(
                net_changes.unionByName(totals.read(having=net_changes.select(*key)))
            )


def refresh_monthly_sales(warehouse: Warehouse, delta: DataFrame) -> StoredTable:
    """Merge sales deliveries and keep the gold totals per month and product in sync.

    The totals are first rebuilt from the silver sales table, unless both derive from the same full
    load and have the same batches applied. Each batch is committed separately, but the existing
    sales and totals are looked up only once for all batches.
    """
    sales = warehouse.table(SILVER, SALES.name)
    totals = warehouse.table(GOLD, MONTHLY_PRODUCT_SALES)
    key = _MONTHLY_KEY

    def prepare_updates(incoming: DataFrame) -> Callable[[int], None]:
        replaced = sales.read(having=incoming.select(*SALES_KEY))
        changes = materialize(_compute_batch_deltas(incoming, replaced), MERGED_BATCH)
        affected = totals.read(having=changes.select(*key))
        prior_totals = materialize(
            _totals_before_each_batch(changes, affected), MERGED_BATCH
        )

        def apply_batch(batch: int) -> None:
            added = _filter_by_batch(changes, batch)
            current = _filter_by_batch(prior_totals, batch)
            apply_batch_to_totals(totals, key, batch, added, so_far=current)

        return apply_batch

    sales_version = sales.version
    if (totals.version.source, totals.version.applied) != (
        sales_version.origin,
        sales_version.applied,
    ):
        with materialized(
            _sum_measures(_select_monthly_measures(sales.read()), key)
        ) as groups:
            # Each group is a single row, so there is no key skew.
            totals.replace(
                groups,
                sales_version.batches,
                key=key,
                hot=(),
                source=sales_version.origin,
            )
    merge_sales(warehouse, delta, follower=prepare_updates)
    return totals


def _compute_batch_deltas(incoming: DataFrame, replaced: DataFrame) -> DataFrame:
    """Compute the net change (additions minus retractions) per batch and monthly group.

    A line is added in its own batch and retracted in the next batch with the same order and
    product. The ``replaced`` lines are already in the totals, so their batch is null here.
    """
    # Pre-aggregate so that a skewed key contributes only one existing row per month to the window.
    existing = _sum_measures(
        _select_monthly_measures(replaced, *SALES_KEY), [*SALES_KEY, *_MONTHLY_KEY]
    )
    updates = _select_monthly_measures(incoming, *SALES_KEY, MERGED_BATCH)
    window_sql = (
        f"PARTITION BY {', '.join(SALES_KEY)} ORDER BY {MERGED_BATCH} NULLS FIRST"
    )
    history = updates.unionByName(existing, allowMissingColumns=True).selectExpr(
        "*", f"lead({MERGED_BATCH}) IGNORE NULLS OVER ({window_sql}) AS replaced_in"
    )
    changes = history.selectExpr(
        f"stack(2, {MERGED_BATCH}, 1, replaced_in, -1) AS ({MERGED_BATCH}, sign)",
        *_MONTHLY_KEY,
        *_MONTHLY_MEASURES,
    ).filter(isnotnull(MERGED_BATCH))
    signed = changes.withColumns(
        {name: col(name) * col("sign") for name in _MONTHLY_MEASURES}
    )
    return _sum_measures(signed.drop("sign"), [MERGED_BATCH, *_MONTHLY_KEY])


def _totals_before_each_batch(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the pre-batch totals of each affected group: ``existing`` plus earlier ``changes``."""
    batch_window = Window.partitionBy(*_MONTHLY_KEY).orderBy(
        asc_nulls_first(MERGED_BATCH)
    )
    preceding_window = batch_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        changes.unionByName(existing, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(preceding_window) for name in _MONTHLY_MEASURES}
        )
        .filter(f"{MERGED_BATCH} IS NOT NULL AND line_count > 0")
    )


def _filter_by_batch(df: DataFrame, batch: int) -> DataFrame:
    return df.filter(col(MERGED_BATCH) == batch).drop(MERGED_BATCH)


def _select_monthly_measures(sales: DataFrame, *passthrough_columns: str) -> DataFrame:
    return sales.withColumn("order_month", month_of("sls_order_dt")).selectExpr(
        *passthrough_columns,
        "order_month",
        "sls_prd_key AS product_number",
        "1 AS line_count",
        "sls_quantity AS quantity",
        "sls_sales AS sales_amount",
    )


def _sum_measures(df: DataFrame, key: Sequence[str]) -> DataFrame:
    measures = (total(name).alias(name) for name in df.columns if name not in key)
    return df.groupBy(*key).agg(*measures)
