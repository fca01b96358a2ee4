"""Incremental monthly totals match a full recompute from the sales table after every batch."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from smeltery.incremental.totals import MONTHLY_PRODUCT_SALES, refresh_monthly_sales
from smeltery.plans.silver import prepare_for_storage
from smeltery.session import create_small_dataframe
from smeltery.sources.extracts import DELIVERY_SCHEMA
from smeltery.sources.feeds import SALES
from smeltery.warehouse import GOLD, SILVER, Warehouse
from tests.support import assert_same_rows

SMALLEST_INT = -(2**31)

# Synthetic sales lines: order, product, order date and quantity.
STORED_LINES = [
    *[("O1", "TENT", "20240105", 1)] * 2,
    ("O1", "TENT", "20240205", 2),
    ("O2", "PEG", "20240105", SMALLEST_INT),
    ("O3", "PEG", "0", None),
    (None, "PEG", "20240305", 4),
    ("O4", None, None, 5),
]

# Synthetic deltas by batch number. The January TENT group is deleted and later reinserted;
# batch 4 has no valid rows.
DELTA_BATCHES = {
    1: [("O1", "TENT", "20240305", 3), ("O5", "PEG", "20240105", 6)],
    2: [
        ("O1", "TENT", None, 7),
        ("O2", "PEG", "20240105", 1),
        ("O3", "PEG", "20240305", None),
    ],
    4: [(None, "PEG", "20240305", 9), ("O4", None, "20240305", 9)],
    7: [
        ("O1", "TENT", "20240205", 1),
        ("O1", "TENT", "20240106", 8),
        ("O5", "PEG", "0", 2),
    ],
}


def make_raw_sales_row(order, product, day, quantity):
    return order, product, "1", day, day, day, None, quantity and str(quantity), "1"


def make_delta(spark, batches):
    """Build the delta DataFrame for the given batches, with every row duplicated."""
    rows = [
        (
            10 * batch + index,
            batch,
            datetime(2025, 1, batch),
            *make_raw_sales_row(*line),
        )
        for batch in batches
        for index, line in enumerate(DELTA_BATCHES[batch])
    ]
    return create_small_dataframe(
        spark, rows * 2, f"{DELIVERY_SCHEMA}, {SALES.bronze_schema}"
    )


def make_warehouse_with_sales(spark, lines):
    warehouse = Warehouse.scratch(spark)
    raw_df = create_small_dataframe(
        spark, [make_raw_sales_row(*line) for line in lines], SALES.bronze_schema
    )
    warehouse.table(SILVER, SALES.name).replace(prepare_for_storage(SALES, raw_df))
    return warehouse


@pytest.mark.parametrize("runs", [[[1, 2, 4, 7]], [[2], [1, 4, 7]], [[7], [1, 2, 4]]])
def test_totals_match_full_recompute_after_each_batch(as_if_large, monkeypatch, runs):
    warehouse = make_warehouse_with_sales(as_if_large, STORED_LINES)
    verified_batches = []
    sales_table = warehouse.table(SILVER, SALES.name)
    totals_table = warehouse.table(GOLD, MONTHLY_PRODUCT_SALES)
    recompute_sql = f"""
        SELECT trunc(sls_order_dt, 'month'), sls_prd_key, count(*),
               coalesce(sum(sls_quantity), 0), coalesce(sum(sls_sales), 0)
        FROM {sales_table.name} GROUP BY ALL
    """

    def merge_and_verify(rows, key, batch, merge=sales_table.merge):
        merge(rows, key, batch)
        assert_same_rows(totals_table.read(), as_if_large.sql(recompute_sql))
        verified_batches.append(batch)

    monkeypatch.setattr(sales_table, "merge", merge_and_verify)
    for batches in runs:
        refresh_monthly_sales(warehouse, make_delta(as_if_large, batches))

    assert verified_batches == [batch for batches in runs for batch in batches]
    expected = [
        (date(2024, 1, 1), "TENT", 1, 8, 8),
        (date(2024, 1, 1), "PEG", 1, 1, 1),
        (date(2024, 3, 1), "PEG", 2, 4, 4),
        (None, "PEG", 1, 2, 2),
        (None, None, 1, 5, 5),
    ]
    assert_same_rows(totals_table.read(), expected)
