"""Tests that retrying failed tasks does not drop, duplicate or renumber rows."""

from __future__ import annotations

from smeltery.operators.joins import lookup
from smeltery.operators.numbering import number_rows
from smeltery.warehouse import SILVER, Warehouse
from tests.support import assert_same_rows, with_task_failures

SIZE = 3_000


def test_rows_are_written_exactly_once_on_task_retry(spark, warehouse):
    table = warehouse.table(SILVER, "things")
    table.replace(with_task_failures(spark.range(SIZE)))
    table.append(with_task_failures(spark.range(SIZE, 2 * SIZE)))
    assert_same_rows(table.read(), spark.range(2 * SIZE))


def test_row_numbers_have_no_gaps_or_duplicates_on_task_retry(as_if_large):
    numbered_df = number_rows(
        with_task_failures(as_if_large.range(SIZE, 0, -1)), ["id"], "number"
    )
    assert_same_rows(
        with_task_failures(numbered_df), [(i, i) for i in range(1, SIZE + 1)]
    )


def test_salted_join_matches_all_rows_on_task_retry(as_if_large):
    skewed_df = as_if_large.range(SIZE).selectExpr("IF(id % 3 = 0, 0, id) AS k")
    lookup_df = as_if_large.range(SIZE).selectExpr("id AS k", "string(id) AS name")
    table = Warehouse.scratch(as_if_large).table(SILVER, "things")
    table.replace(
        with_task_failures(
            lookup(with_task_failures(skewed_df), lookup_df, ["k"], hot_in=skewed_df)
        )
    )
    assert_same_rows(table.read(), skewed_df.selectExpr("k", "string(k)"))
