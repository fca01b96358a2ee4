"""Partitioned lookups match a left join without shuffling the stored rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from smeltery.jobs.gold import warehouse_consolidation
from smeltery.jobs.specifications import load_specification
from smeltery.operators.parts import PART, in_parts, lookup_by_part, write_parts
from smeltery.session import create_small_dataframe
from smeltery.sources.scratch import scratch_path
from smeltery.warehouse import GOLD, Warehouse
from tests.support import (
    assert_balanced,
    assert_matches_sql,
    assert_same_rows,
    reopen_warehouse,
)
from tests.test_job_costs import SHUFFLE_RECORDS_METRIC, logged_stages

LINE_COUNT = 10_000


def run_partitioned_and_plain_joins(spark, row_count):
    """Return partitioned and plain join results for null, unmatched, skewed and duplicate keys."""
    lines_df = spark.range(row_count, numPartitions=4).selectExpr(
        "id DIV 2 AS line",
        "IF(id % 3 = 0, nullif(id % 7, 6), 1) AS buyer",
        "id DIV 2 % 5 AS item",
    )
    buyers = [(1, "a"), (2, "b"), (2, "b"), (2, "c"), (3, None), (None, "d"), (99, "e")]
    buyers = create_small_dataframe(spark, buyers, "buyer_id bigint, name string")
    items = create_small_dataframe(
        spark, [(0, 5), (1, 6), (1, None)], "item_id int, cost int"
    )
    joined_df = lines_df.join(buyers, expr("buyer = buyer_id"), "left")
    joined_df = joined_df.join(items, expr("item = item_id"), "left").drop(
        "buyer_id", "item_id"
    )
    stored_parts = write_parts(in_parts(lines_df), scratch_path(spark, "rows"))
    lookups = [(buyers, "buyer", "buyer_id"), (items, "item", "item_id")]
    return lookup_by_part(stored_parts, lookups), joined_df


@pytest.mark.parametrize("count", [0, 1, LINE_COUNT])
@pytest.mark.parametrize("broadcast_limit", ["-1", "100b", "10m"])
def test_lookup_by_part_matches_left_join(spark, broadcast_limit, count):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    actual, expected = run_partitioned_and_plain_joins(session, count)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)
    assert_same_rows(
        *(df.filter("buyer = 2").select("cost") for df in (actual, expected))
    )
    assert actual.count() == expected.count()


def test_lookup_by_part_shuffles_only_distinct_keys(as_if_large, tmp_path):
    joined_df, _ = run_partitioned_and_plain_joins(as_if_large, LINE_COUNT)
    with logged_stages(as_if_large, tmp_path) as stages:
        joined_df.write.format("noop").mode("overwrite").save()
    assert 0 < sum(stage[SHUFFLE_RECORDS_METRIC] for stage in stages) < LINE_COUNT / 50
    assert_balanced(joined_df, 0.3)


def test_assign_parts_splits_large_input_partition(spark):
    sizes_df = in_parts(spark.range(3 * 2**20, numPartitions=1)).groupBy(PART).count()
    assert [size for _, size in sizes_df.collect()] == [2**20] * 3


def test_consolidation_is_idempotent_and_exposes_only_fact_columns(
    as_if_large, awkward
):
    warehouse = Warehouse.scratch(as_if_large)
    warehouse_consolidation(as_if_large, awkward, warehouse)
    result = warehouse_consolidation(as_if_large, awkward, warehouse)
    assert_matches_sql(result, awkward, load_specification("warehouse_consolidation"))
    fact_df = as_if_large.table(
        reopen_warehouse(warehouse).table(GOLD, "consolidated_fact_sales").name
    )
    assert fact_df.columns == result.columns[:10]
    assert_same_rows(fact_df, result.select(*fact_df.columns))
