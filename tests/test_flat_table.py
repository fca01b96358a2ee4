"""Test the cost and effectiveness of the flat table's hot key detection on customer numbers."""

from __future__ import annotations

import pytest

from smeltery.jobs.registry import JOBS
from smeltery.operators.skew import DEFAULT_MIN_COPIES, MIN_COPIES_SETTING
from smeltery.plans.gold import enrich_customers
from smeltery.plans.silver import cleanse
from smeltery.session import settings
from smeltery.sources.feeds import CUSTOMERS, EXTRAS, LOCATIONS, Layer
from tests import awkward_feeds
from tests.support import assert_balanced, assert_same_rows
from tests.test_job_costs import (
    RECORDS_READ_METRIC,
    SHUFFLE_RECORDS_METRIC,
    logged_stages,
)

SIZE = 20_000


def customer_feeds(spark, key_exprs):
    """Build synthetic bronze customer feeds with ``SIZE`` rows each.

    ``key_exprs`` maps feeds to SQL expressions that override the default customer number.
    """

    def build_feed(feed):
        key_expr = key_exprs.get(feed, "concat('K', id)")
        column_exprs = {
            CUSTOMERS: [
                "string(id)",
                key_expr,
                "'Ada'",
                "'Moss'",
                "'S'",
                "'F'",
                "'2020-01-01'",
            ],
            EXTRAS: [key_expr, "'1980-05-05'", "'F'"],
            LOCATIONS: [key_expr, "'DE'"],
        }
        return (
            spark.range(SIZE, numPartitions=16)
            .selectExpr(*column_exprs[feed])
            .toDF(*feed.columns)
        )

    return Layer(build_feed)


def test_deduplicates_customers_once_and_reads_feeds_at_most_twice(
    as_if_large, tmp_path
):
    tables = {
        name: table.slice(0, 1) for name, table in awkward_feeds.tables(seed=1).items()
    }
    for feed in (CUSTOMERS, EXTRAS, LOCATIONS):
        tables[feed.name] = customer_feeds(as_if_large, {})[feed].toArrow()
    source_dir = awkward_feeds.write(tmp_path, tables)

    default_fan_out_conf = {MIN_COPIES_SETTING: str(DEFAULT_MIN_COPIES)}
    with settings(as_if_large, default_fan_out_conf), logged_stages(
        as_if_large, tmp_path
    ) as stages:
        JOBS["sales_flat_table"](as_if_large, source_dir)
    passes = {
        name: sum(stage[name] // SIZE for stage in stages)
        for name in (RECORDS_READ_METRIC, SHUFFLE_RECORDS_METRIC)
    }
    # The three feeds and the dimension are each read and shuffled twice: once to count keys and
    # once for the join. Deduplicating the customers adds one more shuffle.
    assert (
        0 < passes[RECORDS_READ_METRIC] <= 8 and passes[SHUFFLE_RECORDS_METRIC] <= 9
    ), passes


@pytest.mark.parametrize(
    "feed", [CUSTOMERS, EXTRAS, LOCATIONS], ids=lambda feed: feed.name
)
def test_hot_key_in_any_feed_is_balanced_across_partitions(as_if_large, feed):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'K1' WHEN id % 50 != 4 THEN concat('K', id DIV 2) END"
    bronze = customer_feeds(as_if_large, {feed: key_expr})
    silver = cleanse(bronze)
    expected_df = (
        silver[CUSTOMERS]
        .withColumnRenamed("cst_key", "cid")
        .join(silver[EXTRAS], "cid", "left")
        .join(silver[LOCATIONS], "cid", "left")
        .select("cst_id", "cid", "bdate", "cntry")
    )
    conf = {
        "spark.sql.shuffle.partitions": "16",
        MIN_COPIES_SETTING: str(DEFAULT_MIN_COPIES),
    }
    with settings(as_if_large, conf):
        enriched_df = enrich_customers(silver, hot_in=bronze[CUSTOMERS])
        assert_balanced(enriched_df, 0.15)
        actual_df = enriched_df.select(
            "customer_id", "customer_number", "birthdate", "country"
        )
        assert_same_rows(actual_df, expected_df)
