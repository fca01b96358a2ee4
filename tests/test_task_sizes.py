"""Tests that task size does not grow with sales volume, even with few shuffle partitions."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pytest

from smeltery.jobs.registry import JOBS
from smeltery.jobs.specifications import load_specification
from smeltery.operators.skew import MIN_BYTES_SETTING
from smeltery.sources.feeds import CUSTOMERS, PRODUCTS, SALES
from smeltery.warehouse import SILVER, Warehouse
from tests import awkward_feeds
from tests.support import assert_matches_sql, final_plan
from tests.test_job_costs import logged_stages

NUM_ROWS = 20_000


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write skewed synthetic feeds: one customer and one order each have 10% of the sales rows."""
    rng = random.Random(7)

    def make_sales_row(index):
        order_date = date(2022, 1, 1) + timedelta(rng.randrange(1_000))
        dates = (order_date + timedelta(offset) for offset in (0, rng.randrange(9), 5))
        order = "many" if index % 10 == 1 else index // 3
        customer = rng.randrange(50) if index % 10 else 0
        return (
            order,
            f"P{rng.randrange(500)}",
            customer,
            *(f"{d:%Y%m%d}" for d in dates),
            6,
            2,
            3,
        )

    rows_by_feed = {
        SALES: map(make_sales_row, range(NUM_ROWS)),
        CUSTOMERS: (
            (n, f"K{n}", "Ada", "Moss", "S", "F", "2020-01-01") for n in range(50)
        ),
        PRODUCTS: (
            (n, f"CA-TE-P{n}", "Tent", 1, "M", "2020-01-01", "") for n in range(500)
        ),
    }
    tables = awkward_feeds.tables(seed=1)
    for feed, rows in rows_by_feed.items():
        columns = [list(map(str, column)) for column in zip(*rows)]
        tables[feed.name] = pa.table(columns, names=list(feed.columns))
    return awkward_feeds.write(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture
def session(spark, source):
    """Create a session with two shuffle partitions and a max split size equal to the sales file."""
    session = spark.newSession()
    sales_path = Path(source) / f"{SALES.name}.parquet"
    for name, value in {
        MIN_BYTES_SETTING: "0",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": str(sales_path.stat().st_size),
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def largest_task(session, source, tmp_path):
    """Return a job runner that reports max shuffle records read per task, divided by NUM_ROWS."""

    def run_job(job_name):
        with logged_stages(session, tmp_path):
            JOBS[job_name](session, source).write.format("noop").mode(
                "overwrite"
            ).save()
        events = map(json.loads, (tmp_path / "events").read_text().splitlines())
        task_metrics = (
            event["Task Metrics"] for event in events if "Task Metrics" in event
        )
        return (
            max(m["Shuffle Read Metrics"]["Total Records Read"] for m in task_metrics)
            / NUM_ROWS
        )

    return run_job


def test_flat_table_is_sorted_in_small_partitions(session, source):
    flat_df = JOBS["sales_flat_table"](session, source)
    rows_per_file_df = flat_df.groupBy("_metadata.file_name").count()
    assert (
        max(row_count for _, row_count in rows_per_file_df.collect()) < 0.3 * NUM_ROWS
    )
    assert_matches_sql(flat_df, source, load_specification("sales_flat_table"))


def test_cohort_retention_aggregates_customer_months_before_dimension_join(
    spark, source
):
    cohorts_df = JOBS["customer_cohort_retention"](spark, source)
    _, join_subplan = (
        cohorts_df._jdf.queryExecution().optimizedPlan().toString().split("Join ")
    )
    assert "Aggregate" in join_subplan.partition("Relation")[0]


def test_recommendations_are_scored_in_small_partitions(largest_task, session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert largest_task("product_recommendations") < 0.25


def test_product_pairs_are_generated_and_counted_in_small_partitions(
    largest_task, session
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert largest_task("products_bought_together") < 0.25


def test_order_backlog_is_computed_in_small_partitions(largest_task, session, source):
    job_name = "order_backlog_snapshot"
    assert largest_task(job_name) < 0.6
    assert_matches_sql(
        JOBS[job_name](session, source), source, load_specification(job_name)
    )


def test_repeat_purchase_features_are_aggregated_in_small_partitions(largest_task):
    assert largest_task("repeat_purchase_model") < 0.25


def test_quarantine_split_writes_valid_sales_in_small_partitions(session, source):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    warehouse = Warehouse.scratch(session)
    JOBS["sales_quarantine_split"](session, source, warehouse)
    rows_per_file_df = (
        warehouse.table(SILVER, "sound_sales")
        .read()
        .groupBy("_metadata.file_name")
        .count()
    )
    assert (
        max(row_count for _, row_count in rows_per_file_df.collect()) < 0.1 * NUM_ROWS
    )


def test_column_profile_plan_has_no_sort(spark, source):
    assert "Sort [" not in final_plan(JOBS["landing_column_profile"](spark, source))
