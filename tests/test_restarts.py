"""Merges and streams produce the same rows regardless of batch boundaries or restarts."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from smeltery.incremental.totals import apply_batch_to_totals
from smeltery.jobs.registry import JOBS
from smeltery.jobs.specifications import load_specification
from smeltery.session import create_small_dataframe
from smeltery.sources.delivery import read_delivery_stream
from smeltery.sources.extracts import read_delta
from smeltery.sources.feeds import CRM_FEEDS, CUSTOMERS, SALES
from smeltery.streaming import customers, landing, runner
from smeltery.warehouse import GOLD, SILVER, StoredTable
from tests import awkward_feeds, small_delivery
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    reopen_warehouse,
)


@contextmanager
def crashing(table_name: str, batch: int, *, committed: bool):
    """Inject a crash just before or after a table commits a batch; expect the block to raise."""
    original_record = StoredTable._record

    def record_or_crash(table, version):
        should_crash = table.name.endswith(f".{table_name}") and version.batch == batch
        if committed or not should_crash:
            original_record(table, version)
        if should_crash:
            raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_record", record_or_crash)
        with pytest.raises(Exception, match="made-up crash"):
            yield


@pytest.fixture(scope="module")
def without_second_batch(tmp_path_factory):
    """Write the edge-case tables without delta batch 2, as if it had not arrived yet."""
    tables = awkward_feeds.tables(seed=1)
    for feed in CRM_FEEDS:
        tables[feed.delta] = tables[feed.delta].filter(pc.field("batch_no") != 2)
    return awkward_feeds.write(tmp_path_factory.mktemp("early"), tables)


def test_totals_write_only_groups_affected_by_batch(spark, warehouse):
    def make_df(*rows):
        return create_small_dataframe(
            spark, rows, "month string, line_count int, amount int"
        )

    totals = warehouse.table(GOLD, "totals")
    apply_batch_to_totals(
        totals, ["month"], 1, make_df(("May", 1, 5), ("June", 1, 7), (None, 1, None))
    )
    for _ in range(2):
        apply_batch_to_totals(
            totals,
            ["month"],
            2,
            make_df((None, 1, 9)),
            taken_back=make_df(("June", 1, 7)),
        )

    assert_same_rows(totals.read(), [("May", 1, 5), (None, 2, 9)])
    last_load_df = spark.read.parquet(f"{totals.path}/{totals.version.folders[-1]}")
    assert_same_rows(last_load_df.select("month"), [("June",), (None,)])


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("stream_file_landing", SALES.name),
        ("stream_silver_sales", "sales_changes"),
        ("stream_fact_sales", "fact_sales_changes"),
        ("stream_daily_sales", "daily_sales"),
        ("stream_quality_monitor", "hourly_sales_quality"),
        ("stream_latest_customers", "current_customers"),
        ("stream_early_sales_match", "customer_arrivals"),
    ],
)
def test_stream_recovers_from_crash_with_split_input(
    spark, warehouse, tmp_path, job, table
):
    """Rows arrive out of order in three files, with duplicates across files."""
    tables = awkward_feeds.tables(seed=3)
    streamed = {
        name: tables.pop(name) for name in (SALES.delta, CUSTOMERS.delta, "feed_lines")
    }
    source = awkward_feeds.write(tmp_path, tables)

    def write_part_and_run(part):
        awkward_feeds.write_part(tmp_path, streamed, part, of=3)
        return JOBS[job](spark, source, reopen_warehouse(warehouse))

    write_part_and_run(0)
    with crashing(table, batch=1, committed=True):
        write_part_and_run(1)
    assert_matches_sql(write_part_and_run(2), source, load_specification(job))


def test_micro_batches_use_adaptive_query_execution(spark, warehouse, awkward):
    counts_df = (
        read_delta(spark, awkward, SALES, stream=True).groupBy("batch_no").count()
    )
    plans = []

    def capture_plan(batch_df, batch_id):
        plans.append(final_plan(batch_df.distinct()))

    runner.start(
        warehouse, "counts", counts_df, capture_plan, every=None
    ).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]


def test_early_sale_is_pending_until_customer_arrival_or_timeout(
    spark, warehouse, tmp_path
):
    def make_delta(id_column, rows):
        timestamps = [datetime(2025, 1, 1) + timedelta(hours=hour) for hour, _ in rows]
        columns = {
            "change_id": pa.array([hour for hour, _ in rows], pa.int64()),
            "received_at": pa.array(timestamps, pa.timestamp("us")),
            id_column: pa.array([customer for _, customer in rows], pa.string()),
        }
        return pa.table(columns)

    def run_matching(sales, arrivals):
        deltas = {
            SALES: make_delta("sls_cust_id", sales),
            CUSTOMERS: make_delta("cst_id", arrivals),
        }
        for feed, table in deltas.items():
            (delta_dir := tmp_path / f"{feed.delta}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                table, delta_dir / f"{len(list(delta_dir.iterdir()))}.parquet"
            )
        streams = (
            read_delta(spark, str(tmp_path), feed, stream=True) for feed in deltas
        )
        empty_customers_df = create_small_dataframe(spark, [], "cst_id bigint")
        customers.match_early_sales(
            warehouse, *streams, empty_customers_df
        ).awaitTermination()
        matches_df = warehouse.table(SILVER, customers.EARLY_SALES).read()
        return matches_df.select("customer_id", "status", "wait_s")

    initial_df = run_matching(sales=[(0, "1"), (1, "2")], arrivals=[])
    assert_same_rows(initial_df, [(1, "waiting", None), (2, "waiting", None)])
    expected = [(1, "waited", 48 * 3600), (2, "expired", None), (3, "waiting", None)]
    assert_same_rows(run_matching(sales=[(50, "3")], arrivals=[(48, "1")]), expected)
    assert_same_rows(run_matching(sales=[(1, "2")], arrivals=[]), expected)


def test_csv_files_are_ingested_incrementally(spark, warehouse, tmp_path):
    def ingest_and_summarize():
        landing.ingest_lines(
            warehouse, read_delivery_stream(spark, str(tmp_path))
        ).awaitTermination()
        return {
            row.file_name: row[2:]
            for row in landing.summarize_ingested_files(warehouse).collect()
        }

    (tmp_path / "erp_loc_a101_monday.csv").write_text("cid,cntry\nK-3,\nK-3,\nK-4\n")
    assert ingest_and_summarize() == {"erp_loc_a101_monday.csv": (2, 2, 1)}
    small_delivery.write(tmp_path)
    stats = ingest_and_summarize()
    assert len(stats) == 7
    assert (stats["erp_loc_a101_monday.csv"], stats["sales_details.csv"]) == (
        (2, 2, 1),
        (2, 1, 1),
    )
