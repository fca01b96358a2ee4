"""Full loads from CSV files to the published star schema. All people and orders are synthetic."""

from __future__ import annotations

import gzip
import re
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from smeltery.jobs import silver as jobs
from smeltery.jobs.registry import JOBS
from smeltery.jobs.specifications import load_specification
from smeltery.plans.gold import star_schema
from smeltery.quality.suite import fact_orphans
from smeltery.session import settings
from smeltery.sources.delivery import read_delivery, write_delivery
from smeltery.sources.extracts import read_line_archive
from smeltery.sources.feeds import FEEDS, LOCATIONS, SALES
from smeltery.warehouse import AUDIT, BRONZE, GOLD, SILVER, publishing
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    generated_source_dir,
    query_duckdb,
    layer_row_counts,
    collect_tuples,
)


def statuses(run):
    entries = run.entries().filter(f"layer != '{GOLD}' AND step IS NOT NULL")
    return [
        status for (status,) in collect_tuples(entries.orderBy("step").select("status"))
    ]


def test_full_refresh_logs_row_counts_before_and_after(spark):
    source = generated_source_dir("sf0.001")
    expected = []
    first, second = (
        layer_row_counts(source, landed=landed) for landed in (True, False)
    )
    for layer in (BRONZE, SILVER):
        for row_counts in (first[layer], second[layer]):
            row_counts["all"] = sum(row_counts.values())
        for name, count in first[layer].items():
            expected += [
                (1, layer, name, 0, count),
                (2, layer, name, count, second[layer][name]),
            ]
    log_df = jobs.full_refresh_run_log(spark, source).filter(
        "status = 'ok' AND duration_s >= 0"
    )
    assert_same_rows(log_df.drop("status", "duration_s"), expected)


def test_silver_load_reports_same_counts_on_rerun(spark, warehouse, awkward):
    names = [
        "customers",
        "products",
        "sales",
        "customer_extras",
        "locations",
        "categories",
    ]
    expected = []
    for step, (feed, name) in enumerate(zip(FEEDS, names), start=1):
        rows_in = len(query_duckdb(awkward, f"FROM {feed.name}"))
        cleansed = query_duckdb(awkward, load_specification(f"silver_{name}"))
        null_count = sum(column.null_count for column in cleansed.columns)
        expected.append(
            (feed.name, step, rows_in, len(cleansed), null_count, len(cleansed), "ok")
        )
    for _ in range(2):
        assert_same_rows(
            jobs.load_silver(spark, awkward, warehouse).drop("duration_s"), expected
        )


def test_only_csv_files_are_ingested(spark, tmp_path, caplog):
    content = b"cid,cntry\nK-1,DE\n"
    (tmp_path / "erp_loc_a101.CSV").write_bytes(content)
    (tmp_path / "erp_loc_a101.csv.bak").write_bytes(content)
    (tmp_path / "erp_loc_a101_more.csv.gz").write_bytes(gzip.compress(content))
    delivery_df = read_delivery(spark, str(tmp_path), LOCATIONS).filter("NOT is_header")
    expected = [("erp_loc_a101.CSV",), ("erp_loc_a101_more.csv.gz",)]
    assert_same_rows(delivery_df.select("file_name"), expected)
    assert "erp_loc_a101.csv.bak" in caplog.text


def test_only_first_line_is_header_across_file_splits(spark, tmp_path):
    lines = ["cid,cntry", *(f"K{i},DE" for i in range(300))]
    for name in ("erp_loc_a101_a.csv", "ERP_LOC_A101 [b] 5%.csv"):
        (tmp_path / name).write_text("\n".join(lines))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "999",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, small_split_conf):
        delivery_df = read_delivery(spark, str(tmp_path), LOCATIONS).select(
            "raw_line", "is_header"
        )
        assert_same_rows(delivery_df, [(line, line == lines[0]) for line in lines * 2])


def test_multipart_delivery_round_trips(spark, awkward, tmp_path):
    archive_df = read_line_archive(spark, awkward).filter(f"feed = '{SALES.name}'")
    write_delivery(archive_df, str(tmp_path / "delivery"), lines_per_part=50)
    df = read_delivery(spark, str(tmp_path / "delivery"), SALES)
    assert_same_rows(
        df.filter("NOT is_header"), archive_df.filter("NOT is_header").drop("line_no")
    )


def test_full_run_overwrites_unvalidated_gold_tables_but_not_a_release(
    spark, warehouse, awkward
):
    job = "warehouse_end_to_end"
    JOBS["fact_sales"](spark, awkward, warehouse)
    assert_matches_sql(
        JOBS[job](spark, awkward, warehouse), awkward, load_specification(job)
    )
    assert warehouse.table(AUDIT, publishing.GOLD_CHECKS).row_count() == 3

    JOBS["fact_sales_conformed"](spark, awkward, warehouse)
    with pytest.raises(publishing.AlreadyReleased):
        JOBS[job](spark, awkward, warehouse)
