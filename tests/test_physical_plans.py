"""Test the physical plan properties that determine how jobs scale to large tables."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from smeltery.jobs.registry import JOBS
from smeltery.operators.rows import filter_without_pushdown
from smeltery.plans.gold import star_schema
from smeltery.plans.silver import cleanse
from smeltery.sources.extracts import read_extracts
from smeltery.sources.feeds import CUSTOMERS, EXTRAS, LOCATIONS, PRODUCTS, SALES
from tests.support import final_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this size in bytes.
JIT_LIMIT = 8_000


@pytest.fixture
def silver(spark, awkward):
    return cleanse(read_extracts(spark, awkward))


@pytest.mark.parametrize(
    ("feed", "shuffles"),
    [(CUSTOMERS, 1), (PRODUCTS, 1), (SALES, 0), (EXTRAS, 0), (LOCATIONS, 0)],
)
def test_cleansing_shuffles_only_for_cross_row_operations(silver, feed, shuffles):
    plan = final_plan(silver[feed])
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan


def test_sales_scan_prunes_unused_columns(silver):
    plan = final_plan(silver[SALES].select("sls_prd_key", "sls_order_dt"))
    assert "ReadSchema: struct<sls_prd_key:string,sls_order_dt:string>" in plan


def test_key_filter_is_pushed_down_through_cleansing(silver):
    plan = final_plan(silver[SALES].filter("sls_prd_key = 'X'"))
    assert "EqualTo(sls_prd_key,X)" in plan


def test_filter_without_pushdown_does_not_reparse_columns(silver):
    is_inconsistent = expr("sls_sales != bigint(sls_quantity) * sls_price")
    plan = final_plan(filter_without_pushdown(silver[SALES], is_inconsistent))
    (filter_node,) = (line for line in plan.splitlines() if " Filter " in line)
    assert "RLIKE" not in filter_node


def test_sales_cleansing_codegen_stays_below_jit_limit(silver, capsys):
    silver[SALES].explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT


@pytest.mark.parametrize("job", ["fact_sales", "sales_flat_table"])
def test_stored_sales_are_sorted_by_date_within_each_file(as_if_large, awkward, job):
    files = JOBS[job](as_if_large, awkward).inputFiles()
    dates_per_file = [
        pq.read_table(file)["order_date"].drop_null().to_pylist() for file in files
    ]
    assert len(dates_per_file) > 1 and all(
        dates == sorted(dates) for dates in dates_per_file
    )


def test_reports_aggregate_before_shuffle_when_dimensions_are_small(spark, awkward):
    plan = final_plan(JOBS["sales_trend"](spark, awkward))
    assert not re.search(r"hashpartitioning\(sls_", plan)


def test_fact_sales_avoids_forced_broadcast_and_single_partition(as_if_large, awkward):
    plan = final_plan(
        star_schema(cleanse(read_extracts(as_if_large, awkward))).fact_sales
    )
    assert not re.search("Broadcast|SinglePartition|Cartesian", plan)


@pytest.mark.parametrize(
    "job",
    [
        "fact_sales_as_of",
        "layer_reconciliation",
        "sales_demographic_cube",
        "customer_cohort_retention",
        "customer_duplicate_candidates",
        "products_bought_together",
    ],
)
def test_jobs_avoid_forced_broadcast_and_single_partition(as_if_large, awkward, job):
    plan = final_plan(JOBS[job](as_if_large, awkward))
    assert not re.search("Broadcast|SinglePartition|Cartesian", plan)
