"""Run checks and reports against a stored warehouse, without the source extracts."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from smeltery.jobs.registry import JOBS
from smeltery.operators.rows import with_source_labels, union_all
from smeltery.warehouse import Warehouse


def accepts_warehouse(job: str) -> bool:
    """Return whether the job accepts a warehouse in place of a directory of extracts."""
    return "source" in inspect.signature(JOBS[job]).parameters


def run_job_on_warehouse(
    warehouse: Warehouse, job: str, **options: object
) -> DataFrame:
    """Run the named check, report or model against the stored layers."""
    if not accepts_warehouse(job):
        raise ValueError(f"The job {job} needs a folder of extracts")
    return JOBS[job](warehouse.spark, warehouse, **options)


def compute_audit_metrics(warehouse: Warehouse) -> DataFrame:
    """Combine key metrics from all three layers, to help detect rows lost after a load.

    Each ``figure`` is identified by ``query_name``, ``subject`` and ``item``. No table is modified.
    """

    def unpivot_monthly_metrics(monthly_df: DataFrame) -> DataFrame:
        metrics = monthly_df.filter("bronze_rows > 0").unpivot(
            "order_month", None, "subject", "figure"
        )
        return metrics.selectExpr("subject", "string(order_month)", "figure")

    transforms = {
        "check_value_domains": lambda df: df.select(
            "column_name", "domain_value", "row_count"
        ),
        "check_fact_orphans": lambda df: (
            df.groupBy(lit("missing_link").alias("subject"), "missing_link").count()
        ),
        "layer_reconciliation": unpivot_monthly_metrics,
        "sales_category_rollup": lambda df: (
            df.filter("depth = 1").select(
                lit("sales_amount"), "category", "sales_amount"
            )
        ),
    }
    return union_all(
        with_source_labels(
            transform(run_job_on_warehouse(warehouse, job)).toDF(
                "subject", "item", "figure"
            ),
            query_name=job,
        )
        for job, transform in transforms.items()
    )
