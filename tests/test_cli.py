"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import pytest

from smeltery.cli import main
from smeltery.jobs.specifications import load_specification
from tests import small_delivery
from tests.support import assert_matches_sql, assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_watched_files_are_cleansed_and_released_only_without_orphans(spark, tmp_path):
    warehouse_args = [str(tmp_path / "warehouse"), "--prefix", "watched_"]
    delivery_dir = small_delivery.write(tmp_path / "delivery")
    assert main(["watch", *warehouse_args, delivery_dir]) == 0
    unknown_customer_csv = "header\nO4,PEG-1,9,20240301,20240303,20240310,5,1,5\n"
    (tmp_path / "delivery" / "crm_sales_details_late.csv").write_text(
        unknown_customer_csv
    )
    assert main(["watch", *warehouse_args, delivery_dir]) == 0
    assert main(["refresh", *warehouse_args]) == 0

    assert main(["release", *warehouse_args]) == 1
    assert main(["release", *warehouse_args, "--conformed"]) == 0
    assert main(["refresh", *warehouse_args]) == 0
    customers_df = spark.table("watched_gold.dim_customers").select(
        "customer_id", "is_inferred"
    )
    assert_same_rows(customers_df, [(None, True), (1, False), (2, False), (9, True)])


def test_user_errors_log_readable_messages(tmp_path, caplog):
    warehouse_args = [str(tmp_path), "--prefix", "unloaded_"]
    assert main(["check", *warehouse_args]) == 2
    assert "has not been loaded" in caplog.text
    assert main(["sql", *warehouse_args, "SELECT * FROM fact_sails"]) == 2
    assert "fact_sails" in caplog.text


def test_jobs_are_listed_and_run_by_name(spark, awkward, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "silver_locations" in capsys.readouterr().out

    output_dir = str(tmp_path / "locations")
    assert main(["run", "silver_locations", awkward, "--output", output_dir]) == 0
    assert_matches_sql(
        spark.read.parquet(output_dir), awkward, load_specification("silver_locations")
    )
    assert main(["run", "silver_locations", awkward, "--as-of", "2025-01-01"]) == 2
