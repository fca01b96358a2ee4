"""Jobs that cleanse the extracts into stored silver tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.silver import DEFAULT_AS_OF, prepare_for_storage
from smeltery.sources.delivery import unpack_archive
from smeltery.sources.extracts import read_extracts
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    EXTRAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from smeltery.warehouse import SILVER, Warehouse, loads
from smeltery.warehouse.run_log import Run


def load_silver(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load all six silver tables, and report rows read, rows written and duration."""
    run = Run(warehouse or Warehouse.scratch(spark))
    bronze = read_extracts(spark, source_dir)
    loads.load_silver(run, bronze, as_of)
    return loads.silver_report(run, bronze)


def full_refresh_run_log(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh bronze and silver from the archived files, then from the extracts; return the log."""
    warehouse = warehouse or Warehouse.scratch(spark)
    archive_run = Run(warehouse)
    loads.load_bronze(archive_run, unpack_archive(spark, source_dir))
    loads.load_silver(archive_run)
    extract_run = Run(warehouse)
    loads.land_tables(extract_run, read_extracts(spark, source_dir))
    loads.load_silver(extract_run)
    return extract_run.log.read().select(
        "run_no",
        "layer",
        "table_name",
        "rows_before",
        "rows_after",
        "status",
        "duration_s",
    )


def silver_customers(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each customer's latest record, with names trimmed and codes mapped to labels."""
    return _refresh_silver_table(spark, source_dir, CUSTOMERS, warehouse)


def silver_products(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the product versions with split keys, and end dates derived from the next version."""
    return _refresh_silver_table(spark, source_dir, PRODUCTS, warehouse)


def silver_sales(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the sales lines with parsed dates and repaired amounts and prices."""
    return _refresh_silver_table(spark, source_dir, SALES, warehouse)


def silver_customer_extras(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Store ERP birth dates and genders, keyed by CRM customer number."""
    return _refresh_silver_table(spark, source_dir, EXTRAS, warehouse, as_of)


def silver_locations(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store standardized ERP countries, keyed by CRM customer number."""
    return _refresh_silver_table(spark, source_dir, LOCATIONS, warehouse)


def silver_categories(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store ERP product categories with trimmed text columns."""
    return _refresh_silver_table(spark, source_dir, CATEGORIES, warehouse)


def _refresh_silver_table(
    spark: SparkSession,
    source_dir: str,
    feed: Feed,
    warehouse: Warehouse | None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite a silver table with its cleansed extract, and return the stored feed columns."""
    warehouse = warehouse or Warehouse.scratch(spark)
    df = prepare_for_storage(feed, read_extracts(spark, source_dir)[feed], as_of)
    warehouse.table(SILVER, feed.name).replace(df)
    return warehouse.silver()[feed]
