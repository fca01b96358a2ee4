"""Jobs that build and publish the star schema and the related SCD Type 2 tables."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.jobs.sources import Source, get_star_schema
from smeltery.operators.parts import in_parts
from smeltery.plans import gold, history
from smeltery.plans.bronze import build_bronze_layer
from smeltery.plans.conformed import conformed_star
from smeltery.plans.consolidation import consolidate
from smeltery.plans.lineage import trace_gold
from smeltery.plans.silver import (
    DEFAULT_AS_OF,
    cleanse,
    cleanse_customers,
    cleanse_extras,
)
from smeltery.session import run_in_parallel
from smeltery.sources.delivery import unpack_archive
from smeltery.sources.extracts import (
    read_extracts,
    read_extracts_with_deltas,
    read_line_archive,
)
from smeltery.sources.feeds import CUSTOMERS, EXTRAS, SALES
from smeltery.warehouse import SILVER, Warehouse, erasure, glossary, loads, publishing
from smeltery.warehouse.publishing import publish_table
from smeltery.warehouse.run_log import Run

logger = logging.getLogger(__name__)

SALES_BY_MARKET = """
    SELECT year(order_date) AS order_year, country, category,
           count(*) AS line_count, sum(quantity) AS quantity, sum(sales_amount) AS sales_amount
    FROM fact_sales
    LEFT JOIN dim_customers USING (customer_key)
    LEFT JOIN dim_products USING (product_key)
    GROUP BY ALL
"""


def warehouse_end_to_end(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the archived CSV files through all layers; return the fact with dimension attributes.

    Fails if the warehouse's gold layer is a release, since it would not reflect the new load.
    """
    warehouse = _load_from_archive(spark, source_dir, warehouse, as_of)
    return gold.sales_with_attributes(
        warehouse.silver()[SALES],
        publishing.read_published_star(warehouse),
        ["customer_id", "country", "gender"],
        ["product_number", "category"],
    )


def gold_lineage(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the archived CSV files and publish the lineage from source lines to gold rows."""
    warehouse = _load_from_archive(spark, source_dir, warehouse, DEFAULT_AS_OF)
    return publish_table(
        warehouse, "lineage", trace_gold(read_line_archive(spark, source_dir))
    )


def warehouse_consolidation(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one star schema from the extracts and a branch's archive; return its fact table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sites = read_extracts(spark, source_dir), build_bronze_layer(
        read_line_archive(spark, source_dir)
    )
    stars = run_in_parallel(
        spark, *(partial(gold.star_schema, cleanse(bronze)) for bronze in sites)
    )
    merged, branch_keys = consolidate(*stars)
    tables = {
        **vars(merged),
        "fact_sales": in_parts(merged.fact_sales),
        "branch_keys": branch_keys,
    }
    published = publishing.publish_tables(warehouse, tables, prefix="consolidated_")
    star = gold.StarSchema(**{name: published[name] for name in vars(merged)})
    return gold.fact_with_attributes(
        star, ["customer_id", "country"], ["product_number", "cost"]
    )


def customer_data_erasure(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = erasure.DEFAULT_CUTOFF,
) -> DataFrame:
    """Erase lapsed customers' names and birth dates from every layer; return all remaining PII.

    If the warehouse has no customers, it is loaded from the extracts first.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    publishing.require_unreleased(warehouse)
    if not warehouse.table(SILVER, CUSTOMERS.name).row_count():
        run = Run(warehouse)
        loads.land_tables(run, read_extracts(spark, source_dir))
        loads.load_silver(run)
        publishing.publish_views(run)
    for folder in erasure.erase_lapsed_customers(warehouse, cutoff):
        logger.warning("Delete %s to complete the erasure", folder)
    return erasure.personal_data(warehouse)


def dim_customers(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the customer dimension: CRM customers with ERP attributes and surrogate keys."""
    dim_df = gold.customer_dimension(cleanse(read_extracts(spark, source_dir)))
    return publish_table(warehouse or Warehouse.scratch(spark), "dim_customers", dim_df)


def dim_products(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the product dimension: current products with their categories and surrogate keys."""
    dim_df = gold.product_dimension(cleanse(read_extracts(spark, source_dir)))
    return publish_table(warehouse or Warehouse.scratch(spark), "dim_products", dim_df)


def fact_sales(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the sales fact table and the two dimensions it references by surrogate key."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publishing.publish_star(
        warehouse, gold.star_schema(cleanse(read_extracts(spark, source_dir)))
    )
    return publishing.read_published_star(warehouse).fact_sales


def gold_quality_gate(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Release the star schema only if all key and referential integrity checks pass."""
    star = gold.star_schema(cleanse(read_extracts(spark, source_dir)))
    return publishing.release(warehouse or Warehouse.scratch(spark), star)


def fact_sales_conformed(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Release a star schema without orphaned rows or double counting; return its fact table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publishing.release(
        warehouse, conformed_star(cleanse(read_extracts(spark, source_dir)))
    )
    return publishing.read_published_star(warehouse).fact_sales


def gold_adhoc_sql(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    statement: str = SALES_BY_MARKET,
) -> DataFrame:
    """Run ad hoc SQL against the gold views, loading and publishing them first if needed."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publishing.attach(warehouse)
    if not publishing.is_published(warehouse):
        run = Run(warehouse)
        loads.load_silver(run, read_extracts(spark, source_dir))
        publishing.publish_views(run)
    return publishing.query_gold(warehouse, statement)


def gold_data_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List each star schema column with its type, description, null statistics and value range."""
    return glossary.data_catalog(get_star_schema(spark, source))


def dim_customers_loose_keys(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the customer dimension, ignoring case and trailing spaces in the join keys."""
    bronze = read_extracts(spark, source_dir)
    extras = cleanse_extras(bronze[EXTRAS], as_of, loose_keys=True)
    return gold.customer_dimension(
        cleanse(bronze).replacing(EXTRAS, extras), loose_keys=True
    )


def dim_products_history(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish every product version with its validity interval, current flag and surrogate key."""
    dim_df = history.product_history(cleanse(read_extracts(spark, source_dir)))
    return publish_table(
        warehouse or Warehouse.scratch(spark), "dim_products_history", dim_df
    )


def fact_sales_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sales line with the product version, cost and margin as of its order date."""
    return history.sales_at_cost(cleanse(read_extracts(spark, source_dir)))


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from all delivered customer records, not just the latest."""
    raw_customers = read_extracts_with_deltas(spark, source_dir)[CUSTOMERS]
    return history.customer_history(cleanse_customers(raw_customers))


def _load_from_archive(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None, as_of: date
) -> Warehouse:
    warehouse = warehouse or Warehouse.scratch(spark)
    publishing.require_unreleased(warehouse)
    loads.load_all(Run(warehouse), unpack_archive(spark, source_dir), as_of)
    return warehouse
