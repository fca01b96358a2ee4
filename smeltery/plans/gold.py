"""Gold layer: the star schema (two dimensions and the sales fact) and its denormalized form.

Assigning surrogate keys triggers Spark jobs eagerly (see ``number_rows``). Code that needs only
dimension attributes should use ``enrich_customers`` or ``get_current_products`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltery.functions import loose_key, survivor
from smeltery.operators.intervals import current_only
from smeltery.operators.joins import lookup, lookup_each
from smeltery.operators.numbering import number_rows
from smeltery.operators.parts import lookup_by_part, part_count
from smeltery.operators.skew import (
    can_broadcast,
    hot_keys,
    hot_keys_per_column,
    estimate_task_count,
)
from smeltery.session import run_in_parallel
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    EXTRAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Layer,
)
from smeltery.sources.scratch import materialize_all

FACT_COLUMNS = (
    "sls_ord_num AS order_number",
    "product_key",
    "customer_key",
    "sls_order_dt AS order_date",
    "sls_ship_dt AS shipping_date",
    "sls_due_dt AS due_date",
    "sls_sales AS sales_amount",
    "sls_quantity AS quantity",
    "sls_price AS price",
)
SURROGATE_KEYS = ("product_key", "customer_key")

_FLAT_PRODUCT_COLUMNS = (
    "product_number",
    "product_name",
    "category",
    "subcategory",
    "product_line",
    "cost",
)


@dataclass(frozen=True)
class StarSchema:
    """The three tables of the star schema. Field names match the published table names."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def star_schema(silver: Layer) -> StarSchema:
    """Build the star schema from the silver layer."""
    customers, products = build_dimensions(silver)
    return StarSchema(
        customers, products, build_sales_fact(silver[SALES], customers, products)
    )


def build_dimensions(silver: Layer) -> list[DataFrame]:
    """Build the customer and product dimensions in parallel."""
    return run_in_parallel(
        silver[CUSTOMERS].sparkSession,
        lambda: customer_dimension(silver),
        lambda: product_dimension(silver),
    )


def enrich_customers(
    silver: Layer, *, loose_keys: bool = False, hot_in: DataFrame | None = None
) -> DataFrame:
    """Join CRM customers to ERP attributes, with one row per combination of matching ERP rows.

    The CRM gender takes precedence unless it is unknown. With ``loose_keys``, customer numbers
    match regardless of ASCII case and trailing spaces.

    If the silver customers are not materialized, pass the raw customers as ``hot_in``. Hot keys
    are then detected there, which avoids deduplicating all customers a second time.
    """
    key_expr = loose_key if loose_keys else col
    customers = silver[CUSTOMERS].withColumn("cid", key_expr("cst_key"))
    extras = silver[EXTRAS].withColumn("cid", key_expr("cid"))
    locations = silver[LOCATIONS].withColumn("cid", key_expr("cid"))

    join_keys = (customers if hot_in is None else hot_in).select(
        key_expr("cst_key").alias("cid")
    )
    skewed_keys = (
        []
        if can_broadcast(extras) and can_broadcast(locations)
        else hot_keys(join_keys, "cid")
    )
    joined = lookup_each(customers, [extras, locations], "cid", skewed_keys)
    return joined.withColumn("gender", survivor("cst_gndr", "gen")).selectExpr(
        "cst_id AS customer_id",
        "cst_key AS customer_number",
        "cst_firstname AS first_name",
        "cst_lastname AS last_name",
        "cntry AS country",
        "cst_marital_status AS marital_status",
        "gender",
        "bdate AS birthdate",
        "cst_create_date AS create_date",
    )


def customer_dimension(silver: Layer, *, loose_keys: bool = False) -> DataFrame:
    """Build the customer dimension, numbering ``customer_key`` from 1 in customer ID order."""
    order_by = ["customer_id", "country", "gender", "birthdate"]
    return number_rows(
        enrich_customers(silver, loose_keys=loose_keys), order_by, "customer_key"
    )


def product_versions(silver: Layer) -> DataFrame:
    """Return all product versions with category and ``end_date``, one row per category match."""
    versions = silver[PRODUCTS]
    return lookup(
        versions, silver[CATEGORIES], {"cat_id": "id"}, hot_in=versions
    ).selectExpr(
        "prd_id AS product_id",
        "prd_key AS product_number",
        "prd_nm AS product_name",
        "cat_id AS category_id",
        "cat AS category",
        "subcat AS subcategory",
        "maintenance",
        "prd_cost AS cost",
        "prd_line AS product_line",
        "prd_start_dt AS start_date",
        "prd_end_dt AS end_date",
    )


def get_current_products(silver: Layer) -> DataFrame:
    """Return the current product versions."""
    return current_only(product_versions(silver), "end_date")


def product_dimension(silver: Layer) -> DataFrame:
    """Build the current-product dimension, numbering ``product_key`` from 1 in start date order."""
    products = get_current_products(silver)
    order_by = list(dict.fromkeys(["start_date", "product_number", *products.columns]))
    return number_rows(products, order_by, "product_key")


def build_sales_fact(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *passthrough_columns: str,
) -> DataFrame:
    """Replace the business keys of cleansed sales with surrogate keys from stored dimensions.

    Unmatched lines get a null key, and lines with several matches appear once per match. Lines
    join to the current product version regardless of their date. The ``passthrough_columns`` of
    ``sales`` come first in the output.
    """
    joined = join_sales_to_dimensions(
        sales,
        customers.selectExpr("customer_id", "customer_key"),
        products.selectExpr("product_number", "product_key"),
        fan_out=True,
    )
    return joined.selectExpr(*passthrough_columns, *FACT_COLUMNS)


def build_flat_sales(
    silver: Layer, raw_customers: DataFrame | None = None
) -> DataFrame:
    """Build the denormalized sales table: every fact row with customer and product attributes.

    Surrogate keys are unique, so joining on business keys gives the same rows as going through the
    fact table, with half the joins and no key generation. ``raw_customers`` is used only for hot
    key detection; see :func:`enrich_customers`.
    """
    customers, products = materialize_all(
        enrich_customers(silver, hot_in=raw_customers).drop(
            "customer_number", "create_date"
        ),
        get_current_products(silver).select(*_FLAT_PRODUCT_COLUMNS),
    )
    sales_columns = (column for column in FACT_COLUMNS if column not in SURROGATE_KEYS)
    joined = join_sales_to_dimensions(silver[SALES], customers, products, fan_out=True)
    return joined.selectExpr(*sales_columns, *customers.columns, *products.columns)


def sales_with_attributes(
    sales: DataFrame,
    star: StarSchema,
    customer_columns: Sequence[str],
    product_columns: Sequence[str],
) -> DataFrame:
    """Like :func:`fact_with_attributes`, but compute the fact rows from ``sales`` on read.

    Surrogate keys and attributes are looked up together, which halves the number of joins.
    """
    joined = join_sales_to_dimensions(
        sales,
        star.dim_customers.select(
            *sorted({"customer_id", "customer_key", *customer_columns})
        ),
        star.dim_products.select(
            *sorted({"product_number", "product_key", *product_columns})
        ),
        fan_out=True,
    )
    return joined.selectExpr(*FACT_COLUMNS, *customer_columns, *product_columns)


def fact_with_attributes(
    star: StarSchema, customer_columns: Sequence[str], product_columns: Sequence[str]
) -> DataFrame:
    """Add columns from both dimensions to a stored fact table, joining on surrogate keys.

    A fact table stored using ``in_parts`` is not shuffled, regardless of dimension size.
    """
    customers = star.dim_customers.selectExpr(
        "customer_key AS _customer", *customer_columns
    )
    products = star.dim_products.selectExpr("product_key AS _product", *product_columns)
    join_specs = [
        (customers, "customer_key", "_customer"),
        (products, "product_key", "_product"),
    ]
    if part_count(star.fact_sales):
        return lookup_by_part(star.fact_sales, join_specs)
    return _join_lookups(star.fact_sales, join_specs, fan_out=False).drop(
        "_customer", "_product"
    )


def join_sales_to_dimensions(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *,
    fan_out: bool = False,
) -> DataFrame:
    """Left join sales lines to the dimensions on ``product_number`` and ``customer_id``.

    Hot keys (best sellers, catch-all accounts) are spread over many tasks. The last join's tasks
    are sized for the wider output rows, so a subsequent sort does not spill. See ``lookup`` for
    ``fan_out``.
    """
    join_specs = [
        (products, "sls_prd_key", "product_number"),
        (customers, "sls_cust_id", "customer_id"),
    ]
    growth_factor = 1 + len(customers.columns + products.columns) / len(sales.columns)
    return _join_lookups(
        sales, join_specs, fan_out, last_tasks=estimate_task_count(sales, growth_factor)
    )


def _join_lookups(
    df: DataFrame,
    join_specs: Sequence[tuple[DataFrame, str, str]],
    fan_out: bool,
    last_tasks: int | None = None,
) -> DataFrame:
    """Join each ``(table, left_key, right_key)`` to ``df``, detecting all hot keys in one pass."""
    hot_keys_per_join = [[] for _ in join_specs]
    if not all(can_broadcast(table) for table, _, _ in join_specs):
        hot_keys_per_join = hot_keys_per_column(
            df, *([left_key] for _, left_key, _ in join_specs)
        )
    for (table, left_key, right_key), skewed_keys in zip(
        join_specs, hot_keys_per_join, strict=True
    ):
        num_tasks = last_tasks if table is join_specs[-1][0] else None
        df = lookup(
            df,
            table,
            {left_key: right_key},
            hot=skewed_keys,
            fan_out=fan_out,
            tasks=num_tasks,
        )
    return df
