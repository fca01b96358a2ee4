"""A star schema in which every sales line references exactly one customer and one product.

The plain star schema mirrors the sources: a duplicate master record double-counts its sales, and a
missing one leaves a null foreign key that an inner join drops. The conformed schema always
reconciles with silver and always passes the gold checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, isnull, lit

from smeltery.functions import NOT_AVAILABLE
from smeltery.operators.numbering import number_rows
from smeltery.operators.rows import first_per_key
from smeltery.plans.gold import (
    SURROGATE_KEYS,
    StarSchema,
    enrich_customers,
    get_current_products,
    build_sales_fact,
)
from smeltery.session import run_in_parallel, create_small_dataframe
from smeltery.sources.feeds import CATEGORIES, EXTRAS, LOCATIONS, SALES, Layer

# Surrogate key of the unknown member, used for sales lines with a null customer or product.
UNKNOWN_KEY = 0


def conformed_star(silver: Layer) -> StarSchema:
    """Build dimensions with one row per business key, and a fact table with one per sales line.

    A key found only in sales gets an inferred member, flagged ``is_inferred``. If several current
    products share a product number, the latest is kept.
    """
    silver = _deduplicate_erp_rows(silver)
    sales = silver[SALES]
    customer_ids = sales.selectExpr("sls_cust_id AS customer_id")
    product_numbers = sales.selectExpr("sls_prd_key AS product_number")
    customers, products = run_in_parallel(
        sales.sparkSession,
        lambda: _build_dimension(
            enrich_customers(silver), customer_ids, "create_date", "customer_key"
        ),
        lambda: _build_dimension(
            get_current_products(silver), product_numbers, "start_date", "product_key"
        ),
    )
    fact = build_sales_fact(sales, customers, products).fillna(
        UNKNOWN_KEY, SURROGATE_KEYS
    )
    return StarSchema(customers, products, fact)


def _deduplicate_erp_rows(silver: Layer) -> Layer:
    """Keep the most complete row per key in each ERP table."""
    is_gender_missing, is_country_missing = (
        col(name) == NOT_AVAILABLE for name in ("gen", "cntry")
    )
    for feed, key, order_by in (
        (EXTRAS, "cid", [isnull("bdate"), is_gender_missing, "bdate", "gen"]),
        (LOCATIONS, "cid", [is_country_missing, "cntry"]),
        (
            CATEGORIES,
            "id",
            [asc_nulls_last(name) for name in ("cat", "subcat", "maintenance")],
        ),
    ):
        silver = silver.replacing(feed, first_per_key(silver[feed], [key], order_by))
    return silver


def _build_dimension(
    members: DataFrame, fact_keys: DataFrame, date_col: str, surrogate_key: str
) -> DataFrame:
    """Return the latest member, or an inferred one, for each key in either input and for null."""
    (business_key,) = fact_keys.columns
    unknown_member = create_small_dataframe(
        fact_keys.sparkSession, [(None,)], fact_keys.schema.toDDL()
    )
    inferred_members = (
        fact_keys.union(unknown_member).distinct().withColumn("is_inferred", lit(True))
    )
    source_members = members.dropna(subset=business_key).withColumn(
        "is_inferred", lit(False)
    )
    candidates = source_members.unionByName(inferred_members, allowMissingColumns=True)
    deduplicated = first_per_key(
        candidates, [business_key], ["is_inferred", desc(date_col), *members.columns]
    )
    return number_rows(deduplicated, [business_key], surrogate_key, first=UNKNOWN_KEY)
