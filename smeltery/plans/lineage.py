"""Row-level lineage from the star schema back to source file lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from smeltery.operators.joins import lookup
from smeltery.operators.rows import (
    deduplicate_with_counts,
    first_per_key,
    with_source_labels,
    union_all,
)
from smeltery.plans import bronze, gold, silver
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    EXTRAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from smeltery.sources.scratch import materialize_all

_LINE_ID_COLUMNS = ("feed", "file_name", "line_no")


def trace_gold(lines: DataFrame) -> DataFrame:
    """Map each gold view and business key to the numbered CSV ``lines`` it derives from.

    ``gold_rows`` is the number of view rows with that key that the line contributes to, computed
    without building them. Ties under the cleansing rules are broken by file name and line number.
    """
    bronze_layer = bronze.build_bronze_layer(lines, *_LINE_ID_COLUMNS)
    extras = silver.cleanse_extras(bronze_layer[EXTRAS], silver.DEFAULT_AS_OF).select(
        "cid", *_LINE_ID_COLUMNS
    )
    locations = silver.cleanse_locations(bronze_layer[LOCATIONS]).select(
        "cid", *_LINE_ID_COLUMNS
    )
    categories = bronze_layer[CATEGORIES].selectExpr("id AS cat_id", *_LINE_ID_COLUMNS)

    customers_with_id = silver.cleanse_customers(bronze_layer[CUSTOMERS]).filter(
        "cst_id IS NOT NULL"
    )
    customers = first_per_key(
        customers_with_id,
        ["cst_id"],
        [*silver.customer_precedence(), *_LINE_ID_COLUMNS],
    )
    versions = silver.close_product_versions(
        silver.cleanse_products(bronze_layer[PRODUCTS]), *_LINE_ID_COLUMNS
    )
    customers, products = materialize_all(
        customers.selectExpr("cst_id", "cst_key AS cid", *_LINE_ID_COLUMNS)
        .transform(_with_match_count, extras, "cid", "extras")
        .transform(_with_match_count, locations, "cid", "locations")
        .withColumn("customer_rows", col("extras") * col("locations")),
        versions.filter("prd_end_dt IS NULL")
        .select("prd_key", "cat_id", *_LINE_ID_COLUMNS)
        .transform(_with_match_count, categories, "cat_id", "product_rows"),
    )

    def join_source_lines(
        dimension: DataFrame, table: DataFrame, key: str
    ) -> DataFrame:
        return lookup(
            dimension.drop(*_LINE_ID_COLUMNS),
            table,
            [key],
            how="inner",
            hot_in=dimension,
            fan_out=True,
        )

    sales = gold.join_sales_to_dimensions(
        silver.cleanse_sales(bronze_layer[SALES]),
        customers.selectExpr("cst_id AS customer_id", "customer_rows"),
        products.groupBy(col("prd_key").alias("product_number")).agg(
            F.sum("product_rows").alias("product_rows")
        ),
    )
    fact_row_count = expr("coalesce(customer_rows, 1) * coalesce(product_rows, 1)")
    matched_extras = join_source_lines(customers, extras, "cid")
    matched_locations = join_source_lines(customers, locations, "cid")
    matched_categories = deduplicate_with_counts(
        join_source_lines(products, categories, "cat_id").select(
            "prd_key", *_LINE_ID_COLUMNS
        )
    )
    return union_all(
        [
            _build_lineage_entries(
                "dim_customers", customers, "cst_id", col("customer_rows")
            ),
            _build_lineage_entries(
                "dim_customers", matched_extras, "cst_id", col("locations")
            ),
            _build_lineage_entries(
                "dim_customers", matched_locations, "cst_id", col("extras")
            ),
            _build_lineage_entries(
                "dim_products", products, "prd_key", col("product_rows")
            ),
            _build_lineage_entries(
                "dim_products", matched_categories, "prd_key", col("copies")
            ),
            _build_lineage_entries("fact_sales", sales, "sls_ord_num", fact_row_count),
        ]
    )


def _with_match_count(
    rows: DataFrame, table: DataFrame, key: str, name: str
) -> DataFrame:
    """Add column ``name`` with each row's fan-out in a left join to ``table`` (1 if unmatched)."""
    return lookup(rows, deduplicate_with_counts(table.select(key), name), [key]).fillna(
        1, [name]
    )


def _build_lineage_entries(
    view_name: str, rows: DataFrame, business_key: str, gold_row_count: Column
) -> DataFrame:
    key = col(business_key).cast("string").alias("business_key")
    return with_source_labels(
        rows.select(key, *_LINE_ID_COLUMNS, gold_row_count.alias("gold_rows")),
        view_name=view_name,
    )
