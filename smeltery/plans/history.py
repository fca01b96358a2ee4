"""SCD Type 2 history: every version of a product or customer, with its validity interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, date_sub, isnull, lag, lead, row_number, struct

from smeltery.operators.intervals import as_of_join
from smeltery.operators.numbering import number_rows
from smeltery.operators.rows import first_per_key
from smeltery.plans.gold import product_versions
from smeltery.plans.silver import CUSTOMER_ATTRIBUTES, customer_precedence
from smeltery.sources.feeds import PRODUCTS, SALES, Layer


def product_history(silver: Layer) -> DataFrame:
    """Build the product dimension including past versions, each with a unique ``version_key``."""
    versions = product_versions(silver)
    order_by = list(dict.fromkeys(["product_number", "start_date", *versions.columns]))
    keyed_versions = number_rows(versions, order_by, "version_key")
    return keyed_versions.withColumn("is_current", isnull("end_date"))


def customer_history(customers: DataFrame) -> DataFrame:
    """Build customer history from cleansed, dated rows, with a new version per attribute change.

    Rows are first deduplicated by customer and day, which bounds each window partition's size.
    """
    dated = customers.dropna(subset=["cst_id", "cst_create_date"])
    daily = first_per_key(dated, ["cst_id", "cst_create_date"], customer_precedence())
    window = Window.partitionBy("cst_id").orderBy("cst_create_date")
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    next_start = lead("cst_create_date").over(window)
    flagged = daily.withColumn(
        "changed", ~attributes.eqNullSafe(lag(attributes).over(window))
    )
    return flagged.filter("changed").select(
        "cst_id",
        row_number().over(window).alias("version_no"),
        *CUSTOMER_ATTRIBUTES,
        col("cst_create_date").alias("valid_from"),
        date_sub(next_start, 1).alias("valid_to"),
        next_start.isNull().alias("is_current"),
    )


def _cost_versions(products: DataFrame) -> DataFrame:
    """Prepare product versions for the as-of join, renaming the join keys to match sales.

    Versions superseded on their start date are excluded. The remaining intervals are contiguous,
    so the most recently started version is always the valid one.
    """
    return products.filter(
        "prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt"
    ).selectExpr(
        "prd_key AS sls_prd_key",
        "prd_start_dt AS sls_order_dt",
        "struct(prd_id, prd_start_dt, prd_cost) AS version",
    )


def sales_at_cost(silver: Layer) -> DataFrame:
    """Join each sales line to the product version valid on its order date and add the margin."""
    sales = silver[SALES].drop("sls_ship_dt", "sls_due_dt", "sls_price")
    sales_with_cost = as_of_join(
        sales, _cost_versions(silver[PRODUCTS]), "sls_prd_key", "sls_order_dt"
    )
    margin = "sls_sales - bigint(sls_quantity) * version.prd_cost AS margin"
    return sales_with_cost.selectExpr(*sales.columns, "version.*", margin)
