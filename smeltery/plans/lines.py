"""Sales lines for reporting, with selected attributes and measures weighted by match count.

The fact table repeats a line for every dimension row it matches. Reports get the same totals more
cheaply by pre-aggregating: dimension rows are counted by key and requested attributes before the
join, and each line's measures are multiplied by that count. This avoids both surrogate key
generation and join fan-out from heavily duplicated dimension keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from smeltery.functions import any_null
from smeltery.operators.joins import lookup
from smeltery.operators.rows import deduplicate_with_counts, filter_without_pushdown
from smeltery.operators.skew import estimate_task_count
from smeltery.plans.gold import enrich_customers, get_current_products
from smeltery.session import run_in_parallel
from smeltery.sources.feeds import CUSTOMERS, SALES, Layer
from smeltery.sources.scratch import materialize

MEASURES = ("line_count", "quantity", "sales_amount")


def sales_lines(silver: Layer) -> DataFrame:
    """Return cleansed sales lines with business keys and ``MEASURES``, using fact column names."""
    return silver[SALES].selectExpr(
        "sls_cust_id",
        "sls_prd_key",
        "sls_ord_num AS order_number",
        "sls_order_dt AS order_date",
        "sls_ship_dt AS shipping_date",
        "sls_due_dt AS due_date",
        "1L AS line_count",
        "bigint(sls_quantity) AS quantity",
        "bigint(sls_sales) AS sales_amount",
    )


def lines_with_attributes(
    silver: Layer, *, customer: Sequence[str] = (), product: Sequence[str] = ()
) -> DataFrame:
    """Add the given dimension columns to ``sales_lines``. Totals match the flat sales table."""
    join_customers, join_products = run_in_parallel(
        silver[SALES].sparkSession,
        lambda: _make_weighted_join(
            silver, count_customer_copies(silver, *customer), "sls_cust_id", customer
        ),
        lambda: _make_weighted_join(
            silver, count_product_copies(silver, *product), "sls_prd_key", product
        ),
    )
    return sales_lines(silver).transform(join_customers).transform(join_products)


def lines_with_products(silver: Layer, *columns: str) -> DataFrame:
    """Like ``lines_with_attributes``, but join only the product dimension.

    Intended for reports that aggregate by customer before joining the customer dimension.
    """
    join_products = _make_weighted_join(
        silver, count_product_copies(silver, *columns), "sls_prd_key", columns
    )
    return sales_lines(silver).transform(join_products)


def count_customer_copies(silver: Layer, *columns: str) -> DataFrame:
    """Count customer dimension rows by ``customer_id`` and ``columns``, as ``copies``."""
    return deduplicate_with_counts(
        enrich_customers(silver).selectExpr(*dict.fromkeys(["customer_id", *columns]))
    )


def count_product_copies(silver: Layer, *columns: str) -> DataFrame:
    """Count product dimension rows by ``product_number`` and ``columns``, as ``copies``."""
    group_columns = dict.fromkeys(["product_number", *columns])
    return deduplicate_with_counts(
        get_current_products(silver).selectExpr(*group_columns)
    )


def distinct_non_null(df: DataFrame) -> DataFrame:
    """Drop rows containing nulls and deduplicate, repartitioning to bound the data per task."""
    non_null = filter_without_pushdown(df, ~any_null(df.columns))
    return non_null.repartition(estimate_task_count(df), *df.columns).distinct()


def filter_known_customers(df: DataFrame, silver: Layer) -> DataFrame:
    """Keep rows whose ``customer_id`` is in the dimension. ``df`` must not be skewed on that key.

    This avoids a semi join, which Spark would push below the upstream aggregation, sorting all
    sales lines of a catch-all account in a single task.
    """
    num_partitions = estimate_task_count(silver[SALES])
    customer_ids = silver[CUSTOMERS].selectExpr("cst_id AS customer_id")
    distinct_ids = customer_ids.repartition(num_partitions, "customer_id").distinct()
    return df.repartition(num_partitions, "customer_id").join(
        distinct_ids, "customer_id"
    )


def _make_weighted_join(
    silver: Layer, dimension_counts: DataFrame, sales_key: str, columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds dimension ``columns`` and weights measures by match count.

    The dimension is materialized first. Otherwise Spark would shuffle all sales lines before
    learning whether it can be broadcast, which is nearly always true when ``columns`` is empty.
    """
    dimension_key = dimension_counts.columns[0]
    # Lines with zero or one match both have weight 1, so only duplicate keys affect the weights.
    lookup_table = materialize(
        dimension_counts if columns else dimension_counts.filter("copies > 1")
    )

    def apply_weighted_join(sales: DataFrame) -> DataFrame:
        joined = lookup(
            sales, lookup_table, {sales_key: dimension_key}, hot_in=silver[SALES]
        )
        weighted_measures = {
            name: col(name) * coalesce("copies", lit(1)) for name in MEASURES
        }
        return joined.withColumns(weighted_measures).drop(
            "copies", *{dimension_key}.difference(columns)
        )

    return apply_weighted_join
