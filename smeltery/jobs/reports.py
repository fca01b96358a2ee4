"""Jobs that build exact and approximate reports on the gold layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.jobs.sources import Source, get_bronze_layer, get_silver_layer
from smeltery.plans.gold import build_flat_sales
from smeltery.plans.silver import DEFAULT_AS_OF
from smeltery.reports import backlog, baskets, customers, estimates, sales
from smeltery.sources.feeds import CUSTOMERS, SALES
from smeltery.warehouse import Warehouse
from smeltery.warehouse.publishing import sort_by_order_date, publish_table


def sales_flat_table(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a denormalized table of all fact rows with their customer and product attributes."""
    raw_customers = (
        None
        if isinstance(source, Warehouse)
        else get_bronze_layer(spark, source)[CUSTOMERS]
    )
    df = sort_by_order_date(
        build_flat_sales(get_silver_layer(spark, source), raw_customers)
    )
    return publish_table(warehouse or Warehouse.scratch(spark), "sales_flat", df)


def sales_monthly_aggregate(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish sales by month, country and product category."""
    df = sales.monthly_aggregate(get_silver_layer(spark, source))
    return publish_table(warehouse or Warehouse.scratch(spark), "sales_monthly", df)


def order_backlog_snapshot(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    first_day: date = backlog.FIRST_DAY,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish a daily snapshot of unshipped orders by category."""
    df = backlog.daily_backlog(get_silver_layer(spark, source), first_day, as_of)
    return publish_table(warehouse or Warehouse.scratch(spark), "order_backlog", df)


def sales_category_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales by product hierarchy, with subtotals and each level's share of its parent."""
    return sales.category_rollup(get_silver_layer(spark, source))


def sales_demographic_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of sales and buyers by country, gender, marital status and birth decade."""
    return customers.demographic_cube(get_silver_layer(spark, source))


def sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly sales, running total and year-over-year growth per product line."""
    return sales.trend(get_silver_layer(spark, source))


def top_products_per_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten best-selling products per category and year."""
    return sales.top_products(get_silver_layer(spark, source))


def shipping_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Report days from order to shipment and lines shipped late, by country and year."""
    return sales.shipping_performance(get_silver_layer(spark, source))


def product_margin_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report yearly revenue and margin per product, using the cost in effect at time of sale."""
    return sales.product_margins(get_silver_layer(spark, source))


def customer_report(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report each customer's orders, spending, recency and revenue rank."""
    return customers.customer_report(get_silver_layer(spark, source), as_of)


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly customer retention, with cohorts defined by month of first purchase."""
    return customers.cohort_retention(get_silver_layer(spark, source))


def products_bought_together(
    spark: SparkSession, source: Source, min_orders: int = baskets.MIN_ORDERS
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    return baskets.bought_together(get_silver_layer(spark, source), min_orders)


def approx_column_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each bronze column's distinct count, to cheaply distinguish keys from codes."""
    return estimates.column_cardinality(get_bronze_layer(spark, source))


def approx_active_customers(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store monthly buyer sketches per country, and use them to estimate longer periods."""
    sketches = estimates.buyer_sketches(get_silver_layer(spark, source))
    stored_sketches = publish_table(
        warehouse or Warehouse.scratch(spark), "buyer_sketches", sketches
    )
    return estimates.active_customers(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate order value quantiles per year, to help spot implausible amounts."""
    return estimates.order_value_quantiles(get_silver_layer(spark, source)[SALES])


def approx_hot_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find hot keys among the sales customer IDs and product numbers, e.g. catch-all accounts."""
    lines = get_bronze_layer(spark, source)[SALES]
    return estimates.dominant_values(lines, ["sls_cust_id", "sls_prd_key"])
