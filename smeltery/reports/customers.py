"""Sales reports by customer, cohort and demographic group.

Lines are aggregated per customer before the dimension join, so a catch-all account is reduced to
one row and cannot skew the join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, months_between

from smeltery.functions import month_of, null_if_future, total
from smeltery.operators.numbering import rank_descending
from smeltery.plans.lines import (
    count_customer_copies,
    distinct_non_null,
    lines_with_products,
    filter_known_customers,
    sales_lines,
)
from smeltery.sources.feeds import Layer


def customer_report(silver: Layer, as_of: date) -> DataFrame:
    """Return orders, spending, recency and revenue rank per customer, including non-buyers."""
    purchases = (
        lines_with_products(silver, "product_number")
        .withColumn("order_date", null_if_future("order_date", as_of))
        .groupBy(col("sls_cust_id").alias("customer_id"))
        .agg(
            count_distinct("order_number").alias("orders"),
            count_distinct("product_number").alias("products"),
            F.sum("sales_amount").alias("amount"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    report = (
        count_customer_copies(silver)
        .join(purchases, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(orders, 0) AS order_count",
            "coalesce(products, 0) AS product_count",
            "coalesce(amount * copies, 0) AS sales_amount",
            "first_order_date",
            "last_order_date",
            f"datediff(DATE '{as_of}', last_order_date) AS recency_days",
            "try_divide(sales_amount, order_count) AS average_order_value",
        )
    )
    return rank_descending(report, "sales_amount", "sales_rank")


def cohort_retention(silver: Layer) -> DataFrame:
    """Return monthly retention rates for customer cohorts defined by first order month."""
    customer_months = sales_lines(silver).select(
        col("sls_cust_id").alias("customer_id"), month_of("order_date").alias("month")
    )
    # Window partitions stay small: each customer or cohort has at most one row per calendar month.
    customer_window = Window.partitionBy("customer_id")
    cohort_window = Window.partitionBy("cohort_month")
    return (
        filter_known_customers(distinct_non_null(customer_months), silver)
        .withColumn("cohort_month", F.min("month").over(customer_window))
        .withColumn("months_since", months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def demographic_cube(silver: Layer) -> DataFrame:
    """Build a cube of lines, buyers and sales by country, gender, marital status and birth decade.

    Nearly all customers have a single profile, so their counts are additive. Only the few with
    multiple profiles, caused by duplicate ERP rows, need a distinct count in each of the 16
    grouping sets.
    """
    attributes = ["country", "gender", "marital_status"]
    birth_decade = "year(birthdate) - year(birthdate) % 10 AS birth_decade"
    profiles = count_customer_copies(silver, *attributes, birth_decade).selectExpr(
        "*", "count(*) OVER (PARTITION BY customer_id) > 1 AS is_split"
    )
    profile_totals = (
        lines_with_products(silver)
        .groupBy("sls_cust_id")
        .agg(F.sum("line_count").alias("lines"), F.sum("sales_amount").alias("amount"))
        .join(profiles, expr("sls_cust_id = customer_id"), "left")
        .groupBy(
            *attributes,
            "birth_decade",
            expr("IF(is_split, customer_id, NULL) AS split_id"),
        )
        .agg(
            expr("sum(lines * coalesce(copies, 1)) AS lines"),
            expr("count_if(NOT is_split) AS customers"),
            expr("sum(amount * coalesce(copies, 1)) AS amount"),
        )
    )
    cube = profile_totals.cube(*attributes, "birth_decade").agg(
        expr("int(grouping_id()) AS rolled_up"),
        F.sum("lines").alias("line_count"),
        expr("sum(customers) + count(DISTINCT split_id) AS customer_count"),
        total("amount").alias("sales_amount"),
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")
