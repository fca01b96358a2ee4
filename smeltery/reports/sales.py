"""Sales reports by time, product and geography.

Every window function here runs over rows pre-aggregated by month or by number of days, so the size
of each window partition is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    isnotnull,
    month,
    try_divide,
    when,
    year,
)

from smeltery.functions import month_of, total
from smeltery.operators.joins import lookup
from smeltery.operators.rollups import distinct_rollup
from smeltery.operators.rows import top_per_key
from smeltery.operators.skew import hot_keys
from smeltery.plans.history import sales_at_cost
from smeltery.plans.lines import lines_with_attributes
from smeltery.session import create_small_dataframe
from smeltery.sources.feeds import SALES, Layer
from smeltery.sources.scratch import materialize


def monthly_aggregate(silver: Layer) -> DataFrame:
    """Aggregate lines, orders, customers, quantity and sales by month, country and category."""
    lines = lines_with_attributes(
        silver, customer=["customer_id", "country"], product=["category"]
    )
    return lines.groupBy(
        month_of("order_date").alias("order_month"), "country", "category"
    ).agg(
        F.sum("line_count").alias("line_count"),
        count_distinct("order_number").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        total("quantity").alias("quantity"),
        total("sales_amount").alias("sales_amount"),
    )


def category_rollup(silver: Layer) -> DataFrame:
    """Roll up sales from product (depth 3) to grand total (depth 0), with share of parent."""
    hierarchy = ["category", "subcategory", "product_number"]
    lines = lines_with_attributes(silver, product=hierarchy)
    hot_order_keys = hot_keys(silver[SALES], "sls_ord_num")
    rollup = materialize(
        distinct_rollup(
            lines, hierarchy, "order_number", ["sales_amount"], hot_order_keys
        )
    )
    if rollup.isEmpty():
        grand_total = (None, None, None, 0, 0, 0)
        rollup = create_small_dataframe(
            lines.sparkSession, [grand_total], rollup.schema.toDDL()
        )
    # Null array elements compare as equal, so a null category still joins to its subtotal.
    parent_key_sql = "slice(array(category, subcategory), 1, {}) AS parent"
    subtotals = rollup.filter("depth < 3")
    parents = subtotals.selectExpr(
        parent_key_sql.format("depth"), "sales_amount AS parent_amount"
    )
    children = rollup.selectExpr("*", parent_key_sql.format("nullif(depth, 0) - 1"))
    return lookup(children, parents, ["parent"]).selectExpr(
        "depth",
        *hierarchy,
        "distinct_count AS order_count",
        "sales_amount",
        "try_divide(sales_amount, parent_amount) AS share_of_parent",
    )


def trend(silver: Layer) -> DataFrame:
    """Compute monthly sales per product line, with a running total and year-over-year growth."""
    monthly_sales = (
        lines_with_attributes(silver, product=["product_line"])
        .filter("order_date IS NOT NULL")
        .groupBy("product_line", month_of("order_date").alias("order_month"))
        .agg(total("sales_amount").alias("sales_amount"))
    )
    month_index = year("order_month") * 12 + month("order_month")
    window = Window.partitionBy("product_line").orderBy(month_index)
    amount = col("sales_amount")
    prior_year_amount = col("prior_year_amount")
    return monthly_sales.select(
        "*",
        F.sum(amount).over(window).alias("running_amount"),
        F.sum(amount).over(window.rangeBetween(-12, -12)).alias("prior_year_amount"),
    ).withColumn("growth", try_divide(amount - prior_year_amount, prior_year_amount))


def top_products(silver: Layer, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by sales amount for each year and category."""
    yearly_sales = (
        lines_with_attributes(silver, product=["category", "product_number"])
        .dropna(subset=["order_date", "product_number"])
        .groupBy(year("order_date").alias("order_year"), "category", "product_number")
        .agg(total("sales_amount").alias("sales_amount"))
    )
    order_by = [desc("sales_amount"), "product_number"]
    ranked = top_per_key(
        yearly_sales, ["order_year", "category"], order_by, top_n, "sales_rank"
    )
    return ranked.select(
        "order_year", "category", "sales_rank", "product_number", "sales_amount"
    )


def product_margins(silver: Layer) -> DataFrame:
    """Compute yearly revenue and margin per product, using the cost as of each order date."""
    return (
        sales_at_cost(silver)
        .dropna(subset=["sls_prd_key", "sls_order_dt"])
        .withColumnRenamed("sls_prd_key", "product_number")
        .groupBy("product_number", year("sls_order_dt").alias("order_year"))
        .agg(
            count("*").alias("line_count"),
            total("sls_sales").alias("sales_amount"),
            count("margin").alias("costed_lines"),
            total(when(isnotnull("margin"), col("sls_sales"))).alias("costed_amount"),
            total("margin").alias("margin"),
        )
        .withColumn("margin_rate", try_divide("margin", "costed_amount"))
    )


def shipping_performance(silver: Layer) -> DataFrame:
    """Summarize days to ship by country and year, with exact percentiles from a histogram."""
    histogram = (
        lines_with_attributes(silver, customer=["country"])
        .filter("shipping_date >= order_date")
        .groupBy(
            "country",
            year("order_date").alias("order_year"),
            datediff("shipping_date", "order_date").alias("days"),
        )
        .agg(
            F.sum("line_count").alias("lines"),
            expr("sum(IF(shipping_date > due_date, line_count, 0)) AS overdue"),
        )
    )
    window = Window.partitionBy("country", "order_year")
    cumulative = histogram.select(
        "*",
        F.sum("lines").over(window.orderBy("days")).alias("lines_so_far"),
        F.sum("lines").over(window).alias("all_lines"),
    )

    def percentile(percent: int) -> Column:
        meets_threshold = col("lines_so_far") * 100 >= col("all_lines") * percent
        return F.min(when(meets_threshold, col("days")))

    return cumulative.groupBy("country", "order_year").agg(
        F.sum("lines").alias("line_count"),
        (F.sum(col("days") * col("lines")) / F.sum("lines")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.sum("overdue").alias("shipped_after_due"),
    )
