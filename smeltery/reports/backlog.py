"""Daily backlog of unshipped orders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from smeltery.functions import any_null
from smeltery.operators.rows import filter_without_pushdown
from smeltery.operators.skew import hot_keys, estimate_task_count
from smeltery.plans.lines import lines_with_attributes
from smeltery.sources.feeds import SALES, Layer

FIRST_DAY = date(2021, 1, 1)

_MEASURES = ("open_lines", "open_orders", "open_amount", "past_due_lines")


def daily_backlog(silver: Layer, first_day: date, last_day: date) -> DataFrame:
    """Return open lines, orders and amounts, and overdue lines, per day and category with a backlog.

    A line is open from its order date (inclusive) to its shipping date (exclusive). Rather than
    being exploded per day, each line emits an event when it opens, becomes overdue and ships.
    Running totals over these events need at most one row per category and day. A line contributes
    to the open order count only on days that no earlier line of the same order covers. If order
    numbers are skewed, lines with identical dates are pre-aggregated before the per-order window.
    """
    end_exclusive = last_day + timedelta(days=1)
    open_date = greatest("order_date", lit(first_day))
    close_date = least("shipping_date", lit(end_exclusive))
    overdue_date = when(
        isnotnull("due_date"), greatest(open_date, date_add("due_date", 1))
    )
    intervals = lines_with_attributes(silver, product=["category"]).withColumns(
        {
            "opens": open_date,
            "closes": close_date,
            "overdue": least(overdue_date, close_date),
        }
    )
    is_open_in_range = ~any_null(["order_date", "shipping_date"]) & expr(
        "opens < closes"
    )
    order_keys = ["category", "order_number"]
    date_columns = ["opens", "closes", "overdue"]
    lines = filter_without_pushdown(intervals, is_open_in_range).selectExpr(
        *order_keys,
        *date_columns,
        "line_count",
        "coalesce(sales_amount, 0) AS sales_amount",
    )
    num_partitions = estimate_task_count(silver[SALES])
    if hot_keys(silver[SALES], "sls_ord_num"):
        lines = _sum_measures(
            lines.repartition(num_partitions, *order_keys, *date_columns),
            *order_keys,
            *date_columns,
        )

    preceding_window = (
        Window.partitionBy(*order_keys)
        .orderBy("opens")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_until = when(isnull("order_number"), col("closes")).otherwise(
        col("covered_until")
    )
    events = (
        lines.repartition(num_partitions, *order_keys)
        .withColumn("covered_until", F.max("closes").over(preceding_window))
        .withColumn("uncovered", least(greatest("opens", covered_until), "closes"))
        .selectExpr(
            "category",
            """stack(4, opens, line_count, 0L, sales_amount, 0L,
                        uncovered, 0L, 1L, 0L, 0L,
                        overdue, 0L, 0L, 0L, line_count,
                        closes, -line_count, -1L, -sales_amount, -line_count
               ) AS (day, open_lines, open_orders, open_amount, past_due_lines)""",
        )
    )

    category_window = Window.partitionBy("category").orderBy("day")
    running_totals = _sum_measures(events, "category", "day").withColumns(
        {name: F.sum(name).over(category_window) for name in _MEASURES}
        | {"until": lead("day").over(category_window)}
    )
    days = explode(sequence(unix_date("day"), unix_date("until") - 1))
    daily_snapshots = running_totals.filter("open_lines > 0").withColumn("day", days)
    snapshot_date = date_from_unix_date("day").alias("snapshot_date")
    return daily_snapshots.select(snapshot_date, "category", *_MEASURES)


def _sum_measures(df: DataFrame, *group_keys: str) -> DataFrame:
    measures = (
        F.sum(name).alias(name) for name in df.columns if name not in group_keys
    )
    return df.groupBy(*group_keys).agg(*measures)
