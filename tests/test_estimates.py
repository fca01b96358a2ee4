"""Test approximate reports and previews against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from smeltery.jobs import quality, reports
from smeltery.jobs.specifications import expand_subqueries
from smeltery.sources.feeds import FEEDS
from tests.support import (
    assert_same_rows,
    generated_source_dir,
    query_duckdb,
    collect_tuples,
)


@pytest.fixture(params=["generated", "awkward", "empty"])
def source(request):
    if request.param == "generated":
        return generated_source_dir("sf0.01")
    return request.getfixturevalue(request.param)


def query_exact_rows(source_dir, query):
    return collect_tuples(query_duckdb(source_dir, expand_subqueries(query)))


def assert_last_column_is_close(approx_df, exact_rows):
    estimates = {row[:-1]: row[-1] for row in collect_tuples(approx_df)}
    assert estimates == {
        row[:-1]: pytest.approx(row[-1], rel=0.03, abs=1) for row in exact_rows
    }


def test_column_cardinality(spark, source):
    exact_rows = query_exact_rows(
        source,
        """SELECT table_name, column_name, row_count - null_count, distinct_count
           FROM {{landing_column_profile}}""",
    )
    assert_last_column_is_close(
        reports.approx_column_cardinality(spark, source), exact_rows
    )


def test_active_customers(spark, source):
    exact_rows = query_exact_rows(
        source,
        """SELECT country, period, count(*), count(DISTINCT customer_id)
           FROM {{sales_flat_table}},
                unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all'])
                    AS periods (period)
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
           GROUP BY ALL""",
    )
    assert_last_column_is_close(
        reports.approx_active_customers(spark, source), exact_rows
    )


def test_order_value_quantiles(spark, source):
    query = """
        SELECT order_year, list(amount::BIGINT ORDER BY amount)
        FROM (
            SELECT year(min(sls_order_dt)) AS order_year, sum(sls_sales) AS amount
            FROM {{silver_sales}} WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
        )
        WHERE order_year IS NOT NULL AND amount IS NOT NULL
        GROUP BY ALL
    """
    values_by_year = dict(query_exact_rows(source, query))
    estimates = collect_tuples(reports.approx_order_value_quantiles(spark, source))
    assert len(estimates) == 5 * len(values_by_year)
    for year, percentile, order_count, estimate in estimates:
        values = values_by_year[year]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = order_count / 1_000 + 1
        assert order_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= order_count * percentile / 100
            <= max_rank + tolerance
        )


def test_hot_keys(spark, source):
    exact_rows = query_exact_rows(
        source,
        """SELECT column_name, raw_value, count(*), (SELECT count(*) FROM crm_sales_details) AS n
           FROM {{bronze_cells}}
           WHERE column_name IN ('sls_cust_id', 'sls_prd_key') AND raw_value IS NOT NULL
           GROUP BY column_name, raw_value HAVING count(*) * 100 >= n""",
    )
    assert_same_rows(reports.approx_hot_keys(spark, source), exact_rows)


def test_preview_returns_up_to_ten_source_rows_per_table(spark, source):
    preview = collect_tuples(quality.landing_preview(spark, source))
    for feed in FEEDS:
        padding = (None,) * (9 - len(feed.columns))
        source_counts = Counter(
            (feed.name, *row, *padding)
            for row in query_exact_rows(source, f"FROM {feed.name}")
        )
        preview_counts = Counter(row for row in preview if row[0] == feed.name)
        assert preview_counts <= source_counts and preview_counts.total() == min(
            10, source_counts.total()
        )
