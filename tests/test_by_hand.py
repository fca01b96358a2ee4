"""Test checks, audits and reports on small synthetic feeds against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pytest

from smeltery.jobs.registry import JOBS
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    EXTRAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests import awkward_feeds
from tests.support import assert_same_rows, worked_ahead

LONG_NAME = "P" * 51

FEEDS = {
    CUSTOMERS: [
        "1,K1,Adda,Moss,S,F,2023-01-01",
        "1,K1, Ada,Moss,M,F,2024-01-01",
        "2,K2,Bo,Reed,S,,2024-01-01",
        "x,K3,Cy,Fern,S,M,2024-01-01",
    ],
    PRODUCTS: [
        "1,CA-TE-TENT,Tent ,10,M,2022-01-01,2001-01-01",
        "2,CA-TE-TENT,Tent,12,M,2024-01-01,",
        f"2,CA-TE-PEG,{LONG_NAME},-1,S,2023-06-01,",
    ],
    # Customer 2 has two countries, so join fan-out duplicates their lines in the fact table.
    SALES: [
        "O1,TENT,1,20230301,20230303,20230310,,2,30",
        "O2,TENT,1,20240301,20240306,20240303,30,1,30",
        "O2,TENT,1,20240301,20240306,20240303,30,1,30",
        "O2,PEG,1,20240301,20240303,20240310,7,2,-5",
        "O3,PEG,2,20240405,20240401,20240410,5,1,5",
        "O4,tent,9,0,20240401,20240410,8,0,",
    ],
    EXTRAS: ["NASK1,1920-05-05,Male", "K2,2999-01-01,M", "K3,1990-01-01,F"],
    LOCATIONS: ["K-1,Germany", "K-2,US", "K2,FR"],
    CATEGORIES: ["CA_TE,Camping,Tents,Yes", "WI_SK,Winter,Skis,Yes"],
}

# The tent is listed under two categories and has one sale at 100x its usual price. Order O11
# references two customers.
CONFLICTING_FEEDS = {
    **FEEDS,
    PRODUCTS: [
        "1,CA-TE-TENT,Tent,10,M,2022-01-01,",
        "2,WI-SK-TENT,Tent,12,M,2023-03-01,",
        "3,CA-TE-PEG,Peg,1,S,2022-01-01,",
        "4,CA-TE-PEG,Peg,2,S,2023-01-01,",
    ],
    SALES: [
        *(f"O{order},TENT,1,20240301,20240303,20240310,30,1,30" for order in range(10)),
        *(f"O{order},PEG,1,20240301,20240303,20240310,5,1,5" for order in range(4)),
        "O10,TENT,1,20240301,20240303,20240310,3000,1,3000",
        "O11,PEG,1,20240301,20240303,20240310,5,1,5",
        "O11,PEG,2,20240301,20240303,20240310,5,1,5",
    ],
}

MARCH_2023 = date(2023, 3, 1)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)

# Job name -> (select list with an optional WHERE clause, expected rows).
EXPECTED = {
    "check_text_length": ("*", [(PRODUCTS.name, "prd_nm", LONG_NAME, 51, 1)]),
    "check_cast_failures": (
        "column_name, raw_value, target_type, row_count",
        [("cst_id", "x", "bigint", 1), ("sls_order_dt", "0", "date", 1)],
    ),
    "check_duplicate_keys": (
        "*",
        [
            ("bronze", CUSTOMERS.name, "1", 2),
            ("bronze", PRODUCTS.name, "2", 2),
            ("silver", PRODUCTS.name, "2", 2),
            ("silver", LOCATIONS.name, "K2", 2),
        ],
    ),
    "check_untrimmed_text": (
        "layer, text_value, row_count",
        [("bronze", " Ada", 1), ("bronze", "Tent ", 1), ("silver", "Tent ", 1)],
    ),
    "check_product_cost": ("prd_key, prd_cost", [("PEG", -1)]),
    "check_product_date_order": (
        "layer, prd_id, prd_key",
        [("bronze", 1, "CA-TE-TENT")],
    ),
    "check_sales_unknown_product": ("sls_ord_num, sls_prd_key", [("O4", "tent")]),
    "check_sales_unknown_customer": ("sls_ord_num, sls_cust_id", [("O4", "9")]),
    "check_sales_date_digits": ("*", [("sls_order_dt", "0", 1)]),
    "check_sales_date_order": ("sls_ord_num", [("O3",)]),
    "check_sales_amounts": ("*", [(8, 0, None, 1)]),
    "check_erp_unknown_customers": ("*", [(EXTRAS.name, "K3")]),
    "check_birthdate_range": (
        "layer, cid, reason",
        [
            ("bronze", "NASK1", "too_old"),
            ("silver", "K1", "too_old"),
            ("bronze", "K2", "future"),
        ],
    ),
    "check_unused_categories": ("*", [("WI_SK", "Winter", "Skis")]),
    "check_fact_orphans": ("order_number, missing_link", [("O4", "both")]),
    "check_value_domains": (
        "domain_value, row_count WHERE column_name IN ('cst_gndr', 'prd_line', 'maintenance')",
        [("Female", 1), ("n/a", 1), ("Mountain", 2), ("other Sales", 1), ("Yes", 2)],
    ),
    "silver_quality_suite": (
        "count(*), count_if(passed), sum(violations), max_by(check_name, violations)",
        [(17, 6, 12, "check_untrimmed_text")],
    ),
    "gold_quality_gate": (
        "rows_checked, violations, released",
        [(3, 0, False), (2, 0, False), (7, 1, False)],
    ),
    "landing_preview": ("count(*)", [(21,)]),
    "landing_column_profile": (
        "row_count, null_count, untrimmed_count, distinct_count, max_length, min_value, max_value "
        "WHERE column_name IN ('cst_firstname', 'sls_price')",
        [(4, 0, 1, 4, 4, " Ada", "Cy"), (6, 1, 0, 3, 2, "-5", "5")],
    ),
    "landing_format_profile": (
        "table_name, shape, row_count WHERE column_name = 'cid'",
        [
            (EXTRAS.name, "AAAA9", 1),
            (EXTRAS.name, "A9", 2),
            (LOCATIONS.name, "A-9", 2),
            (LOCATIONS.name, "A9", 1),
        ],
    ),
    "key_inventory": (
        "table_name, key_value, row_count WHERE key_value IN ('K2', 'CA_TE')",
        [
            (CUSTOMERS.name, "K2", 1),
            (EXTRAS.name, "K2", 1),
            (LOCATIONS.name, "K2", 2),
            (PRODUCTS.name, "CA_TE", 3),
            (CATEGORIES.name, "CA_TE", 1),
        ],
    ),
    "code_rule_preview": (
        "old_value, new_value, row_count WHERE column_name = 'cst_gndr'",
        [("F", "Female", 2), ("M", "Male", 1), (None, "n/a", 1)],
    ),
    "key_overlap_report": (
        "relation, shared_keys, left_only_keys, right_only_keys, left_unmatched_rows",
        [
            ("sales_customer", 2, 1, 0, 1),
            ("sales_product", 2, 1, 0, 1),
            ("extras_customer", 2, 1, 0, 1),
            ("location_customer", 2, 0, 0, 0),
            ("product_category", 1, 0, 1, 0),
        ],
    ),
    "orphan_product_matches": ("*", [("tent", 1, 8, 1, "TENT")]),
    "layer_reconciliation": (
        "*",
        [
            (MARCH_2023, 1, 0, 1, 60, 1, 60, 60),
            (MARCH, 3, 67, 3, 70, 3, 70, 70),
            (APRIL, 1, 5, 1, 5, 2, 10, 10),
            (None, 1, 8, 1, 8, 1, 8, 0),
        ],
    ),
    "sales_repair_audit": (
        "*",
        [
            ("filled", "kept", 1, 0, 60),
            ("kept", "kept", 3, 65, 65),
            ("changed", "changed", 1, 7, 10),
            ("kept", "missing", 1, 8, 8),
        ],
    ),
    "sales_repeated_lines": ("*", [("O2", "TENT", 2, 1, 60, 30)]),
    "customer_dedupe_audit": (
        "cst_firstname, reason",
        [("Adda", "older"), ("Cy", "no_id")],
    ),
    "gender_survivorship_audit": (
        "*",
        [
            ("Female", "Male", "Female", "crm", True, 1),
            ("n/a", "Male", "Male", "erp", False, 1),
        ],
    ),
    "fact_fanout_audit": ("*", [("customer", "2", 2, 1, 1, 5)]),
    "sales_quarantine_split": (
        "sls_ord_num, reasons",
        [("O3", "date"), ("O4", "amount,customer,date,product")],
    ),
    "sales_flat_table": (
        "order_number, country, product_line, sales_amount WHERE order_number > 'O2'",
        [
            ("O3", "USA", "other Sales", 5),
            ("O3", "FR", "other Sales", 5),
            ("O4", None, None, 8),
        ],
    ),
    "sales_monthly_aggregate": (
        "*",
        [
            (MARCH_2023, "DE", "Camping", 1, 1, 1, 2, 60),
            (MARCH, "DE", "Camping", 3, 1, 1, 4, 70),
            (APRIL, "USA", "Camping", 1, 1, 1, 1, 5),
            (APRIL, "FR", "Camping", 1, 1, 1, 1, 5),
            (None, None, None, 1, 1, 0, 0, 8),
        ],
    ),
    "sales_category_rollup": (
        "depth, product_number, order_count, sales_amount, share_of_parent WHERE sales_amount > 8",
        [
            (0, None, 4, 148, None),
            (1, None, 3, 140, 140 / 148),
            (2, None, 3, 140, 1.0),
            (3, "TENT", 2, 120, 120 / 140),
            (3, "PEG", 2, 20, 20 / 140),
        ],
    ),
    "sales_demographic_cube": (
        "birth_decade, line_count, customer_count, sales_amount WHERE rolled_up >= 14",
        [(1920, 4, 1, 130), (None, 3, 1, 18), (None, 7, 2, 148)],
    ),
    "sales_trend": (
        "*",
        [
            ("Mountain", MARCH_2023, 60, 60, None, None),
            ("Mountain", MARCH, 60, 120, 60, 0.0),
            ("other Sales", MARCH, 10, 10, None, None),
            ("other Sales", APRIL, 10, 20, None, None),
        ],
    ),
    "top_products_per_category": (
        "order_year, sales_rank, product_number, sales_amount",
        [(2023, 1, "TENT", 60), (2024, 1, "TENT", 60), (2024, 2, "PEG", 20)],
    ),
    "shipping_performance": (
        "*",
        [("DE", 2023, 1, 2.0, 2, 2, 0), ("DE", 2024, 3, 4.0, 5, 5, 2)],
    ),
    "order_backlog_snapshot": (
        "day(snapshot_date), open_lines, open_orders, open_amount, past_due_lines "
        "WHERE year(snapshot_date) = 2024",
        [
            (1, 3, 1, 70, 0),
            (2, 3, 1, 70, 0),
            (3, 2, 1, 60, 0),
            (4, 2, 1, 60, 2),
            (5, 2, 1, 60, 2),
        ],
    ),
    "product_margin_report": (
        "product_number, order_year, line_count, sales_amount, margin",
        [
            ("TENT", 2023, 1, 60, 40),
            ("TENT", 2024, 2, 60, 36),
            ("PEG", 2024, 2, 15, 18),
        ],
    ),
    "customer_report": (
        "customer_id, order_count, product_count, sales_amount, recency_days, sales_rank",
        [(1, 2, 2, 130, 337, 1), (2, 1, 1, 10, 302, 2)],
    ),
    "customer_cohort_retention": (
        "*",
        [
            (MARCH_2023, 0, 1, 1, 1.0),
            (MARCH_2023, 12, 1, 1, 1.0),
            (APRIL, 0, 1, 1, 1.0),
        ],
    ),
}

EXPECTED_WITH_CONFLICTS = {
    "check_product_version_overlap": ("*", [("TENT", MARCH_2023, None, 2)]),
    "check_sales_price_outliers": (
        "sls_ord_num, sls_price, usual_price",
        [("O10", 3000, 30)],
    ),
    "check_order_consistency": ("*", [("O11", 2, 1, 2, MARCH, MARCH)]),
    "products_bought_together": ("*", [("PEG", "TENT", 4, 5, 11, 4 * 12 / (5 * 11))]),
}
CASES = EXPECTED | EXPECTED_WITH_CONFLICTS


def write_feeds(output_dir, feeds):
    def parse_lines(feed, lines):
        columns = zip(*([value or None for value in line.split(",")] for line in lines))
        return pa.table(
            [pa.array(values, pa.string()) for values in columns], names=feed.columns
        )

    tables = {feed.name: parse_lines(feed, lines) for feed, lines in feeds.items()}
    return awkward_feeds.write(output_dir, tables)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    default_dir = write_feeds(tmp_path_factory.mktemp("by_hand"), FEEDS)
    conflicting_dir = write_feeds(
        tmp_path_factory.mktemp("conflicting"), CONFLICTING_FEEDS
    )

    def run_job(job):
        columns, _, condition = CASES[job][0].partition(" WHERE ")
        source_dir = default_dir if job in EXPECTED else conflicting_dir
        df = JOBS[job](spark, source_dir).filter(condition or "true")
        return df.selectExpr(f"struct({columns}) AS row").select("row.*").toArrow()

    with worked_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job,].result(), CASES[job][1])
