"""Pass/fail data quality suites that run after a silver load and before a gold release."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    nullif,
    when,
)

from smeltery.functions import any_null, breaks_amount_rule, total
from smeltery.operators.joins import lookup
from smeltery.operators.rows import deduplicate_with_counts, union_all
from smeltery.plans.gold import SURROGATE_KEYS, StarSchema, fact_with_attributes
from smeltery.quality import checks
from smeltery.quality.checks import Layers
from smeltery.session import run_in_parallel, create_small_dataframe
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    EXTRAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from smeltery.sources.scratch import materialize, materialize_all

# The number of sales lines that each row of a pre-aggregated sales table represents.
_LINE_COUNT_COLUMN = "_lines"


@dataclass(frozen=True)
class Check:
    """A data quality check and the subjects (tables or columns) it reports on.

    With multiple subjects, ``subject_column`` identifies the subject of each finding. Only findings
    that match the ``counted`` predicate fail the check, since raw data may have errors that
    cleansing fixes.
    """

    findings: Callable[[Layers], DataFrame]
    subjects: tuple[str, ...]
    subject_column: str | None = None
    counted: str = "true"


_IN_SILVER = "layer = 'silver'"

SILVER_CHECKS = {
    "check_duplicate_keys": Check(
        checks.duplicate_keys, (CUSTOMERS.name, PRODUCTS.name), "table_name", _IN_SILVER
    ),
    "check_untrimmed_text": Check(
        checks.untrimmed_text, (PRODUCTS.name, CATEGORIES.name), "table_name"
    ),
    "check_product_cost": Check(checks.product_cost, (PRODUCTS.name,)),
    "check_product_date_order": Check(
        checks.product_date_order, (PRODUCTS.name,), counted=_IN_SILVER
    ),
    "check_sales_unknown_product": Check(checks.sales_unknown_product, (SALES.name,)),
    "check_sales_unknown_customer": Check(checks.sales_unknown_customer, (SALES.name,)),
    "check_sales_date_digits": Check(
        checks.sales_date_digits, checks.SALES_DATES, "column_name"
    ),
    "check_sales_date_order": Check(checks.sales_date_order, (SALES.name,)),
    "check_sales_amounts": Check(checks.sales_amounts, (SALES.name,)),
    "check_erp_unknown_customers": Check(
        checks.erp_unknown_customers, (EXTRAS.name, LOCATIONS.name), "table_name"
    ),
    "check_birthdate_range": Check(
        checks.birthdate_range, (EXTRAS.name,), counted=_IN_SILVER
    ),
    "check_unused_categories": Check(checks.unused_categories, (CATEGORIES.name,)),
}


def get_failing_rows(layers: Layers, check_name: str) -> DataFrame:
    """Return the findings that fail the given silver check, labeled with their ``subject``."""
    check = SILVER_CHECKS[check_name]
    subject = (
        col(check.subject_column) if check.subject_column else lit(check.subjects[0])
    )
    findings = check.findings(layers).select(subject.alias("subject"), "*")
    return findings.filter(col("subject").isin(*check.subjects)).filter(check.counted)


def run_silver_checks(layers: Layers) -> DataFrame:
    """Run the silver suite and return one row per check and subject, including those that pass.

    Each layer's sales table is scanned only once for all checks.
    """
    layers = _condense_layers(layers)
    default_rows = [
        (name, subject, 0)
        for name, check in SILVER_CHECKS.items()
        for subject in check.subjects
    ]
    spark = layers.bronze[PRODUCTS].sparkSession
    zero_counts = create_small_dataframe(
        spark, default_rows, "check_name string, subject string, found int"
    )

    def get_violation_counts(name: str) -> DataFrame:
        findings = get_failing_rows(layers, name)
        weight = _LINE_COUNT_COLUMN if _LINE_COUNT_COLUMN in findings.columns else "1"
        return findings.selectExpr(
            f"'{name}' AS check_name", "subject", f"{weight} AS found"
        )

    violation_counts = run_in_parallel(
        spark, *(partial(get_violation_counts, name) for name in SILVER_CHECKS)
    )
    return (
        union_all([zero_counts, *violation_counts])
        .groupBy("check_name", "subject")
        .agg(F.sum("found").alias("violations"), expr("sum(found) = 0 AS passed"))
    )


def fact_orphans(star: StarSchema) -> DataFrame:
    """Return the orphaned rows of a stored fact table, with any business keys that do resolve."""
    joined = fact_with_attributes(
        star,
        ["customer_id", "true AS has_customer"],
        ["product_number", "true AS has_product"],
    )
    no_customer = isnull("has_customer")
    no_product = isnull("has_product")
    missing_link = (
        when(no_customer & no_product, "both")
        .when(no_customer, "customer")
        .otherwise("product")
    )
    return (
        joined.filter(no_customer | no_product)
        .withColumn("missing_link", missing_link)
        .select(
            *star.fact_sales.columns, "missing_link", "customer_id", "product_number"
        )
    )


def gold_checks(star: StarSchema) -> DataFrame:
    """Check the uniqueness of both surrogate keys and the fact table's referential integrity.

    ``released`` is true if all three checks pass. The tables should be materialized. Only the fact
    table's distinct keys are compared with the dimensions, which avoids joining the full tables.
    """
    fact = star.fact_sales
    dimensions = {"customer": star.dim_customers, "product": star.dim_products}
    tagged_keys = (
        df.selectExpr(
            f"'{name}' AS dimension", f"{name}_key AS key", f"{member_flag} AS member"
        )
        for name, dimension in dimensions.items()
        for df, member_flag in ((dimension, 1), (fact, 0))
    )
    key_counts = (
        union_all(tagged_keys)
        .groupBy("dimension", "key")
        .agg(F.sum("member").alias("members"))
    )
    is_orphan = expr("members = 0 AND key IS NOT NULL")
    summaries = key_counts.groupBy("dimension").agg(
        total("members"), count_if(col("members") > 1), bool_or(is_orphan)
    )
    summary_by_dimension = {name: summary for name, *summary in summaries.collect()}

    results = []
    foreign_keys = fact.select(*SURROGATE_KEYS)
    for name in dimensions:
        row_count, duplicate_count, has_orphan_keys = summary_by_dimension.get(
            name, (0, 0, False)
        )
        results.append((f"{name}_key_unique", row_count, duplicate_count))
        if has_orphan_keys:
            orphan_keys = materialize(
                key_counts.filter(is_orphan & (col("dimension") == name)).select("key")
            )
            joined = lookup(
                foreign_keys, orphan_keys, {f"{name}_key": "key"}, hot_in=fact
            )
            foreign_keys = joined.withColumn(
                f"{name}_key", nullif(f"{name}_key", "key")
            ).drop("key")
    integrity_counts = foreign_keys.agg(
        count("*"), count_if(any_null(SURROGATE_KEYS))
    ).first()
    results.append(("fact_linkage", *integrity_counts))

    released = not any(violations for *_, violations in results)
    rows = [
        (name, checked, violations, violations == 0, released)
        for name, checked, violations in results
    ]
    schema = "check_name string, rows_checked bigint, violations bigint, passed boolean"
    return create_small_dataframe(
        fact.sparkSession, rows, f"{schema}, released boolean"
    )


def _condense_layers(layers: Layers) -> Layers:
    """Pre-aggregate the sales tables for cheap repeated reads, without changing suite results.

    Valid dates and measures are replaced with constants, then identical sales lines are
    deduplicated and counted in ``_LINE_COUNT_COLUMN``. This leaves roughly one row per customer or
    product, plus the invalid lines.
    """
    has_invalid_dates = expr(checks.HAS_INVALID_DATE_ORDER)
    has_invalid_amount = breaks_amount_rule(*checks.SALES_MEASURES)
    bronze_sales = layers.bronze[SALES].select(
        "sls_cust_id",
        *(
            when(checks.is_invalid_digit_date(name), col(name)).alias(name)
            for name in checks.SALES_DATES
        ),
    )
    silver_sales = layers.silver[SALES].select(
        "sls_prd_key",
        *(
            when(has_invalid_dates, col(name)).alias(name)
            for name in checks.SALES_DATES
        ),
        *(
            when(has_invalid_amount, col(name)).otherwise(1).alias(name)
            for name in checks.SALES_MEASURES
        ),
    )
    silver_tables = {SALES: deduplicate_with_counts(silver_sales, _LINE_COUNT_COLUMN)}
    if not layers.is_stored:
        silver_tables |= {feed: layers.silver[feed] for feed in (CUSTOMERS, PRODUCTS)}
    bronze_sales, *materialized_silver = materialize_all(
        deduplicate_with_counts(bronze_sales, _LINE_COUNT_COLUMN),
        *silver_tables.values(),
    )

    layers = replace(layers, bronze=layers.bronze.replacing(SALES, bronze_sales))
    for feed, df in zip(silver_tables, materialized_silver, strict=True):
        layers = replace(layers, silver=layers.silver.replacing(feed, df))
    return layers
