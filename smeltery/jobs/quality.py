"""Jobs that check, profile and audit a stored warehouse, or extracts before they are loaded."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.incremental.merges import latest_product_versions, revised_history
from smeltery.jobs.sources import (
    Source,
    get_bronze_layer,
    get_layers,
    get_silver_layer,
    get_star_schema,
)
from smeltery.operators.skew import estimate_task_count
from smeltery.plans import gold
from smeltery.plans.silver import DEFAULT_AS_OF, cleanse, cleanse_products
from smeltery.quality import audits, checks, profiles, suite
from smeltery.session import run_in_parallel
from smeltery.sources.extracts import (
    read_delta,
    read_extracts,
    read_extracts_with_deltas,
)
from smeltery.sources.feeds import CRM_FEEDS, CUSTOMERS, FEEDS, PRODUCTS, SALES
from smeltery.sources.scratch import materialize
from smeltery.warehouse import AUDIT, SILVER, Warehouse, publishing


def silver_quality_suite(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run all pass/fail checks for a silver load and return the violation count per check."""
    return suite.run_silver_checks(get_layers(spark, source, as_of))


def check_cast_failures(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Find raw values that fail to cast. With ``strict``, raise if a required value fails."""
    layers = get_layers(spark, source)
    if strict:
        for feed in FEEDS:
            checks.require_parseable(layers.bronze, feed)
    return checks.cast_failures(layers)


def check_text_length(spark: SparkSession, source: Source) -> DataFrame:
    """Find bronze values that exceed the source systems' 50-character limit."""
    return checks.text_length(get_layers(spark, source))


def check_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find null and duplicate primary keys in the master tables, before and after cleansing."""
    return checks.duplicate_keys(get_layers(spark, source))


def check_untrimmed_text(spark: SparkSession, source: Source) -> DataFrame:
    """Find untrimmed names and category values, before and after cleansing."""
    return checks.untrimmed_text(get_layers(spark, source))


def check_product_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Find product versions whose cleansed cost is negative or missing."""
    return checks.product_cost(get_layers(spark, source))


def check_product_date_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find product versions that end before they start, before and after cleansing."""
    return checks.product_date_order(get_layers(spark, source))


def check_product_version_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods where versions of a product number overlap, making its cost ambiguous."""
    return checks.product_version_overlap(get_layers(spark, source))


def check_sales_unknown_product(spark: SparkSession, source: Source) -> DataFrame:
    """Find cleansed sales lines with no matching product version."""
    return checks.sales_unknown_product(get_layers(spark, source))


def check_sales_unknown_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw sales lines with no matching cleansed customer."""
    return checks.sales_unknown_customer(get_layers(spark, source))


def check_sales_date_digits(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw sales dates that are not plausible eight-digit numbers."""
    return checks.sales_date_digits(get_layers(spark, source))


def check_sales_date_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find cleansed sales lines whose order date is after the ship date or due date."""
    return checks.sales_date_order(get_layers(spark, source))


def check_sales_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Propose repairs for cleansed lines that still violate sales = quantity x price."""
    return checks.sales_amounts(get_layers(spark, source))


def check_sales_price_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find cleansed sales lines whose price is an outlier for the product and year."""
    return checks.sales_price_outliers(get_layers(spark, source))


def check_order_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose lines have conflicting customers or order dates."""
    return checks.order_consistency(get_layers(spark, source))


def check_erp_unknown_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Find ERP rows with no matching CRM customer, even after key normalization."""
    return checks.erp_unknown_customers(get_layers(spark, source))


def check_unused_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Find ERP categories that no product references."""
    return checks.unused_categories(get_layers(spark, source))


def check_birthdate_range(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find birth dates that are implausibly old or after ``as_of``, before and after cleansing."""
    return checks.birthdate_range(get_layers(spark, source, as_of))


def check_fact_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Find fact rows that fail to join to the customer or product dimension."""
    star = get_star_schema(spark, source)
    if not isinstance(source, Warehouse) or publishing.has_views(source):
        # Fact keys are looked up in these dimensions at read time, so only null keys are orphans.
        orphan_candidates = star.fact_sales.filter(
            "customer_key IS NULL OR product_key IS NULL"
        )
        star = replace(star, fact_sales=materialize(orphan_candidates))
    return suite.fact_orphans(star)


def check_value_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return value counts for each coded column, to confirm standardization."""
    return profiles.value_domains(get_layers(spark, source))


def landing_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return ten rows from each bronze table, to preview the landed data."""
    return profiles.preview(get_bronze_layer(spark, source))


def landing_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile nulls, blanks, padding, cardinality and min/max for every bronze column."""
    return profiles.column_profile(get_bronze_layer(spark, source))


def landing_format_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the value patterns of every bronze column, to discover the source formats."""
    return profiles.format_profile(get_bronze_layer(spark, source))


def code_rule_preview(spark: SparkSession, source: Source) -> DataFrame:
    """List each raw code or country spelling with its standardized value."""
    return profiles.rule_preview(get_bronze_layer(spark, source))


def key_overlap_report(spark: SparkSession, source: Source) -> DataFrame:
    """Measure join key overlap between related silver tables, in both directions."""
    return profiles.key_overlap(get_silver_layer(spark, source))


def key_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List every customer number and category ID in each silver table, with its row count."""
    return profiles.key_inventory(get_silver_layer(spark, source))


def delivery_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each delivery's per-column rate of null or unparseable values with the extract's."""
    deltas = {feed: read_delta(spark, source_dir, feed) for feed in CRM_FEEDS}
    return profiles.delivery_drift(read_extracts(spark, source_dir), deltas)


def orphan_product_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the most likely product for each unmatched product number in sales."""
    return audits.orphan_product_matches(get_silver_layer(spark, source))


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly sales row counts and amounts across bronze, silver and gold."""
    layers = get_layers(spark, source)
    if layers.is_stored:
        return audits.reconcile_stored_layers(layers, get_star_schema(spark, source))
    return audits.reconcile_layers(layers)


def silver_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Compute silver table checksums, to verify that another warehouse holds the same rows."""
    return audits.fingerprints(get_silver_layer(spark, source))


def sales_repair_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count repaired amounts and prices, and report the impact on revenue."""
    return audits.sales_repairs(get_bronze_layer(spark, source))


def sales_repeated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Report orders with the same product on multiple lines, and revenue from exact duplicates."""
    return audits.duplicate_sales_lines(get_silver_layer(spark, source)[SALES])


def customer_dedupe_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List every customer row that the silver load drops, with the reason."""
    return audits.dropped_customer_rows(get_bronze_layer(spark, source)[CUSTOMERS])


def gender_survivorship_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report gender conflicts between the CRM and the ERP, and which source takes precedence."""
    return audits.gender_survivorship(get_silver_layer(spark, source))


def fact_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate business keys in dimensions, and the revenue overcounted by join fan-out."""
    return audits.fact_fanout(get_silver_layer(spark, source))


def sales_quarantine_split(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write valid and invalid sales lines separately, and return the invalid ones with reasons."""
    warehouse = warehouse or Warehouse.scratch(spark)
    silver = get_silver_layer(spark, source)
    # Each task sorts its rows to separate valid from invalid; a whole file split is too large.
    lines = audits.sales_faults(silver).repartition(
        estimate_task_count(silver[SALES]), *SALES.columns
    )
    valid_table = warehouse.table(SILVER, "sound_sales")
    quarantine_table = warehouse.table(AUDIT, "faulty_sales")
    commit_valid, invalid_lines = valid_table.stage_sifted(
        lines, "reasons = ''", SALES.columns
    )
    quarantine_table.replace(invalid_lines)
    commit_valid()
    return quarantine_table.read()


def surrogate_key_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customer keys that would change if the dimension were rebuilt with the delta applied."""
    before, after = run_in_parallel(
        spark,
        lambda: gold.customer_dimension(cleanse(read_extracts(spark, source_dir))),
        lambda: gold.customer_dimension(
            cleanse(read_extracts_with_deltas(spark, source_dir))
        ),
    )
    return audits.key_drift(before, after)


def dim_products_refresh_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview how merging the product delta would change the product dimension, without writing."""
    layers = get_layers(spark, source_dir)
    updates = latest_product_versions(read_delta(spark, source_dir, PRODUCTS))
    merged = revised_history(cleanse_products(layers.bronze[PRODUCTS]), updates)
    refreshed = layers.silver.replacing(PRODUCTS, merged)
    return audits.row_differences(
        gold.get_current_products(layers.silver), gold.get_current_products(refreshed)
    )
