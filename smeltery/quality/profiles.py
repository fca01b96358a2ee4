"""Data profiles of the feeds, for writing and tuning the cleansing rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    length,
    regexp_replace,
    trim,
    when,
)

from smeltery.functions import is_untrimmed, total
from smeltery.operators.rows import (
    cells,
    deduplicate_with_counts,
    with_source_labels,
    union_all,
)
from smeltery.plans.bronze import union_bronze_tables
from smeltery.plans.silver import VALUE_MAPPINGS, standardize_value
from smeltery.quality.checks import COLUMN_PARSERS, Layers
from smeltery.session import create_small_dataframe
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    EXTRAS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    Layer,
)

# Foreign key relationships between silver tables, as (referencing column, referenced column).
RELATIONS = {
    "sales_customer": ((SALES, "sls_cust_id"), (CUSTOMERS, "cst_id")),
    "sales_product": ((SALES, "sls_prd_key"), (PRODUCTS, "prd_key")),
    "extras_customer": ((EXTRAS, "cid"), (CUSTOMERS, "cst_key")),
    "location_customer": ((LOCATIONS, "cid"), (CUSTOMERS, "cst_key")),
    "product_category": ((PRODUCTS, "cat_id"), (CATEGORIES, "id")),
}

# Join keys shared by the two source systems, and the silver columns that hold them.
SHARED_KEYS = {
    "customer_number": {CUSTOMERS: "cst_key", EXTRAS: "cid", LOCATIONS: "cid"},
    "category_id": {PRODUCTS: "cat_id", CATEGORIES: "id"},
}

# One-sided z-score threshold: about 1 false positive per 30,000 delivered columns.
DRIFT_SCORE_THRESHOLD = 4


def preview(bronze: Layer, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows from each bronze table."""
    return union_bronze_tables(Layer(lambda feed: bronze[feed].limit(num_rows)))


def column_profile(bronze: Layer) -> DataFrame:
    """Profile nulls, blanks, untrimmed values, exact cardinality and min/max per bronze column.

    Each column is scanned and aggregated separately, so a task holds only the unlabeled values of
    one column and never has to sort them.
    """

    def profile_column(feed: Feed, column: str) -> DataFrame:
        value_counts = deduplicate_with_counts(
            bronze[feed].select(col(column).alias("value"))
        )
        frequency = col("copies")
        stats = value_counts.agg(
            total(frequency).alias("row_count"),
            total(when(isnull("value"), frequency)).alias("null_count"),
            total(when(trim("value") == "", frequency)).alias("blank_count"),
            total(when(is_untrimmed("value"), frequency)).alias("untrimmed_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        return with_source_labels(stats, table_name=feed.name, column_name=column)

    return union_all(
        profile_column(feed, column) for feed in FEEDS for column in feed.columns
    )


def format_profile(bronze: Layer) -> DataFrame:
    """Count the format patterns in each bronze column, such as ``AA-9999`` for ``KN-0207``.

    A digit maps to ``9``, an uppercase letter to ``A`` and a run of lowercase letters to ``a``;
    other characters are unchanged. This exposes prefixes and separators that prevent join keys from
    matching across systems.
    """
    group_keys = ["table_name", "column_name"]
    # Masking digits first reduces cardinality, so the letter masks run on few distinct values.
    masked_digits = regexp_replace("value", "[0-9]", "9").alias("value")
    pattern = regexp_replace(regexp_replace("value", r"\p{Lu}", "A"), r"\p{Ll}+", "a")
    counts = (
        _unpivot_all_columns(bronze)
        .dropna()
        .groupBy(*group_keys, masked_digits)
        .count()
    )
    return counts.groupBy(*group_keys, pattern.alias("shape")).agg(
        F.sum("count").alias("row_count")
    )


def value_domains(layers: Layers) -> DataFrame:
    """Return value counts for the standardized silver columns and the raw category columns."""
    categories = cells(
        layers.bronze[CATEGORIES], ["cat", "subcat", "maintenance"], "domain_value"
    )
    return deduplicate_with_counts(
        _unpivot_coded_columns(layers.silver, "domain_value").union(categories),
        "row_count",
    )


def rule_preview(bronze: Layer) -> DataFrame:
    """Return each distinct raw value of the coded columns with its standardized value."""
    raw_value_counts = deduplicate_with_counts(
        _unpivot_coded_columns(bronze, "old_value"), "row_count"
    )
    mapping_exprs = (
        when(col("column_name") == column, standardize_value(column, "old_value"))
        for column in VALUE_MAPPINGS
    )
    previews = raw_value_counts.select(
        "column_name",
        "old_value",
        coalesce(*mapping_exprs).alias("new_value"),
        "row_count",
    )
    return previews.orderBy("column_name", "new_value", "old_value")


def key_overlap(silver: Layer) -> DataFrame:
    """Count shared and one-sided keys, and unmatched and null-key rows, for all ``RELATIONS``."""
    key_dfs = [
        silver[feed].selectExpr(
            f"'{relation}' AS relation", f"string({column}) AS key", f"'{side}' AS side"
        )
        for relation, endpoints in RELATIONS.items()
        for side, (feed, column) in zip(("left", "right"), endpoints)
    ]
    placeholder_rows = create_small_dataframe(
        key_dfs[0].sparkSession,
        [(relation, None, None) for relation in RELATIONS],
        "relation string, key string, side string",
    )
    grouped_by_key = union_all([*key_dfs, placeholder_rows]).groupBy("relation", "key")
    key_counts = grouped_by_key.agg(
        expr("count_if(side = 'left') AS lefts"),
        expr("count_if(side = 'right') AS rights"),
    )
    return key_counts.groupBy("relation").agg(
        expr("count(key) FILTER (WHERE lefts > 0 AND rights > 0) AS shared_keys"),
        expr("count(key) FILTER (WHERE rights = 0) AS left_only_keys"),
        expr("count(key) FILTER (WHERE lefts = 0) AS right_only_keys"),
        expr(
            "sum(IF(key IS NOT NULL AND rights = 0, lefts, 0)) AS left_unmatched_rows"
        ),
        expr("sum(IF(key IS NULL, lefts, 0)) AS left_null_rows"),
        expr("sum(IF(key IS NULL, rights, 0)) AS right_null_rows"),
    )


def key_inventory(silver: Layer) -> DataFrame:
    """List every ``SHARED_KEYS`` value with its row count per table, to compare key formats."""
    keys = union_all(
        with_source_labels(
            silver[feed].selectExpr(f"{column} AS key_value"),
            key_name=name,
            table_name=feed.name,
        )
        for name, columns in SHARED_KEYS.items()
        for feed, column in columns.items()
    )
    return deduplicate_with_counts(keys, "row_count")


def delivery_drift(bronze: Layer, deltas: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compare each delivery's null-or-unparseable rate with the extract's, per typed column.

    Cleansing silently converts invalid values to null, so this is how upstream format changes are
    detected. ``z_score`` comes from a pooled two-proportion z-test.
    """

    def count_parseable(feed: Feed, delta: DataFrame) -> DataFrame:
        combined = delta.unionByName(bronze[feed], allowMissingColumns=True)
        count_exprs = (
            count(parse(name)).alias(name)
            for name, parse in COLUMN_PARSERS[feed].items()
        )
        counts = combined.groupBy("batch_no").agg(
            count("*").alias("row_count"), *count_exprs
        )
        per_column = counts.unpivot(
            ["batch_no", "row_count"], None, "column_name", "readable"
        )
        return with_source_labels(per_column, table_name=feed.name)

    def get_baseline(count_column: str) -> Column:
        extract_count = when(isnull("batch_no"), col(count_column)).otherwise(0)
        return F.max(extract_count).over(
            Window.partitionBy("table_name", "column_name")
        )

    pooled_rate = "(faulty_rows + extract_faults) / (row_count + extract_rows)"
    variance = f"{pooled_rate} * (1 - {pooled_rate}) * (1 / row_count + try_divide(1, extract_rows))"
    return (
        union_all(count_parseable(feed, delta) for feed, delta in deltas.items())
        .withColumn("faulty_rows", expr("row_count - readable"))
        .withColumn("extract_rows", get_baseline("row_count"))
        .withColumn("extract_faults", get_baseline("faulty_rows"))
        .filter("batch_no IS NOT NULL")
        .selectExpr(
            "table_name",
            "column_name",
            "batch_no",
            "row_count",
            "faulty_rows",
            "faulty_rows / row_count AS fault_rate",
            "try_divide(extract_faults, extract_rows) AS extract_fault_rate",
            f"try_divide(fault_rate - extract_fault_rate, sqrt({variance})) AS z_score",
            f"(z_score > {DRIFT_SCORE_THRESHOLD}) IS TRUE AS has_drifted",
        )
    )


def _unpivot_all_columns(bronze: Layer) -> DataFrame:
    return union_all(
        with_source_labels(
            cells(bronze[feed], feed.columns, "value"), table_name=feed.name
        )
        for feed in FEEDS
    )


def _unpivot_coded_columns(layer: Layer, value_column: str) -> DataFrame:
    coded_columns = {
        feed: [name for name in feed.columns if name in VALUE_MAPPINGS]
        for feed in FEEDS
    }
    return union_all(
        cells(layer[feed], columns, value_column)
        for feed, columns in coded_columns.items()
        if columns
    )
