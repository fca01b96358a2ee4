"""Data quality checks for the bronze and silver layers. Each is read-only and returns violations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    date_sub,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    length,
    lit,
    rtrim,
    when,
    year,
)

from smeltery.functions import (
    breaks_amount_rule,
    digit_date,
    is_untrimmed,
    iso_date,
    repaired_price,
    repaired_sales,
    to_bigint,
    to_int,
)
from smeltery.operators.joins import lookup, not_in
from smeltery.operators.rows import (
    cells,
    deduplicate_with_counts,
    first_per_key,
    with_source_labels,
    union_all,
    filter_without_pushdown,
)
from smeltery.plans.silver import DEFAULT_AS_OF, cleanse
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
from smeltery.sources.scratch import materialize

# Bounds for plausible values: text length, earliest birth date, and the range of yyyyMMdd dates.
MAX_TEXT_LENGTH = 50
EARLIEST_BIRTHDATE = date(1925, 1, 1)
EARLIEST_DATE_DIGITS = 19000101
LATEST_DATE_DIGITS = 20500101

# Minimum line count for a modal price, and the factor beyond which a price is an outlier.
MIN_MODAL_PRICE_LINES = 3
OUTLIER_FACTOR = 3

SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
HAS_MISSING_DATE = " OR ".join(f"{name} IS NULL" for name in SALES_DATES)
HAS_INVALID_DATE_ORDER = "sls_order_dt > least(sls_ship_dt, sls_due_dt)"

_PRIMARY_KEYS = {
    CUSTOMERS: "cst_id",
    PRODUCTS: "prd_id",
    EXTRAS: "cid",
    LOCATIONS: "cid",
    CATEGORIES: "id",
}
_DESCRIPTIVE_COLUMNS = {
    CUSTOMERS: ("cst_firstname", "cst_lastname"),
    PRODUCTS: ("prd_nm",),
    CATEGORIES: ("cat", "subcat", "maintenance"),
}

# The parser for each column that is cast during cleansing.
COLUMN_PARSERS = {
    CUSTOMERS: {"cst_id": to_bigint, "cst_create_date": iso_date},
    PRODUCTS: {"prd_id": to_bigint, "prd_cost": to_int, "prd_start_dt": iso_date},
    SALES: {
        "sls_cust_id": to_bigint,
        **dict.fromkeys(SALES_DATES, digit_date),
        **dict.fromkeys(SALES_MEASURES, to_int),
    },
    EXTRAS: {"bdate": iso_date},
}
_TARGET_TYPES = {
    to_bigint: "bigint",
    to_int: "int",
    iso_date: "date",
    digit_date: "date",
}

# A failed cast here changes which customer row is kept, or when a product version is valid.
_STRICT_COLUMNS = {
    CUSTOMERS: ("cst_id", "cst_create_date"),
    PRODUCTS: ("prd_start_dt",),
}


@dataclass(frozen=True)
class Layers:
    """Inputs to the checks: a bronze layer, its silver layer, and the as-of date."""

    bronze: Layer
    silver: Layer
    as_of: date = DEFAULT_AS_OF
    is_stored: bool = True

    @classmethod
    def of(cls, bronze: Layer, as_of: date = DEFAULT_AS_OF) -> Layers:
        """Create an instance from a bronze layer, deriving the silver layer on the fly."""
        return cls(bronze, cleanse(bronze, as_of), as_of, is_stored=False)

    def by_name(self) -> dict[str, Layer]:
        """Return both layers keyed by name, for checks that run before and after cleansing."""
        return {"bronze": self.bronze, "silver": self.silver}


class UnparseableValuesError(ValueError):
    """Raised by a strict load when a feed contains values that would be cast to null."""


def text_length(layers: Layers) -> DataFrame:
    """Find bronze values that exceed the source systems' column length."""
    values = union_all(
        with_source_labels(
            cells(layers.bronze[feed], feed.columns, "raw_value"), table_name=feed.name
        )
        for feed in FEEDS
    )
    with_length = values.withColumn("value_length", length("raw_value"))
    return deduplicate_with_counts(
        with_length.filter(f"value_length > {MAX_TEXT_LENGTH}"), "row_count"
    )


def cast_failures(layers: Layers) -> DataFrame:
    """Find bronze values that become null when cast to their target type."""
    failures = union_all(
        _find_unparseable_values(layers.bronze, feed, list(COLUMN_PARSERS[feed]))
        for feed in COLUMN_PARSERS
    )
    return deduplicate_with_counts(failures, "row_count")


def require_parseable(bronze: Layer, feed: Feed) -> None:
    """Raise if the feed has an unparseable customer id, create date or product start date."""
    if feed in _STRICT_COLUMNS:
        failure = _find_unparseable_values(bronze, feed, _STRICT_COLUMNS[feed]).first()
        if failure:
            raise UnparseableValuesError(
                f"{feed.name}.{failure.column_name} holds {failure.raw_value!r}, "
                f"which is not a valid {failure.target_type}"
            )


def duplicate_keys(layers: Layers) -> DataFrame:
    """Find null and duplicate primary keys in the master tables of both layers."""
    keys = union_all(
        with_source_labels(
            layer[feed].selectExpr(f"string({key}) AS key_value"),
            layer=name,
            table_name=feed.name,
        )
        for name, layer in layers.by_name().items()
        for feed, key in _PRIMARY_KEYS.items()
    )
    return deduplicate_with_counts(keys, "row_count").filter(
        "row_count > 1 OR key_value IS NULL"
    )


def untrimmed_text(layers: Layers) -> DataFrame:
    """Find names and category values with leading or trailing spaces in both layers."""
    values = union_all(
        with_source_labels(
            cells(layer[feed], columns, "text_value"), layer=name, table_name=feed.name
        )
        for name, layer in layers.by_name().items()
        for feed, columns in _DESCRIPTIVE_COLUMNS.items()
    )
    return deduplicate_with_counts(
        values.filter(is_untrimmed("text_value")), "row_count"
    )


def product_cost(layers: Layers) -> DataFrame:
    """Find silver product versions with a negative or null cost."""
    return layers.silver[PRODUCTS].filter("(prd_cost >= 0) IS NOT TRUE")


def product_date_order(layers: Layers) -> DataFrame:
    """Find product versions whose raw or derived end date precedes their start date."""
    parsed_dates = {name: iso_date(name) for name in ("prd_start_dt", "prd_end_dt")}
    bronze_df = layers.bronze[PRODUCTS].withColumns(
        {"prd_id": to_bigint("prd_id"), **parsed_dates}
    )
    versions = union_all(
        with_source_labels(
            df.select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt"), layer=name
        )
        for name, df in (("bronze", bronze_df), ("silver", layers.silver[PRODUCTS]))
    )
    return versions.filter("prd_end_dt < prd_start_dt")


def product_version_overlap(layers: Layers) -> DataFrame:
    """Find periods in which multiple versions of the same product number overlap.

    End dates are derived per full source key, so a product number listed under two categories has
    two histories and an ambiguous cost. To avoid a self-join, a sweep line over the start and end
    dates keeps a running count of active versions.
    """
    versions = layers.silver[PRODUCTS].dropna(subset=["prd_key", "prd_start_dt"])
    events_expr = (
        "stack(2, prd_start_dt, 1, date_add(prd_end_dt, 1), -1) AS (day, step)"
    )
    product_window = Window.partitionBy("prd_key").orderBy("day")
    return (
        versions.selectExpr("prd_key", events_expr)
        .groupBy("prd_key", "day")
        .agg(F.sum("step").alias("step"))
        .filter("day IS NOT NULL AND step != 0")
        .select(
            "prd_key",
            col("day").alias("valid_from"),
            date_sub(lead("day").over(product_window), 1).alias("valid_to"),
            F.sum("step").over(product_window).alias("version_count"),
        )
        .filter("version_count > 1")
    )


def sales_unknown_product(layers: Layers) -> DataFrame:
    """Find silver sales lines that match no product version, using ``NOT IN`` semantics."""
    return not_in(
        layers.silver[SALES], "sls_prd_key", layers.silver[PRODUCTS], "prd_key"
    )


def sales_unknown_customer(layers: Layers) -> DataFrame:
    """Find bronze sales lines whose customer id parses but matches no silver customer."""
    lines = layers.bronze[SALES].withColumn("customer_id", to_bigint("sls_cust_id"))
    return not_in(lines, "customer_id", layers.silver[CUSTOMERS], "cst_id").drop(
        "customer_id"
    )


def sales_date_digits(layers: Layers) -> DataFrame:
    """Find bronze sales dates that are not eight-digit numbers within the plausible range.

    Dates have low cardinality, so they are deduplicated first and each is validated once.
    """
    date_counts = deduplicate_with_counts(
        cells(layers.bronze[SALES], SALES_DATES, "raw_value"), "row_count"
    )
    return filter_without_pushdown(date_counts, is_invalid_digit_date("raw_value"))


def is_invalid_digit_date(column: str) -> Column:
    """Return a predicate for non-null values that are not eight digits in the plausible range."""
    in_range = to_bigint(column).between(EARLIEST_DATE_DIGITS, LATEST_DATE_DIGITS)
    is_valid = (length(rtrim(column)) == 8) & in_range
    return isnotnull(column) & ~is_valid.eqNullSafe(True)


def sales_date_order(layers: Layers) -> DataFrame:
    """Find silver sales lines whose order date is after the shipping date or due date."""
    return filter_without_pushdown(layers.silver[SALES], expr(HAS_INVALID_DATE_ORDER))


def sales_amounts(layers: Layers) -> DataFrame:
    """Propose second-pass repairs for silver lines that still violate sales = quantity x price."""
    invalid_lines = filter_without_pushdown(
        layers.silver[SALES], breaks_amount_rule(*SALES_MEASURES)
    )
    proposals = invalid_lines.select(
        repaired_sales(*SALES_MEASURES, absent=isnull("sls_sales")).alias(
            "proposed_sales"
        ),
        col("sls_quantity").alias("quantity"),
        repaired_price(*SALES_MEASURES, absent=isnull("sls_price")).alias(
            "proposed_price"
        ),
    )
    return deduplicate_with_counts(proposals, "line_count").orderBy(*proposals.columns)


def sales_price_outliers(layers: Layers) -> DataFrame:
    """Find silver sales lines priced far from the modal price for their product and year.

    The amount repair assumes the price is correct, so a mistyped price produces consistent but
    wrong revenue, which no other check detects.
    """
    group_keys = ["sls_prd_key", "order_year"]
    priced_lines = filter_without_pushdown(layers.silver[SALES], col("sls_price") > 0)
    lines = priced_lines.withColumn("order_year", year("sls_order_dt"))
    price_counts = deduplicate_with_counts(
        lines.selectExpr(*group_keys, "sls_price AS usual_price")
    )
    frequent_prices = price_counts.filter(f"copies >= {MIN_MODAL_PRICE_LINES}")
    modal_prices = first_per_key(
        frequent_prices, group_keys, [desc("copies"), "usual_price"]
    ).drop("copies")
    joined = lookup(
        lines, materialize(modal_prices), group_keys, how="inner", hot_in=lines
    )
    ratio = greatest("sls_price", "usual_price") / least("sls_price", "usual_price")
    return joined.filter(ratio > OUTLIER_FACTOR).drop("order_year")


def order_consistency(layers: Layers) -> DataFrame:
    """Find orders whose silver lines have conflicting customers or order dates.

    The feed has no order header table, so order attributes are denormalized onto every line.
    Reports by customer or month count an inconsistent order more than once.
    """
    return (
        layers.silver[SALES]
        .filter("sls_ord_num IS NOT NULL")
        .groupBy("sls_ord_num")
        .agg(
            count("*").alias("line_count"),
            F.min("sls_cust_id").alias("lowest_customer_id"),
            F.max("sls_cust_id").alias("highest_customer_id"),
            F.min("sls_order_dt").alias("first_order_date"),
            F.max("sls_order_dt").alias("last_order_date"),
        )
        .filter(
            "lowest_customer_id < highest_customer_id OR first_order_date < last_order_date"
        )
    )


def erp_unknown_customers(layers: Layers) -> DataFrame:
    """Find silver ERP customer numbers that match no CRM customer, using ``NOT IN`` semantics."""
    customer_numbers = union_all(
        with_source_labels(layers.silver[feed].select("cid"), table_name=feed.name)
        for feed in (EXTRAS, LOCATIONS)
    )
    return not_in(customer_numbers, "cid", layers.silver[CUSTOMERS], "cst_key")


def birthdate_range(layers: Layers) -> DataFrame:
    """Find birth dates before ``EARLIEST_BIRTHDATE`` or after the as-of date in both layers."""
    bronze_df = layers.bronze[EXTRAS].withColumn("bdate", iso_date("bdate"))
    birthdates = union_all(
        with_source_labels(df.select("cid", "bdate"), layer=name)
        for name, df in (("bronze", bronze_df), ("silver", layers.silver[EXTRAS]))
    )
    out_of_range = birthdates.filter(
        ~col("bdate").between(EARLIEST_BIRTHDATE, layers.as_of)
    )
    reason = when(col("bdate") < EARLIEST_BIRTHDATE, "too_old").otherwise("future")
    return out_of_range.withColumn("reason", reason)


def unused_categories(layers: Layers) -> DataFrame:
    """Find bronze categories that no product version references, using ``NOT IN`` semantics."""
    categories = layers.bronze[CATEGORIES].drop("maintenance")
    return not_in(categories, "id", layers.silver[PRODUCTS], "cat_id")


def _find_unparseable_values(
    bronze: Layer, feed: Feed, columns: Sequence[str]
) -> DataFrame:
    parsers = {name: COLUMN_PARSERS[feed][name] for name in columns}
    unparseable = {
        name: when(isnull(parse(name)), col(name)) for name, parse in parsers.items()
    }
    type_map_args = (
        lit(arg)
        for name, parse in parsers.items()
        for arg in (name, _TARGET_TYPES[parse])
    )
    values = cells(bronze[feed].withColumns(unparseable), columns, "raw_value").dropna()
    failures = values.withColumn(
        "target_type", create_map(*type_map_args)[col("column_name")]
    )
    return with_source_labels(failures, table_name=feed.name)
