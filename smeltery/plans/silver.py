"""Silver layer: cleansing rules that convert raw string feeds into typed tables.

The ``cleanse_*`` functions are row-level transforms that preserve extra columns, so full loads,
merges and streams can share them. Only two steps compare rows: deduplicating customers to their
latest record, and closing product validity intervals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    current_timestamp,
    desc_nulls_last,
    isnull,
    lit,
    replace,
    translate,
)

from smeltery.functions import (
    digit_date,
    in_own_method,
    iso_date,
    null_if_future,
    repaired_price,
    repaired_sales,
    split_key,
    standardize,
    strip_prefix,
    to_bigint,
    to_int,
    to_int_or,
    trimmed,
)
from smeltery.operators.intervals import close_intervals
from smeltery.operators.rows import first_per_key
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    EXTRAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    Layer,
)

# Default as-of date, used in place of the current date so that reruns are deterministic.
DEFAULT_AS_OF = date(2025, 2, 1)

LOAD_TIME = "dwh_create_date"
SOURCE_KEY = "_source_key"
_HIDDEN_COLUMNS = {PRODUCTS: [SOURCE_KEY]}

# Some ERP customer numbers have this prefix; CRM customer numbers never do.
ERP_CUSTOMER_PREFIX = "NAS"

# For each coded column: standard value -> accepted source values.
VALUE_MAPPINGS = {
    "cst_marital_status": {"Single": ["S"], "Married": ["M"]},
    "cst_gndr": {"Female": ["F"], "Male": ["M"]},
    "prd_line": {
        "Mountain": ["M"],
        "Road": ["R"],
        "other Sales": ["S"],
        "Touring": ["T"],
    },
    "gen": {"Male": ["M", "MALE"], "Female": ["F", "FEMALE"]},
    "cntry": {
        "DE": ["DE", "GERMANY"],
        "USA": ["US", "USA", "UNITED STATES"],
        "AU": ["AU", "AUSTRALIA"],
        "UK": ["UK", "UNITED KINGDOM"],
        "CN": ["CN", "CANADA"],
        "FR": ["FR", "FRANCE"],
    },
}

CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)


def cleanse(bronze: Layer, as_of: date = DEFAULT_AS_OF) -> Layer:
    """Build the silver layer from ``bronze``."""
    return Layer(
        lambda feed: _cleanse_feed(feed, bronze[feed], as_of).select(
            *feed.silver_columns
        )
    )


def stored_schema(feed: Feed) -> str:
    """Return a silver table's storage schema, including internal merge columns and load time."""
    hidden_fields = (f"{name} string" for name in _HIDDEN_COLUMNS.get(feed, ()))
    return ", ".join([feed.silver_schema, *hidden_fields, f"{LOAD_TIME} timestamp"])


def prepare_for_storage(
    feed: Feed, raw: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cleanse a feed and conform it to its :func:`stored_schema`."""
    columns = [*feed.silver_columns, *_HIDDEN_COLUMNS.get(feed, ())]
    return with_load_time(_cleanse_feed(feed, raw, as_of).selectExpr(*columns))


def standardize_value(column: str, source_column: str | None = None) -> Column:
    """Apply the value mapping of ``column`` to that column, or to ``source_column`` if given.

    Unmapped values are preserved only for countries.
    """
    return standardize(
        source_column or column, VALUE_MAPPINGS[column], keep_unknown=column == "cntry"
    )


def cleanse_customers(raw: DataFrame) -> DataFrame:
    """Parse the ID and date, trim the names and standardize the coded values."""
    return raw.withColumns(
        {
            "cst_id": to_bigint("cst_id"),
            **trimmed("cst_firstname", "cst_lastname"),
            "cst_marital_status": standardize_value("cst_marital_status"),
            "cst_gndr": standardize_value("cst_gndr"),
            "cst_create_date": iso_date("cst_create_date"),
        }
    )


def customer_precedence() -> list[Column]:
    """Return a latest-first sort order. Attributes break ties, so arrival order never matters."""
    return [
        desc_nulls_last("cst_create_date"),
        *map(asc_nulls_last, CUSTOMER_ATTRIBUTES),
    ]


def get_latest_customers(customers: DataFrame) -> DataFrame:
    """Return the latest cleansed record for each customer ID, dropping rows with a null ID."""
    return first_per_key(
        customers.filter("cst_id IS NOT NULL"), ["cst_id"], customer_precedence()
    )


def cleanse_products(raw: DataFrame) -> DataFrame:
    """Split the key into category and product number, default the cost and map the product line.

    The original key is kept as ``SOURCE_KEY``, since it groups the versions of a product. The
    source end date is dropped because it is unreliable.
    """
    category, product_number = split_key("prd_key", width=5)
    return raw.drop("prd_end_dt").withColumns(
        {
            SOURCE_KEY: col("prd_key"),
            "cat_id": translate(category, "-", "_"),
            "prd_key": product_number,
            "prd_id": to_bigint("prd_id"),
            "prd_cost": to_int_or("prd_cost", 0),
            "prd_line": standardize_value("prd_line"),
            "prd_start_dt": iso_date("prd_start_dt"),
        }
    )


def close_product_versions(versions: DataFrame, *extra_tiebreakers: str) -> DataFrame:
    """End-date each cleansed version the day before the next version of its source key starts."""
    tiebreakers = ["prd_id", "prd_nm", "prd_cost", "prd_line", *extra_tiebreakers]
    return close_intervals(
        versions, SOURCE_KEY, "prd_start_dt", "prd_end_dt", tiebreakers
    )


def cleanse_sales(raw: DataFrame) -> DataFrame:
    """Parse the customer ID, dates and measures, and repair amounts and prices.

    Each repair uses the original source values, not the other repair's result.
    """
    parsed_columns = {
        "sls_cust_id": to_bigint("sls_cust_id"),
        "sls_order_dt": digit_date("sls_order_dt"),
        "sls_ship_dt": digit_date("sls_ship_dt"),
        "sls_due_dt": digit_date("sls_due_dt"),
        "sls_quantity": to_int("sls_quantity"),
        "_sales": to_int("sls_sales"),
        "_price": to_int("sls_price"),
    }
    measures = ("_sales", "sls_quantity", "_price")
    repaired_columns = {
        "sls_sales": repaired_sales(*measures, absent=isnull("sls_sales")),
        "sls_price": repaired_price(*measures, absent=isnull("sls_price")),
    }
    typed = raw.withColumns(
        {name: in_own_method(expr) for name, expr in parsed_columns.items()}
    )
    return typed.withColumns(repaired_columns).drop("_sales", "_price")


def cleanse_extras(
    raw: DataFrame, as_of: date, *, loose_keys: bool = False
) -> DataFrame:
    """Strip the ERP prefix, null out birth dates after ``as_of`` and standardize the gender.

    With ``loose_keys``, the prefix match is case-insensitive.
    """
    return raw.withColumns(
        {
            "cid": strip_prefix("cid", ERP_CUSTOMER_PREFIX, ignore_case=loose_keys),
            "bdate": null_if_future(iso_date("bdate"), as_of),
            "gen": standardize_value("gen"),
        }
    )


def cleanse_locations(raw: DataFrame) -> DataFrame:
    """Remove dashes from customer numbers to match the CRM format, and standardize the country."""
    return raw.withColumns(
        {"cid": replace("cid", lit("-")), "cntry": standardize_value("cntry")}
    )


def cleanse_categories(raw: DataFrame) -> DataFrame:
    """Trim the descriptive text columns."""
    return raw.withColumns(trimmed("cat", "subcat", "maintenance"))


def with_load_time(df: DataFrame) -> DataFrame:
    """Add the load timestamp included in every stored silver row."""
    return df.withColumn(LOAD_TIME, current_timestamp())


def _cleanse_feed(feed: Feed, raw: DataFrame, as_of: date) -> DataFrame:
    rules = {
        CUSTOMERS: lambda: get_latest_customers(cleanse_customers(raw)),
        PRODUCTS: lambda: close_product_versions(cleanse_products(raw)),
        SALES: lambda: cleanse_sales(raw),
        EXTRAS: lambda: cleanse_extras(raw, as_of),
        LOCATIONS: lambda: cleanse_locations(raw),
        CATEGORIES: lambda: cleanse_categories(raw),
    }
    return rules[feed]()
