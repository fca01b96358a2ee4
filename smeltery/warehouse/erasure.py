"""Erase the PII (names and birth dates) of long-inactive customers from the stored layers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    isnull,
    regexp_replace,
    trim,
    upper,
    when,
)

from smeltery.functions import ColumnOrName, strip_prefix, to_bigint
from smeltery.operators.joins import lookup
from smeltery.operators.rows import with_source_labels
from smeltery.plans.silver import ERP_CUSTOMER_PREFIX
from smeltery.sources.feeds import CUSTOMERS, EXTRAS, SALES, Layer
from smeltery.sources.scratch import materialize
from smeltery.warehouse.layers import BRONZE, GOLD, SILVER, Warehouse

DEFAULT_CUTOFF = date(2022, 2, 1)

_NAME_COLUMNS = ("cst_firstname", "cst_lastname")


def erase_lapsed_customers(warehouse: Warehouse, cutoff: date) -> list[str]:
    """Null out the PII of customers who were created before ``cutoff`` and have no orders since.

    Their sales are retained. Bronze is erased too, including superseded rows, so reloading silver
    cannot restore the values. The gold views reflect the change. A birth date is retained if an
    active customer shares the customer number. Quarantined records and previously derived tables
    are not scanned.

    Earlier table versions still contain the values. Those written through this ``warehouse``
    instance are deleted. The paths of any others are returned, and the erasure is complete only
    once the caller deletes them.
    """
    if warehouse.table(GOLD, "dim_customers").exists:
        raise ValueError(
            "Stored gold tables would keep the values; publish views first"
        )
    customers_df = materialize(_flag_lapsed_customers(warehouse.silver(), cutoff))
    lapsed_ids_df = customers_df.filter("is_lapsed").select("cst_id").distinct()
    number_status_df = customers_df.groupBy(_normalize_customer_number("cst_key")).agg(
        bool_and("is_lapsed").alias("is_lapsed")
    )
    lapsed_numbers_df = materialize(
        number_status_df.filter("is_lapsed").drop("is_lapsed")
    )

    erasure_specs = {
        (BRONZE, CUSTOMERS): (to_bigint("cst_id"), lapsed_ids_df, _NAME_COLUMNS),
        (BRONZE, EXTRAS): (
            _normalize_customer_number(strip_prefix("cid", ERP_CUSTOMER_PREFIX)),
            lapsed_numbers_df,
            ["bdate"],
        ),
        (SILVER, CUSTOMERS): (col("cst_id"), lapsed_ids_df, _NAME_COLUMNS),
        (SILVER, EXTRAS): (
            _normalize_customer_number("cid"),
            lapsed_numbers_df,
            ["bdate"],
        ),
    }
    tables = [warehouse.table(layer, feed.name) for layer, feed in erasure_specs]
    with warehouse.changing_silver():
        for table, spec in zip(tables, erasure_specs.values()):
            table.rewrite(partial(_erase_columns, *spec))
    tables.append(warehouse.numbered("dim_customers"))
    for table in tables:
        table.discard_own_history()
    return [path for table in tables for path in table.unused_folders()]


def personal_data(warehouse: Warehouse) -> DataFrame:
    """Return the key, names and birth date of every bronze and silver customer row, as strings."""
    pii_dfs = [
        with_source_labels(
            tables[feed].selectExpr(*columns), layer=layer, table_name=feed.name
        )
        for layer, tables in (
            (BRONZE, warehouse.bronze()),
            (SILVER, warehouse.silver()),
        )
        for feed, columns in (
            (CUSTOMERS, ["string(cst_id) AS key_value", *_NAME_COLUMNS]),
            (EXTRAS, ["cid AS key_value", "string(bdate) AS bdate"]),
        )
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), pii_dfs)


def _flag_lapsed_customers(silver: Layer, cutoff: date) -> DataFrame:
    active_ids_df = (
        silver[SALES]
        .filter(col("sls_order_dt") >= cutoff)
        .select("sls_cust_id")
        .distinct()
    )
    customers_df = lookup(silver[CUSTOMERS], active_ids_df, {"cst_id": "sls_cust_id"})
    is_lapsed = (col("cst_create_date") < cutoff) & isnull("sls_cust_id")
    return customers_df.select(
        "cst_id", "cst_key", is_lapsed.eqNullSafe(True).alias("is_lapsed")
    )


def _normalize_customer_number(raw_number: ColumnOrName) -> Column:
    """Trim, uppercase and strip ERP prefixes. Erasure must match every variant of a number."""
    return regexp_replace(
        upper(trim(raw_number)), rf"\A(?:{ERP_CUSTOMER_PREFIX})++", ""
    )


def _erase_columns(
    key: Column, listed: DataFrame, columns: Sequence[str], rows: DataFrame
) -> DataFrame:
    keyed_df = rows.withColumn("_key", key)
    joined_df = lookup(
        keyed_df, listed.toDF("_listed"), {"_key": "_listed"}, hot_in=keyed_df
    )
    masked_columns = {name: when(isnull("_listed"), col(name)) for name in columns}
    return joined_df.withColumns(masked_columns).select(*rows.columns)
