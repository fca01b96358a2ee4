"""Validate and repair amounts using the rule sales = quantity x price.

Arithmetic uses 64-bit integers. Results that overflow a 32-bit integer become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullifzero, when

from smeltery.functions.columns import ColumnOrName, as_column


def repaired_sales(
    sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName, *, absent: Column
) -> Column:
    """Recompute sales where it is missing, non-positive or inconsistent with quantity and price.

    ``absent`` is true when the source provided no amount. An amount that was provided but could
    not be parsed stays null and is not imputed.
    """
    sales, quantity, price = map(as_column, (sales, quantity, price))
    expected = (quantity * F.abs(price.cast("bigint"))).try_cast("int")
    return when(absent | (sales <= 0) | (sales != expected), expected).otherwise(sales)


def repaired_price(
    sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName, *, absent: Column
) -> Column:
    """Return the absolute price, or truncated sales / quantity if the price is missing or zero."""
    price = as_column(price).cast("bigint")
    unit_price = call_function("div", sales, nullifzero(quantity))
    return (
        when(absent | (price == 0), unit_price).otherwise(F.abs(price)).try_cast("int")
    )


def breaks_amount_rule(
    sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return true unless all three values are positive and sales = quantity x price. Never null."""
    sales, quantity, price = map(as_column, (sales, quantity, price))
    is_valid = (quantity > 0) & (price > 0) & (sales == quantity.cast("bigint") * price)
    return ~is_valid.eqNullSafe(True)


def total(amount: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))
