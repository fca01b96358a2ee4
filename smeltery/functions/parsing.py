"""Strict parsers for numbers and dates stored as strings. Invalid input returns null.

Spark's casts are too lenient for a warehouse: they ignore tabs and accept ``2024-1`` as a date, so
input is validated first. Regexes are slow, so plain integers take a fast path: if the parsed value
has as many digits as the string has bytes, the string can contain only those digits.
"""

from __future__ import annotations

from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    get,
    lit,
    octet_length,
    rtrim,
    when,
)

from smeltery.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"

_POWERS_OF_TEN = f"array({', '.join(str(10**exponent) for exponent in range(10))})"


def to_int(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, allowing surrounding spaces."""
    return _parse_integer(as_column(text), "int")


def to_int_or(text: ColumnOrName, default: int) -> Column:
    """Parse with :func:`to_int`, falling back to ``default`` for missing or invalid values."""
    return coalesce(to_int(text), lit(default))


def to_bigint(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, allowing surrounding spaces."""
    return _parse_integer(as_column(text), "bigint")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, allowing surrounding spaces."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def digit_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyyMMdd`` date, allowing trailing spaces."""
    text = as_column(text)
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    # The cast validates the first seven characters but ignores anything after a one-digit day.
    has_valid_end = (octet_length(rtrim(text)) == 8) & lit(digits).contains(
        text.substr(8, 1)
    )
    return when(has_valid_end & (text >= "0001"), iso_text.try_cast("date"))


def _parse_integer(text: Column, data_type: str) -> Column:
    parsed = text.try_cast(data_type)
    all_digits = parsed >= get(expr(_POWERS_OF_TEN), octet_length(text) - 1)
    return when(all_digits | text.rlike(_INTEGER_PATTERN), parsed)
