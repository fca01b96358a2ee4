"""Column-level transformations. Each takes columns or column names and returns a ``Column``.

All are built from Spark SQL functions, never raise on bad data, and return the same result whether
or not ANSI mode is enabled.
"""

from smeltery.functions.amounts import (
    breaks_amount_rule,
    repaired_price,
    repaired_sales,
    total,
)
from smeltery.functions.columns import (
    ColumnOrName,
    all_of,
    any_null,
    as_column,
    in_own_method,
)
from smeltery.functions.dates import month_of, null_if_future
from smeltery.functions.parsing import (
    digit_date,
    iso_date,
    to_bigint,
    to_int,
    to_int_or,
)
from smeltery.functions.text import (
    NOT_AVAILABLE,
    ascii_lower,
    is_untrimmed,
    loose_key,
    split_key,
    standardize,
    strip_prefix,
    survivor,
    trimmed,
)

__all__ = [
    "NOT_AVAILABLE",
    "ColumnOrName",
    "all_of",
    "any_null",
    "as_column",
    "ascii_lower",
    "breaks_amount_rule",
    "digit_date",
    "in_own_method",
    "is_untrimmed",
    "iso_date",
    "loose_key",
    "month_of",
    "null_if_future",
    "repaired_price",
    "repaired_sales",
    "split_key",
    "standardize",
    "strip_prefix",
    "survivor",
    "to_bigint",
    "to_int",
    "to_int_or",
    "total",
    "trimmed",
]
