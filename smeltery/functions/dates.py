"""Helpers for date columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import trunc, when

from smeltery.functions.columns import ColumnOrName, as_column


def null_if_future(date_col: ColumnOrName, as_of: date) -> Column:
    """Replace dates after ``as_of`` with null."""
    date_col = as_column(date_col)
    return when(date_col <= as_of, date_col)


def month_of(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")
