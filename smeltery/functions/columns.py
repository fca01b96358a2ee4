"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, isnull

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """The column of that name, or the given expression itself."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Whether every one of one or more conditions holds."""
    return reduce(and_, conditions)


def any_null(columns: Iterable[ColumnOrName]) -> Column:
    """Whether any of one or more columns is null."""
    return reduce(or_, map(isnull, columns))


def in_own_method(value: Column) -> Column:
    """The same value, computed by a generated method of its own.

    Naming the value twice makes it a common subexpression. The JVM optimizes several small methods
    much sooner than a single large one.
    """
    return greatest(value, value)
