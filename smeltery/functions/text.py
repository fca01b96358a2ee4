"""Helpers for normalizing codes, keys and other string columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    nullif,
    rtrim,
    substr,
    substring,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

from smeltery.functions.columns import ColumnOrName, as_column

NOT_AVAILABLE = "n/a"


def standardize(
    text: ColumnOrName,
    aliases: Mapping[str, Sequence[str]],
    *,
    keep_unknown: bool = False,
) -> Column:
    """Map known aliases to their canonical values, ignoring case and surrounding spaces.

    ``aliases`` maps each canonical value to its accepted spellings. Null and blank values become
    ``'n/a'``. Unknown values also become ``'n/a'``, or are only trimmed if ``keep_unknown`` is set.
    """
    mapping = {
        code.upper(): canonical
        for canonical, codes in aliases.items()
        for code in codes
    }
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    trimmed = trim(text)
    fallback = [when(trimmed != "", trimmed)] if keep_unknown else []
    return coalesce(
        try_element_at(lookup_map, upper(trimmed)), *fallback, lit(NOT_AVAILABLE)
    )


def survivor(*sources: ColumnOrName) -> Column:
    """Coalesce ``sources`` in priority order, skipping null and ``'n/a'``; default to ``'n/a'``."""
    unknown = lit(NOT_AVAILABLE)
    return coalesce(*(nullif(source, unknown) for source in sources), unknown)


def strip_prefix(
    text: ColumnOrName, prefix: str, *, ignore_case: bool = False
) -> Column:
    """Remove one leading ``prefix``, if present. ``ignore_case`` applies to ASCII letters only."""
    text = as_column(text)
    normalize = ascii_lower if ignore_case else as_column
    has_prefix = normalize(text).startswith(normalize(lit(prefix)))
    return when(has_prefix, substr(text, lit(len(prefix) + 1))).otherwise(text)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def loose_key(text: ColumnOrName) -> Column:
    """Build a join key that ignores ASCII case and trailing spaces, like many SQL collations."""
    return ascii_lower(rtrim(text))


def is_untrimmed(text: ColumnOrName) -> Column:
    """Return true if the text starts or ends with a space."""
    text = as_column(text)
    return text.startswith(" ") | text.endswith(" ")


def trimmed(*columns: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that trims leading and trailing spaces from each column."""
    return {name: trim(name) for name in columns}


def split_key(key: ColumnOrName, width: int) -> tuple[Column, Column]:
    """Split a composite key after ``width`` characters, dropping the one-character separator."""
    return substring(key, 1, width), substr(key, lit(width + 2))
