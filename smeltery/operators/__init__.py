"""Feed-agnostic DataFrame operators that stay parallel under key skew."""

from smeltery.operators.components import connected_components
from smeltery.operators.intervals import as_of_join, close_intervals, current_only
from smeltery.operators.joins import having_keys, lacking_keys, lookup, not_in
from smeltery.operators.numbering import number_rows, rank_descending
from smeltery.operators.rollups import distinct_rollup
from smeltery.operators.rows import first_per_key, top_per_key
from smeltery.operators.similarity import similar_texts

__all__ = [
    "as_of_join",
    "close_intervals",
    "connected_components",
    "current_only",
    "distinct_rollup",
    "first_per_key",
    "having_keys",
    "lacking_keys",
    "lookup",
    "not_in",
    "number_rows",
    "rank_descending",
    "similar_texts",
    "top_per_key",
]
