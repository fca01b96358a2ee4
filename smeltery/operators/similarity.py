"""An exact self-join on edit distance that does not compare all pairs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from smeltery.operators.joins import having_keys, lacking_keys
from smeltery.operators.rows import union_all
from smeltery.session import shuffle_partitions
from smeltery.sources.scratch import materialize

MAX_EDITS = 2
SEGMENTS = 5

# Up to this group size, pairwise comparison is cheaper than splitting the group further.
SMALL_GROUP = 64

# Emit each string once as the shorter side of a pair, and once as the longer per length difference.
_ROLES = (
    "inline(array((false, 0), (true, 0), (true, 1), (true, 2))) AS (_longer, _growth)"
)


def similar_texts(
    df: DataFrame,
    blocking_cols: Sequence[str],
    text_col: str,
    max_group_size: int = SMALL_GROUP,
) -> DataFrame:
    """Return all pairs of distinct strings with the same blocking key and at most two edits apart.

    The result has one row per pair, with ``blocking_cols``, ``text_a``, ``text_b`` and ``distance``.

    Strings are grouped by blocking key and length, and compared only within small groups. Two edits
    leave three of five segments unchanged, so an oversized group is split on every combination of
    three (the pigeonhole filter of Li, Deng, Wang and Feng, 2011). This repeats on the other two
    segments until the group is small, or the remaining substrings are so short that all pairs match.
    """
    group_cols = [*blocking_cols, "_group"]
    num_partitions = shuffle_partitions(df.sparkSession)
    texts = materialize(
        df.selectExpr(*blocking_cols, f"{text_col} AS _text").dropna().distinct()
    )
    members = texts.selectExpr("*", _ROLES).selectExpr(
        "*", "bigint(length(_text) - _growth) AS _group", "_text AS _rest"
    )
    candidate_pairs = []
    while True:
        group_sizes = (
            members.filter(f"NOT _longer AND length(_rest) > {MAX_EDITS}")
            .groupBy(group_cols)
            .count()
        )
        oversized_groups = materialize(
            group_sizes.filter(f"count > {max_group_size}").select(group_cols)
        )
        members_to_compare = lacking_keys(members, oversized_groups)
        shorter_texts = members_to_compare.filter("NOT _longer").selectExpr(
            *group_cols, "_text AS text_a"
        )
        longer_texts = members_to_compare.filter("_longer").selectExpr(
            *group_cols, "_text AS text_b"
        )
        # Force a sort-merge join: Spark's size estimate ignores exploded rows, so it would broadcast.
        candidate_pairs.append(
            shorter_texts.hint("merge").join(longer_texts, group_cols).drop("_group")
        )
        if oversized_groups.isEmpty():
            break
        members = _split_into_subgroups(
            materialize(having_keys(members, oversized_groups)).repartition(
                num_partitions, "_text"
            )
        )

    ordered_pairs = union_all(candidate_pairs).filter(
        "length(text_a) < length(text_b) OR text_a < text_b"
    )
    scored_pairs = ordered_pairs.withColumn(
        "distance", levenshtein("text_a", "text_b", MAX_EDITS)
    )
    return scored_pairs.filter("distance > 0").distinct()


def _split_into_subgroups(members: DataFrame) -> DataFrame:
    """Emit each member once per candidate alignment, in a subgroup keyed by its unedited segments.

    Segments are defined on the shorter string's ``_rest``, and the edits are assumed to fall in
    segments ``_first`` and ``_second``. In the longer string, the substring between those segments
    is offset by ``_shift`` characters, and the suffix after them by ``_growth``.
    """
    shifts = "IF(_longer AND _second > _first + 1, sequence(_growth - 1, 1), array(0))"
    alignments = (
        members.selectExpr("*", "length(_rest) - _growth AS _length")
        .selectExpr("*", f"least({SEGMENTS}, _length) AS _segments")
        .selectExpr("*", "explode(sequence(0, _segments - 2)) AS _first")
        .selectExpr("*", "explode(sequence(_first + 1, _segments - 1)) AS _second")
        .selectExpr("*", f"explode({shifts}) AS _shift")
        .selectExpr(
            "*",
            "_first * _length DIV _segments AS _first_from",
            "(_first + 1) * _length DIV _segments + _shift AS _first_to",
            "_second * _length DIV _segments + _shift AS _second_from",
            "(_second + 1) * _length DIV _segments + _growth AS _second_to",
        )
    )
    boundaries = (
        "0",
        "_first_from",
        "_first_to",
        "_second_from",
        "_second_to",
        "length(_rest)",
    )
    prefix, first_segment, middle, second_segment, suffix = (
        f"substr(_rest, {start} + 1, {end} - {start})"
        for start, end in pairwise(boundaries)
    )
    subgroup_cols = {
        "_group": expr(
            f"xxhash64(_group, _first, _second, {prefix}, {middle}, {suffix})"
        ),
        "_rest": expr(f"{first_segment} || {second_segment}"),
    }
    return alignments.withColumns(subgroup_cols).select(*members.columns)
