"""Skew-aware joins for data with hot keys or many null keys.

Broadcasts are never forced. A table within ``spark.sql.autoBroadcastJoinThreshold`` is left to
Spark to broadcast, and needs no skew handling unless it has a high-fanout key.

Other joins combine two mechanisms. Rows with a null key or a known hot key are salted, and the
matching rows on the other side are replicated for each salt. Because the salt is part of the join
key, both sides also get a dedicated shuffle. Adaptive query execution (AQE) needs this to split any
other skewed partitions, as it skips joins that reuse the partitioning of an aggregate or a window.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from smeltery.functions import all_of, any_null
from smeltery.operators.skew import can_broadcast, high_fanout_keys, hot_keys, is_hot
from smeltery.session import shuffle_partitions
from smeltery.sources.scratch import materialize


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Mapping[str, str] | Sequence[str],
    *,
    how: str = "left",
    null_safe: bool = False,
    condition: Column | None = None,
    hot_in: DataFrame | None = None,
    hot: Collection[int] | None = None,
    fan_out: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``, salting skewed keys where needed.

    Args:
        on: Join keys, as a mapping from columns of ``rows`` to columns of ``table``, or a list of
            shared column names, which appear only once in the result.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        null_safe: Whether to use null-safe equality. Otherwise null keys never match.
        condition: An additional join predicate.
        hot_in: The materialized table that ``rows`` was read or derived from, used to detect hot
            keys. If omitted, hot keys are left to AQE.
        hot: Precomputed hot key hashes for ``rows``.
        fan_out: Whether ``table`` may have many rows per key. Their matches are distributed across
            tasks even if ``table`` could be broadcast. ``table`` should be cheap to read twice.
        tasks: The number of partitions for a shuffle join. AQE will neither coalesce nor split
            them, so also supply the hot keys if the data may be skewed.
    """
    if fan_out and (how not in ("left", "inner") or condition is not None):
        raise ValueError(
            "Only a left or inner join on the key alone can be spread by fan_out"
        )
    key_aliases = (
        {} if isinstance(on, Mapping) else {name: f"_table_{name}" for name in on}
    )
    table, on = table.withColumnsRenamed(key_aliases), key_aliases or on
    left_keys, right_keys = _cast_keys_to_common_types(rows, table, on)
    key_pairs = zip(left_keys, right_keys, strict=True)
    join_condition = all_of(
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    )
    if condition is not None:
        join_condition &= condition
    fanout_keys = high_fanout_keys(table, *right_keys) if fan_out else []
    if not fanout_keys and can_broadcast(table):
        return rows.join(table, join_condition, how).drop(*key_aliases.values())

    if hot is None:
        hot = [] if hot_in is None else hot_keys(hot_in, *left_keys)
    fanout_only_keys = set(fanout_keys).difference(hot)
    is_unmatchable = lit(False) if null_safe else any_null(left_keys)
    is_replicated = (
        ~any_null(left_keys) & is_hot(left_keys, fanout_only_keys)
        if fanout_only_keys
        else None
    )
    add_salt = partial(_with_salt, by_content=bool(fanout_keys))
    rows = add_salt(
        rows, "_salt", is_unmatchable | is_hot(left_keys, hot), is_replicated
    )
    table = add_salt(
        table,
        "_table_salt",
        is_hot(right_keys, fanout_only_keys),
        is_hot(right_keys, hot),
    )
    if fanout_keys:
        # Spark sizes tasks by their input, so it would put these few rows in a single task.
        tasks = max(tasks or 0, shuffle_partitions(rows.sparkSession))
    if tasks:
        rows = rows.repartition(tasks, *left_keys, "_salt")
        table = table.repartition(tasks, *right_keys, "_table_salt")

    joined = rows.join(
        table, join_condition & (col("_salt") == col("_table_salt")), how
    )
    if fanout_only_keys:
        # Drop unmatched replicas: a replicated row has matches, but not necessarily for every salt.
        joined = joined.filter(isnotnull("_table_salt") | ~is_replicated)
    return joined.drop("_salt", "_table_salt", *key_aliases.values())


def lookup_each(
    rows: DataFrame, tables: Sequence[DataFrame], key: str, hot: Collection[int]
) -> DataFrame:
    """Left join ``rows`` to each table, as :func:`lookup` does with ``fan_out``.

    All inputs must have ``key``, with the same type. The joins share one salt, so ``rows`` is
    shuffled only once, unless a high-fanout key needs separate salting. ``hot`` holds the hot key
    hashes of ``rows`` only.
    """
    fanout_flags = [bool(high_fanout_keys(table, key)) for table in tables]
    if any(fanout_flags) or any(map(can_broadcast, tables)):
        for table, has_high_fanout in zip(tables, fanout_flags, strict=True):
            rows = lookup(rows, table, [key], hot=hot, fan_out=has_high_fanout)
            if has_high_fanout and table is not tables[-1]:
                # A hot key in this table becomes a hot key on the left side of the next join.
                hot = {*hot, *hot_keys(table, key)}
        return rows

    add_salt = partial(_with_salt, salt="_salt", by_content=False)
    is_hot_key = is_hot([key], hot)
    joined = add_salt(rows, scattered=isnull(key) | is_hot_key, repeated=None)
    for table in tables:
        replicated_table = add_salt(table, scattered=lit(False), repeated=is_hot_key)
        columns = [*joined.columns, *table.drop(key).columns]
        joined = joined.join(replicated_table, [key, "_salt"], "left").select(*columns)
    return joined.drop("_salt")


def having_keys(
    rows: DataFrame, keys: DataFrame, hot: Collection[int] | None = None
) -> DataFrame:
    """Perform a null-safe semi join on all columns of ``keys``, which should be distinct."""
    return lookup(
        rows, keys, keys.columns, how="left_semi", null_safe=True, hot_in=rows, hot=hot
    )


def lacking_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Perform a null-safe anti join on all columns of ``keys``, which should be distinct."""
    return lookup(
        rows, keys, keys.columns, how="left_anti", null_safe=True, hot_in=rows
    )


def prefilter_by_keys(table: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Filter a large ``table`` to ``batch_keys`` before a join, if the keys can be broadcast.

    A left outer or anti join cannot broadcast its left side, so even a small batch would shuffle
    the entire table. Filtering by the batch's keys only requires a scan.
    """
    if can_broadcast(batch_keys) and not can_broadcast(table):
        return having_keys(table, batch_keys.distinct())
    return table


def anti_join_existing(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch`` whose ``key`` is not in ``table``, which may be far larger."""
    return lacking_keys(batch, prefilter_by_keys(table.select(key), batch.select(key)))


def not_in(rows: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """Filter by SQL's ``key NOT IN (SELECT table_key FROM table)``, for a subquery of any size.

    SQL null semantics apply: a null in the subquery excludes every row, and a null key passes only
    if the subquery is empty. Spark's ``NOT IN`` behaves the same but always broadcasts the subquery.

    A large subquery is anti joined with the distinct keys only. Usually few keys are unmatched, so
    their rows can then be selected without a shuffle.
    """
    excluded_keys = table.select(table_key).distinct().toDF("_listed")
    # Null when the subquery is empty.
    subquery_has_null = table.select(bool_or(isnull(table_key))).scalar()
    passes_null_check = when(subquery_has_null.isNull(), True).otherwise(
        ~subquery_has_null & isnotnull(key)
    )

    def anti_join_excluded(candidates: DataFrame) -> DataFrame:
        return candidates.filter(passes_null_check).join(
            excluded_keys, col(key) == col("_listed"), "anti"
        )

    if can_broadcast(excluded_keys):
        return anti_join_excluded(rows)
    return having_keys(
        rows, materialize(anti_join_excluded(rows.select(key).distinct()))
    )


def _with_salt(
    rows: DataFrame,
    salt: str,
    scattered: Column,
    repeated: Column | None,
    *,
    by_content: bool,
) -> DataFrame:
    """Add a ``salt`` column: one salt where ``scattered``, all salts where ``repeated``, else 0.

    Salting by input partition ID separates exact duplicates, is stable across task retries, and
    gives a task no more rows of a key than one partition held. That is still too many for a fan-out
    join, so ``by_content`` also hashes the whole row, at the cost of reading every column.
    """
    num_salts = shuffle_partitions(rows.sparkSession)
    salt_source = (
        F.hash("*", spark_partition_id()) if by_content else spark_partition_id()
    )
    row_salt = when(scattered, pmod(salt_source, lit(num_salts))).otherwise(0)
    if repeated is None:
        return rows.withColumn(salt, row_salt)
    all_salts = sequence(lit(0), lit(num_salts - 1))
    return rows.withColumn(
        salt, explode(when(repeated, all_salts).otherwise(array(row_salt)))
    )


def _cast_keys_to_common_types(
    rows: DataFrame, table: DataFrame, on: Mapping[str, str]
) -> tuple[list[Column], list[Column]]:
    """Return both sides' join keys, cast to common types so that equal values hash identically."""
    key_pairs = []
    for left_name, right_name in on.items():
        key_pair = col(left_name), col(right_name)
        if rows.schema[left_name].dataType != table.schema[right_name].dataType:
            common_type = (
                rows.select(left_name)
                .union(table.select(right_name))
                .schema[left_name]
                .dataType
            )
            key_pair = tuple(column.cast(common_type) for column in key_pair)
        key_pairs.append(key_pair)
    return [left for left, _ in key_pairs], [right for _, right in key_pairs]
