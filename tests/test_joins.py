"""Test that salted joins match unsalted joins and distribute hot keys across partitions."""

from __future__ import annotations

import re

import pytest

from smeltery.operators.joins import (
    having_keys,
    lacking_keys,
    lookup,
    lookup_each,
    anti_join_existing,
    not_in,
)
from smeltery.operators.skew import MIN_COPIES_SETTING, hot_keys
from smeltery.session import settings, create_small_dataframe
from tests.support import (
    assert_balanced,
    assert_same_rows,
    with_failing_partition,
    final_plan,
)


def make_keyed_df(spark, num_rows, key_expr, value_col):
    """Build a 16-partition DataFrame with ``key_expr`` as ``k`` and the row ID as ``value_col``."""
    return spark.range(num_rows, numPartitions=16).selectExpr(
        f"{key_expr} AS k", f"id AS {value_col}"
    )


def test_hot_keys_detects_only_frequent_keys_in_large_tables(spark, as_if_large):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 1 THEN -2 ELSE id END"
    expected_hashes = spark.sql("SELECT xxhash64(-1L), xxhash64(-2L)").first()
    assert hot_keys(make_keyed_df(as_if_large, 100_000, key_expr, "v"), "k") == list(
        expected_hashes
    )
    assert hot_keys(make_keyed_df(spark, 100, key_expr, "v"), "k") == []


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_unsalted_join(as_if_large, how):
    # With few salt buckets, key 0 is hot on both sides, 1 only on the left and 5 only on the right.
    left_df = make_keyed_df(
        as_if_large, 120, "IF(id % 4 < 2, id % 4, IF(id % 4 = 2, NULL, id % 62))", "a"
    )
    right_df = make_keyed_df(
        as_if_large,
        60,
        "IF(id < 6, 5, IF(id < 12, 0, IF(id < 18, NULL, id - 17)))",
        "b",
    )
    fan_out = how in ("left", "inner")
    salted_df = lookup(
        left_df, right_df, ["k"], how=how, hot_in=left_df, fan_out=fan_out
    )
    assert_same_rows(salted_df, left_df.join(right_df, "k", how))


@pytest.mark.parametrize("dominant", ["7L", "bigint(NULL)"])
def test_lookup_balances_left_side_skew(as_if_large, dominant):
    with settings(as_if_large, {"spark.sql.shuffle.partitions": "16"}):
        left_df = make_keyed_df(
            as_if_large, 30_000, f"IF(id % 3 = 0, {dominant}, id)", "a"
        )
        right_df = make_keyed_df(as_if_large, 30_000, "id", "b")
        assert_balanced(lookup(left_df, right_df, ["k"], hot_in=left_df), 0.15)


def test_lookup_balances_right_side_skew(as_if_large):
    with settings(as_if_large, {"spark.sql.shuffle.partitions": "16"}):
        left_df = make_keyed_df(as_if_large, 30_000, "id", "a")
        right_df = make_keyed_df(as_if_large, 30_000, "IF(id % 3 = 0, 7, id)", "b")
        assert_balanced(lookup(left_df, right_df, ["k"], fan_out=True), 0.15)


def test_aqe_skew_join_splits_undetected_hot_key(as_if_large):
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(as_if_large, low_threshold_conf):
        left_df = make_keyed_df(as_if_large, 60_000, "IF(id % 3 = 0, 7, id)", "a")
        counts_df = make_keyed_df(as_if_large, 60_000, "id", "b").groupBy("k").count()
        assert "skew=true" in final_plan(
            lookup(left_df, counts_df, ["k"]).selectExpr("sum(a + count)")
        )


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_lookup_handles_mismatched_key_types_at_any_size(request, session):
    spark = request.getfixturevalue(session)
    left_df = make_keyed_df(spark, 300, "int(IF(id % 3 = 0, 1, id))", "a")
    right_df = make_keyed_df(spark, 300, "IF(id < 150, 2, id - 150)", "b")
    salted_df = lookup(left_df, right_df, ["k"], hot_in=left_df, fan_out=True)
    assert_same_rows(salted_df, left_df.join(right_df, "k", "left"))


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_lookup_balances_high_fan_out_key_from_single_partition(request, session):
    spark = request.getfixturevalue(session)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        left_df, right_df = (
            make_keyed_df(spark, 3_000, "7", value_col).coalesce(1)
            for value_col in "ab"
        )
        assert_balanced(
            lookup(left_df, right_df, ["k"], how="inner", fan_out=True), 0.3
        )
        assert_balanced(
            lookup(left_df, right_df, ["k"], how="inner", hot_in=left_df, fan_out=True),
            0.3,
        )


def test_small_table_is_broadcast_without_shuffle_or_hot_key_detection(spark):
    left_df = make_keyed_df(spark, 100_000, "id % 3", "a")
    right_df = make_keyed_df(spark, 2, "id", "b")
    plan = final_plan(
        lookup(left_df, right_df, ["k"], hot_in=with_failing_partition(left_df)).filter(
            "a < 5"
        )
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("listed", [[2, 2, 3], [2, None], [None], []])
def test_not_in_follows_sql_null_semantics_without_broadcast(as_if_large, listed):
    left_df = create_small_dataframe(as_if_large, [(1,), (1,), (2,), (None,)], "k int")
    right_df = create_small_dataframe(
        as_if_large, [(value,) for value in listed], "listed int"
    )
    expected_df = as_if_large.sql(
        "SELECT k FROM {rows} WHERE k NOT IN (SELECT listed FROM {table})",
        rows=left_df,
        table=right_df,
    )
    actual_df = not_in(left_df, "k", right_df, "listed")
    assert_same_rows(actual_df, expected_df)
    assert "Broadcast" not in final_plan(actual_df)


def test_not_in_shuffles_only_keys_when_right_side_is_large(spark):
    left_df = make_keyed_df(spark, 100_002, "id", "a")
    right_df = make_keyed_df(spark, 100_000, "id", "b")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        actual_df = not_in(left_df, "k", right_df, "k")
        assert "hashpartitioning" not in final_plan(actual_df)
    assert_same_rows(actual_df, [(100_000, 100_000), (100_001, 100_001)])


def test_anti_join_filters_large_table_by_batch_keys_before_shuffle(spark):
    batch_df = make_keyed_df(spark, 3, "id - 1", "a")
    existing_df = make_keyed_df(spark, 100_000, "id", "b")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        new_df = anti_join_existing(existing_df, batch_df, "k")
        assert re.search("BroadcastHashJoin .* LeftSemi", final_plan(new_df))
    assert_same_rows(new_df, [(-1, 0)])


def test_key_filters_use_null_safe_equality(spark):
    df = create_small_dataframe(
        spark, [(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k int, v string"
    )
    keys_df = create_small_dataframe(spark, [(1,), (None,)], "k int")
    assert_same_rows(having_keys(df, keys_df), [(1, "a"), (1, "b"), (None, "c")])
    assert_same_rows(lacking_keys(df, keys_df), [(2, "d")])


@pytest.mark.parametrize(("crowded_from", "shuffles"), [(100, 3), (2, 4)])
def test_lookups_on_same_key_reuse_shuffle_unless_fan_out_is_high(
    as_if_large, crowded_from, shuffles
):
    left_df = make_keyed_df(
        as_if_large, 2_000, "IF(id % 4 < 2, 0, IF(id % 4 = 2, NULL, id))", "a"
    )
    first_lookup_df = make_keyed_df(as_if_large, 90, "nullif(id % 40, 1)", "b")
    second_lookup_df = make_keyed_df(as_if_large, 90, "nullif(id % 70, 3)", "c")
    with settings(as_if_large, {MIN_COPIES_SETTING: str(crowded_from)}):
        actual_df = lookup_each(
            left_df, [first_lookup_df, second_lookup_df], "k", hot_keys(left_df, "k")
        )
    assert_same_rows(
        actual_df,
        left_df.join(first_lookup_df, "k", "left").join(second_lookup_df, "k", "left"),
    )
    assert final_plan(actual_df).count("Exchange") == shuffles
    assert_balanced(actual_df, 0.6)
