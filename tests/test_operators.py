"""Test the distributed operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import desc

from smeltery.jobs.specifications import load_specification
from smeltery.operators.components import connected_components
from smeltery.operators.intervals import as_of_join, close_intervals
from smeltery.operators.numbering import number_rows, rank_descending
from smeltery.operators.rows import first_per_key, repeat_rows
from smeltery.operators.similarity import similar_texts
from smeltery.plans.silver import cleanse
from smeltery.reports.baskets import bought_together
from smeltery.session import settings, create_small_dataframe
from smeltery.sources.extracts import read_extracts
from smeltery.sources.feeds import PRODUCTS, SALES, Layer
from tests.support import (
    assert_balanced,
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    collect_tuples,
)

DAYS = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(0, 30, 5)]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_number_rows_matches_global_row_number(as_if_large):
    df = as_if_large.range(3_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'same', nullif(string(id * 7 % 500), '3')) AS name",
        "id % 2 AS side",
    )
    expected = df.selectExpr("9 + row_number() OVER (ORDER BY name, side)", "*")
    assert_same_rows(number_rows(df, ["name", "side"], "number", first=10), expected)


def test_number_rows_distributes_duplicates_across_tasks(as_if_large):
    duplicates_df = as_if_large.range(4_000, numPartitions=8).selectExpr(
        "id DIV 4000 AS value"
    )
    numbered_df = number_rows(duplicates_df, ["value"], "number")
    assert len(numbered_df.inputFiles()) >= 3
    assert_same_rows(numbered_df, [(number, 0) for number in range(1, 4_001)])


def test_ties_share_a_rank(as_if_large):
    df = as_if_large.range(300).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 40 - 5) AS score"
    )
    expected = df.selectExpr("*", "rank() OVER (ORDER BY score DESC)")
    assert_same_rows(rank_descending(df, "score", "rank"), expected)


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 AS k", "id")
    latest_df = first_per_key(df, ["k"], [desc("id")])
    assert_same_rows(latest_df, [(0, 98), (1, 99)])
    assert "row_number(), 1, Partial" in final_plan(latest_df)


def test_repeat_rows_distributes_skewed_counts_across_tasks(as_if_large):
    df = create_small_dataframe(
        as_if_large, [("a", 4_000), ("b", 1), ("c", 0)], "k string, times bigint"
    )
    repeated_df = repeat_rows(df, "times", ["k"], chunk=30)
    expected = [*(("a", 4_000, copy_no) for copy_no in range(1, 4_001)), ("b", 1, 1)]
    assert_same_rows(repeated_df, expected)
    assert_balanced(repeated_df, 0.4)


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_intervals_end_one_day_before_next_start(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    versions = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.choice([*DAYS, None]),
            rng.choice([1, 2, None]),
        )
        for _ in range(200)
    ]
    df = create_small_dataframe(spark, versions, "k string, start date, id int")
    next_start = "lead(start) OVER (PARTITION BY k ORDER BY start, id)"
    expected = df.selectExpr("*", f"date_sub({next_start}, 1)")
    assert_same_rows(close_intervals(df, "k", "start", "last_day", ["id"]), expected)


def test_close_intervals_distributes_hot_key_across_tasks(as_if_large):
    with settings(as_if_large, {"spark.sql.shuffle.partitions": "16"}):
        df = as_if_large.range(30_000, numPartitions=16).selectExpr(
            "IF(id % 3 = 0, 0, id) AS k",
            "date_from_unix_date(int(id % 50)) AS start",
            "id",
        )
        closed_df = close_intervals(df, "k", "start", "last_day", ["id"])
        assert_balanced(closed_df.filter("last_day IS NOT NULL"), 0.3)


@pytest.mark.parametrize("short_history", [1, 100])
def test_as_of_join_returns_effective_version(as_if_large, short_history):
    rng = random.Random(2)
    keys = ["a", "b", "c", None]
    days = [*DAYS, None]
    versions = [(rng.choice(keys[1:]), rng.choice(days[1:]), i) for i in range(12)]
    rows = [(rng.choice(keys), rng.choice(days)) for _ in range(100)]

    def get_effective_version(key, day):
        candidates = [
            (start, version)
            for version_key, start, version in versions
            if key and day and start and version_key == key and start <= day
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        create_small_dataframe(as_if_large, rows, "k string, day date"),
        create_small_dataframe(
            as_if_large, versions, "k string, day date, version int"
        ),
        "k",
        "day",
        short_history,
    )
    assert_same_rows(
        joined_df, [(key, day, get_effective_version(key, day)) for key, day in rows]
    )


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_handles_long_chains(spark, edges_per_task):
    rng = random.Random(3)
    chain = rng.sample(range(-300, 300), 400)
    star = range(1_000, 1_200)
    cycle = [2**62, 5_000]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], node) for node in star),
        *(tuple(cycle), tuple(reversed(cycle)), (9_000, 9_000), (9_001, None)),
    ]
    actual = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint"), edges_per_task
    )
    assert_same_rows(
        actual, [(node, min(nodes)) for nodes in (chain, star, cycle) for node in nodes]
    )


@pytest.mark.parametrize("small_group", [0, 5, 1_000])
def test_similar_texts_matches_brute_force(spark, small_group):
    rng, alphabet = random.Random(4), "abé𝒜 "

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            index = rng.randint(0, len(text))
            inserted = rng.choice(["", *alphabet])
            text = text[:index] + inserted + text[index + rng.randrange(2) :]
        return text

    originals = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 2, 4, 5, 7, 11, 23, 60)
    ]
    texts = sorted({(rng.randrange(2), add_typos(text)) for text in originals * 40})
    expected = [
        (block, frozenset((left, right)), distance)
        for (block, left), (other_block, right) in combinations(texts, 2)
        if block == other_block and abs(len(left) - len(right)) <= 2
        if (distance := edit_distance(left, right)) <= 2
    ]
    df = create_small_dataframe(spark, texts * 2, "block int, name string")
    actual = collect_tuples(similar_texts(df, ["block"], "name", small_group))
    unordered_pairs = [
        (block, frozenset(pair), distance) for block, *pair, distance in actual
    ]
    assert len(expected) > 500
    assert Counter(unordered_pairs) == Counter(expected)


def test_tiling_orders_preserves_pair_counts(spark, awkward):
    pairs_df = bought_together(
        cleanse(read_extracts(spark, awkward)), products_per_tile=2
    )
    assert_matches_sql(
        pairs_df, awkward, load_specification("products_bought_together")
    )


def test_similar_texts_avoids_all_pairs_comparison_for_long_common_prefix(spark):
    """Comparing all pairs would take over a billion comparisons in one task."""
    name_expr = "'walk-in customer number ' || left(md5(string(id)), 16)"
    df = spark.range(50_000).selectExpr("0 AS block", f"{name_expr} AS name")
    typo_df = spark.range(1).selectExpr("0", f"replace({name_expr}, '-', ' ')")
    actual = similar_texts(df.union(typo_df), ["block"], "name")
    assert collect_tuples(actual.select("distance")) == [(1,)]


def as_silver(sales_df):
    sales_df = sales_df.toDF("sls_ord_num", "sls_prd_key")
    return Layer(
        {SALES: sales_df, PRODUCTS: sales_df.selectExpr("sls_prd_key AS prd_key")}.get
    )


@pytest.mark.parametrize("min_orders", [1, 3])
def test_pair_counts_match_brute_force(spark, min_orders):
    rng = random.Random(5)
    orders = [
        sorted(rng.sample("abcdefghijklmnop", rng.randint(1, 9))) for _ in range(25)
    ]
    pair_counts = Counter(pair for order in orders for pair in combinations(order, 2))
    lines = [
        (str(order_id), product)
        for order_id, order in enumerate(orders)
        for product in order
    ]
    silver = as_silver(
        create_small_dataframe(spark, lines * 2, "basket string, product string")
    )
    actual = bought_together(silver, min_orders, products_per_tile=4)
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_orders
    ]
    assert_same_rows(actual.select("product_a", "product_b", "pair_orders"), expected)


def test_very_large_orders_do_not_cause_pair_explosion(spark):
    """Enumerating all product pairs in these ten orders would produce two billion rows."""
    large_orders_df = spark.range(100_000).selectExpr(
        "stack(2, id % 5, id, 5 + id % 5, id)"
    )
    small_orders_df = spark.range(100_000).selectExpr("10 + IF(id = 5, 0, id)", "id")
    actual = bought_together(as_silver(large_orders_df.union(small_orders_df)))
    assert collect_tuples(actual.select("product_a", "product_b", "pair_orders")) == [
        (0, 5, 3)
    ]
