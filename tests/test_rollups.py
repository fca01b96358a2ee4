"""Test the single-shuffle rollup against a brute-force reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from smeltery.operators import distinct_rollup
from smeltery.operators.skew import hot_keys
from smeltery.session import create_small_dataframe
from tests.support import assert_same_rows

SCHEMA = "area string, shelf string, ticket int, amount bigint"


def rollup_by_brute_force(rows):
    groups = defaultdict(list)
    for *path, ticket, amount in rows:
        for depth in range(3):
            groups[*path[:depth], *[None] * (2 - depth), depth].append(
                (ticket, amount or 0)
            )
    for group_key, pairs in groups.items():
        tickets, amounts = zip(*pairs)
        yield *group_key, len(set(tickets) - {None}), sum(amounts)


@pytest.mark.parametrize("spreads_hot_values", [False, True])
def test_rollup_counts_distinct_values_at_every_level(as_if_large, spreads_hot_values):
    choice = random.Random(0).choice
    names = ["a", "b", None]
    rows = [
        (choice(names), choice(names), choice([0, None, i // 9]), choice([None, -2, 5]))
        for i in range(3_000)
    ]
    rows.append(("lone", None, None, None))
    df = create_small_dataframe(as_if_large, rows, SCHEMA).repartition(5)
    hot_tickets = hot_keys(df, "ticket") if spreads_hot_values else []
    assert bool(hot_tickets) == spreads_hot_values
    actual = distinct_rollup(df, ["area", "shelf"], "ticket", ["amount"], hot_tickets)
    assert_same_rows(actual, rollup_by_brute_force(rows))


def test_rollup_of_empty_input_is_empty(spark):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    assert distinct_rollup(empty_df, ["area"], "ticket", ["amount"]).count() == 0
