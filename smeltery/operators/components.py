"""Connected components of a graph of bigint nodes."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from smeltery.operators.joins import lookup
from smeltery.sources.scratch import materialize, ship_package, workspace

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another by the two-column ``edges``.

    A component's ID is its smallest node. The graph is contracted iteratively: each task finds the
    components of a bounded subset of the edges, each node is relabeled to the highest-priority node
    that any task connected it to, and the edges are updated to match. Priorities are randomised in
    each iteration, so even a long chain converges in a logarithmic number of iterations (randomised
    contraction; Bögeholz, Brand and Todor, 2020).

    Each task holds at most about ``edges_per_task`` edges, by default ``EDGES_PER_TASK``. Every
    iteration is checkpointed to the shared scratch directory, where only the result is retained.
    """
    with workspace(edges.sparkSession) as checkpoint:
        remaining_edges, labels = checkpoint(_normalize_edges(edges)), None
        for iteration in itertools.count():
            num_tasks = math.ceil(
                remaining_edges.count() / (edges_per_task or EDGES_PER_TASK)
            )
            if num_tasks <= 1:
                break
            updates = checkpoint(
                _compute_label_updates(
                    remaining_edges.repartitionByRange(num_tasks, "a", "b"),
                    seed=iteration,
                )
            )
            labels = (
                updates
                if labels is None
                else checkpoint(_relabel_nodes(labels, updates, "label"))
            )
            remaining_edges = checkpoint(
                _normalize_edges(_relabel_nodes(remaining_edges, updates, "a", "b"))
            )

        final_updates = _find_partition_roots(
            remaining_edges.coalesce(1), col("a"), col("b")
        )
        if labels is None:
            return materialize(final_updates.toDF("node", "component"))
        labels = checkpoint(_relabel_nodes(labels, checkpoint(final_updates), "label"))
        component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
        return materialize(
            lookup(labels, component_ids, ["label"], hot_in=labels).drop("label")
        )


def min_reachable_nodes(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(node_count)``.

    Each column of ``endpoints`` is one edge.
    """
    roots = np.arange(node_count)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        endpoints = roots[endpoints]
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    return non_loop_edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()


def _relabel_nodes(
    materialized_df: DataFrame, updates: DataFrame, *columns: str
) -> DataFrame:
    df = materialized_df
    for column in columns:
        joined = lookup(
            df, updates.toDF("_from", "_to"), {column: "_from"}, hot_in=materialized_df
        )
        df = joined.withColumn(column, coalesce("_to", column)).drop("_from", "_to")
    return df


def _compute_label_updates(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``label`` to the highest-priority node that any task connects it to."""

    def hash_priority(node_col: str) -> Column:
        # Hashing a bigint is one-to-one, so priorities are unique.
        return xxhash64(lit(seed), node_col)

    roots = _find_partition_roots(edges, hash_priority("a"), hash_priority("b"))
    return roots.groupBy("node").agg(
        min_by("root", hash_priority("root")).alias("label")
    )


def _find_partition_roots(
    edges: DataFrame, a_priority: Column, b_priority: Column
) -> DataFrame:
    """Map each ``node`` to the highest-priority ``root`` reachable within its partition.

    Priorities must be unique. The smallest value is the highest priority.
    """
    ship_package(edges.sparkSession.sparkContext)
    prioritized_edges = edges.select(
        "a", "b", a_priority.alias("a_place"), b_priority.alias("b_place")
    )
    return prioritized_edges.mapInArrow(
        _compute_local_components, "node bigint, root bigint"
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_batches = list(batches)
    if not partition_batches:
        return
    a, b, a_priority, b_priority = (
        column.to_numpy() for column in pa.Table.from_batches(partition_batches).columns
    )
    _, first_indices, endpoints = np.unique(
        np.r_[a_priority, b_priority], return_index=True, return_inverse=True
    )
    nodes = np.r_[a, b][first_indices]
    roots = min_reachable_nodes(endpoints.reshape(2, -1), len(nodes))
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
