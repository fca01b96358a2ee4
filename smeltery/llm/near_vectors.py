"""Near-duplicate embedding detection using E8 lattice hashing and cosine similarity verification.

1. Deduplicate identical vectors into a single node.
2. Assign each node to its own cell and the nearest neighbouring cells in every hash table.
3. Link nodes within each cell by double-precision cosine similarity and find connected components.
4. Count links exactly within each component, including any that the hash tables missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from smeltery.llm.arrays import from_list_array, to_list_array
from smeltery.llm.frames import (
    Batches,
    Columns,
    pack_passthrough_columns,
    map_batches,
    unique_row_id,
    unpack_passthrough_columns,
)
from smeltery.llm.lattice import LatticeHash
from smeltery.llm.linking import (
    ChunkSize,
    count_links,
    group_exact_duplicates,
    link_groups,
    assign_component_ids,
    find_candidate_buckets,
    with_component,
)
from smeltery.operators import lookup
from smeltery.sources.scratch import Materializer, materialize, workspace

_VECTORS_PER_BATCH = 2048


def find_near_vectors(
    vectors: DataFrame,
    hasher: LatticeHash,
    *,
    within: str | None = None,
    keep: Sequence[str] = ("vec_id",),
    chunk: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows with cosine similarity >= ``hasher.min_cosine``.

    Only vectors with the same dimensions and the same value in the ``within`` column are compared.
    A vector is never linked if it is null or zero, contains a null or non-finite element, or has a
    null ``within`` value. Duplicate rows are linked to each other.

    Returns each row with ``n_links``, ``component_id`` (the smallest ``vec_id`` in its connected
    component, or null if there is none), ``kept`` (whether that is its own id) and
    ``representative`` (true for exactly one kept row per component). ``chunk`` does not affect the
    result.
    """
    compare = partial(_meets_cosine_threshold, hasher.min_cosine)
    with workspace(vectors.sparkSession) as store:
        rows = materialize(_with_fingerprints(vectors, within, keep))
        nodes = store(group_exact_duplicates(rows, "scope", "payload"))
        cells = store(_hash_to_cells(nodes, hasher))
        postings = cells.select("node", "scope", explode("cells").alias("cell")).select(
            "node", struct("scope", "cell").alias("bucket")
        )
        payloads = nodes.select("node", "payload", lit(0).alias("rank"))
        members = store(find_candidate_buckets(postings, store).join(payloads, "node"))
        components = link_groups(members, compare, chunk, store)

        linked = store(
            nodes.join(components, "node").withColumnRenamed("component", "group")
        )
        link_counts = _count_component_links(linked, hasher.min_cosine, chunk, store)
        clustered = with_component(nodes.drop("scope", "payload"), components)
        clustered = lookup(clustered, link_counts, ["node"])
        n_links = coalesce("n_links", lit(0)) + col("copies") - 1
        clustered = materialize(clustered.withColumn("n_links", n_links))
    result = assign_component_ids(rows, clustered).fillna(0, ["n_links"])
    return unpack_passthrough_columns(
        result, "n_links", "component_id", "kept", "representative"
    )


def _with_fingerprints(
    vectors: DataFrame, within: str | None, keep: Sequence[str]
) -> DataFrame:
    """Add a ``fingerprint`` to each row. It is null for rows excluded from matching."""
    label = col(within) if within else lit(0)
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    hashes = (
        xxhash64(lit(salt), label, vector).alias(salt) for salt in ("high", "low")
    )
    return vectors.select(
        pack_passthrough_columns(keep),
        col("vec_id").alias("id"),
        unique_row_id(),
        when(is_valid, struct(*hashes)).alias("fingerprint"),
        struct(label.alias("label"), size(vector).alias("dimensions")).alias("scope"),
        vector.alias("payload"),
    )


def _hash_to_cells(nodes: DataFrame, hasher: LatticeHash) -> DataFrame:
    def hash_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            dims = batch["payload"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                same_dim = batch.filter(dims == dim)
                for start in range(0, len(same_dim), _VECTORS_PER_BATCH):
                    sub_batch = same_dim.slice(start, _VECTORS_PER_BATCH)
                    cells = hasher.cells(
                        _l2_normalize(
                            from_list_array(sub_batch["payload"])[0].reshape(-1, dim)
                        )
                    )
                    cell_lists = to_list_array(
                        cells.ravel(), cells.shape[1] * np.arange(len(sub_batch) + 1)
                    )
                    yield {
                        "node": sub_batch["node"],
                        "scope": sub_batch["scope"],
                        "cells": cell_lists,
                    }

    vectors = nodes.select("node", "scope", "payload")
    return map_batches(vectors, hash_batches, "cells array<bigint>", ["node", "scope"])


def _count_component_links(
    members: DataFrame, min_cosine: float, chunk: ChunkSize, store: Materializer
) -> DataFrame:
    """Return ``n_links`` for each ``node`` in a component: its links to rows of other nodes.

    In a large component, all vectors within half the threshold angle of the centroid are linked to
    each other. They are counted without pairwise comparison, so a dense cluster takes linear time.
    """
    compare = partial(_meets_cosine_threshold, min_cosine)
    large_groups = store(
        members.groupBy("group").agg(chunk.count().alias("chunks")).filter("chunks > 1")
    )
    if large_groups.isEmpty():
        return count_links(
            members.withColumn("settled", lit(False)), compare, chunk, store
        )

    centroids = _compute_centroids(
        lookup(members, large_groups, ["group"], how="left_semi", hot_in=members)
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    is_central = coalesce(
        _cosine_similarity("payload", "centre").between(half_angle_cosine, 2),
        lit(False),
    )
    flagged = lookup(members, store(centroids), ["group"], hot_in=members)
    flagged = store(
        flagged.select(
            "group", "node", "copies", "payload", is_central.alias("settled")
        )
    )

    central = flagged.filter("settled")
    totals = central.groupBy("group").agg(F.sum("copies").alias("total"))
    central_counts = lookup(central, totals, ["group"], hot_in=central).selectExpr(
        "node", "total - copies"
    )
    link_counts = count_links(flagged, compare, chunk, store).union(central_counts)
    return link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _compute_centroids(members: DataFrame) -> DataFrame:
    means = (
        members.select("group", posexplode("payload"))
        .groupBy("group", "pos")
        .avg("col")
    )
    ordered = sort_array(collect_list(struct("pos", col("avg(col)").alias("mean"))))
    return means.groupBy("group").agg(ordered.getField("mean").alias("centre"))


def _cosine_similarity(col_a: str, col_b: str) -> Column:
    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return try_divide(
        dot(col_a, col_b), sqrt(dot(col_a, col_a)) * sqrt(dot(col_b, col_b))
    )


def _meets_cosine_threshold(
    min_cosine: float, left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    normalized = _l2_normalize(np.array(left))
    return (
        normalized @ (normalized if left is right else _l2_normalize(np.array(right))).T
        >= min_cosine
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
