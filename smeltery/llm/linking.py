"""Cluster similar items from hash buckets without materializing all pairs in a group.

Exact duplicates are first collapsed into one duplicate group, identified by a bigint ``node``. Each
candidate group of nodes is then split into chunks, and a task compares one pair of chunks (a tile)
at a time. It emits only a spanning forest of the tile's links, so row counts and memory stay
bounded even when the data is heavily skewed towards one group.

Member rows have the columns ``group``, ``node`` and ``payload`` (a numeric array).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from smeltery.llm.arrays import from_list_array
from smeltery.llm.frames import Batches, Columns, map_batches
from smeltery.operators import connected_components, lookup
from smeltery.operators.components import min_reachable_nodes
from smeltery.sources.scratch import Materializer

# Takes two lists of payloads and returns a boolean matrix of linked pairs. When a chunk is
# compared with itself, the same list object is passed as both arguments.
Comparison = Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class ChunkSize:
    """Approximate chunk size limit in ``rows`` or payload ``values``, whichever is hit first."""

    rows: int = 512
    values: int = 2**19

    def count(self, condition: Column | None = None) -> Column:
        """Return an aggregate for a group's chunk count, optionally filtered by ``condition``."""
        min_weight = lit(self.values // self.rows)
        max_weight = lit(self.values)
        weight = least(greatest(size("payload"), min_weight), max_weight)
        filtered_weight = (
            weight if condition is None else when(condition, weight).otherwise(0)
        )
        return ceil(F.sum(filtered_weight) / self.values).cast("int")


def group_exact_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null ``fingerprint``.

    ``df`` must be materialized and have ``id`` and ``row_no``. Each result has the number of
    ``copies``, the ``first`` row ordered by id (nulls last), and that row's ``columns``. Its
    ``node`` is that row's ``row_no``.
    """
    sort_key = struct(isnull("id").alias("lacks_id"), "id", "row_no")
    duplicate_groups = (
        df.filter(isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("copies"),
            min_by(struct(sort_key.alias("first"), *columns), sort_key).alias("chosen"),
        )
    )
    node = col("chosen.first.row_no").alias("node")
    return duplicate_groups.select("fingerprint", node, "copies", "chosen.*")


def find_candidate_buckets(postings: DataFrame, store: Materializer) -> DataFrame:
    """Return ``group``, ``node`` and ``group_size`` for buckets with more than one node.

    ``postings`` must hold distinct (``bucket``, ``node``) rows and be cheap to scan twice. Near
    duplicates collide in many buckets, so buckets with identical members are deduplicated.
    """
    bucket_stats = postings.groupBy("bucket").agg(
        F.count("*").alias("group_size"), bit_xor(xxhash64("node")).alias("members")
    )
    by_members = bucket_stats.filter("group_size > 1").groupBy("members", "group_size")
    distinct_buckets = store(
        by_members.agg(F.min("bucket").alias("bucket")).drop("members")
    )
    members = lookup(
        postings, distinct_buckets, ["bucket"], how="inner", hot_in=postings
    )
    return members.withColumnRenamed("bucket", "group")


def link_small_groups(members: DataFrame, compare: Comparison) -> DataFrame:
    """Return spanning edges between linked members. Each group must fit in a single tile."""
    return _spanning_edges(_build_tiles(members, lit(0), array(lit(0))), compare)


def link_groups(
    members: DataFrame,
    compare: Comparison,
    chunk_size: ChunkSize,
    store: Materializer,
    prefilter: Callable[[DataFrame], DataFrame] = lambda members: members,
) -> DataFrame:
    """Return the connected ``component`` of each linked ``node``, across all groups.

    ``members`` must be materialized. The first pass compares each chunk with itself and with the
    group's leader, the member with the lowest ``rank``. Each member is hashed to two chunks so that
    the chunks overlap. This connects most of a large group in linear time. The second pass compares
    members outside the group's largest component with all others, so no link is missed. Before that
    pass, ``prefilter`` may drop members that cannot link outside their ``component``.
    """
    leader = min_by("node", struct("rank", "node")).alias("leader")
    groups = members.groupBy("group").agg(
        (2 * chunk_size.count()).alias("chunks"), leader
    )
    large_groups = store(groups.filter("chunks > 2"))
    if large_groups.isEmpty():
        return connected_components(link_small_groups(members, compare))

    chunk_ids = (
        pmod(F.hash("node", lit(salt)), coalesce("chunks", lit(1))) for salt in (0, 1)
    )
    member_chunks = array_distinct(array(*chunk_ids))
    all_chunks = sequence(lit(0), col("chunks") - 1)
    chunk = explode(
        when(col("node") == col("leader"), all_chunks).otherwise(member_chunks)
    )
    chunked = lookup(members, large_groups, ["group"], hot_in=members).withColumn(
        "chunk", chunk
    )
    tiles = _build_tiles(chunked, col("chunk"), array("chunk"))
    components = connected_components(_spanning_edges(tiles, compare))

    large_group_members = lookup(
        members,
        large_groups.select("group"),
        ["group"],
        how="left_semi",
        hot_in=members,
    )
    large_group_members = store(with_component(large_group_members, components))
    component_sizes = (
        large_group_members.groupBy("group", "component").count().groupBy("group")
    )
    largest = max_by("component", struct("count", "component")).alias("largest")
    disconnected_groups = store(
        component_sizes.agg(largest, F.count("*").alias("parts")).filter("parts > 1")
    )
    if disconnected_groups.isEmpty():
        return components
    candidates = prefilter(
        lookup(
            large_group_members,
            disconnected_groups,
            ["group"],
            how="inner",
            hot_in=large_group_members,
        )
    )
    candidates = candidates.withColumn("settled", col("component") == col("largest"))
    extra_edges = _spanning_edges(
        _build_unresolved_tiles(candidates, chunk_size, store), compare
    )
    return connected_components(components.union(extra_edges))


def count_links(
    members: DataFrame, compare: Comparison, chunk_size: ChunkSize, store: Materializer
) -> DataFrame:
    """Return ``n_links`` per ``node``: the total ``copies`` of the other members linked to it.

    Pairs in which both members are ``settled`` are neither compared nor counted.
    """

    def count_tile_links(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            flat_members = batch["members"].flatten()
            copies = flat_members.field("copies").to_numpy()
            link_counts = np.zeros(len(flat_members), np.int64)
            for left, right, adjacency in _compare_tiles(batch, compare):
                link_counts[left] += adjacency @ copies[right]
                if left is not right:
                    link_counts[right] += copies[left] @ adjacency
            yield {"node": flat_members.field("node"), "links": link_counts}

    tiles = _build_unresolved_tiles(members, chunk_size, store, "copies")
    tile_counts = map_batches(tiles, count_tile_links, "node bigint, links bigint")
    return tile_counts.groupBy("node").agg(F.sum("links").alias("n_links"))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``. An isolated node is its own component."""
    joined = lookup(df, components, ["node"])
    return joined.withColumn("component", coalesce("component", "node"))


def assign_component_ids(df: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id in each row's connected component.

    ``duplicate_groups`` must be derived from ``df``, be materialized and have a ``component``
    column. It may omit singletons, and its other columns are joined in too. ``kept`` flags the rows
    whose id equals ``component_id``, and ``representative`` flags exactly one of them.
    """
    representatives = duplicate_groups.groupBy("component").agg(
        F.min("first").alias("head")
    )
    labelled_groups = lookup(
        duplicate_groups, representatives, ["component"], hot_in=duplicate_groups
    )
    component_id = coalesce("head.id", "id")
    return lookup(df, labelled_groups, ["fingerprint"], hot_in=df).withColumns(
        {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("id")),
            "representative": coalesce("head.row_no", "row_no") == col("row_no"),
        }
    )


def _build_unresolved_tiles(
    members: DataFrame, chunk_size: ChunkSize, store: Materializer, *extra_columns: str
) -> DataFrame:
    """Build tiles covering each pair in a group once, skipping pairs of ``settled`` members."""
    settled = col("settled")
    chunk_counts = members.groupBy("group").agg(
        chunk_size.count(~settled).alias("open_chunks"),
        chunk_size.count(settled).alias("settled_chunks"),
    )
    chunk_counts = store(chunk_counts.filter("open_chunks > 0"))
    num_open = col("open_chunks")
    num_settled = col("settled_chunks")
    node_hash = F.hash("node")
    chunk = when(settled, num_open + pmod(node_hash, num_settled)).otherwise(
        pmod(node_hash, num_open)
    )
    partner_chunks = sequence(
        lit(0), when(settled, num_open).otherwise(num_open + num_settled) - 1
    )
    joined = lookup(members, chunk_counts, ["group"], how="inner", hot_in=members)
    return _build_tiles(joined, chunk, partner_chunks, *extra_columns)


def _build_tiles(
    members: DataFrame, chunk: Column, partner_chunks: Column, *extra_columns: str
) -> DataFrame:
    """Return one row per pair of ``chunk`` and partner chunk, with the members of both."""
    paired = members.withColumn("chunk", chunk).withColumn(
        "partner", explode(partner_chunks)
    )
    is_right = (col("chunk") > col("partner")).alias("is_right")
    low = least("chunk", "partner")
    high = greatest("chunk", "partner")
    tile_members = paired.select(
        "group",
        low.alias("low"),
        high.alias("high"),
        struct("node", is_right, "payload", *extra_columns).alias("member"),
    )
    tiles = tile_members.groupBy("group", "low", "high").agg(
        collect_list("member").alias("members")
    )
    return tiles.selectExpr("low = high AS is_diagonal", "members")


def _compare_tiles(
    tiles: pa.RecordBatch, compare: Comparison
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left indices, right indices, adjacency matrix) for each tile.

    The indices refer to the flattened members of the whole batch.
    """
    flat_members = tiles["members"].flatten()
    is_right = flat_members.field("is_right").to_numpy(zero_copy_only=False)
    values, payload_offsets = from_list_array(flat_members.field("payload"))

    def get_payloads(indices: np.ndarray) -> list[np.ndarray]:
        return [values[payload_offsets[i] : payload_offsets[i + 1]] for i in indices]

    offsets = tiles["members"].offsets.to_numpy()
    for is_diagonal, span in zip(
        tiles["is_diagonal"].to_pylist(), pairwise(offsets - offsets[0])
    ):
        indices = np.arange(*span)
        left = indices[~is_right[indices]]
        right = indices[is_right[indices]]
        if is_diagonal:
            chunk = get_payloads(indices)
            yield indices, indices, compare(chunk, chunk) & ~np.eye(
                len(indices), dtype=bool
            )
        elif left.size and right.size:
            yield left, right, compare(get_payloads(left), get_payloads(right))


def _spanning_edges(tiles: DataFrame, compare: Comparison) -> DataFrame:
    def emit_edges(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            nodes = batch["members"].flatten().field("node").to_numpy()
            roots = nodes.copy()
            for left, right, adjacency in _compare_tiles(batch, compare):
                indices = left if left is right else np.concatenate([left, right])
                edges = np.stack(np.nonzero(adjacency))
                edges[1] += len(indices) - len(right)
                roots[indices] = nodes[
                    indices[min_reachable_nodes(edges, len(indices))]
                ]
            yield {"node": nodes[nodes != roots], "root": roots[nodes != roots]}

    return map_batches(tiles, emit_edges, "node bigint, root bigint")
