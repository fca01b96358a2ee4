"""Near-duplicate text detection using bottom-k sketches, verified on the full shingle sets.

1. Compute each document's sketch and fingerprint in one pass. Identical sets become one node.
2. Apply prefix filtering: similar sets share many sketch values, so they share one of their rarer
   ones. Only those go into the inverted index, which excludes boilerplate lines and passages.
3. Estimate similarity from union sketches within each posting list, and cluster matching pairs.
4. Re-shingle only the clustered texts and decide every link by exact Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from smeltery.llm.arrays import lengths_to_offsets, concat_ranges, to_list_array
from smeltery.llm.frames import (
    Columns,
    pack_passthrough_columns,
    map_text_column,
    unique_row_id,
    unpack_passthrough_columns,
)
from smeltery.llm.linking import (
    ChunkSize,
    group_exact_duplicates,
    link_groups,
    link_small_groups,
    assign_component_ids,
    find_candidate_buckets,
    with_component,
)
from smeltery.llm.sketches import SimilarityConfig, compute_fingerprints
from smeltery.llm.verdicts import DOCUMENT_KEY, document_key, join_on_document_key
from smeltery.operators import connected_components, first_per_key, lookup
from smeltery.operators.skew import broadcast_if_small
from smeltery.sources.scratch import Materializer, materialize, workspace


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    keep: Sequence[str] = ("doc_id",),
    chunk: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its
    set of distinct shingles. A document with too few words becomes a single shingle. A document
    with no words has an empty set and matches nothing.

    Returns ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component),
    ``kept`` (whether the document has that id) and ``representative`` (like ``kept``, but true for
    only one row when several share that id). ``component_id`` is null if all ids in the cluster
    are null. ``chunk`` bounds task memory and does not affect the result.
    """
    with workspace(docs.sparkSession) as store:
        sketched = store(_sketch_documents(docs, config, keep))
        duplicate_groups = store(
            group_exact_duplicates(sketched, DOCUMENT_KEY, "sketch")
        )
        clusters = _find_candidate_clusters(duplicate_groups, config, chunk, store)
        candidates = store(
            duplicate_groups.select("node", DOCUMENT_KEY).join(clusters, "node")
        )
        texts = join_on_document_key(
            docs.select(document_key(), "text"), candidates, "inner", hot_in=sketched
        )
        members = store(_build_shingle_sets(texts.drop(DOCUMENT_KEY), config))
        prefilter = partial(_filter_cross_component_candidates, config.percent, store)
        components = link_groups(members, config.links, chunk, store, prefilter)
        labelled_groups = store(
            with_component(duplicate_groups.drop(DOCUMENT_KEY, "sketch"), components)
        )
        output_columns = ("n_shingles", "component_id", "kept", "representative")
        return materialize(
            unpack_passthrough_columns(
                assign_component_ids(sketched, labelled_groups), *output_columns
            )
        )


def with_sketches(df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with its shingle set's ``n_shingles``, ``fingerprint`` and ``sketch``."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        values, offsets = config.sets_of(batch["text"])
        sizes = np.minimum(np.diff(offsets), config.k)
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": compute_fingerprints(values, offsets),
            "sketch": to_list_array(
                values[concat_ranges(offsets[:-1], sizes)], lengths_to_offsets(sizes)
            ),
        }

    schema = "n_shingles bigint, fingerprint binary, sketch array<bigint>"
    return map_text_column(df, sketch_batch, schema)


def _sketch_documents(
    docs: DataFrame, config: SimilarityConfig, keep: Sequence[str]
) -> DataFrame:
    id_columns = col("doc_id").alias("id"), unique_row_id(), document_key()
    keyed_docs = docs.select(pack_passthrough_columns(keep), *id_columns, "text")
    sketched = with_sketches(keyed_docs, config)
    return sketched.withColumn(
        "fingerprint", when(col("n_shingles") > 0, col("fingerprint"))
    )


def _find_candidate_clusters(
    duplicate_groups: DataFrame,
    config: SimilarityConfig,
    chunk: ChunkSize,
    store: Materializer,
) -> DataFrame:
    """Return each candidate ``node`` with its ``rank`` and the ``groups`` to compare it in."""
    prefixes = store(_select_prefix_values(duplicate_groups, config, store))
    postings = prefixes.select(explode("values").alias("bucket"), "node")
    buckets = store(find_candidate_buckets(postings, store))
    is_small = col("group_size") <= chunk.rows
    indexed_nodes = duplicate_groups.join(
        broadcast_if_small(prefixes.select("node")), "node", "left_semi"
    )
    sketches = indexed_nodes.select("node", col("sketch").alias("payload"))
    candidate_edges = link_small_groups(
        buckets.filter(is_small).join(sketches, "node"), config.may_link
    )

    # Buckets too large for one task pass through unfiltered and are chunked by the exact comparison.
    # Their node ids are bitwise negated so that they do not merge with the small clusters their
    # members also belong to.
    large_buckets = buckets.filter(~is_small).select(
        "group", bitwise_not("node").alias("node")
    )
    hubs = large_buckets.groupBy("group").agg(F.min("node").alias("hub"))
    star_edges = lookup(large_buckets, hubs, ["group"], hot_in=large_buckets).select(
        "node", "hub"
    )
    clusters = connected_components(candidate_edges.union(star_edges))
    by_node = clusters.groupBy(greatest("node", bitwise_not("node")).alias("node"))
    groups = by_node.agg(collect_list("component").alias("groups"))
    return groups.join(prefixes.drop("values"), "node")


def _select_prefix_values(
    duplicate_groups: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return the sketch prefix ``values`` per ``node``. Every linked set has at least one of them.

    If two sketches share n values, the rarest of those is not among the n - 1 most frequent of
    either. ``rank`` is lowest for sets of frequent values, which are most typical of their group.
    """
    small_set_overlap = ceil(size("sketch") * config.percent / 100)
    min_overlap = (
        least(small_set_overlap, lit(config.min_shared)).cast("int").alias("needed")
    )
    sketch_values = duplicate_groups.select("node", min_overlap, "sketch").select(
        "node", "needed", explode("sketch").alias("value")
    )
    value_counts = store(sketch_values.groupBy("value").count().filter("count > 1"))
    shared_values = lookup(
        sketch_values, value_counts, ["value"], how="inner", hot_in=sketch_values
    )
    ranked = shared_values.groupBy("node", "needed").agg(
        sort_array(collect_list(struct("count", "value"))).alias("ranked")
    )
    excess_count = size("ranked") - col("needed")
    prefix = F.slice("ranked.value", 1, excess_count + 1).alias("values")
    rank = expr("aggregate(ranked.count, 0L, (total, count) -> total - count) AS rank")
    return ranked.filter(excess_count >= 0).select("node", prefix, rank)


def _build_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per ``node`` and ``group``, with the full shingle set as ``payload``."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        return {"payload": to_list_array(*config.sets_of(batch["text"]))}

    deduplicated = first_per_key(texts, ["node"], ["rank"])
    shingle_sets = map_text_column(deduplicated, shingle_batch, "payload array<bigint>")
    return shingle_sets.select(
        explode("groups").alias("group"), "node", "rank", "payload"
    )


def _filter_cross_component_candidates(
    percent: int, store: Materializer, members: DataFrame
) -> DataFrame:
    """Keep the members that share enough shingles with other components of their cluster.

    A shingle found in only one component is private: it adds to the union of a cross-component
    pair but never to the intersection, giving an upper bound on Jaccard similarity. In linear time
    and with no false negatives, this prunes large groups of texts that quote the same passage and
    separate duplicate clusters that share a template.
    """
    members = store(members)
    join_keys = ["group", "shingle"]
    shingles = members.select(
        "group", "component", "node", explode("payload").alias("shingle")
    )
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    shared_shingles = store(
        shingles.groupBy(*join_keys)
        .agg(is_shared)
        .filter("is_shared")
        .select(*join_keys)
    )
    matched = lookup(
        shingles, shared_shingles, join_keys, how="left_semi", hot_in=shingles
    )
    with_counts = store(
        members.join(matched.groupBy("group", "node").count(), ["group", "node"])
    )
    min_private = with_counts.groupBy("group").agg(
        F.min(expr("size(payload) - count")).alias("private")
    )
    with_bounds = lookup(with_counts, store(min_private), ["group"], hot_in=with_counts)
    return with_bounds.filter(
        100 * col("count") >= percent * (size("payload") + col("private"))
    )
