"""Detect benchmark contamination with a prefix-filtered set join (Xiao, Wang, Lin and Yu, 2008).

Each benchmark item is split into sliding windows of words, each represented as a set of (shingle,
position) pairs. A document span that meets the containment threshold must contain one of the
window's rarest shingles, called its prefix. At 100% containment, the prefix is a single shingle.

1. Count the benchmark's shingles across all documents to rank them by frequency.
2. Join each occurrence of a prefix shingle in a document to the windows with it in their prefix.
3. Prune candidates whose length and position put them outside the document bounds.
4. Verify each remaining candidate, shingle by shingle, against the aligned document span.

Documents are scanned twice and never shuffled for the search. The benchmark can be any size: tasks
receive only a Bloom filter of it, which drops non-matching shingles before the joins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from smeltery.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_list_array,
)
from smeltery.llm.bloom import BloomFilter
from smeltery.llm.frames import (
    Batches,
    Columns,
    pack_passthrough_columns,
    map_text_column,
    map_batches,
    unique_row_id,
    rebatch_by_text_size,
    unpack_passthrough_columns,
)
from smeltery.llm.words import ALPHANUMERIC, Words, split_words
from smeltery.operators import lookup
from smeltery.sources.scratch import materialize, workspace


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching benchmark text in a document.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches when at least ``containment_percent`` of its shingles (``shingle_words`` words each)
    appear at the same relative positions. A document is contaminated if matches cover at least
    ``contaminated_percent`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment_percent: int = 100
    contaminated_percent: int = 5

    def needed(self, shingles_col: str) -> Column:
        """Return the minimum number of shingles in ``shingles_col`` required for a match."""
        return ceil(F.size(shingles_col) * self.containment_percent / 100).cast("int")


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    *,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark_df`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A text
    with no words produces no windows or matches. Items with a null id count towards matched words
    but are omitted from ``item_ids``. Duplicate ``item_id`` values are reported once.

    Returns ``n_words``, ``n_hit`` (the number of words covered by any match), ``contaminated``, the
    sorted ``item_ids`` with a matching window, and the matched ``spans`` as ``start`` and ``end``
    word offsets.
    """
    with workspace(docs_df.sparkSession) as store:
        item_windows_df = store(_build_benchmark_windows(benchmark_df, config))
        windows_df = store(item_windows_df.drop("item_id").distinct())
        sizes = sorted(
            row.size for row in windows_df.select("size").distinct().collect()
        )
        prefixes_df = store(
            _build_prefix_index(
                windows_df, _count_token_frequencies(docs_df, windows_df, sizes), config
            )
        )
        input_df = docs_df.select(
            pack_passthrough_columns(keep), unique_row_id(), "text"
        )
        bloom_filter = BloomFilter.of(prefixes_df.select("token"))
        probed_df = materialize(_with_probes(input_df, bloom_filter, sizes, config))
        matches_df = store(_find_window_matches(probed_df, prefixes_df, config))
        hits_df = materialize(
            _merge_spans(matches_df).join(
                _aggregate_item_ids(matches_df, item_windows_df), "row_no"
            )
        )

    n_hit = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    meets_threshold = 100 * col("n_hit") >= config.contaminated_percent * col("n_words")
    result_df = (
        lookup(probed_df.drop("probes"), hits_df, ["row_no"])
        .withColumns({name: coalesce(name, array()) for name in ("item_ids", "spans")})
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)
    )
    return unpack_passthrough_columns(
        result_df, "n_words", "n_hit", "contaminated", "item_ids", "spans"
    )


def _build_benchmark_windows(
    benchmark_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return a row per item window: ``window`` hash, ordered ``shingles`` and shingle ``size``."""

    def extract_windows(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            item_indices = offsets_to_row_indices(words.bounds)
            window_lengths = np.minimum(words.counts, config.window_words)[item_indices]
            sizes = np.minimum(window_lengths, config.shingle_words) * (
                words.remaining() >= window_lengths
            )
            for size in range(1, config.shingle_words + 1):
                starts = np.flatnonzero(sizes == size)
                yield {
                    "item_id": batch["item_id"].take(item_indices[starts]),
                    "size": sizes[starts],
                    "shingles": _slices_to_list_array(
                        words.shingles(size), starts, window_lengths[starts] - size + 1
                    ),
                }

    items_df = benchmark_df.select("item_id", "text")
    windows_df = map_batches(
        items_df, extract_windows, "size int, shingles array<bigint>", ["item_id"]
    )
    return windows_df.withColumn("window", xxhash64("shingles"))


def _count_token_frequencies(
    docs_df: DataFrame, windows_df: DataFrame, sizes: list[int]
) -> DataFrame:
    """Count the corpus ``frequency`` of each ``token`` (a shingle that may be in the benchmark)."""
    bloom_filter = BloomFilter.of(windows_df.select(explode("shingles")))

    def count_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            for shingles in map(words.shingles, sizes):
                candidates = shingles[bloom_filter.places_of_members(shingles)]
                yield dict(
                    zip(("token", "count"), np.unique(candidates, return_counts=True))
                )

    batch_counts_df = map_batches(
        docs_df.select("text"), count_tokens, "token bigint, count bigint"
    )
    return batch_counts_df.groupBy("token").agg(F.sum("count").alias("frequency"))


def _build_prefix_index(
    windows_df: DataFrame, frequencies_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return a row for each prefix ``token`` of each window, with its ``position`` in the window.

    Tokens that appear in no document are dropped, which prunes most windows.
    """
    tokens_df = windows_df.select(
        "window", posexplode("shingles").alias("position", "token")
    )
    token_counts_df = lookup(
        tokens_df, frequencies_df, ["token"], hot_in=tokens_df
    ).fillna(0, ["frequency"])
    ranked_df = token_counts_df.groupBy("window").agg(
        sort_array(collect_list(struct("frequency", "token", "position"))).alias(
            "ranked"
        )
    )
    prefix = F.slice("ranked", 1, F.size("ranked") - config.needed("ranked") + 1)
    prefixes_df = ranked_df.select("window", inline(prefix)).filter("frequency > 0")
    return prefixes_df.drop("frequency").join(windows_df, "window")


def _with_probes(
    df: DataFrame, bloom_filter: BloomFilter, sizes: list[int], config: OverlapConfig
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``probes``, the candidate prefix token occurrences."""

    def build_probes(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], ALPHANUMERIC)
        probes_by_size = [
            _extract_probes(words, bloom_filter, size, config) for size in sizes or [1]
        ]
        probes = pa.concat_batches(probes_by_size).sort_by("text")
        offsets = probes["text"].to_numpy().searchsorted(np.arange(len(batch) + 1))
        probe_lists = to_list_array(
            probes.drop_columns("text").to_struct_array(), offsets
        )
        return {"n_words": words.counts, "probes": probe_lists}

    probe_fields = "token: bigint, place: bigint, first: bigint, around: array<bigint>"
    return map_text_column(
        df, build_probes, f"n_words bigint, probes array<struct<{probe_fields}>>"
    )


def _extract_probes(
    words: Words, bloom_filter: BloomFilter, size: int, config: OverlapConfig
) -> pa.RecordBatch:
    """Return a probe for each shingle that passes the Bloom filter.

    ``place`` is the shingle's word offset in its text. ``around`` holds the surrounding shingles,
    starting at offset ``first``.
    """
    shingles = words.shingles(size)
    positions = bloom_filter.places_of_members(shingles)
    row_indices = words.bounds.searchsorted(positions, "right") - 1
    in_bounds = positions + size <= words.bounds[row_indices + 1]
    positions = positions[in_bounds]
    row_indices = row_indices[in_bounds]
    # A shingle shorter than the configured size is an entire window, so it needs no context.
    radius = max(config.window_words - size, 0) if size == config.shingle_words else 0
    first = np.maximum(positions - radius, words.bounds[row_indices])
    last = np.minimum(positions + radius, words.bounds[row_indices + 1] - size)
    return pa.record_batch(
        {
            "text": row_indices,
            "token": shingles[positions],
            "place": positions - words.bounds[row_indices],
            "first": first - words.bounds[row_indices],
            "around": _slices_to_list_array(shingles, first, last - first + 1),
        }
    )


def _find_window_matches(
    probed_df: DataFrame, prefixes_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each ``window`` match with its ``start`` and exclusive ``end`` word offsets."""
    probes_df = probed_df.select("row_no", inline("probes"))
    start = col("place") - col("position")
    num_shingles = F.size("shingles")
    context_offset = start - col("first")
    in_bounds = (num_shingles <= F.size("around")) & context_offset.between(
        0, F.size("around") - num_shingles
    )
    doc_shingles = F.slice("around", (context_offset + 1).cast("int"), num_shingles)
    shingle_matches = F.filter(
        zip_with(doc_shingles, "shingles", lambda a, b: a == b),
        lambda is_match: is_match,
    )
    candidates_df = lookup(
        probes_df, prefixes_df, ["token"], how="inner", hot_in=probes_df
    )
    return candidates_df.filter(
        when(in_bounds, F.size(shingle_matches) >= config.needed("shingles"))
    ).select(
        "row_no",
        "window",
        start.alias("start"),
        (start + num_shingles + col("size") - 1).alias("end"),
    )


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    window_spec = Window.partitionBy("row_no").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = matches_df.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    spans_df = (
        flagged_df.withColumn("span_no", count_if("opens").over(window_spec))
        .groupBy("row_no", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return spans_df.groupBy("row_no").agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _aggregate_item_ids(matches_df: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    matched_windows_df = matches_df.select("row_no", "window").distinct()
    matched_items_df = lookup(
        matched_windows_df,
        item_windows_df.select("window", "item_id"),
        ["window"],
        hot_in=matches_df,
    )
    return matched_items_df.groupBy("row_no").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _slices_to_list_array(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
