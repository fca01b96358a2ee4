"""Quality selection by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two generative models over hashed unigrams and bigrams are fitted: one on target text and one on the
raw corpus. A document's importance weight is the ratio of its probabilities under the two models.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement,
in proportion to their weights. Log weights are length-normalized; otherwise a slight bias in a long
text would outweigh clearly low-quality content in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from smeltery.llm.arrays import row_sums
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
from smeltery.llm.words import WORDS_AND_PUNCTUATION, Words, split_words
from smeltery.operators import number_rows
from smeltery.sources.scratch import materialize

BUCKETS = 10_000

# Pseudocount, in target n-grams, that smooths each bucket's target-to-raw ratio towards 1.
PRIOR_COUNT = 4

# Log weights are normalized to a length of COMMON_TOKENS. Very short texts carry little signal, so
# the scale factor is capped at MAX_SCALE.
COMMON_TOKENS, MAX_SCALE = 128, 4

# The default k is the number of documents with at least this log weight (-0.25 per token).
MIN_LOG_WEIGHT = -COMMON_TOKENS / 4

# Log ratios are summed as fixed-point integers, so results do not depend on how rows are batched.
_FIXED_POINT_UNIT = 1e-6


@dataclass(frozen=True)
class ImportanceModel:
    """The natural log of the target-to-raw probability ratio for each n-gram hash bucket."""

    log_ratios: np.ndarray


def fit_importance(
    target_df: DataFrame, raw_df: DataFrame, num_buckets: int = BUCKETS
) -> ImportanceModel:
    """Fit an importance model from the n-gram counts of ``text`` in both DataFrames.

    Only per-bucket totals are collected to the driver. The target model is smoothed towards the raw
    model, so a bucket missing from a small target by chance gets only a small penalty. With no
    target text, all weights are 1.
    """
    raw_counts = _bucket_counts(raw_df, num_buckets)
    target_counts = _bucket_counts(target_df, num_buckets)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    expected_counts = raw_model * target_counts.sum()
    target_model = (
        raw_model * (target_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT)
    )
    return ImportanceModel(np.log(target_model / target_model.sum() / raw_model))


def resample(
    docs_df: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    *,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Sample ``k`` documents by importance weight.

    Returns every document with ``n_tokens``, ``log_weight``, ``gumbel_key`` and a ``kept`` flag.
    By default ``k`` is the number of documents with a log weight of at least ``MIN_LOG_WEIGHT``,
    so sampling acts as a filter that retains text similar to the target.

    A text with no tokens has a null weight and key and is never kept, even if fewer than ``k``
    documents remain. The noise is a hash of seed, id and text, so it is deterministic across reruns
    and task retries. Duplicate rows tie, and only enough of them are kept to reach ``k``.
    """
    if k is not None and k < 0:
        raise ValueError("k must not be negative")
    log_ratios = np.rint(model.log_ratios / _FIXED_POINT_UNIT).astype(np.int64)

    def compute_log_weights(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], WORDS_AND_PUNCTUATION)
        token_log_ratios = log_ratios[
            _hash_ngrams_to_buckets(words, len(log_ratios))
        ].sum(axis=0)
        scale = (
            _FIXED_POINT_UNIT
            * COMMON_TOKENS
            / np.maximum(words.counts, COMMON_TOKENS / MAX_SCALE)
        )
        log_weights = pa.array(
            row_sums(token_log_ratios, words.bounds) * scale, mask=words.counts == 0
        )
        return {"n_tokens": words.counts, "log_weight": log_weights}

    input_df = docs_df.select(
        pack_passthrough_columns(keep),
        unique_row_id(),
        _gumbel_noise(seed).alias("noise"),
        "text",
    )
    weighted_df = map_text_column(
        input_df, compute_log_weights, "n_tokens bigint, log_weight double"
    )
    scored_df = materialize(
        weighted_df.withColumn("gumbel_key", col("log_weight") + col("noise"))
    )
    passing_count = count_if(col("log_weight") >= MIN_LOG_WEIGHT)
    num_eligible, default_k = scored_df.select(
        count("gumbel_key"), passing_count
    ).first()
    result_df = scored_df.withColumn(
        "kept", _is_top_k(scored_df, default_k if k is None else min(k, num_eligible))
    )
    return unpack_passthrough_columns(
        result_df, "n_tokens", "log_weight", "gumbel_key", "kept"
    )


def _hash_ngrams_to_buckets(words: Words, num_buckets: int) -> np.ndarray:
    """Return a two-row array of the buckets of the unigram and bigram starting at each token.

    All bigrams of a repeated token share one bucket. Repetition is the same signal whichever word
    is repeated, and would otherwise be too sparse to learn.
    """
    bigrams = words.shingles(2)
    bigrams[(words.hashes == np.roll(words.hashes, -1)) & (words.remaining() > 1)] = 0
    return np.stack([words.hashes, bigrams]) % num_buckets


def _bucket_counts(docs_df: DataFrame, num_buckets: int) -> np.ndarray:
    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros(num_buckets, np.int64)
        for batch in rebatch_by_text_size(batches):
            words = split_words(batch["text"], WORDS_AND_PUNCTUATION)
            totals += np.bincount(
                _hash_ngrams_to_buckets(words, num_buckets).ravel(),
                minlength=num_buckets,
            )
        bucket_ids = np.flatnonzero(totals)
        yield {"bucket": bucket_ids, "ngrams": totals[bucket_ids]}

    partition_counts_df = map_batches(
        docs_df.select("text"), count_ngrams, "bucket bigint, ngrams bigint"
    )
    bucket_ids, totals = (
        partition_counts_df.groupBy("bucket").sum("ngrams").toArrow().columns
    )
    return np.bincount(bucket_ids.to_numpy(), totals.to_numpy(), num_buckets)


def _gumbel_noise(seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    return -log(-log(uniform))


def _is_top_k(scored_df: DataFrame, k: int) -> Column:
    """Return whether a row is in the top ``k`` by ``gumbel_key``. Only the keys are sorted."""
    if k == 0:
        return lit(False)
    keys_df = scored_df.select("gumbel_key", "row_no").dropna()
    cutoff_row = (
        number_rows(keys_df, [desc("gumbel_key"), "row_no"], "rank")
        .filter(f"rank = {k}")
        .first()
    )
    key = col("gumbel_key")
    passes_tiebreak = (key == cutoff_row.gumbel_key) & (
        col("row_no") <= cutoff_row.row_no
    )
    return key.isNotNull() & ((key > cutoff_row.gumbel_key) | passes_tiebreak)
