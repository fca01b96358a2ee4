"""Sampling and fold assignment for labelled training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

MAX_EXAMPLES = 200_000


def sample_labelled_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` (0 or 1) for at most ``max_examples`` document ids.

    The ids are a deterministic random sample of those in ``labels_df``. The sample is bounded, so
    it is broadcast to avoid shuffling text. Null ids and null labels are dropped. Multiple labels
    for an id are resolved by majority vote, with ties resolved to 1.
    """
    votes_df = labels_df.select(
        "doc_id", col(label_col).cast("int").alias("vote")
    ).dropna()
    majority_df = votes_df.groupBy("doc_id").agg(
        (avg("vote") >= 0.5).cast("int").alias("label")
    )
    sample_df = majority_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    return docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
