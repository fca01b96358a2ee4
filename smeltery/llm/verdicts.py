"""Join an operator's verdicts back to the documents, so the operator can drop the text column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, broadcast, col, struct, xxhash64

from smeltery.llm.frames import pack_passthrough_columns
from smeltery.operators import first_per_key, lookup
from smeltery.operators.skew import MAX_BROADCAST_KEYS
from smeltery.sources.scratch import materialize

DOCUMENT_KEY = "document_key"


def document_key() -> Column:
    """Build ``DOCUMENT_KEY``, a non-null join key that does not depend on partitioning."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias(DOCUMENT_KEY)


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select an operator's input columns and the ``DOCUMENT_KEY`` it should pass through."""
    return docs.select("doc_id", "text", document_key())


def join_on_document_key(
    rows: DataFrame, keys: DataFrame, how: str, hot_in: DataFrame
) -> DataFrame:
    """Join full-text ``rows`` to the narrow, materialized ``keys`` on ``DOCUMENT_KEY``.

    The text is shuffled only if ``keys`` is too large to broadcast. In that case, hot keys are
    detected in ``hot_in``, which contains the ``DOCUMENT_KEY`` of every row and is cheaper to scan.
    """
    if keys.count() <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(keys), DOCUMENT_KEY, how)
    return lookup(rows, keys, [DOCUMENT_KEY], how=how, hot_in=hot_in)


def filter_by_verdict(docs: DataFrame, verdicts: DataFrame, keep: Column) -> DataFrame:
    """Return the full rows of ``docs`` whose ``DOCUMENT_KEY`` satisfies ``keep`` in ``verdicts``.

    Rows with the same id and text are deduplicated to one if only some of them satisfy ``keep``.
    Only the keys of rejected rows are passed to :func:`join_on_document_key`.
    """
    flags = verdicts.groupBy(DOCUMENT_KEY).agg(
        bool_and(keep).alias("all"), bool_or(keep).alias("one")
    )
    rejected = materialize(flags.filter(~col("all")).select(DOCUMENT_KEY, "one"))
    rows = docs.select(document_key(), pack_passthrough_columns(docs.columns))
    dedup_keys = rejected.filter("one")
    filtered = join_on_document_key(rows, rejected, "left_anti", hot_in=verdicts)
    if not dedup_keys.isEmpty():
        duplicates = join_on_document_key(
            rows, dedup_keys, "left_semi", hot_in=verdicts
        )
        filtered = filtered.union(
            first_per_key(duplicates, [DOCUMENT_KEY], [col("carried").cast("string")])
        )
    return filtered.select("carried.*")
