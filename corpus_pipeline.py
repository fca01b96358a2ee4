"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the source directory containing the
``labels`` and ``benchmark`` tables. The first four stages filter documents and preserve all input
columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.llm.contamination import find_contamination
from smeltery.llm.examples import sample_labelled_examples
from smeltery.llm.frames import pack_passthrough_columns
from smeltery.llm.importance import resample
from smeltery.llm.near_duplicates import find_near_duplicates
from smeltery.llm.packing import split_into_pieces, pack_pieces
from smeltery.llm.queries import (
    BYTE_TOKENIZER,
    EOS_TOKEN_ID,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    fit_quality_model,
    read_table,
)
from smeltery.llm.tokenizing import TokenEncoder
from smeltery.llm.toxicity import fit_toxicity, score_toxicity
from smeltery.llm.verdicts import DOCUMENT_KEY, with_document_key, filter_by_verdict
from smeltery.sources.scratch import materialize, workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling. Null and blank texts are dropped."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_verdict(
        docs, resample(with_document_key(docs), model, keep=[DOCUMENT_KEY]), col("kept")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold. Texts without words are kept."""
    model = fit_toxicity(
        sample_labelled_examples(docs, read_table(spark, sf_dir, "labels"), "toxic")
    )
    # Scoring does not materialize or shuffle data, so passing full rows through is cheap.
    packed_docs = docs.select(
        "text", pack_passthrough_columns(docs.columns).alias("document")
    )
    scored = score_toxicity(packed_docs, model, keep=["document"])
    return scored.filter(col("score") < TOXICITY_THRESHOLD).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. All blank texts are kept."""
    return filter_by_verdict(
        docs,
        find_near_duplicates(with_document_key(docs), keep=[DOCUMENT_KEY]),
        col("representative"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents with less than 5% benchmark overlap. Blank texts are kept."""
    verdicts = find_contamination(
        with_document_key(docs),
        read_table(spark, sf_dir, "benchmark"),
        keep=[DOCUMENT_KEY],
    )
    return filter_by_verdict(docs, verdicts, ~col("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence.

    A null or empty text produces a single piece containing the EOS token.
    """
    pieces = split_into_pieces(
        docs, TokenEncoder.from_file(BYTE_TOKENIZER, EOS_TOKEN_ID), SEQUENCE_TOKENS
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES: list[tuple[str, Stage]] = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
