"""Queries that run the operators with production settings on the tables in a source directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
Parquet. Each query returns one compact row per document, page, vector or piece. Token ids are
replaced by checksums so that results can be compared across runs and clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, sort_array

from smeltery.llm.contamination import find_contamination
from smeltery.llm.examples import in_fold, sample_labelled_examples
from smeltery.llm.importance import ImportanceModel, fit_importance, resample
from smeltery.llm.language_model import train_and_score
from smeltery.llm.lattice import LatticeHash
from smeltery.llm.near_duplicates import find_near_duplicates
from smeltery.llm.near_vectors import find_near_vectors
from smeltery.llm.packing import split_into_pieces, pack_pieces
from smeltery.llm.token_files import read_token_files, write_token_files
from smeltery.llm.tokenizing import TokenEncoder
from smeltery.llm.toxicity import fit_toxicity, score_toxicity
from smeltery.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from smeltery.sources.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 1024
TOXICITY_THRESHOLD = 0.7
MIN_COSINE = 0.98
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> ImportanceModel:
    """Fit an importance model using documents with a ``quality`` label of 1 as the target."""
    return fit_importance(
        sample_labelled_examples(docs, labels, "quality").filter("label = 1"), docs
    )


def quality_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling selects it."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    return resample(docs, fit_quality_model(docs, labels))


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents as token files, read them back and return the index with checksums."""
    docs = read_table(spark, source_dir, "documents")
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        docs, TokenEncoder.from_file(WORD_TOKENIZER, EOS_TOKEN_ID), output_dir
    )
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(1, folds=3)
    model = fit_toxicity(
        sample_labelled_examples(docs, labels.filter(~held_out), "toxic")
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = read_table(spark, source_dir, "documents")
    held_out = in_fold(2, folds=7)
    model, scores = train_and_score(
        docs, ~held_out, scratch_path(spark, "language-model")
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.unigrams.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document with the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, source_dir, "documents")).drop(
        "representative"
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document piece with its position in a packed training sequence."""
    docs = read_table(spark, source_dir, "documents")
    pieces = split_into_pieces(
        docs, TokenEncoder.from_file(BYTE_TOKENIZER, EOS_TOKEN_ID), SEQUENCE_TOKENS
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its URL."""
    return classify_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item ids."""
    docs, items = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    item_list = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_list, 256).alias("items_sha256"),
        "contaminated",
    )


def near_vector_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate cluster within its label."""
    vectors = read_table(spark, source_dir, "embeddings")
    clustered = find_near_vectors(vectors, LatticeHash(MIN_COSINE), within="label")
    return clustered.drop("representative")
