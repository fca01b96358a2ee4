"""Detect toxic passages as the maximal-scoring segments of a text.

Each word is scored by its log-odds of coming from toxic rather than clean text, estimated under a
Dirichlet prior (Monroe, Colaresi and Quinn, 2008). A linear scan finds every maximal segment. Top
segment scores in clean text follow an extreme value distribution (Karlin and Altschul, 1990), which
gives each passage an E-value: the expected number of passages scoring at least as high in a clean
text of the same length. Passages with a low E-value are significant, and their total surprisal
determines the document score. One passage is therefore enough to flag a text of any length, and
length alone does not make a text toxic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    exp,
    explode,
    lit,
    log,
    log1p,
    pmod,
    struct,
    var_pop,
    xxhash64,
)

from smeltery.llm.arrays import offsets_to_row_indices, to_list_array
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
from smeltery.llm.near_duplicates import with_sketches
from smeltery.llm.segments import find_maximal_segments
from smeltery.llm.sketches import SimilarityConfig
from smeltery.llm.words import ALPHANUMERIC, Words, distinct_per_text, split_words
from smeltery.operators.skew import broadcast_if_small
from smeltery.sources.scratch import Materializer, workspace

# A passage is significant if its E-value is below this threshold.
MAX_EXPECTED = 0.1

# Vocabulary size limit. Candidate terms are ranked by the number of toxic documents they occur in.
MAX_TERMS = 500_000

# Words are also scored by prefixes of these lengths, so that scores generalize to unseen forms.
STEM_BYTES = (4, 6)

FOLDS = 4

# Strength of the prior, as a pseudocount per term.
_PRIOR_COUNT = 1.0

# Minimum G statistic (p = 0.001) and log-odds for a term to get its own score.
_MIN_G, _MIN_LOG_ODDS = 10.8, 2.0

# Scores are stored in fixed point, so that their sums do not depend on how rows are batched.
_FIXED_POINT_UNIT = 1e-3

_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(FOLDS)
]
_PASSAGES_SCHEMA = "n_words bigint, passages array<struct<start: bigint, end: bigint, log_odds: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of ``terms`` in thousandths, with the out-of-vocabulary score in the last column.

    Row ``n`` of ``scores`` is fitted with fold ``n`` held out, and the last row on all folds.
    """

    terms: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of passage scores.

    Clean text averages ``exp(log_rate - decay * s)`` passages per word with log-odds of at least s.
    """

    log_rate: float
    decay: float

    def judged(self, passages_df: DataFrame) -> DataFrame:
        """Keep the significant ``passages``, and add their total surprisal as ``evidence``."""

        def surprisal(passage: Column) -> Column:
            log_expected = (
                self.log_rate + log("n_words") - self.decay * passage.log_odds
            )
            return math.log(MAX_EXPECTED) - log_expected

        significant = F.filter("passages", lambda passage: surprisal(passage) > 0)
        evidence = aggregate(
            "passages", lit(0.0), lambda acc, passage: acc + surprisal(passage)
        )
        return passages_df.withColumn("passages", significant).withColumn(
            "evidence", evidence
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, a null distribution of passage scores, and a logistic calibration of evidence."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float


def fit_toxicity(examples: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on the ``text`` and ``label`` columns of ``examples``.

    See :func:`~smeltery.llm.examples.sample_labelled_examples` for the expected input. The null
    distribution and the logistic curve are fitted on out-of-fold scores. If the input is empty or
    has only one class, no word or text is flagged as toxic.
    """
    fold = pmod(xxhash64("text"), lit(FOLDS)).alias("fold")
    with workspace(examples.sparkSession) as materialize:
        with_folds = materialize(
            examples.select(unique_row_id(), "label", fold, "text")
        )
        deduplicated = _deduplicate_examples(with_folds, materialize)
        lexicon = _build_lexicon(materialize(_term_counts(deduplicated)))
        passages_df = materialize(_extract_passages(deduplicated, lexicon))
        null_dist = _fit_extreme_value_distribution(passages_df.where("label = 0"))
        histogram = (
            null_dist.judged(passages_df)
            .groupBy(F.round(log1p("evidence"), 2), "label")
            .count()
        )
        return ToxicityModel(
            lexicon,
            null_dist,
            *_fit_logistic_curve(np.array(sorted(histogram.collect()))),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``score`` from 0 to 1, ``n_words`` and significant ``passages``.

    A passage has ``start`` and ``end`` offsets in UTF-8 bytes, and ``log_odds``. All texts without
    a significant passage, including empty ones, get the same minimum score, which is at most 0.5.
    The score depends only on the text, and no shuffle is needed.
    """
    input_df = docs.select(
        pack_passthrough_columns(keep), lit(FOLDS).alias("fold"), "text"
    )
    logit = model.intercept + model.slope * log1p("evidence")
    with_evidence = model.law.judged(_extract_passages(input_df, model.lexicon))
    scored = with_evidence.withColumn("score", 1 / (1 + exp(-logit)))
    return unpack_passthrough_columns(scored, "score", "n_words", "passages")


def _extract_terms(words: Words) -> list[np.ndarray]:
    return [words.hashes, *(words.stems(size) for size in STEM_BYTES)]


def _deduplicate_examples(examples: DataFrame, materialize: Materializer) -> DataFrame:
    """Drop examples that share at least half of a small sketch with examples that sort earlier.

    Otherwise, many near duplicates of one toxic text would make all of its words look toxic.
    """
    sketched = with_sketches(
        examples.select("row_no", "label", "text"), SimilarityConfig(k=6)
    )
    exploded = sketched.withColumns(
        {"size": F.size("sketch"), "value": explode("sketch")}
    )
    first_row = F.min(struct("fingerprint", "label", "row_no", "size")).alias("first")
    first_counts = (
        exploded.groupBy("value")
        .agg(first_row)
        .groupBy("first.row_no", "first.size")
        .count()
    )
    retained_ids = materialize(first_counts.where("2 * count > size").select("row_no"))
    return examples.join(broadcast_if_small(retained_ids), "row_no").drop("row_no")


def _term_counts(examples: DataFrame) -> DataFrame:
    """Compute document frequency per ``term``, label and fold. The null term holds the totals."""

    def count_terms(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            column_indices = (
                batch["label"].to_numpy() * FOLDS + batch["fold"].to_numpy()
            )
            for terms in _extract_terms(words):
                distinct, offsets = distinct_per_text(terms, words.bounds)
                codes, vocab = pd.factorize(distinct)
                bins = (
                    column_indices[offsets_to_row_indices(offsets)] * len(vocab) + codes
                )
                counts = np.bincount(bins, minlength=2 * FOLDS * len(vocab)).reshape(
                    2 * FOLDS, -1
                )
                yield {"term": vocab, **dict(zip(_COUNT_COLUMNS, counts))}
                if terms is words.hashes:
                    totals = counts.sum(axis=1, keepdims=True)
                    yield {"term": [None], **dict(zip(_COUNT_COLUMNS, totals))}

    schema = ", ".join(f"{name} bigint" for name in ["term", *_COUNT_COLUMNS])
    batch_counts = map_batches(examples, count_terms, schema)
    return batch_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _build_lexicon(counts: DataFrame) -> Lexicon:
    """Score terms that are significantly more frequent in toxic text. The rest share one score."""

    def out_of_fold_counts(table: pa.Table) -> np.ndarray:
        by_fold = np.array([table[name] for name in _COUNT_COLUMNS], float).reshape(
            2, FOLDS, -1
        )
        overall = by_fold.sum(axis=1, keepdims=True)
        return np.concatenate([overall - by_fold, overall], axis=1)

    totals = (
        out_of_fold_counts(counts.where("term IS NULL").toArrow()).sum(
            axis=2, keepdims=True
        )
        + 1
    )
    clean_total, toxic_total = totals
    n_clean, n_toxic = (
        sum(map(col, _COUNT_COLUMNS[n : n + FOLDS])) for n in (0, FOLDS)
    )
    is_candidate = (n_toxic > 2) & (
        n_toxic / toxic_total[-1, 0] > 3 * n_clean / clean_total[-1, 0]
    )
    candidates = counts.dropna().where(is_candidate).orderBy(n_toxic.desc(), "term")
    table = candidates.limit(MAX_TERMS).toArrow()
    observed = clean, toxic = out_of_fold_counts(table)

    # The prior gives each term the same rate under both labels.
    class_fractions = totals / totals.sum(axis=0)
    clean_rate, toxic_rate = (observed + _PRIOR_COUNT * class_fractions) / totals
    log_odds = np.log(toxic_rate / clean_rate)
    expected = np.maximum(clean + toxic, 1) * class_fractions
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    is_significant = (g_statistic >= _MIN_G) & (log_odds >= _MIN_LOG_ODDS)

    # Excess probability mass on significant terms leaves less for all other words in toxic text.
    # It is counted once per term type (full word and each stem length), so take the average.
    excess_mass = ((toxic_rate - clean_rate) * is_significant).sum(
        axis=1, keepdims=True
    )
    oov_scores = np.log1p(
        -np.clip(excess_mass / (1 + len(STEM_BYTES)), _FIXED_POINT_UNIT, 0.5)
    )
    scores = np.concatenate(
        [np.where(is_significant, log_odds, oov_scores), oov_scores], axis=1
    )
    is_selected = is_significant.any(axis=0)
    quantized = np.rint(scores[:, np.r_[is_selected, True]] / _FIXED_POINT_UNIT).astype(
        np.int32
    )
    return Lexicon(table["term"].to_numpy()[is_selected], quantized)


def _extract_passages(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with ``n_words`` and all maximal ``passages``, using per-``fold`` scores."""

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], ALPHANUMERIC)
        folds = np.repeat(batch["fold"].to_numpy(), words.counts)
        # Unknown terms get index -1, which selects the out-of-vocabulary column.
        term_scores = [
            lexicon.scores[folds, term_index.get_indexer(terms)]
            for terms in _extract_terms(words)
        ]
        segments, offsets = find_maximal_segments(
            np.maximum.reduce(term_scores), words.bounds
        )
        start_idx, end_idx, score = segments.T
        text_start = words.text_starts[offsets_to_row_indices(offsets)]
        start = words.starts[start_idx]
        end = words.starts[end_idx - 1] + words.lengths[end_idx - 1]
        fields = {
            "start": start - text_start,
            "end": end - text_start,
            "log_odds": score * _FIXED_POINT_UNIT,
        }
        passages = pa.record_batch(fields).to_struct_array()
        return {"n_words": words.counts, "passages": to_list_array(passages, offsets)}

    term_index = pd.Index(lexicon.terms)
    return map_text_column(df, scan_batch, _PASSAGES_SCHEMA)


def _fit_extreme_value_distribution(clean_df: DataFrame) -> ExtremeValueDistribution:
    """Fit the exponential tail of passage scores in clean text by the method of moments.

    True log-odds have a decay rate of 1. This is used as a prior worth one observation, and as the
    fallback when the clean text has no passages.
    """
    scores = clean_df.select(explode("passages.log_odds").alias("score"))
    total_words = clean_df.select(F.sum("n_words")).scalar()
    moments = scores.select(F.count("*"), avg("score"), var_pop("score")).select(
        "*", total_words
    )
    count, mean, variance, n_words = (round(value or 0, 9) for value in moments.first())
    scale = math.sqrt((count * variance + 1) / (count + 1))
    loc = max(mean - scale, _MIN_LOG_ODDS)
    return ExtremeValueDistribution(
        math.log((count + 1) / (n_words + 1)) + loc / scale, 1 / scale
    )


def _fit_logistic_curve(histogram: np.ndarray) -> tuple[float, float]:
    """Fit an L2-regularized logistic intercept and slope to (log evidence, label, count) rows."""
    log_evidence, label, count = histogram.reshape(-1, 3).T
    features = np.stack([np.ones_like(log_evidence), log_evidence])
    weights = np.zeros(2)
    penalty = 0.1
    # Using an upper bound on the curvature guarantees that every step improves the likelihood.
    inv_hessian_bound = np.linalg.inv(
        (features * count) @ features.T / 4 + penalty * np.eye(2)
    )
    for _ in range(2000):
        residuals = label - 1 / (1 + np.exp(-weights @ features))
        weights += inv_hessian_bound @ (
            features @ (count * residuals) - penalty * weights
        )
    return min(float(weights[0]), 0.0), max(float(weights[1]), 0.0)
