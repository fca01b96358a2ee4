"""Test quality selection and toxicity scoring on held-out documents. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from smeltery.llm import queries
from smeltery.llm.examples import sample_labelled_examples
from smeltery.llm.importance import ImportanceModel, fit_importance, resample
from smeltery.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    edge_case_rows,
    generate_text,
    table,
)
from tests.support import assert_same_rows, generated_source_dir, collect_tuples

# Made-up words used as placeholders for real insults.
INSULTS = ["grobnak", "zlurth", "snarfwit"]


def make_labels(spark, rows):
    return table(spark, rows, "doc_id bigint, mark int")


def generate_toxic_text(seed, num_words):
    words = generate_text(seed, num_words).split()
    rng = random.Random(seed)
    for i in rng.sample(range(num_words), 4):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


def generate_low_quality_text(seed):
    words = generate_text(seed, 20 + seed % 90).split()
    return ["!!! ".join(words), " | ".join(words), " ".join([words[0]] * len(words))][
        seed % 3
    ]


def test_sampled_examples_use_majority_label_and_respect_limit(spark):
    docs_df = make_documents(
        spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, None)]
    )
    labels_df = make_labels(
        spark, [(1, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 1)]
    )
    assert_same_rows(
        sample_labelled_examples(docs_df, labels_df, "mark").drop("text"),
        [(1, 0), (2, 1), (4, 1)],
    )
    assert (
        sample_labelled_examples(docs_df, labels_df, "mark", max_examples=2).count()
        == 2
    )


def test_resampling_keeps_unseen_clean_text_and_drops_low_quality_text(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 20 + doc_id)) for doc_id in range(300)]
    docs_df = make_documents(
        spark,
        [
            *clean_rows,
            *(
                (doc_id, generate_low_quality_text(doc_id))
                for doc_id in range(300, 360)
            ),
        ],
    )
    resampled_df = resample(
        docs_df, fit_importance(make_documents(spark, clean_rows[::2]), docs_df)
    )
    assert_same_rows(
        resampled_df.where("kept").select("doc_id"),
        [(doc_id,) for doc_id, _ in clean_rows],
    )


def test_resampling_selects_gumbel_top_k(as_if_large):
    rows = [*((doc_id, "some text") for doc_id in range(4_000)), *edge_case_rows(4_000)]
    model = ImportanceModel(np.full(10, 0.01))
    result_pdf = resample(make_documents(as_if_large, rows), model, k=100).toPandas()
    assert len(result_pdf) == len(rows) and result_pdf.kept.sum() == 100
    assert (
        result_pdf[result_pdf.kept].gumbel_key.min()
        >= result_pdf[~result_pdf.kept].gumbel_key.max()
    )
    # Two unigrams and two bigrams, scaled by a factor of four.
    assert result_pdf[result_pdf.doc_id < 4_000].log_weight.round(
        9
    ).unique().tolist() == [0.16]
    noise = result_pdf.gumbel_key - result_pdf.log_weight
    assert (noise.mean(), noise.var()) == pytest.approx(
        (np.euler_gamma, np.pi**2 / 6), rel=0.1
    )
    blank_pdf = result_pdf[result_pdf.n_tokens == 0]
    assert (
        len(blank_pdf) == 5
        and blank_pdf.log_weight.isna().all()
        and not blank_pdf.kept.any()
    )


@pytest.mark.parametrize(("k", "kept"), [(0, 0), (3, 3), (99, 7)])
def test_sample_size_is_exact_with_tied_duplicates(spark, k, kept):
    docs_df = make_documents(spark, [*[(1, "the same")] * 7, (2, None)])
    resampled_df = resample(
        docs_df, ImportanceModel(np.zeros(10)), k, keep=["doc_id", "kept", "a.b"]
    )
    assert resampled_df.columns == [
        "doc_id",
        "a.b",
        "n_tokens",
        "log_weight",
        "gumbel_key",
        "kept",
    ]
    assert resampled_df.where("kept").count() == kept


def test_empty_target_corpus_keeps_all_texts(spark):
    empty_df = make_documents(spark, [])
    docs_df = make_documents(
        spark, [(1, generate_low_quality_text(1)), (2, generate_text(2, 30))]
    )
    assert (
        collect_tuples(
            resample(docs_df, fit_importance(empty_df, docs_df)).select("kept")
        )
        == [(True,)] * 2
    )
    assert resample(empty_df, fit_importance(empty_df, empty_df)).count() == 0


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Fit with 200 near-duplicates of one toxic text, whose benign words must not score as toxic."""
    rows = [
        (generate_text(n, 150), 0) if n % 5 else (generate_toxic_text(n, 150), 1)
        for n in range(500)
    ]
    duplicated_text = f"{generate_toxic_text(999, 150)} harmless bystander"
    rows += [(replace_words(duplicated_text, 1, seed), 1) for seed in range(200)]
    rows += [(text, i % 2) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return fit_toxicity(table(spark, rows, "text string, label int"))


def test_flags_unseen_toxic_texts_without_false_positives(spark, toxicity_model):
    seeds = range(1_000, 1_400)
    texts = [
        generate_toxic_text(n, n % 300 + 20) if n % 2 else generate_text(n, n % 300)
        for n in seeds
    ]
    rows = [*enumerate(texts), (400, "harmless bystander " * 3), *edge_case_rows(500)]
    scored_pdf = score_toxicity(make_documents(spark, rows), toxicity_model).toPandas()
    assert len(scored_pdf) == len(rows) and scored_pdf.score.between(0, 1).all()
    assert sorted(scored_pdf[scored_pdf.score >= 0.7].doc_id) == list(range(1, 400, 2))
    assert (scored_pdf[scored_pdf.n_words == 0].score == scored_pdf.score.min()).all()


def test_finds_all_toxic_passages_in_long_text(spark, toxicity_model):
    passages = ["Grobnak ba de zlurth, fi snarfwit", "zlurth zlurth lé grobnak"]
    text = " ".join(
        [generate_text(1, 40_000), passages[0], generate_text(2, 40_000), passages[1]]
    )
    scored_df = score_toxicity(
        make_documents(spark, [(0, "é"), (1, text)]).coalesce(1), toxicity_model
    )
    row = scored_df.where("doc_id = 1").first()
    assert [
        text.encode()[start:end].decode() for start, end, _ in row.passages
    ] == passages
    assert row.score >= 0.7


@pytest.mark.parametrize("examples", [[], [("grobnak", 1), (None, 1)], [("ba", 0)]])
def test_empty_or_single_class_training_set_flags_no_text(spark, examples):
    model = fit_toxicity(table(spark, examples, "text string, label int"))
    assert (
        score_toxicity(make_documents(spark, [(1, "grobnak")]), model).first().score
        <= 0.5
    )
    assert score_toxicity(make_documents(spark, []), model).count() == 0


def test_predictions_match_generated_labels(spark):
    source_dir = generated_source_dir("sf0.1")
    labels_df = queries.read_table(spark, source_dir, "labels")
    selection_pdf = (
        queries.quality_selection(spark, source_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert selection_pdf[selection_pdf.quality == 1].kept.mean() > 0.995
    assert selection_pdf[selection_pdf.quality == 0].kept.mean() < 0.02
    held_out_df = queries.toxicity_scores(spark, source_dir).where("held_out")
    scored_pdf = held_out_df.join(labels_df, "doc_id").toPandas()
    assert scored_pdf[scored_pdf.toxic == 1].predicted.mean() > 0.9
    assert scored_pdf[scored_pdf.toxic == 0].predicted.mean() < 0.005
