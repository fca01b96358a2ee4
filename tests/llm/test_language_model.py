"""Test the sharded trie language model against a dictionary-based reference trigram model."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from smeltery.llm import language_model, parcels, queries
from smeltery.llm.frames import map_batches
from smeltery.llm.trie import DISCOUNT, Trie, write_trie
from smeltery.llm.vocabulary import Unigrams
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    extract_words,
)
from tests.support import (
    assert_same_rows,
    generated_source_dir,
    with_task_failures,
    collect_tuples,
)


def extract_trigrams(text):
    tokens = [None, None, *extract_words(text), None]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def fit_reference_model(texts):
    """Return a text scorer giving token count, known-token count, unigram and Kneser-Ney scores."""
    trigrams = Counter(trigram for text in texts for trigram in extract_trigrams(text))
    unigrams = Counter()
    next_word_counts = defaultdict(Counter)
    for (first, second, word), count in trigrams.items():
        unigrams[word] += count
        next_word_counts[first, second][word] += count
        next_word_counts[second,][word] += 1
    totals = {history: counts.total() for history, counts in next_word_counts.items()}
    add_one_total = unigrams.total() + len(unigrams) + 1

    def probability(word, *history):
        if not history:
            return (unigrams[word] + 1) / add_one_total
        backoff_prob = probability(word, *history[1:])
        counts = next_word_counts.get(history)
        if not counts:
            return backoff_prob
        return (
            max(counts[word] - DISCOUNT, 0) + DISCOUNT * len(counts) * backoff_prob
        ) / totals[history]

    def score_text(text):
        text_trigrams = extract_trigrams(text)
        return (
            len(text_trigrams),
            sum(word in unigrams for *_, word in text_trigrams),
            sum(math.log10(probability(word)) for *_, word in text_trigrams),
            sum(
                math.log10(probability(word, *history))
                for *history, word in text_trigrams
            ),
        )

    return score_text


def assert_scores(scored_df, rows, training_texts):
    def sort_key(row):
        return row[0] is None, *row[1:3], row[0] or 0

    score_text = fit_reference_model(training_texts)
    expected_rows = sorted(
        ((doc_id, *score_text(text)) for doc_id, text in rows), key=sort_key
    )
    for actual, expected in zip(
        sorted(collect_tuples(scored_df), key=sort_key), expected_rows, strict=True
    ):
        assert actual[:4] == (*expected[:3], pytest.approx(expected[3], rel=1e-9))
        # Allow for quantisation error: each token probability combines up to two quantised values.
        assert actual[4] == pytest.approx(expected[4], abs=0.012 * expected[1])


def test_probabilities_sum_to_one_for_every_bigram_context():
    rng = np.random.default_rng(0)
    word_ids = np.arange(30)
    stream = pa.BufferOutputStream()
    trigrams = rng.zipf(1.5, (3, 5_000)) % 25
    write_trie(
        stream, 30, trigrams, rng.integers(1, 9, 5_000), lambda ids: ids * 0 + 1 / 30
    )
    trie = Trie(pa.BufferReader(stream.getvalue()))
    all_trigrams = [
        axis.ravel()
        for axis in np.meshgrid(word_ids, word_ids, word_ids, indexing="ij")
    ]
    log_probs = trie.log_probabilities(all_trigrams, np.full(30**3, math.log10(1 / 30)))
    assert (10**log_probs).reshape(-1, 30).sum(axis=1) == pytest.approx(1, abs=0.03)


def test_large_vocabulary_ids_map_to_correct_frequency_bucket():
    unigrams = Unigrams(
        np.array([0, 3, 200_000, 500_000, 900_000]), np.array([9, 5, 2, 1, 0])
    )
    expected = np.repeat(np.arange(5), [3, 199_997, 300_000, 400_000, 1])
    assert np.array_equal(unigrams.step_of(np.arange(900_001)), expected)


def test_scores_match_reference_despite_task_failures(as_if_large, tmp_path):
    rows = [
        *((doc_id, generate_text(doc_id % 150, 40)) for doc_id in range(200)),
        *edge_case_rows(200),
    ]
    docs_df = with_task_failures(make_documents(as_if_large, rows).drop("a.b"))
    _, scored_df = language_model.train_and_score(
        docs_df, col("doc_id") % 4 > 0, str(tmp_path)
    )
    assert_scores(
        scored_df, rows, [text for doc_id, text in rows if doc_id and doc_id % 4]
    )


def test_saved_multi_shard_model_scores_unseen_texts(spark, tmp_path):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(f"w{word}" for word in rng.integers(300, size=400)) for _ in range(40)
    ]
    train_df = make_documents(spark, [*enumerate(texts[:30])])
    language_model.train(train_df, str(tmp_path), shard_tokens=400)
    model = language_model.LanguageModel.load(spark, str(tmp_path))
    rows = [*enumerate(texts[20:])]
    assert len(list(tmp_path.glob("trie-*"))) == model.shards == 31
    assert_scores(
        language_model.score(make_documents(spark, rows), model), rows, texts[:30]
    )


def test_skewed_word_is_balanced_across_shards_and_still_predicted(spark, tmp_path):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(f"the w{word}" for word in rng.integers(900, size=200))
        for _ in range(60)
    ]
    docs_df = make_documents(spark, [*enumerate(texts)])
    is_train = col("doc_id") >= 10
    _, scored_df = language_model.train_and_score(
        docs_df, is_train, str(tmp_path), shard_tokens=2_000
    )
    sizes = [file.stat().st_size for file in tmp_path.glob("trie-*")]
    assert max(sizes) < 1.25 * np.mean(sizes)
    assert scored_df.where(~is_train).where("score <= base_score").isEmpty()


@pytest.mark.parametrize("shard_tokens", [6, 400])
def test_scores_match_reference_for_words_split_across_shards(
    as_if_large, tmp_path, shard_tokens
):
    # Each word following "the" is trained on four contexts, then also scored on unseen contexts.
    texts = [f"a{n} the b{n % 40}" for n in range(160)] * 3
    unseen_texts = [f"a{n} the b{(n + 1) % 40}" for n in range(160)]
    rows = [
        *enumerate(
            [
                *texts[:160],
                *unseen_texts,
                "new the b1",
                "a1 the new",
                "the the",
                "the b2",
                "",
            ]
        )
    ]
    train_df = make_documents(as_if_large, [*enumerate(texts)])
    language_model.train(train_df, str(tmp_path), shard_tokens=shard_tokens)
    model = language_model.LanguageModel.load(as_if_large, str(tmp_path))
    assert_scores(
        language_model.score(make_documents(as_if_large, rows), model), rows, texts
    )


@pytest.mark.parametrize("rows", [[], [(1, "two words"), (2, None)]])
def test_empty_training_set_yields_zero_scores(spark, tmp_path, rows):
    _, scored_df = language_model.train_and_score(
        make_documents(spark, rows), lit(False), str(tmp_path)
    )
    assert_same_rows(scored_df, [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)][: len(rows)])


def test_multi_stage_shuffle_routes_records_to_correct_shards(spark):
    num_shards = parcels.FAN_OUT**2 + 1

    def assign_shards(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield np.stack([ids**2 % num_shards, ids])

    def unpack_records(batches):
        for shard, chunks in parcels.iter_shard_records(batches):
            for _, ids in chunks:
                yield {"shard": [shard] * len(ids), "id": ids}

    shuffled_df = parcels.rebalance_by_shard(
        parcels.build_shard_payloads(spark.range(900), assign_shards, num_shards)
    )
    records_df = map_batches(shuffled_df, unpack_records, "shard bigint, id bigint")
    assert_same_rows(records_df, [(i**2 % num_shards, i) for i in range(900)])


def test_trigram_model_beats_unigram_baseline_on_held_out_documents(spark):
    scored_pdf = queries.language_model_scores(
        spark, generated_source_dir("sf0.01")
    ).toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (
        len(scored_pdf) == 1_000
        and held_out_pdf.score.sum() > 0.9 * held_out_pdf.base_score.sum()
    )
    assert set(scored_pdf.train_tokens) == {
        scored_pdf[~scored_pdf.held_out].n_tokens.sum()
    }
