"""Test benchmark contamination against a brute-force n-gram search. All texts are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from smeltery.llm import bloom, queries
from smeltery.llm.contamination import OverlapConfig, find_contamination
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    table,
    extract_words,
)
from tests.support import assert_same_rows, generated_source_dir, collect_tuples

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = " ".join(f"q{n}" for n in range(20))


def make_benchmark(spark, items):
    return table(spark, items, "item_id bigint, text string")


def contamination_by_brute_force(rows, items):
    items_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, extract_words(text, WORD_PATTERN)) for item_id, text in items
    ):
        for start in range(max(len(words) - 12, bool(words))):
            items_by_ngram[tuple(words[start : start + 13])].add(item_id)
    sizes = {len(ngram) for ngram in items_by_ngram}
    for doc_id, words in (
        (doc_id, extract_words(text, WORD_PATTERN)) for doc_id, text in rows
    ):
        matched_positions, matched_items = set(), set()
        for start, size in (
            (start, size) for size in sizes for start in range(len(words) - size + 1)
        ):
            if (ngram := tuple(words[start : start + size])) in items_by_ngram:
                matched_positions.update(range(start, start + size))
                matched_items.update(items_by_ngram[ngram] - {None})
        yield doc_id, len(words), len(matched_positions), bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words), sorted(matched_items)


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_contamination_matches_brute_force(request, session):
    spark = request.getfixturevalue(session)
    words = QUESTION.split()
    items = [
        *((n, generate_text(n, n)) for n in range(2, 30)),
        *(
            (100, QUESTION),
            (100, QUESTION),
            (9, f"Other start, {QUESTION}"),
            (None, "no id"),
        ),
        *((101, None), (102, "?!"), (103, "One"), (104, "la " * 15)),
    ]
    texts = [
        *(
            f"{generate_text(-n, 9 * n)} {generate_text(n % 30, n // 2)}. {generate_text(n + 99, n % 3)}"
            for n in range(60)
        ),
        *(
            " ".join(words[:12]),
            " ".join(words[12:]),
            "; ".join(words[7:]).upper(),
            "la " * 40,
        ),
        *(
            " ".join(reversed(words)),
            " ".join(words[:10] + words[11:]),
            f"{QUESTION} x {QUESTION}",
        ),
        *(f"{QUESTION} {'x ' * padding}" for padding in (380, 381)),
    ]
    rows = [*enumerate(texts), *edge_case_rows(500)]
    result = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    ).drop("spans")
    assert sorted(map(str, collect_tuples(result))) == sorted(
        map(str, contamination_by_brute_force(rows, items))
    )


def test_spans_cover_matches_and_lower_containment_tolerates_changed_word(spark):
    text = f"a b {QUESTION} c d e {QUESTION.replace('q10', 'changed')}"
    docs = make_documents(spark, [(1, text)])
    items = make_benchmark(spark, [(1, QUESTION)])
    assert find_contamination(docs, items).first().spans == [(2, 22)]
    lenient_result = find_contamination(
        docs, items, OverlapConfig(containment_percent=70)
    )
    assert lenient_result.first().spans == [(2, 22), (25, 45)]


def test_handles_empty_documents_or_benchmark(spark):
    docs = make_documents(spark, [(1, "two words")])
    items = make_benchmark(spark, [(1, "two")])
    assert collect_tuples(find_contamination(docs, items.limit(0))) == [
        (1, 2, 0, False, [], [])
    ]
    assert find_contamination(docs.limit(0), items).count() == 0


@pytest.mark.parametrize(("max_words", "strangers"), [(2**22, 0.001), (2**8, 1)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, strangers
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    keys = spark.range(100_000).selectExpr("id", "xxhash64(id) AS key")
    bloom_filter = bloom.BloomFilter.of(keys.filter("id < 5000").select("key"))
    matched_indices = bloom_filter.places_of_members(keys.toArrow()["key"].to_numpy())
    assert (matched_indices[:5_000] == np.arange(5_000)).all() and len(
        matched_indices
    ) <= 5_000 + 95_000 * strangers


def test_overlap_digests_match_brute_force_on_generated_data(spark):
    source = generated_source_dir("sf0.01")
    rows = collect_tuples(
        queries.read_table(spark, source, "documents").select("doc_id", "text")
    )
    expected = []
    for *doc_stats, is_contaminated, item_ids in contamination_by_brute_force(
        rows, collect_tuples(queries.read_table(spark, source, "benchmark"))
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((*doc_stats, len(item_ids), digest, is_contaminated))
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, source), expected)
