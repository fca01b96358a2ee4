"""Test near-duplicate detection for texts and vectors against brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from smeltery.llm import queries, verdicts
from smeltery.llm.lattice import LatticeHash
from smeltery.llm.linking import ChunkSize, link_groups
from smeltery.llm.near_duplicates import find_near_duplicates
from smeltery.llm.near_vectors import find_near_vectors
from smeltery.llm.sketches import SimilarityConfig
from smeltery.operators import skew
from smeltery.sources.scratch import materialize
from tests.llm.corpus import (
    components_by_brute_force,
    make_documents,
    replace_words,
    edge_case_rows,
    generate_text,
    table,
    extract_words,
)
from tests.support import (
    assert_same_rows,
    generated_source_dir,
    with_task_failures,
    collect_tuples,
)
from tests.test_job_costs import logged_stages

TINY_CHUNKS = ChunkSize(rows=8)

# Each member belongs to two chunks, each with about eight other members plus the group leader.
COMPARISONS_PER_MEMBER = 25

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"

parametrize_chunk_sizes = pytest.mark.parametrize(
    ("session", "chunk"), [("spark", ChunkSize()), ("as_if_large", TINY_CHUNKS)]
)


def expected_text_clusters(rows):
    def get_shingles(words):
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    def is_linked(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(extract_words(text)) for _, text in rows]
    components = components_by_brute_force(ids, is_linked)
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, (min_id, _) in zip(ids, shingle_sets, components)
    ]


def expected_vector_clusters(rows):
    def normalize(vector):
        is_valid = (
            vector and None not in vector and any(vector) and np.isfinite(vector).all()
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.empty(0)

    def is_linked(i, j):
        comparable = labels[i] is not None and labels[i] == labels[j]
        comparable &= len(unit_vectors[i]) == len(unit_vectors[j])
        return comparable and unit_vectors[i] @ unit_vectors[j] >= 0.98

    ids, vectors, labels = zip(*rows)
    unit_vectors = [normalize(vector) for vector in vectors]
    components = components_by_brute_force(ids, is_linked)
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (min_id, degree) in zip(ids, components)
    ]


def assert_one_representative_per_cluster(result):
    representatives = Counter(
        collect_tuples(result.filter("representative").select("component_id", "kept"))
    )
    assert all(is_kept for _, is_kept in representatives)
    assert {(component_id,) for component_id, _ in representatives} == set(
        collect_tuples(result.select("component_id"))
    )


@pytest.fixture(scope="module")
def texts():
    base = generate_text("base", 150)
    passage = generate_text("passage", 80)
    chain_words = [f"s{n}" for n in range(400)]
    return [
        # Many variants with pairwise similarity above and below the threshold, plus exact duplicates.
        *(replace_words(base, 1 + n % 5, n) for n in range(60)),
        *[base.replace("ba", "BA").replace(" ", "\n")] * 30,
        # Texts that share one passage, with increasing amounts of unique content.
        *(f"{passage} {generate_text(n, 2 * n)}" for n in range(4, 40)),
        # A transitive chain whose first and last texts do not overlap.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        # Boundary cases: Jaccard similarity 3/4 meets the threshold, while 74/100 does not.
        *(
            "a b c d e f g",
            "a b c d e f g h",
            *(generate_text("edge", num_words) for num_words in (78, 104)),
        ),
        *(generate_text(n, 50) for n in range(100, 130)),
    ]


@parametrize_chunk_sizes
def test_text_clusters_match_brute_force(request, monkeypatch, texts, session, chunk):
    if session == "as_if_large":
        for module in (skew, verdicts):
            monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", 0)
    rows = [
        *((7 * i % 1009, text) for i, text in enumerate(texts)),
        *edge_case_rows(2_000),
    ]
    result = find_near_duplicates(
        make_documents(request.getfixturevalue(session), rows), chunk=chunk
    )
    assert_same_rows(result.drop("representative"), expected_text_clusters(rows))
    assert_one_representative_per_cluster(result)


def test_texts_without_candidate_pairs_are_not_shuffled(as_if_large, tmp_path):
    short_text = generate_text("short", 100)
    rows = [
        *((n, generate_text(n, 30_000)) for n in range(8)),
        (8, short_text),
        (9, replace_words(short_text, 1, seed=0)),
    ]
    docs = materialize(make_documents(as_if_large, rows))
    with logged_stages(as_if_large, tmp_path) as stages:
        assert_same_rows(
            find_near_duplicates(docs).filter("NOT kept").select("doc_id"), [(9,)]
        )
    max_shuffle_bytes = max(
        stage["internal.metrics.shuffle.write.bytesWritten"] for stage in stages
    )
    assert 0 < max_shuffle_bytes < sum(len(text) for _, text in rows) / 10


def test_duplicate_rows_have_one_representative_despite_task_failures(spark):
    docs = with_task_failures(
        make_documents(spark, [(2, "same"), (1, "same"), (1, "same")]).drop("a.b")
    )
    result = find_near_duplicates(docs).select("doc_id", "kept", "representative")
    assert_same_rows(result, [(2, False, False), (1, True, False), (1, True, True)])


def test_comparisons_are_linear_for_fully_connected_group(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def link_all_pairs(left, right):
        comparisons.add(len(left) * len(right))
        return np.ones((len(left), len(right)), bool)

    columns = "0 AS group", "id AS node", "0 AS rank", "array(1) AS payload"
    nodes = spark.range(4_000).selectExpr(*columns)
    result = link_groups(nodes, link_all_pairs, TINY_CHUNKS, materialize)
    assert_same_rows(result, [(node, 0) for node in range(4_000)])
    assert comparisons.value < COMPARISONS_PER_MEMBER * 4_000


def test_comparisons_are_linear_for_texts_sharing_a_template(spark):
    comparisons = spark.sparkContext.accumulator(0)

    class CountingSimilarityConfig(SimilarityConfig):
        def links(self, left, right):
            comparisons.add(len(left) * len(right))
            return SimilarityConfig.links(self, left, right)

    template = generate_text("template", 100)
    texts = [f"{template} {generate_text(n % 2, 20)} copy{n}" for n in range(1_000)]
    texts += [f"{template} {generate_text(n, 25)}" for n in range(2, 502)]
    docs = make_documents(spark, [*enumerate(texts)])
    result = find_near_duplicates(docs, CountingSimilarityConfig(), chunk=TINY_CHUNKS)
    expected = [(n, n % 2 if n < 1_000 else n) for n in range(len(texts))]
    assert_same_rows(result.select("doc_id", "component_id"), expected)
    assert comparisons.value < COMPARISONS_PER_MEMBER * len(texts)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(0)
    center, orthogonal = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    cluster = [center + rng.normal(size=32) * n / 2_000 for n in range(70)]
    arc = [
        math.cos(angle) * orthogonal - math.sin(angle) * center
        for angle in np.arange(12) * 0.17
    ]
    valid_vectors = [
        vector.tolist() for vector in (*cluster, *arc, *rng.normal(size=(40, 32)))
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [3.0, 4.0],
    ]
    rows = [
        (vector, 1)
        for vector in (
            *valid_vectors,
            *valid_vectors[:1] * 20,
            *edge_cases,
            *edge_cases,
            [3e200, 4e200],
        )
    ]
    rows += [
        (vector, label) for vector in valid_vectors[:3] for label in (2, None, None)
    ]
    rows_with_ids = [(7 * i % 1009, *row) for i, row in enumerate(rows)]
    return [
        *rows_with_ids,
        rows_with_ids[75],
        (None, valid_vectors[76], 1),
        (None, valid_vectors[-1], 3),
    ]


@parametrize_chunk_sizes
def test_vector_clusters_and_link_counts_match_brute_force(
    request, vectors, session, chunk
):
    embeddings = table(request.getfixturevalue(session), vectors, VECTOR_SCHEMA)
    result = find_near_vectors(
        embeddings, LatticeHash(0.98), within="label", chunk=chunk
    )
    assert_same_rows(result.drop("representative"), expected_vector_clusters(vectors))
    assert_one_representative_per_cluster(result)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0
    assert (
        find_near_vectors(table(spark, [], VECTOR_SCHEMA), LatticeHash(0.98)).count()
        == 0
    )


def test_clusters_match_brute_force_on_generated_data(spark):
    source = generated_source_dir("sf0.001")
    docs = queries.read_table(spark, source, "documents").select("doc_id", "text")
    assert_same_rows(
        queries.near_duplicate_classes(spark, source),
        expected_text_clusters(collect_tuples(docs)),
    )
    rows = collect_tuples(queries.read_table(spark, source, "embeddings"))
    assert_same_rows(
        queries.near_vector_classes(spark, source), expected_vector_clusters(rows)
    )
