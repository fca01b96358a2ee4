"""Test executor-side array kernels against plain Python references. No Spark session is needed."""

from __future__ import annotations

import json
import math
from collections import Counter
from itertools import pairwise, permutations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import codecs, patterns
from smeltery.llm.arrays import lengths_to_offsets
from smeltery.llm.elias_fano import EliasFano
from smeltery.llm.flow import FlowNetwork, plan_transfers
from smeltery.llm.frames import rebatch_by_text_size
from smeltery.llm.lattice import NEIGHBOUR_OFFSETS, LatticeHash, nearest_e8
from smeltery.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from smeltery.llm.segments import find_maximal_segments
from smeltery.llm.sketches import SimilarityConfig, intersection_sizes
from smeltery.llm.tokenizing import TokenEncoder
from smeltery.llm.words import ALPHANUMERIC, NON_SPACE, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    extract_words,
)

deterministic = settings(deadline=None, database=None, derandomize=True)

# Covers whitespace variants, combining marks, and the characters used in contractions and special
# tokens.
EDGE_CASE_CHARS = "aZsTt09 \t\n\r\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u3000'.,!<|>_\x00éİΣ\u0301\u0338日😀"
texts = st.lists(
    st.none() | st.text(EDGE_CASE_CHARS, max_size=40), min_size=1, max_size=6
)


@deterministic
@given(texts)
@pytest.mark.parametrize(
    ("alphabet", "pattern"),
    [
        (NON_SPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["non_space", "alphanumeric"],
)
def test_word_and_shingle_hashes_match_iff_values_are_equal(alphabet, pattern, batch):
    actual = split_words(pa.array(["cut off", *batch], pa.string())[1:], alphabet)
    expected = [extract_words(text, pattern) for text in batch]
    assert actual.counts.tolist() == [len(words) for words in expected]
    for size, hashes in ((1, actual.hashes), (3, actual.shingles(3))):
        shingles = [
            tuple(words[i : i + size]) for words in expected for i in range(len(words))
        ]
        assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


@deterministic
@given(st.lists(texts, max_size=6))
def test_rebatching_preserves_texts_and_bounds_batch_size(text_batches):
    batches = (
        pa.record_batch({"text": pa.array(batch, pa.string())})
        for batch in text_batches
    )
    resized = [
        batch["text"].to_pylist()
        for batch in rebatch_by_text_size(batches, batch_bytes=400)
    ]
    assert sum(resized, []) == sum(text_batches, [])
    sizes = [
        sum(len((text or "").encode()) + 32 for text in batch) for batch in resized
    ]
    assert all(size < 600 for size in sizes) and all(size > 200 for size in sizes[:-1])


def test_long_word_hash_depends_on_every_byte():
    words = [
        "a" * i + "b" + "a" * (size - i) for size in range(40) for i in range(size + 1)
    ]
    assert len(set(split_words(pa.array(words), NON_SPACE).hashes)) == len(words)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_fragment_encoding_matches_full_text_tokenization(name):
    rng = np.random.default_rng(0)
    char_indices = rng.integers(len(EDGE_CASE_CHARS), size=(4_000, 30))
    random_texts = [
        "".join(EDGE_CASE_CHARS[i] for i in indices) for indices in char_indices
    ]
    batch = [*EDGE_CASE_TEXTS, generate_text(1, 500), *random_texts]
    encoder = TokenEncoder.from_file(name, end_id=2)
    for _ in ("new", "remembered"):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [
            ids[slice(*span)].tolist() for span in pairwise(offsets)
        ] == reference_token_ids(name, batch)


@pytest.mark.parametrize(
    ("name", "special"), [(WORD_TOKENIZER, 49407), (BYTE_TOKENIZER, 50256)]
)
def test_special_token_encodes_to_single_id(name, special):
    parts = [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endof",
        "text|>",
        " a",
        "",
    ]
    batch = ["<|endoftext|>", None, *map("".join, product(parts, repeat=3)), *parts]
    ids, offsets = TokenEncoder.from_file(name, end_id=2).encode(pa.array(batch))
    assert ids[: offsets[1]].tolist() == [special, 2]
    assert [
        ids[slice(*span)].tolist() for span in pairwise(offsets)
    ] == reference_token_ids(name, batch)


def test_unknown_tokenizer_falls_back_to_full_text_encoding(tmp_path, monkeypatch):
    definition = TokenEncoder.from_file(BYTE_TOKENIZER, end_id=2).definition
    config = {
        **json.loads(definition),
        "normalizer": {"type": "Prepend", "prepend": "#"},
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    ids, _ = TokenEncoder.from_file("other.json", end_id=2).encode(
        pa.array(["two words."])
    )
    assert [ids.tolist()] == reference_token_ids("other.json", ["two words."])


def test_vbyte_encodes_known_values():
    control, data = codecs.encode_vbyte(np.array([1, 256, 65_536, 2**24, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0]


@deterministic
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 70_000)))
def test_vbyte_round_trip(values):
    encoded = codecs.encode_vbyte(np.array(values, np.uint32))
    assert codecs.decode_vbyte(*encoded, len(values)).tolist() == values


@deterministic
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))))
def test_packed_columns_round_trip(columns):
    packed = codecs.pack_columns(np.array(column, np.int64) for column in columns)
    assert [column.tolist() for column in codecs.unpack_columns(packed)] == columns


@deterministic
@given(
    st.lists(st.integers(0, 2**50) | st.integers(0, 40)),
    st.lists(st.integers(0, 2**51)),
)
def test_elias_fano_lookup_and_search_match_sorted_array(values, targets):
    values = np.array(sorted(values), np.int64)
    targets = np.array([*targets, *values, *(values + 1)], np.int64)
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    assert sequence.successor(targets).tolist() == values.searchsorted(targets).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(2**26, size=2**16))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 10 + 2.1


@deterministic
@given(st.lists(st.lists(st.integers(-6, 6), max_size=25), max_size=4))
def test_maximal_segments_match_brute_force(rows):
    scores = np.array(sum(rows, []), np.int64)
    offsets = lengths_to_offsets([len(row) for row in rows])

    def brute_force_segments(lo, hi):
        spans = [(a, b) for a in range(lo, hi) for b in range(a + 1, hi + 1)]
        ranked = sorted((-scores[a:b].sum(), b - a, a, b) for a, b in spans)
        a, b = ranked[0][2:] if ranked else (0, 0)
        if scores[a:b].sum() <= 0:
            return []
        return [
            *brute_force_segments(lo, a),
            [a, b, scores[a:b].sum()],
            *brute_force_segments(b, hi),
        ]

    segments, segment_offsets = find_maximal_segments(scores, offsets)
    actual = [segments[start:end].tolist() for start, end in pairwise(segment_offsets)]
    assert actual == [brute_force_segments(*span) for span in pairwise(offsets)]


@deterministic
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**10), min_size=1, max_size=24))
def test_packing_patterns_cover_all_pieces_within_capacity(counts):
    packed_counts = Counter()
    for pattern in patterns.plan_patterns(np.array([0, *counts])):
        assert (
            0 < sum(length * pieces for length, pieces in pattern.runs) <= len(counts)
        )
        packed_counts += Counter(
            {length: pieces * pattern.repeats for length, pieces in pattern.runs}
        )
    assert packed_counts == +Counter(dict(enumerate(counts, start=1)))


def test_fitted_repeats_satisfy_kkt_conditions():
    histogram = np.r_[0, np.random.default_rng(0).integers(10**6, size=48)]
    exact_fits = patterns.enumerate_exact_fits(histogram)
    matrix = np.array(
        [np.bincount(column, minlength=49)[1:] for column in exact_fits.T]
    )
    repeats = patterns.fit_repeats(exact_fits, histogram)
    gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and gradient.max() < 2
        and np.abs(gradient[repeats > 0]).max() < 1e-3
    )


def test_least_squares_finds_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert patterns.plan_patterns(histogram) == [
        patterns.PackingPattern(((4, 1), (3, 2)), 600)
    ]
    assert (
        sum(pattern.repeats for pattern in patterns.best_fit_decreasing(histogram))
        == 700
    )


@deterministic
@given(st.lists(st.integers(0, 9), min_size=16, max_size=16))
def test_flow_network_finds_min_cost_assignment(costs):
    network = FlowNetwork()
    cost_matrix = np.reshape(costs, (4, 4))
    for worker, job in product(range(4), repeat=2):
        network.connect(("worker", worker), ("job", job), 1, cost_matrix[worker, job])
    for i in range(4):
        network.connect("source", ("worker", i), 1, 0)
        network.connect(("job", i), "sink", 1, 0)
    network.saturate("source", "sink")
    path_costs = [
        cost_matrix[path[1][1], path[2][1]]
        for path, _ in network.paths("source", "sink")
    ]
    assert len(path_costs) == 4
    assert sum(path_costs) == min(
        cost_matrix[range(4), jobs].sum() for jobs in permutations(range(4))
    )


@deterministic
@given(st.lists(st.integers(0, 99), max_size=9), st.integers(1, 9), st.integers(0, 5))
def test_transfers_move_only_surplus_with_minimal_cross_site_traffic(
    sizes, num_shards, slack
):
    capacities = [math.ceil(sum(sizes) / num_shards) + slack] * num_shards
    transfers = plan_transfers(
        dict(enumerate(sizes)), capacities, {n: n % 2 for n in range(9)}
    )
    surplus = np.zeros(10, int)
    surplus[: len(sizes)] += np.array(sizes, int)
    surplus[:num_shards] -= capacities
    cross_site_size = sum(
        size for source, target, size in transfers if source % 2 != target % 2
    )
    assert cross_site_size == sum(max(surplus[site::2].sum(), 0) for site in (0, 1))
    assert sum(transfer.size for transfer in transfers) == surplus.clip(0).sum()
    for source, target, size in transfers:
        surplus[[source, target]] += [-size, size]
    assert surplus.max() <= 0


def test_nearest_e8_returns_closest_lattice_point():
    points = np.random.default_rng(0).normal(size=(2000, 8)) * 3
    nearest = nearest_e8(points)
    assert (
        len(NEIGHBOUR_OFFSETS) == 240
        and (np.square(NEIGHBOUR_OFFSETS).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ NEIGHBOUR_OFFSETS.T).max() <= 1


@pytest.mark.parametrize("dimensions", [3, 64, 512])
def test_lattice_hash_collides_at_threshold_but_not_for_orthogonal_vectors(dimensions):
    def normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    anchors, directions = map(
        normalize, np.random.default_rng(0).normal(size=(2, 1000, dimensions))
    )
    orthogonal = normalize(
        directions - anchors * (anchors * directions).sum(axis=1, keepdims=True)
    )
    similar = 0.98 * anchors + math.sqrt(1 - 0.98**2) * orthogonal
    cells = LatticeHash(0.98).cells

    def collision_rate(vectors):
        return (
            (cells(anchors)[:, :, None] == cells(vectors)[:, None, :])
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(similar) >= 0.997 and collision_rate(orthogonal) == 0


def test_intersection_sizes_match_numpy():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(rng.integers(20_000, size=size))
        for size in (1, 9, 500, 9_000, 15_000)
    ]
    for left, right in (
        (sets, sets),
        (sets[:4], sets[2:]),
        ([np.array([1])], [np.array([2])]),
    ):
        expected = [[len(np.intersect1d(a, b)) for b in right] for a in left]
        assert intersection_sizes(left, right).tolist() == expected


@pytest.mark.parametrize("union", [8, 120, 160, 4_000])
def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(union):
    config = SimilarityConfig()
    rng = np.random.default_rng(0)

    def passes_filter(num_exclusive):
        values = rng.integers(-(2**63), 2**63, union)
        sets = values[num_exclusive:], values[:-num_exclusive]
        return config.may_link(
            *([np.sort(hashes)[: config.k]] for hashes in sets)
        ).item()

    assert all(passes_filter(union // 8) for _ in range(300))
    assert not any(passes_filter(union * 3 // 8) for _ in range(300))
