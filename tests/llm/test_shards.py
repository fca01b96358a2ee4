"""Test that resharding preserves rows, balances sizes, and limits data movement and rewrites."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from smeltery.llm import resharding
from smeltery.llm.resharding import equal_capacities, reshard
from smeltery.llm.shards import ShardedCorpus, write_shards
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support import with_failing_partition, collect_tuples

ROWS = [
    (doc_id, generate_text(doc_id % 1_700, 5 + doc_id % 17)) for doc_id in range(2_000)
]


def get_shard_positions(corpus, rows):
    """Assert that the corpus holds exactly ``rows`` and return (size, shard, slot) by doc ID."""
    stored_rows = collect_tuples(
        corpus.read().select("doc_id", "text", "size", "shard", "slot")
    )
    expected = Counter(
        (doc_id, text, len((text or "").encode()) + 16) for doc_id, text in rows
    )
    assert Counter(row[:3] for row in stored_rows) == expected
    counts = Counter(shard for *_, shard, _ in stored_rows)
    expected_slots = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted(row[3:] for row in stored_rows) == expected_slots
    return {row[0]: row[2:] for row in stored_rows}


def shard_size_range(corpus):
    return max(corpus.sizes().values()) - min(corpus.sizes().values())


@pytest.fixture
def old(spark, tmp_path):
    return write_shards(make_documents(spark, ROWS), str(tmp_path), 4, file_bytes=6_000)


def test_adding_shard_moves_minimal_data_and_reuses_most_files(spark, old):
    new = reshard(old, equal_capacities(old, 5))
    before = get_shard_positions(old, ROWS)
    after = get_shard_positions(ShardedCorpus.open(spark, old.folder), ROWS)
    assert sorted(new.sizes()) == [0, 1, 2, 3, 4] and shard_size_range(new) < 300

    moved_ids = [doc_id for doc_id in before if before[doc_id][1] != after[doc_id][1]]
    moved_bytes = sum(before[doc_id][0] for doc_id in moved_ids)
    assert moved_bytes == pytest.approx(old.sizes().total() / 5, rel=0.02)
    assert len(set(old.files) & set(new.files)) > 0.6 * len(old.files)
    assert all(after[doc_id][1] == after[doc_id + 1_700][1] for doc_id in range(300))


def test_reshard_supports_shard_removal_and_unequal_capacities(old):
    total_bytes = old.sizes().total()
    new = reshard(old, [total_bytes // 10, 0, total_bytes])
    get_shard_positions(new, ROWS)
    assert new.sizes()[0] == pytest.approx(total_bytes // 10, abs=300) and sorted(
        new.sizes()
    ) == [0, 2]
    assert reshard(new, [total_bytes] * 3) is new
    with pytest.raises(ValueError, match="do not fit"):
        reshard(new, [total_bytes - 1])


def test_failed_rewrite_preserves_existing_shards(spark, old, monkeypatch):
    original_redirected = resharding._redirected
    monkeypatch.setattr(
        resharding,
        "_redirected",
        lambda *args: with_failing_partition(original_redirected(*args)),
    )
    with pytest.raises(PySparkException, match="made-up fault"):
        reshard(old, equal_capacities(old, 5))
    assert ShardedCorpus.open(spark, old.folder).files == old.files


def test_duplicates_exceeding_shard_capacity_are_split(as_if_large, tmp_path):
    rows = [*ROWS[:300], *[(7, generate_text(7, 30))] * 700]
    old = write_shards(make_documents(as_if_large, rows), str(tmp_path), 3)
    new = reshard(old, equal_capacities(old, 8))
    get_shard_positions(new, rows)
    assert (
        max(file.size for file in old.files) < 0.4 * old.sizes().total()
        and shard_size_range(new) < 600
    )


@pytest.mark.parametrize("rows", [[], edge_case_rows(0)])
def test_reshard_preserves_edge_case_rows_and_extra_columns(spark, tmp_path, rows):
    old = write_shards(make_documents(spark, rows), str(tmp_path / "with space"), 2)
    new = reshard(old, equal_capacities(old, 40))
    get_shard_positions(new, rows)
    assert collect_tuples(new.read().select("name", "first", "`a.b`")) == [
        ("extra",) * 3
    ] * len(rows)
