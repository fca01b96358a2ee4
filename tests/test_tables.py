"""Tests for table storage and warehouse management."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from smeltery.session import settings, create_small_dataframe
from smeltery.sources.feeds import FEEDS, LOCATIONS
from smeltery.sources.scratch import SHARED_FOLDER_SETTING, materialize, materialized
from smeltery.warehouse import AUDIT, BRONZE, GOLD, SILVER, Warehouse, tables
from tests.support import (
    assert_balanced,
    assert_same_rows,
    with_failing_partition,
    final_plan,
    reopen_warehouse,
    collect_tuples,
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(
        spark, values, "k int, v string"
    ).coalesce(1)


@pytest.fixture
def table(warehouse):
    return warehouse.table(SILVER, "things")


def assert_table_rows(table, expected):
    """Assert that the table API and the SQL catalog both return the expected rows."""
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.spark.table(table.name).drop("load_id"), expected)


@pytest.mark.parametrize("change", ["replace", "append", "merge"])
def test_failed_write_preserves_existing_rows(warehouse, table, rows, change):
    table.replace(rows((1, "old")))
    args = [["k"]] if change == "merge" else []
    with pytest.raises(PySparkException, match="made-up fault"):
        getattr(table, change)(with_failing_partition(rows((1, "new"))), *args, batch=1)

    assert_table_rows(table, [(1, "old")])
    assert not reopen_warehouse(warehouse).table(SILVER, "things").has_batch(1)


def test_staged_rows_are_hidden_until_commit_and_readers_keep_snapshot(table, rows):
    table.replace(rows((1, "old")))
    snapshot_df = table.read()
    commit = table.stage(rows((2, "new")))
    assert_table_rows(table, [(1, "old")])
    commit()
    assert_table_rows(table, [(2, "new")])
    assert_same_rows(snapshot_df, [(1, "old")])


def test_merge_replaces_all_matching_rows_without_rewriting_others(
    warehouse, table, rows
):
    table.replace(
        rows((1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "d"), (None, "e")), key=["k"]
    )
    base_folder = table.version.folders[0]
    table.merge(rows((1, "f"), (None, "g"), (4, "h")), ["k"], batch=1)
    changes_df = rows((3, None), (4, "i"), (4, "j"))
    table.merge(
        changes_df.selectExpr("*", f"v IS NULL AS {tables.TOMBSTONE_COLUMN}"),
        ["k"],
        batch=2,
    )

    expected = [(1, "f"), (2, "c"), (2, "c"), (None, "g"), (4, "i"), (4, "j")]
    assert_table_rows(table, expected)
    assert table.version.folders[0] == base_folder
    reopened_table = reopen_warehouse(warehouse).table(SILVER, "things")
    assert_table_rows(reopened_table, expected)
    assert reopened_table.has_batch(2) and not reopened_table.has_batch(3)


def test_appends_and_merges_can_be_interleaved(table, rows):
    table.append(rows((1, "a")))
    table.append(rows((1, "b"), (2, "c")))
    table.merge(rows((2, "a")), ["k"])
    assert_table_rows(table, [(1, "a"), (1, "b"), (2, "a")])
    table.merge(rows((3, "a")), ["v"])
    table.append(rows((3, "d")))
    assert_table_rows(table, [(1, "b"), (3, "a"), (3, "d")])


def test_read_by_key_excludes_superseded_rows(table, rows):
    table.replace(rows((1, "a"), (2, "a"), (None, "a"), (3, "b")))
    table.merge(rows((1, "c"), (3, "a")), ["k"])
    assert_same_rows(
        table.read(having=rows((0, "a")).drop("k")), [(2, "a"), (3, "a"), (None, "a")]
    )
    keys_df = rows((1, None), (None, None)).select("k")
    assert_same_rows(table.read(having=keys_df), [(1, "c"), (None, "a")])


def test_merged_table_read_balances_skewed_key_across_tasks(as_if_large):
    table = Warehouse.scratch(as_if_large).table(SILVER, "things")
    partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.minPartitionNum": "16",
    }
    with settings(as_if_large, partition_conf):
        ids_df = as_if_large.range(30_000, numPartitions=16)
        table.replace(ids_df.selectExpr("IF(id % 3 = 0, NULL, id) AS k"))
        table.merge(ids_df.filter("id < 9").toDF("k"), ["k"])
        assert_balanced(table.read(), 0.15)
        null_key_df = create_small_dataframe(as_if_large, [(None,)], "k bigint")
        assert table.read(having=null_key_df).count() == 10_000
        table.merge(null_key_df, ["k"])
        assert (table.read(having=null_key_df).count(), table.row_count()) == (
            1,
            20_004,
        )


def test_merged_table_read_sorts_only_when_changes_are_large(as_if_large, monkeypatch):
    table = Warehouse.scratch(as_if_large).table(SILVER, "things")
    table.replace(as_if_large.range(100).selectExpr("id AS k", "'old' AS v"), key=["k"])
    table.merge(as_if_large.range(3).selectExpr("id AS k", "'new' AS v"), ["k"])
    expected = [(k, "new" if k < 3 else "old") for k in range(100)]
    assert "Sort" not in final_plan(table.read())
    assert_same_rows(table.read(), expected)
    monkeypatch.setattr("smeltery.warehouse.tables.BUCKET_BYTES", 1)
    assert "SortMergeJoin" in final_plan(table.read())
    assert_same_rows(table.read(), expected)


def test_row_count_is_cached_per_version(table, rows, monkeypatch):
    table.replace(rows((1, "a"), (2, "a")))
    assert table.row_count() == 2
    table.merge(rows((2, "b"), (3, "b")), ["k"])
    assert table.row_count() == 3
    monkeypatch.setattr(table, "read", lambda: pytest.fail("The table was read again"))
    assert table.row_count() == 3


def test_reads_do_not_shuffle_merged_table(as_if_large):
    table = Warehouse.scratch(as_if_large).table(SILVER, "things")
    base_df = as_if_large.range(1_000).selectExpr(
        "id AS k", "nullif(id % 2, 0) AS j", "'old' AS v"
    )
    table.replace(base_df, key=["k", "j"])
    table.merge(base_df.filter("k < 10").replace("old", "new"), ["k", "j"])
    for full_df in (table.read(), as_if_large.table(table.name)):
        assert "Exchange" not in final_plan(full_df)
    filtered_df = table.read(having=base_df.filter("k IN (8, 11)").drop("v"))
    assert final_plan(filtered_df).count("Exchange") == 1
    assert_same_rows(filtered_df, [(8, None, "new"), (11, 1, "old")])


def test_applied_batches_are_tracked_until_next_full_load(warehouse, table, rows):
    for batch in (1, 4, [3, 7]):
        table.append(rows((1, "a")), batch)
    table.compact()
    reopened_table = reopen_warehouse(warehouse).table(SILVER, "things")
    assert [batch for batch in range(9) if reopened_table.has_batch(batch)] == [
        1,
        3,
        4,
        7,
    ]
    assert reopened_table.is_late(2) and not reopened_table.is_late(8)
    table.replace(rows())
    assert table.version.batches == []


@pytest.mark.parametrize("columns", [["k"], ["k", "7 AS v"]])
def test_schema_evolution_allows_new_columns_but_not_drops_or_type_changes(
    table, rows, columns
):
    table.replace(rows((1, "a")))
    with pytest.raises(TypeError, match="v string"):
        table.append(rows((2, "b")).selectExpr(*columns))
    with pytest.raises(TypeError, match="v string"):
        table.merge(rows((2, "b")).selectExpr(*columns), ["k"])
    table.append(rows((2, "b")).selectExpr("*", "true AS is_new"))
    assert_table_rows(table, [(1, "a", None), (2, "b", True)])


def test_many_small_loads_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MIN_LOADS_TO_COMPACT", 3)
    for batch in range(4):
        table.merge(rows((batch % 3, f"batch {batch}")), ["k"], batch)
    assert len(table.version.folders) == 2 and len(table.unused_folders()) == 3
    assert_table_rows(table, [(0, "batch 3"), (1, "batch 1"), (2, "batch 2")])


def test_concurrent_writer_cannot_overwrite_committed_version(warehouse, table, rows):
    concurrent_writer = reopen_warehouse(warehouse).table(SILVER, "things")
    table.replace(rows((1, "first")))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace(rows((1, "second")))
    assert_table_rows(
        reopen_warehouse(warehouse).table(SILVER, "things"), [(1, "first")]
    )


def test_opening_a_table_repairs_a_stale_catalog_entry(spark, warehouse, table, rows):
    table.replace(rows((1, "a")))
    reopen_warehouse(warehouse).table(SILVER, "things").merge(rows((1, "b")), ["k"])
    same_prefix_warehouse = Warehouse(spark, warehouse.root, warehouse.prefix)
    assert_table_rows(same_prefix_warehouse.table(SILVER, "things"), [(1, "b")])


def test_rebuild_requires_confirmation_and_preserves_data_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "rebuilt_")
    location_df = create_small_dataframe(spark, [("K1", "DE")], LOCATIONS.bronze_schema)
    for layer in (BRONZE, GOLD, AUDIT):
        warehouse.table(layer, LOCATIONS.name).replace(location_df)
    files_before = set(tmp_path.rglob("*.parquet"))

    with pytest.raises(PermissionError):
        warehouse.rebuild()
    assert spark.table(f"rebuilt_bronze.{LOCATIONS.name}").count() == 1

    warehouse.rebuild(confirm=True)
    actual = collect_tuples(
        warehouse.describe().select("layer", "table_name", "row_count")
    )
    assert set(actual) == {
        (layer, feed.name, 0) for layer in (BRONZE, SILVER) for feed in FEEDS
    }
    assert not reopen_warehouse(warehouse).table(AUDIT, LOCATIONS.name).exists
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert [Path(folder).name for folder in warehouse.unused_folders()] == ["0"]


def test_rebuild_refuses_to_drop_managed_table(spark, warehouse, rows):
    warehouse.table(BRONZE, "things").replace(rows((1, "a")))
    rows((2, "b")).write.saveAsTable(f"{warehouse.namespace(GOLD)}.an_analysts_own")
    with pytest.raises(PermissionError, match="an_analysts_own"):
        warehouse.rebuild(confirm=True)
    assert_table_rows(warehouse.table(BRONZE, "things"), [(1, "a")])


def test_rejects_namespace_owned_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.namespace(GOLD)
    with pytest.raises(ValueError, match="in use elsewhere"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).namespace(GOLD)


def test_materialize_writes_to_shared_folder(spark, rows):
    shared_folder = spark.conf.get(
        SHARED_FOLDER_SETTING, spark.sparkContext.getCheckpointDir()
    )
    assert all(
        shared_folder in path for path in materialize(rows((1, "a"))).inputFiles()
    )


def test_materialized_context_deletes_files_on_exit(rows):
    with materialized(rows((1, "a"))) as materialized_df:
        assert_same_rows(materialized_df, [(1, "a")])
        paths = [Path(urlparse(uri).path) for uri in materialized_df.inputFiles()]
    assert paths and not any(path.exists() for path in paths)
