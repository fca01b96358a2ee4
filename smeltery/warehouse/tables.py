"""Parquet tables with atomic commits.

Overwriting a Parquet table in place loses data if the write fails, so every load is staged: Spark
first writes it to a new folder, ``load_id=<n>``. The commit then writes a small version file that
lists the table's current folders and points the catalog at them. Commits never delete data, so
concurrent readers are unaffected.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from smeltery.operators.joins import having_keys
from smeltery.operators.parts import PART, part_count, write_parts
from smeltery.operators.skew import broadcast_if_small
from smeltery.session import run_in_parallel
from smeltery.sources.files import HadoopFileSystem
from smeltery.sources.scratch import COMPACT_PARQUET_OPTIONS
from smeltery.warehouse import catalog
from smeltery.warehouse.buckets import BUCKET_BYTES, SLOT, BucketLayout
from smeltery.warehouse.footers import footer_counts
from smeltery.warehouse.versions import Batch, Version

# Callback that commits a staged load, making it visible to readers.
Commit = Callable[[], None]

# Boolean delete marker for ``merge``: a flagged row only deletes the stored rows with its key.
TOMBSTONE_COLUMN = "_removed"

# Compact once the incremental loads exceed the base load in size, but never for just a few loads.
MIN_LOADS_TO_COMPACT = 8
MAX_LOADS = 1_000


class NotLoaded(LookupError):
    """Raised when reading a table that has not been declared or written."""


class StoredTable:
    """A single-writer table stored at ``path`` and registered in the catalog as ``name``.

    A write may include its source ``batch`` number. The number is committed with the rows, so a
    restarted job can check :meth:`has_batch` to avoid applying a batch twice.
    Columns whose names start with an underscore are internal metadata, hidden from readers.
    ``after_change`` is called after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        after_change: Commit = lambda: None,
    ):
        self.spark = spark
        self.name = name
        self.path = path
        self._files = HadoopFileSystem(spark, path)
        self._after_change = after_change
        self._own_folders: set[str] = set()
        # Written folders and versions are immutable, so sizes and row counts are safe to cache.
        self._size_of = cache(lambda folder: self._files.size(f"{path}/{folder}"))
        self._counted = Version(), 0
        self.version = Version()
        if latest_file := self._files.last_name(f"{path}/_versions"):
            self.version = Version.from_json(
                self._files.read_text(f"{path}/_versions/{latest_file}")
            )
        if self.exists:
            self._register(self.version.folders)

    @property
    def exists(self) -> bool:
        """Whether the table has been declared or written."""
        return bool(self.version.folders)

    def has_batch(self, batch: int) -> bool:
        """Return whether this exact batch has been applied, regardless of any later batches."""
        return any(start <= batch <= end for start, end in self.version.applied)

    def is_late(self, batch: int) -> bool:
        """Return whether a higher-numbered batch has already been applied."""
        return any(end > batch for _, end in self.version.applied)

    def read(
        self, *, having: DataFrame | None = None, hidden: bool = False
    ) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later commits.

        ``having`` is a DataFrame of distinct keys to semi-join against. If it holds the table's
        merge key, only ``having`` is shuffled. For other keys, it is broadcast when it is small
        enough.
        """
        if not self.exists:
            raise NotLoaded(f"The table {self.name} has not been loaded")
        columns = self._columns(hidden)
        buckets = self.version.buckets
        if buckets:
            load_ids = ", ".join(
                str(_parse_load_id(folder)) for folder in self.version.folders
            )
            query = self._current_rows_sql(
                [*columns, SLOT], f"load_id IN ({load_ids})", self._hint()
            )
            rows = self.spark.sql(query)
        else:
            rows = self._scan(self.version.folders, _to_ddl(columns))

        if having is not None and buckets and having.columns == buckets.key:
            column_types = self.version.columns
            typed_keys = having.select(
                *(col(name).cast(column_types[name]) for name in buckets.key)
            )
            lookup_keys = buckets.in_every_slot(typed_keys)
            join_condition = buckets.same_key("stored", "wanted")
            rows = rows.alias("stored").join(
                lookup_keys.alias("wanted"), expr(join_condition), "left_semi"
            )
        elif having is not None:
            rows = having_keys(rows, broadcast_if_small(having), hot=())
        return rows.drop(SLOT)

    def row_count(self) -> int:
        """Return the number of rows visible to readers, or 0 if the table does not exist.

        The count is cached per version.
        """
        if self._counted[0] != self.version:
            self._counted = self.version, self.read().count() if self.exists else 0
        return self._counted[1]

    def declare(self, schema: str) -> None:
        """Commit an empty version of the table with the given DDL ``schema``."""
        folder = self._new_folder()
        self._files.make_folder(f"{self.path}/{folder}")
        self._commit(_full_load_version(self._scan([folder], schema), folder))

    def stage(
        self, rows: DataFrame, source: str = "", *, dense: bool = False
    ) -> Commit:
        """Stage ``rows`` and return a callback that commits them as a full overwrite.

        ``dense`` trades a slower write for smaller files.
        """
        return partial(
            self._commit,
            _full_load_version(rows, self._write(rows, dense=dense), source),
        )

    def stage_for_review(
        self, rows: DataFrame, source: str = ""
    ) -> tuple[Commit, DataFrame]:
        """Like :meth:`stage`, but also return the staged rows for validation before the commit.

        Rows from ``in_parts`` are returned bucketed. Other readers see an unbucketed table.
        """
        if part_count(rows):
            folder = self._new_folder()
            bucketed_rows = write_parts(rows, f"{self.path}/{folder}")
            self._own_folders.add(folder)
            return (
                partial(
                    self._commit, _full_load_version(rows.drop(PART), folder, source)
                ),
                bucketed_rows,
            )
        version = _full_load_version(rows, self._write(rows), source=source)
        return partial(self._commit, version), self._scan(
            version.folders, _to_ddl(version.columns)
        )

    def stage_sifted(
        self, rows: DataFrame, keep: str, columns: Sequence[str]
    ) -> tuple[Commit, DataFrame]:
        """:meth:`stage` ``columns`` of the rows matching ``keep``; also return the rejected rows.

        ``rows`` is evaluated once for both outputs.
        """
        folder = self._write(rows.selectExpr("*", f"({keep}) IS TRUE AS kept"), "kept")
        accepted_folder = f"{folder}/kept=true"
        rejected_folder = f"{folder}/kept=false"
        for partition in (accepted_folder, rejected_folder):
            self._files.make_folder(f"{self.path}/{partition}")
        commit = partial(
            self._commit, _full_load_version(rows.selectExpr(*columns), accepted_folder)
        )
        return commit, self._scan([rejected_folder], _to_ddl(dict(rows.dtypes)))

    def replace(
        self,
        rows: DataFrame,
        batch: Batch = (),
        *,
        key: Sequence[str] = (),
        hot: Collection[int] | None = None,
        source: str = "",
    ) -> None:
        """Overwrite the table. If the write fails, readers still see the previous version.

        Pass the ``key`` of future merges to avoid a table rewrite on the first merge. Pass its
        ``hot`` (skewed) values, if known, to avoid an extra scan of ``rows``.
        """
        version = self._written_whole(rows, key, hot)
        self._commit(replace(version, source=source).having_applied(batch))

    def append(self, rows: DataFrame, batch: Batch = ()) -> None:
        """Append rows. New columns are allowed and read as null for existing rows."""
        self._require_stored_columns(rows)
        if self.version.buckets or self._is_fragmented():
            self.rewrite(key=())
        self._commit(
            self._extended("append", rows, self._write(rows)).having_applied(batch)
        )

    def merge(self, rows: DataFrame, key: Sequence[str], batch: Batch = ()) -> None:
        """Upsert ``rows``, replacing all stored rows with the same ``key`` (null-safe).

        This is merge-on-read: only ``rows`` are shuffled and written. Until the table is
        compacted, readers filter out superseded rows per bucket, without a shuffle.
        """
        if not self.exists:
            live_rows = (
                rows.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
                if TOMBSTONE_COLUMN in rows.columns
                else rows
            )
            self.replace(live_rows, batch, key=key)
            return
        self._require_stored_columns(rows)
        self.bucket_by(key)
        if self._is_fragmented():
            self.compact()
        buckets = self.version.buckets
        changes = buckets.slotted(rows)
        if buckets.hot:
            salted_hot_keys = buckets.in_every_slot(
                rows.select(*key).filter(buckets.is_hot()).distinct()
            )
            tombstones = salted_hot_keys.withColumn(TOMBSTONE_COLUMN, lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        folder = self._write_buckets(changes, buckets)
        self._commit(self._extended("merge", rows, folder).having_applied(batch))

    def bucket_by(self, key: Sequence[str]) -> None:
        """Bucket the table by ``key`` for merges and lookups, if needed. Costs a full shuffle."""
        if self._key != list(key):
            self.rewrite(key=key)

    def compact(self) -> None:
        """Rewrite the table as a single load with the same rows."""
        self.rewrite()

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        key: Sequence[str] | None = None,
    ) -> None:
        """Rewrite the table with ``transform``. Unlike :meth:`replace`, keep the batch history."""
        rows = transform(self.read(hidden=True))
        previous = self.version
        version = self._written_whole(rows, self._key if key is None else key)
        lineage_fields = ("origin", "source", "applied", "batch")
        self._commit(
            replace(
                version, **{name: getattr(previous, name) for name in lineage_fields}
            )
        )

    def drop(self) -> None:
        """Drop the table from the warehouse without deleting its files."""
        if self.exists:
            backing_table = self._loads_name
            self._record(Version(self.version.number + 1))
            catalog.drop_tables_and_views(self.spark, self.name, backing_table)

    def unused_folders(self) -> list[str]:
        """List folders of old versions and failed writes, safe to delete once no job uses them."""
        referenced = {
            _get_load_partition(folder) for folder in self.version.folders
        } | {"_versions"}
        return [
            f"{self.path}/{name}"
            for name in self._files.names(self.path)
            if name not in referenced
        ]

    def discard_own_history(self) -> None:
        """Delete the folders that this instance wrote and has since superseded."""
        for folder in self._own_folders - {
            _get_load_partition(folder) for folder in self.version.folders
        }:
            self._files.delete_own(f"{self.path}/{folder}")

    @property
    def _key(self) -> list[str]:
        return self.version.buckets.key if self.version.buckets else []

    @property
    def _loads_name(self) -> str:
        """Name of the bucketed backing table, unique per layout to protect concurrent readers."""
        return f"{self.name}__loads_{self.version.layout}"

    def _columns(self, hidden: bool) -> dict[str, str]:
        columns = self.version.columns.items()
        return {
            name: data_type for name, data_type in columns if hidden or name[0] != "_"
        }

    def _scan(self, folders: Sequence[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _hint(self) -> str:
        """Hint a hash join to avoid sorting all stored rows, if a bucket's changes fit in memory."""
        change_bytes = sum(map(self._size_of, self.version.folders[1:]))
        fits_in_memory = change_bytes <= self.version.buckets.count * BUCKET_BYTES // 4
        return "/*+ SHUFFLE_HASH(changed) */" if fits_in_memory else ""

    def _current_rows_sql(
        self, columns: Sequence[str], load_filter: str = "true", hint: str = ""
    ) -> str:
        """Build the merge-on-read query for the current rows of loads matching ``load_filter``."""
        buckets = self.version.buckets
        return f"""
            WITH stored AS (SELECT * FROM {self._loads_name} WHERE {load_filter}),
            changed AS (
                SELECT {SLOT}, {", ".join(buckets.key)}, max(load_id) AS load_id
                FROM stored WHERE NOT {self.version.folders[0]} GROUP BY ALL
            )
            SELECT {hint} {", ".join(columns)}
            FROM stored ANTI JOIN changed
            ON {buckets.same_key("stored", "changed")} AND stored.load_id < changed.load_id
            WHERE {TOMBSTONE_COLUMN} IS NOT TRUE
        """

    def _require_stored_columns(self, rows: DataFrame) -> None:
        """Reject missing or retyped columns, since all loads are read with the latest schema."""
        if missing_columns := dict(
            sorted(self.version.columns.items() - set(rows.dtypes))
        ):
            raise TypeError(
                f"Rows for {self.name} must have the columns {_to_ddl(missing_columns)}"
            )

    def _is_fragmented(self) -> bool:
        folders = self.version.folders
        if len(folders) >= MAX_LOADS:
            return True
        # Computing sizes requires listing every folder, so only check periodically.
        if not folders or len(folders) % MIN_LOADS_TO_COMPACT:
            return False
        base_size, *incremental_sizes = map(self._size_of, folders)
        return sum(incremental_sizes) > base_size

    def _new_folder(self) -> str:
        max_load_id = max(map(_parse_load_id, self.version.folders), default=0)
        return f"load_id={max(max_load_id + 1, time.time_ns() // 1000)}"

    def _write(self, rows: DataFrame, *partition_by: str, dense: bool = False) -> str:
        folder = self._new_folder()
        writer = rows.write.options(**COMPACT_PARQUET_OPTIONS) if dense else rows.write
        writer.parquet(f"{self.path}/{folder}", partitionBy=list(partition_by) or None)
        self._own_folders.add(folder)
        return folder

    def _write_buckets(self, rows_with_slot: DataFrame, buckets: BucketLayout) -> str:
        folder = self._new_folder()
        buckets.write(rows_with_slot, f"{self.path}/{folder}", f"{self.name}__staged")
        self._own_folders.add(folder)
        return folder

    def _written_whole(
        self, rows: DataFrame, key: Sequence[str], hot: Collection[int] | None = None
    ) -> Version:
        if not key:
            return _full_load_version(rows, self._write(rows))
        buckets = BucketLayout.of(rows, key, hot)
        version = _full_load_version(
            rows, self._write_buckets(buckets.slotted(rows), buckets)
        )
        return replace(version, mode="merge", buckets=buckets)

    def _extended(self, mode: str, rows: DataFrame, folder: str) -> Version:
        folders = [*self.version.folders, folder]
        return replace(
            self.version, mode=mode, columns=_get_column_types(rows), folders=folders
        )

    def _commit(self, version: Version) -> None:
        def get_catalog_signature(version: Version) -> tuple:
            return version.mode, version.columns, version.buckets and version.folders[0]

        previous = self.version
        next_number = self.version.number + 1
        layout = (
            previous.layout
            if get_catalog_signature(version) == get_catalog_signature(previous)
            else next_number
        )
        self._record(replace(version, number=next_number, layout=layout))
        self._register(version.folders[-1:])
        self._after_change()

    def _record(self, version: Version) -> None:
        file_name = f"{version.number:010d}.json"
        self._files.create_text(f"{self.path}/_versions", file_name, version.to_json())
        self.version = version

    def _register(self, new_folders: Sequence[str]) -> None:
        """Sync the catalog entry: an unpartitioned table, a partitioned one, or a view over one."""
        spark, version = self.spark, self.version
        visible_columns = self._columns(hidden=False)
        comment = f"Layout {version.layout} of {self.path}"
        existing_comment = catalog.get_table_comment(spark, self.name)
        is_new_layout = existing_comment != comment
        if is_new_layout and (existing_comment is not None or version.buckets):
            catalog.drop_tables_and_views(spark, self.name, self._loads_name)

        if version.mode == "replace":
            location = f"{self.path}/{version.folders[0]}"
            if is_new_layout:
                catalog.create_table(
                    spark, self.name, _to_ddl(visible_columns), location, comment
                )
            else:
                catalog.set_table_location(spark, self.name, location)
            return

        name = self.name
        columns = visible_columns
        layout_clause = "PARTITIONED BY (load_id bigint)"
        if version.buckets:
            name = self._loads_name
            columns = {**version.columns, TOMBSTONE_COLUMN: "boolean", SLOT: "bigint"}
            layout_clause += (
                f" CLUSTERED BY ({SLOT}) INTO {version.buckets.count} BUCKETS"
            )
        if is_new_layout:
            catalog.create_table(
                spark, name, _to_ddl(columns), self.path, comment, layout_clause
            )
        folders = version.folders if is_new_layout else new_folders
        catalog.add_partitions(
            spark, name, {_get_load_partition(f): f"{self.path}/{f}" for f in folders}
        )
        if is_new_layout and version.buckets:
            catalog.create_view(
                spark, self.name, self._current_rows_sql(visible_columns), comment
            )


def row_counts(spark: SparkSession, tables: Sequence[StoredTable]) -> list[int]:
    """Return each table's ``row_count``, scanning only merged tables (they retain old rows)."""
    uncounted_tables = (
        table for table in tables if table.exists and table._counted[0] != table.version
    )
    unbucketed_tables = {
        table.name: table for table in uncounted_tables if not table.version.buckets
    }
    folders = {
        name: [f"{table.path}/{folder}" for folder in table.version.folders]
        for name, table in unbucketed_tables.items()
    }
    for name, count in footer_counts(spark, folders).items():
        unbucketed_tables[name]._counted = unbucketed_tables[name].version, count
    return run_in_parallel(spark, *(table.row_count for table in tables))


def _full_load_version(rows: DataFrame, folder: str, source: str = "") -> Version:
    columns = _get_column_types(rows)
    return Version(
        mode="replace", columns=columns, folders=[folder], origin=folder, source=source
    )


def _get_column_types(rows: DataFrame) -> dict[str, str]:
    return {
        name: data_type for name, data_type in rows.dtypes if name != TOMBSTONE_COLUMN
    }


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _get_load_partition(folder: str) -> str:
    """Return the leading ``load_id=<n>`` of ``folder``, which is also its SQL partition spec."""
    return folder.split("/")[0]


def _parse_load_id(folder: str) -> int:
    return int(_get_load_partition(folder).removeprefix("load_id="))
