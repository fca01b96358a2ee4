"""Warehouse layout: a root directory on shared storage and one catalog namespace per layer."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from smeltery.operators.rows import with_source_labels, union_all
from smeltery.plans.gold import customer_dimension, product_dimension
from smeltery.plans.silver import stored_schema
from smeltery.session import run_in_parallel
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    EXTRAS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    Layer,
)
from smeltery.sources.files import HadoopFileSystem
from smeltery.sources.scratch import scratch_path
from smeltery.warehouse.catalog import drop_tables_and_views
from smeltery.warehouse.tables import Commit, StoredTable

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

# Run logs, quarantine tables and quality check results. This namespace is created on first use.
AUDIT = "audit"

_ALL_LAYERS = (BRONZE, SILVER, GOLD, AUDIT)

# The builder function and upstream silver tables for each dimension.
DIMENSIONS = {
    "dim_customers": (customer_dimension, (CUSTOMERS, EXTRAS, LOCATIONS)),
    "dim_products": (product_dimension, (PRODUCTS, CATEGORIES)),
}
_MASTER_TABLES = {
    (SILVER, feed.name) for _, feeds in DIMENSIONS.values() for feed in feeds
}


class Warehouse:
    """A warehouse stored under ``root``, with namespaces such as ``<prefix>silver``.

    The directory is the source of truth, so the warehouse persists across sessions without a
    metastore: opening a table registers it in the session catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"[a-z0-9_]*", prefix) or re.search(r"['\\*?{\[]", root):
            raise ValueError(
                f"Cannot use {prefix!r} and {root!r} in catalog statements and globs"
            )
        self.spark, self.prefix = spark, prefix
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._generation = max(
            map(int, self._files.names(f"{self.root}/generations")), default=0
        )
        self._tables: dict[tuple[str, str], StoredTable] = {}
        self._claimed: set[str] = set()
        self._opening = threading.Lock()
        self._is_changing_silver = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse in the shared scratch directory, for the lifetime of the application."""
        return cls(
            spark, scratch_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex[:8]}_"
        )

    @property
    def folder(self) -> str:
        """The current generation's directory. Each rebuild starts a new generation."""
        return f"{self.root}/generations/{self._generation}"

    def namespace(self, layer: str) -> str:
        """Get or create the layer's namespace. Raise if this warehouse does not own it."""
        name = f"{self.prefix}{layer}"
        location = f"{self.root}/namespaces/{layer}"
        if layer not in self._claimed:
            owner_comment = f"The {layer} layer of the warehouse in {self.root}"
            if not self.spark.catalog.databaseExists(name):
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {name} COMMENT '{owner_comment}' LOCATION '{location}'"
                )
            elif self.spark.catalog.getDatabase(name).description != owner_comment:
                raise ValueError(
                    f"The namespace {name} is in use elsewhere; choose a prefix"
                )
            self._claimed.add(layer)
        return name

    def table(self, layer: str, name: str) -> StoredTable:
        """Return a handle to a warehouse table, which may not exist yet."""
        with self._opening:
            if (layer, name) not in self._tables:
                full_name = f"{self.namespace(layer)}.{name}"
                path = f"{self.folder}/{layer}/{name}"
                callbacks = (
                    [self.renumber_dimensions]
                    if (layer, name) in _MASTER_TABLES
                    else []
                )
                self._tables[layer, name] = StoredTable(
                    self.spark, full_name, path, *callbacks
                )
            return self._tables[layer, name]

    def numbered(self, dimension: str) -> StoredTable:
        """Return the materialized table, with surrogate keys, that backs a dimension's gold view."""
        return self.table(SILVER, f"{dimension}__numbered")

    def stage_dimension(self, dimension: str) -> Commit:
        """Stage a dimension with new surrogate keys, unless it is already up to date with silver."""
        (build, feeds), table = DIMENSIONS[dimension], self.numbered(dimension)
        source_versions = " ".join(
            str(self.table(SILVER, feed.name).version.number) for feed in feeds
        )
        if table.version.source == source_versions:
            return lambda: None
        return table.stage(build(self.silver()), source_versions)

    def renumber_dimensions(self) -> None:
        """Refresh the published dimensions. Called whenever an upstream silver table changes."""
        if self._is_changing_silver:
            return
        published = (name for name in DIMENSIONS if self.numbered(name).exists)
        steps = (partial(self.stage_dimension, name) for name in published)
        for commit in run_in_parallel(self.spark, *steps):
            commit()

    @contextmanager
    def changing_silver(self) -> Iterator[None]:
        """Defer :meth:`renumber_dimensions` until the block exits, whether or not it raises."""
        was_changing, self._is_changing_silver = self._is_changing_silver, True
        try:
            yield
        finally:
            self._is_changing_silver = was_changing
            self.renumber_dimensions()

    def stored_tables(self) -> list[StoredTable]:
        """Open and return every warehouse table, which also registers each in the catalog."""
        return [
            self.table(layer, name)
            for layer in _ALL_LAYERS
            for name in self._files.names(f"{self.folder}/{layer}")
        ]

    def bronze(self) -> Layer:
        """Return the stored bronze tables, projected to their feed columns."""
        return Layer(
            lambda feed: self.table(BRONZE, feed.name).read().select(*feed.columns)
        )

    def silver(self) -> Layer:
        """Return the stored silver tables, projected to their feed columns."""
        return Layer(
            lambda feed: self.table(SILVER, feed.name)
            .read()
            .select(*feed.silver_columns)
        )

    def create(self) -> None:
        """Create the three layers and their twelve tables, skipping any that already exist."""
        self.namespace(GOLD)
        for feed in FEEDS:
            for layer, schema in (
                (BRONZE, feed.bronze_schema),
                (SILVER, stored_schema(feed)),
            ):
                table = self.table(layer, feed.name)
                if not table.exists:
                    table.declare(schema)

    def rebuild(self, *, confirm: bool = False) -> None:
        """Drop every table, view, log and streaming checkpoint, then recreate the layers.

        Dropping an existing warehouse requires ``confirm=True``. Its files remain on storage as a
        previous generation; see :meth:`unused_folders`.
        """
        if self._files.names(self.folder) and not confirm:
            raise PermissionError(
                f"Rebuilding drops the warehouse in {self.root}; confirm it"
            )
        catalog = self.spark.catalog
        existing_layers = [
            layer
            for layer in _ALL_LAYERS
            if catalog.databaseExists(self.prefix + layer)
        ]
        qualified_names = (
            f"{namespace}.`{name}`"
            for namespace in map(self.namespace, existing_layers)
            for name in self._names_in(namespace)
        )
        drop_tables_and_views(self.spark, *qualified_names)
        self._generation += 1
        self._tables.clear()
        self.create()

    def describe(self) -> DataFrame:
        """Return one row per catalog column in the three layers, with its table's row count."""

        def describe_table(layer: str, name: str) -> DataFrame:
            df = self.spark.table(f"{self.namespace(layer)}.{name}")
            columns_sql = ", ".join(
                f"('{column}', {position}, '{data_type}')"
                for position, (column, data_type) in enumerate(df.dtypes, start=1)
            )
            summary_df = df.agg(count("*").alias("row_count")).selectExpr(
                f"inline(array({columns_sql})) AS (column_name, position, data_type)",
                "row_count",
            )
            return with_source_labels(summary_df, layer=layer, table_name=name)

        return union_all(
            describe_table(layer, name)
            for layer in (BRONZE, SILVER, GOLD)
            for name in self._names_in(self.namespace(layer))
        )

    def unused_folders(self) -> list[str]:
        """List directories no longer referenced by any table, for a retention job to delete."""
        generations_dir = f"{self.root}/generations"
        generation_paths = [
            f"{generations_dir}/{name}" for name in self._files.names(generations_dir)
        ]
        superseded_paths = [
            path for table in self.stored_tables() for path in table.unused_folders()
        ]
        return [
            path for path in generation_paths if path != self.folder
        ] + superseded_paths

    def _names_in(self, namespace: str) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {namespace}").collect()
        return [table.tableName for table in tables if not table.isTemporary]
