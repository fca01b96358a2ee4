"""DDL helpers for the Spark catalog. Only views and external tables are created, so no statement
here can delete data files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def to_sql_literal(value: str) -> str:
    """Quote and escape ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_table_comment(spark: SparkSession, name: str) -> str | None:
    """Return the comment on the table or view ``name``, or None if no such table or view exists."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.catalog.getTable(name).description or ""


def create_table(
    spark: SparkSession,
    name: str,
    schema: str,
    location: str,
    comment: str,
    layout_clause: str = "",
) -> None:
    """Create an external Parquet table. ``layout_clause`` declares partitioning and bucketing."""
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet {layout_clause} "
        f"LOCATION '{location}' COMMENT '{comment}'"
    )


def create_view(spark: SparkSession, name: str, query: str, comment: str) -> None:
    """Create a view defined by ``query``."""
    spark.sql(f"CREATE VIEW {name} COMMENT '{comment}' AS {query}")


def set_table_location(spark: SparkSession, name: str, location: str) -> None:
    """Atomically point a table at a new location."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")


def add_partitions(
    spark: SparkSession, name: str, locations: Mapping[str, str]
) -> None:
    """Add any missing partitions to a table, given as ``{"column=value": location}``."""
    partitions = (
        f"PARTITION ({spec}) LOCATION '{location}'"
        for spec, location in locations.items()
    )
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")


def drop_tables_and_views(spark: SparkSession, *names: str) -> None:
    """Drop the given tables and views if they exist.

    If ``names`` includes a managed table, raise ``PermissionError`` and drop nothing. Managed
    tables are not owned by the warehouse, and dropping one would delete its data files.
    """
    catalog = spark.catalog
    table_types = {
        name: catalog.getTable(name).tableType
        for name in names
        if catalog.tableExists(name)
    }
    managed_tables = [
        name for name, table_type in table_types.items() if table_type == "MANAGED"
    ]
    if managed_tables:
        raise PermissionError(
            f"Move or drop these managed tables first: {', '.join(managed_tables)}"
        )
    for name, table_type in table_types.items():
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
