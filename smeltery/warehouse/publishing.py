"""Publish the star schema to the gold layer, as either views or tables.

:func:`publish_views` creates views that reflect every silver load. :func:`release` writes tables
that change only when a new star schema passes its quality checks. Both use the same catalog names,
so each replaces the other.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from smeltery.plans.gold import FACT_COLUMNS, SURROGATE_KEYS, StarSchema
from smeltery.quality.suite import gold_checks
from smeltery.session import run_in_parallel
from smeltery.sources.feeds import SALES
from smeltery.sources.scratch import materialized
from smeltery.warehouse.catalog import to_sql_literal
from smeltery.warehouse.glossary import GLOSSARY
from smeltery.warehouse.layers import AUDIT, DIMENSIONS, GOLD, SILVER, Warehouse
from smeltery.warehouse.run_log import Run
from smeltery.warehouse.tables import Commit

GOLD_CHECKS = "gold_checks"

# Source tag recorded on gold table versions that passed the quality checks.
_RELEASE = "release"


class AlreadyReleased(RuntimeError):
    """Raised when a job needs gold to reflect the latest load, but gold is pinned to a release."""


def publish_views(run: Run) -> None:
    """Create or replace the three gold views over the stored silver layer.

    The fact view is computed on read. The dimensions are materialized, because assigning surrogate
    keys inside a view would require a single-partition sort on every read. They are refreshed
    whenever an upstream silver table changes, so publishing once is enough.
    """
    run.load(
        GOLD, [{name: partial(_stage_view, run.warehouse, name) for name in GLOSSARY}]
    )


def publish_and_check(run: Run) -> None:
    """Publish the gold views and record their quality check results. No-op if gold is a release."""
    warehouse = run.warehouse
    if is_released(warehouse):
        return
    publish_views(run)
    star = read_published_star(warehouse)
    with materialized(star.fact_sales.select(*SURROGATE_KEYS)) as keys_df:
        record_checks(
            warehouse, GOLD_CHECKS, gold_checks(replace(star, fact_sales=keys_df))
        )


def is_published(warehouse: Warehouse) -> bool:
    """Return whether the star schema is registered in the session catalog, as views or tables."""
    return not _missing_gold_tables(warehouse)


def has_views(warehouse: Warehouse) -> bool:
    """Return whether the star schema is published as views."""
    return any(warehouse.numbered(name).exists for name in DIMENSIONS)


def is_released(warehouse: Warehouse) -> bool:
    """Return whether gold holds the three tables of a :func:`release`, which loads never modify."""
    return all(
        warehouse.table(GOLD, name).version.source == _RELEASE for name in GLOSSARY
    )


def require_unreleased(warehouse: Warehouse) -> None:
    """Raise if gold is pinned to a release and so would not reflect a new load."""
    if is_released(warehouse):
        raise AlreadyReleased(
            f"Gold in {warehouse.root} changes only with the next release"
        )


def release(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Stage ``star``, validate it, and commit it to gold only if all checks pass.

    This is the write-audit-publish pattern. Check results are recorded and returned either way.
    """
    commit, staged_star = _stage_star(warehouse, star, _RELEASE)
    results_df = gold_checks(staged_star)
    record_checks(warehouse, GOLD_CHECKS, results_df)
    if results_df.first().released:
        commit()
    return results_df


def publish_star(warehouse: Warehouse, star: StarSchema) -> None:
    """Write ``star`` as gold tables without validation. The next full load replaces them with views."""
    commit, _ = _stage_star(warehouse, star)
    commit()


def publish_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the gold table ``name`` with ``df`` and return the stored rows.

    If the table replaces a published view, it keeps that name only until the next silver load.
    """
    table = warehouse.table(GOLD, name)
    table.replace(df)
    return table.read()


def publish_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], prefix: str
) -> dict[str, DataFrame]:
    """Publish related tables together, adding ``prefix`` to each name. See :func:`publish_table`."""
    commit, staged_tables = _stage_tables(warehouse, tables, prefix=prefix)
    commit()
    return staged_tables


def sort_by_order_date(sales_df: DataFrame) -> DataFrame:
    """Sort each partition by ``order_date`` before writing, to enable data skipping on that column.

    Partitioning by month would only help queries that filter on an extra partition column, and
    would need another shuffle to avoid small files.
    """
    return sales_df.sortWithinPartitions("order_date")


def record_checks(warehouse: Warehouse, name: str, results_df: DataFrame) -> None:
    """Append timestamped check results to the audit table ``name``."""
    warehouse.table(AUDIT, name).append(
        results_df.selectExpr("*", "now() AS checked_at")
    )


def read_published_star(warehouse: Warehouse) -> StarSchema:
    """Read the published star schema from the gold namespace."""
    gold = warehouse.namespace(GOLD)
    return StarSchema(
        **{name: warehouse.spark.table(f"{gold}.{name}") for name in GLOSSARY}
    )


def attach(warehouse: Warehouse) -> None:
    """Register any warehouse tables and views that are missing from the session catalog.

    Also refreshes dimensions that a killed job left out of date with silver.
    """
    warehouse.stored_tables()
    if has_views(warehouse):
        warehouse.renumber_dimensions()
        for name in _missing_gold_tables(warehouse):
            _create_view(warehouse, name)


def query_gold(warehouse: Warehouse, statement: str, **parameters: object) -> DataFrame:
    """Run SQL with gold as the current database, binding ``parameters`` to ``:name`` markers."""
    catalog = warehouse.spark.catalog
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(warehouse.namespace(GOLD))
    try:
        return warehouse.spark.sql(statement, args=parameters)
    finally:
        catalog.setCurrentDatabase(previous_database)


def _stage_tables(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    prefix: str = "",
    source: str = "",
) -> tuple[Commit, dict[str, DataFrame]]:
    """Stage gold tables in parallel, so that all are fully written before any is committed."""
    steps = (
        partial(warehouse.table(GOLD, prefix + name).stage_for_review, df, source)
        for name, df in tables.items()
    )
    commits, staged_dfs = zip(*run_in_parallel(warehouse.spark, *steps))

    def commit() -> None:
        for commit_table in commits:
            commit_table()

    return commit, dict(zip(tables, staged_dfs))


def _stage_star(
    warehouse: Warehouse, star: StarSchema, source: str = ""
) -> tuple[Commit, StarSchema]:
    star = replace(star, fact_sales=sort_by_order_date(star.fact_sales))
    commit_tables, staged_tables = _stage_tables(warehouse, vars(star), source=source)

    def commit() -> None:
        commit_tables()
        for name in DIMENSIONS:
            warehouse.numbered(name).drop()

    return commit, StarSchema(**staged_tables)


def _missing_gold_tables(warehouse: Warehouse) -> list[str]:
    gold = warehouse.namespace(GOLD)
    catalog = warehouse.spark.catalog
    return [name for name in GLOSSARY if not catalog.tableExists(f"{gold}.{name}")]


def _stage_view(warehouse: Warehouse, name: str) -> Commit:
    commit_dimension = warehouse.stage_dimension(name) if name in DIMENSIONS else None

    def commit() -> None:
        if commit_dimension:
            commit_dimension()
        warehouse.table(GOLD, name).drop()
        _create_view(warehouse, name)

    return commit


def _create_view(warehouse: Warehouse, name: str) -> None:
    gold = warehouse.namespace(GOLD)
    if name in DIMENSIONS:
        query = f"SELECT * FROM {warehouse.numbered(name).name}"
    else:
        # All three join inputs are plain scans, so AQE can split skewed partitions.
        query = f"""
            SELECT {", ".join(FACT_COLUMNS)}
            FROM {warehouse.table(SILVER, SALES.name).name}
            LEFT JOIN {gold}.dim_products ON sls_prd_key = product_number
            LEFT JOIN {gold}.dim_customers ON sls_cust_id = customer_id
        """
    columns_sql = ", ".join(
        f"{column} COMMENT {to_sql_literal(description)}"
        for column, description in GLOSSARY[name].items()
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {gold}.{name} ({columns_sql}) AS {query}"
    )
