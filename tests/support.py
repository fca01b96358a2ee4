"""Shared test helpers."""

from __future__ import annotations

import inspect
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from smeltery.jobs.specifications import load_specification
from smeltery.sources.extracts import LINE_ARCHIVE
from smeltery.sources.feeds import CUSTOMERS, FEEDS, Feed
from smeltery.warehouse import Warehouse

CONCURRENT_JOBS = 6

SOURCE_TABLES = [
    *(feed.name for feed in FEEDS),
    *(feed.delta for feed in FEEDS if feed.delta),
    LINE_ARCHIVE,
]


def generated_source_dir(scale: str) -> str:
    """Return the directory of generated source tables for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def query_duckdb(source_dir: str, query: str) -> pa.Table:
    """Run ``query`` in DuckDB against the tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            path = Path(source_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def layer_row_counts(source_dir: str, *, landed: bool) -> dict[str, dict[str, int]]:
    """Return the expected row counts by layer and table after a load.

    Counts come from the archived files if ``landed`` is true, otherwise from the extracts.
    """

    def query_count(feed: Feed, aggregate: str) -> int:
        relation = feed.name
        if landed:
            relation = f"(FROM ({load_specification('load_bronze')}) WHERE feed = '{feed.name}')"
        return collect_tuples(
            query_duckdb(source_dir, f"SELECT {aggregate} FROM {relation}")
        )[0][0]

    bronze_counts = {feed.name: query_count(feed, "count(*)") for feed in FEEDS}
    customer_count = query_count(
        CUSTOMERS, f"count(DISTINCT {parse_id_sql('field_1' if landed else 'cst_id')})"
    )
    return {
        "bronze": bronze_counts,
        "silver": {**bronze_counts, CUSTOMERS.name: customer_count},
    }


def parse_id_sql(column: str) -> str:
    """Return a DuckDB expression that parses a string column as an ID, or null if invalid."""
    return f"TRY_CAST(regexp_extract({column}, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)"


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect ``result`` as a list of tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that the rows match, ignoring order but counting duplicates.

    Floats are compared to 12 significant digits.
    """
    expected_rows = (
        collect_tuples(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else expected
    )
    actual_rows = _to_multiset(collect_tuples(actual))
    expected_rows = _to_multiset(expected_rows)
    unexpected = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_sql(df: DataFrame, source_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = query_duckdb(source_dir, query)
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"The columns are {actual_schema}, not {expected_schema}"
    assert_same_rows(actual, expected)


def assert_balanced(df: DataFrame, max_fraction: float) -> None:
    """Assert that no output partition holds more than ``max_fraction`` of the rows."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= max_fraction * sum(
        partition_sizes
    ), f"Tasks produced {sorted(partition_sizes)} rows"


def with_failing_partition(df: DataFrame) -> DataFrame:
    """Append a partition to ``df`` whose task fails while the other tasks write their files."""
    error_exprs = (
        f"CAST(raise_error('made-up fault') AS {data_type})"
        for _, data_type in df.dtypes
    )
    return df.union(df.sparkSession.range(1, numPartitions=1).selectExpr(*error_exprs))


def with_task_failures(df):
    """Return the same rows, but fail each task's first attempt after it emits all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    return df.mapInArrow(fail_first_attempt, df.schema)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse as a new application would: same directory, no catalog entries."""
    return Warehouse(warehouse.spark, warehouse.root, f"later_{uuid.uuid4().hex[:8]}_")


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def worked_ahead(request, work: Callable) -> Iterator[dict[tuple, Future]]:
    """Submit ``work`` with the parameters of each selected test that uses the requesting fixture.

    Yields futures keyed by argument tuple. Calls run concurrently because small jobs spend most
    of their time in query planning.
    """
    param_names = inspect.signature(work).parameters
    param_sets = [
        tuple(item.callspec.params[name] for name in param_names)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {args: pool.submit(work, *args) for args in param_sets}
    pool.shutdown(cancel_futures=True)


def _to_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )
