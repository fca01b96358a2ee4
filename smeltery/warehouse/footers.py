"""Count the rows in Parquet directories using file footer metadata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.rows import with_source_labels, union_all

# Only the DataSource V2 Parquet reader supports aggregate pushdown.
_COUNT_PUSHDOWN = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def footer_counts(
    spark: SparkSession, table_paths: Mapping[str, Sequence[str]]
) -> dict[str, int]:
    """Return each table's row count, using a single query that reads only Parquet footers."""
    if not table_paths:
        return {}
    # Clone the session because other threads may be using it. Unlike a new session, a clone
    # inherits the runtime config, which may include storage credentials.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in _COUNT_PUSHDOWN.items():
        cloned_session.conf.set(name, value)

    def count_rows(table: str) -> DataFrame:
        # No columns are read, so a placeholder schema is enough to skip schema inference.
        df = cloned_session.read.schema("unread int").parquet(*table_paths[table])
        return with_source_labels(df.agg(F.count("*").alias("row_count")), table=table)

    # Spark sums the per-file counts, which yields null when there are no files.
    return {
        table: count or 0
        for table, count in union_all(map(count_rows, table_paths)).collect()
    }
