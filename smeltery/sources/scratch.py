"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import io
import itertools
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from smeltery.session import run_in_parallel, settings
from smeltery.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, shuffle files remain on disk until the driver JVM runs garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# By default, Parquet checks page size only after 100 rows, too late for multi-megabyte rows.
_WRITER_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(2**25),
}

# Writer options for sales lines. Avoid them for tables that may be broadcast: Spark estimates table
# size from file size, and would badly underestimate a highly compressed table.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Computes a DataFrame once and returns a DataFrame backed by the stored result.
Materializer = Callable[[DataFrame], DataFrame]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_application_folder(_get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read the result back.

    This truncates the lineage like a checkpoint, and also gives downstream queries column pruning
    and accurate size statistics for choosing a join strategy.
    """
    return _write_and_read_back(
        rows, scratch_path(rows.sparkSession, "rows"), partition_by
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    return run_in_parallel(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on exit, so streaming jobs do not accumulate them.

    The result is bound to ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    app_dir = _get_application_folder(_get_shared_folder(spark))
    with HadoopFileSystem(spark, app_dir).temporary_folder(app_dir) as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for a multi-step job and delete its intermediate tables on exit.

    Within the context, each step's shuffle files are removed as soon as the step completes.
    """
    app_dir = _get_application_folder(_get_shared_folder(spark))
    step_ids = itertools.count()
    with HadoopFileSystem(spark, app_dir).temporary_folder(
        app_dir
    ) as temp_dir, settings(spark, SHUFFLE_CLEANUP_CONF):
        yield lambda rows: _write_and_read_back(
            rows, f"{temp_dir}/step-{next(step_ids)}"
        )


@cache
def ship_package(context: SparkContext) -> None:
    """Distribute this package so that Python workers can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The package was imported from an archive, as distributed by ``spark-submit --py-files``.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    spark = SparkSession.active()
    zip_dir = scratch_path(spark, "code")
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex[:12]}.zip"
    HadoopFileSystem(spark, zip_dir).create(zip_dir, zip_name, buffer.getvalue())
    context.addPyFile(f"{zip_dir}/{zip_name}")


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.options(**_WRITER_OPTIONS).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    shared_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        # In local mode all tasks run in one process, so they share its temp directory.
        return tempfile.gettempdir()
    raise ValueError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


@cache
def _get_application_folder(shared_folder: str) -> str:
    return HadoopFileSystem(
        SparkSession.active(), shared_folder
    ).make_application_folder(shared_folder)
