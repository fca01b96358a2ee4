"""Spark session defaults and utilities."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Performance and memory tuning only. These settings do not affect results.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:ReservedCodeCacheSize=512m",
)


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``overrides``."""
    options = {**DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("smeltery").config(map=options).getOrCreate()


def local_session(
    cores: int, memory: str = "4g", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with the given cores and driver memory."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
    }
    return build_session({**local_conf, **(overrides or {})})


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, using AQE's initial partition count if set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def started(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> Iterator[list[Future[Result]]]:
    """Run independent Spark actions concurrently, yield their futures, and wait for all on exit.

    If the ``with`` block raises, the Spark jobs of any unfinished actions are cancelled.
    """
    sc = spark.sparkContext
    job_tag = f"smeltery-{uuid.uuid4().hex}"

    def run_with_tag(action: Callable[[], Result]) -> Result:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), action)
            for action in actions
        ]
        try:
            yield futures
        except BaseException:
            # Cancel repeatedly: an action that is between jobs would miss a single cancellation.
            while wait(futures, timeout=0.1).not_done:
                sc.cancelJobsWithTag(job_tag)
            raise


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with started(spark, actions) as futures:
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
