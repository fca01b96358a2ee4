"""Helpers for running NumPy code on a DataFrame's Arrow batches and passing columns through."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.llm.arrays import lengths_to_offsets
from smeltery.sources.scratch import ship_package

Batches = Iterator[pa.RecordBatch]

# Maps column names to arrays or lists of equal length.
Columns = Mapping[str, Any]

# Intermediate arrays use roughly 20 times the memory of the input text.
BATCH_BYTES = 2**21

# Per-row overhead added to the text size, so batches of empty texts are also bounded.
_ROW_BYTES = 32

# By default an executor sends Python up to 64 MB per batch and keeps several off-heap buffers of
# that size per task.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2**20


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Batches], Iterable[Columns]],
    schema: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``partition_fn`` to the Arrow batches of each partition.

    The function must yield ``passthrough_cols`` and the columns in ``schema``. If the session has
    no explicit byte limit for Arrow batches, a small one is set on it.
    """
    spark = df.sparkSession
    ship_package(spark.sparkContext)
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    output_schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in partition_fn(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
        # Python workers are reused, so their allocators would retain peak memory across tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, output_schema)


def rebatch_by_text_size(batches: Batches, batch_bytes: int = BATCH_BYTES) -> Batches:
    """Split and merge batches so each holds ``batch_bytes`` of ``text``, to within one row."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            row_sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
            )
            offsets = bytes_seen + lengths_to_offsets(row_sizes)
            batch_ids = offsets[:-1] // batch_bytes
            bytes_seen = offsets[-1]
            slice_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
            for start, end in pairwise([*slice_starts, len(batch)]):
                yield batch_ids[start], batch.slice(start, end - start)

    for _, slices in groupby(iter_slices(), key=lambda item: item[0]):
        yield pa.concat_batches([batch for _, batch in slices])


def map_text_column(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``schema``, computed by ``batch_fn``."""
    passthrough_cols = [name for name in df.columns if name != "text"]

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            yield {
                **{name: batch[name] for name in passthrough_cols},
                **batch_fn(batch),
            }

    return map_batches(df, process_partition, schema, passthrough_cols)


def pack_passthrough_columns(keep: Sequence[str]) -> Column:
    """Pack ``keep`` into a ``carried`` struct to avoid collisions with intermediate columns."""
    quoted_names = ("`{}`".format(name.replace("`", "``")) for name in keep)
    return struct(*quoted_names).alias("carried")


def unpack_passthrough_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the columns packed by :func:`pack_passthrough_columns`, followed by ``result_cols``.

    Result columns replace passthrough columns of the same name.
    """
    passthrough_cols = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("carried").getField(name).alias(name) for name in passthrough_cols),
        *result_cols,
    )


def unique_row_id() -> Column:
    """Return a ``row_no`` that distinguishes duplicate rows. It is stable only once materialized."""
    return monotonically_increasing_id().alias("row_no")
