"""Spark bucketing for merge target tables, so that a merge shuffles only the incoming batch.

Rows are bucketed by a hidden ``_slot`` column, a salted hash of the key, rather than by the key
itself. Otherwise Spark would not use the buckets for a null-safe join, and a hot key would skew a
single bucket. Hot keys are salted across several slots per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from smeltery.operators.skew import hot_keys, max_input_bytes, is_hot
from smeltery.session import shuffle_partitions
from smeltery.warehouse import catalog

SLOT = "_slot"

# Target size as compressed Parquet. One task holds a whole bucket, about 10x larger in memory.
BUCKET_BYTES = 2**25
_SLOTS_PER_BUCKET = 4

# The default of spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketLayout:
    """A table's bucketing spec: ``count`` buckets by ``key``, and the hashes of its ``hot`` keys."""

    key: list[str]
    count: int
    hot: list[int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        hot_hashes: Collection[int] | None = None,
    ) -> BucketLayout:
        """Choose a layout for ``df``. Scans the key columns unless ``hot_hashes`` is given."""
        spark = df.sparkSession
        num_partitions = shuffle_partitions(spark)
        min_buckets = math.ceil(max_input_bytes(df) / BUCKET_BYTES)
        if min_buckets > MAX_BUCKETS:
            # Spark also reports a huge size estimate when a table's size is unknown.
            min_buckets = min(num_partitions, MAX_BUCKETS)
        num_buckets = max(
            min_buckets, min(num_partitions, 2 * spark.sparkContext.defaultParallelism)
        )
        return cls(
            list(key),
            num_buckets,
            hot_keys(df, *key) if hot_hashes is None else list(hot_hashes),
        )

    def slotted(self, df: DataFrame) -> DataFrame:
        """Add the slot column, assigning each row to one of its key's salted slots."""
        salt = pmod(F.hash("*", spark_partition_id()), self._slots())
        return df.withColumn(SLOT, xxhash64(*self.key, salt))

    def in_every_slot(self, keys_df: DataFrame) -> DataFrame:
        """Replicate each key across all of its slots."""
        salted_df = keys_df.withColumn(
            SLOT, explode(sequence(lit(0), self._slots() - 1))
        )
        return salted_df.withColumn(SLOT, xxhash64(*self.key, SLOT))

    def is_hot(self) -> Column:
        """Return a predicate matching hot keys, which are salted across multiple slots."""
        return is_hot(self.key, self.hot)

    def same_key(self, left_alias: str, right_alias: str) -> str:
        """Build the null-safe SQL join condition for two aliased tables.

        The key comparison is written so that Spark does not extract additional equi-join keys from
        it, which would force a shuffle of both sides.
        """
        keys = (
            ", ".join(f"{alias}.{name}" for name in self.key)
            for alias in (left_alias, right_alias)
        )
        keys_match = "array_contains(array(struct({})), struct({}))".format(*keys)
        return f"{left_alias}.{SLOT} = {right_alias}.{SLOT} AND {keys_match}"

    def write(self, slotted_df: DataFrame, path: str, temp_table_name: str) -> None:
        """Write one file per bucket via a temporary table, as ``bucketBy`` needs ``saveAsTable``."""
        spark = slotted_df.sparkSession
        catalog.drop_tables_and_views(spark, temp_table_name)
        writer = slotted_df.repartition(self.count, SLOT).write.bucketBy(
            self.count, SLOT
        )
        writer.saveAsTable(temp_table_name, format="parquet", path=path)
        catalog.drop_tables_and_views(spark, temp_table_name)

    def _slots(self) -> Column:
        return when(self.is_hot(), _SLOTS_PER_BUCKET * self.count).otherwise(1)
