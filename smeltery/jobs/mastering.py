"""Entity resolution jobs that identify accounts belonging to the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.jobs.sources import Source, get_bronze_layer, get_layers, get_silver_layer
from smeltery.mastering import customers
from smeltery.sources.feeds import CUSTOMERS


def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared customer numbers."""
    return customers.build_identity_clusters(get_bronze_layer(spark, source)[CUSTOMERS])


def customer_duplicate_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of likely duplicate accounts using fuzzy name matching."""
    return customers.find_duplicate_candidates(get_silver_layer(spark, source))


def customer_golden_record(spark: SparkSession, source: Source) -> DataFrame:
    """Build one golden record per resolved customer with each attribute's best available value."""
    layers = get_layers(spark, source)
    return customers.build_golden_records(layers.bronze[CUSTOMERS], layers.silver)
