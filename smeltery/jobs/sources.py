"""Input sources for checks, reports and models: a directory of extracts or a stored warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from smeltery.plans.gold import StarSchema, star_schema
from smeltery.plans.silver import DEFAULT_AS_OF
from smeltery.quality.checks import Layers
from smeltery.sources.extracts import read_extracts
from smeltery.sources.feeds import Layer
from smeltery.warehouse import Warehouse, publishing

Source = str | Warehouse


def get_layers(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> Layers:
    """Read the bronze and silver layers from the warehouse, or derive them from the extracts."""
    if isinstance(source, Warehouse):
        return Layers(source.bronze(), source.silver(), as_of)
    return Layers.of(read_extracts(spark, source), as_of)


def get_bronze_layer(spark: SparkSession, source: Source) -> Layer:
    """Return the bronze layer from :func:`get_layers`."""
    return get_layers(spark, source).bronze


def get_silver_layer(spark: SparkSession, source: Source) -> Layer:
    """Return the silver layer from :func:`get_layers`."""
    return get_layers(spark, source).silver


def get_star_schema(spark: SparkSession, source: Source) -> StarSchema:
    """Read the warehouse's published star schema, or build one from the extracts."""
    if isinstance(source, Warehouse):
        publishing.attach(source)
        return publishing.read_published_star(source)
    return star_schema(get_silver_layer(spark, source))
