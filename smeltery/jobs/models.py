"""Machine learning jobs built on the gold layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.jobs.sources import Source, get_silver_layer
from smeltery.models import customers, forecast, products
from smeltery.models.periods import DEFAULT_HOLDOUT, Holdout
from smeltery.plans.gold import product_dimension
from smeltery.plans.silver import DEFAULT_AS_OF


def customer_segments(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    return customers.segment_customers(get_silver_layer(spark, source), as_of)


def repeat_purchase_model(
    spark: SparkSession, source: Source, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the holdout period."""
    return customers.repeat_purchase(get_silver_layer(spark, source), holdout)


def category_sales_forecast(
    spark: SparkSession, source: Source, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Return forecast and actual sales per category for the holdout period."""
    return forecast.category_forecast(get_silver_layer(spark, source), holdout)


def product_line_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing product lines, and predict those of holdout products for evaluation."""
    return products.impute_product_lines(
        product_dimension(get_silver_layer(spark, source))
    )


def product_recommendations(
    spark: SparkSession, source: Source, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Recommend five new products per customer and flag those purchased in the holdout period."""
    return products.tested_recommendations(get_silver_layer(spark, source), holdout)
