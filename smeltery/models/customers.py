"""Customer segmentation and repeat-purchase prediction."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    datediff,
    expr,
    greatest,
    lit,
    log1p,
    when,
)

from smeltery.functions import total
from smeltery.models.periods import Holdout
from smeltery.operators.skew import estimate_task_count
from smeltery.plans.lines import (
    count_customer_copies,
    distinct_non_null,
    lines_with_products,
    filter_known_customers,
    sales_lines,
)
from smeltery.sources.feeds import SALES, Layer
from smeltery.sources.scratch import materialize

# A day with more than this multiple of the typical buyer count is treated as a one-off event.
EVENT_FACTOR = 8


def segment_customers(silver: Layer, as_of: date, num_segments: int = 4) -> DataFrame:
    """Cluster buyers with k-means on standardized log recency, frequency and monetary (RFM) features."""
    rfm = materialize(
        lines_with_products(silver)
        .filter(col("order_date") <= as_of)
        .groupBy(col("sls_cust_id").alias("customer_id"))
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count_distinct("order_number").alias("order_count"),
            total("sales_amount").alias("amount"),
        )
        .join(count_customer_copies(silver), "customer_id")
        .selectExpr(
            "customer_id",
            "recency_days",
            "order_count",
            "amount * copies AS sales_amount",
        )
    )
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(0))
    features = rfm.withColumn(
        "logs", _log_feature_vector("recency_days", "order_count", "sales_amount")
    )
    stages = [
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", maxIter=100, tol=0.01, seed=1),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .drop("logs", "features")
    )


def repeat_purchase(silver: Layer, holdout: Holdout) -> DataFrame:
    """Return each existing buyer's probability of ordering in ``holdout``, and the actual outcome.

    A logistic regression is trained on overlapping periods before the holdout, using features as of
    the start of each period to predict an order within it. Using several periods reduces seasonal bias.

    Promotions and bulk bookings make many customers look recently active but carry little signal, so
    these event days are excluded from both features and labels. Customers who have ordered only on
    event days are assigned the base rate.
    """
    step = max(holdout.months // 2, 1)
    month_offsets = range(holdout.months, 2 * holdout.months + 1, step)
    training_periods = [holdout.shifted(-offset) for offset in month_offsets]
    order_days = _get_order_days(silver, holdout.cutoff)
    by_customer = order_days.repartition(
        estimate_task_count(silver[SALES]), "customer_id"
    )
    features = materialize(
        _build_purchase_features(by_customer, [holdout, *training_periods])
    ).withColumn(
        "features",
        _log_feature_vector(
            "idle_days", "tenure_days", "order_days", "recent_order_days"
        ),
    )
    history = features.filter(col("cutoff") < holdout.cutoff).filter("order_days > 0")
    training = history.selectExpr("features", "double(ordered_again) AS label")
    scored = features.filter(col("cutoff") == holdout.cutoff)

    (base_rate,) = training.selectExpr("avg(label)").first()
    if base_rate in (None, 0, 1):
        # Training a classifier requires examples of both classes.
        probability = lit(0.5 if base_rate is None else base_rate)
    else:
        scored = (
            LogisticRegression(regParam=1e-3, tol=1e-4).fit(training).transform(scored)
        )
        predicted = vector_to_array(col("probability"))[1]
        probability = F.round(
            when(col("order_days") > 0, predicted).otherwise(base_rate), 6
        )
    return scored.select(
        "customer_id", "recency_days", "ordered_again", probability.alias("probability")
    )


def _get_order_days(silver: Layer, cutoff: date) -> DataFrame:
    """Return distinct order dates per known customer, with ``is_event`` set on spikes up to ``cutoff``."""
    lines = sales_lines(silver).selectExpr("sls_cust_id AS customer_id", "order_date")
    order_days = materialize(filter_known_customers(distinct_non_null(lines), silver))
    # Safe to collect: there is at most one row per calendar day.
    by_day = order_days.filter(col("order_date") <= cutoff).groupBy("order_date")
    buyers_per_day = dict(by_day.count().collect())
    # Weight by buyer count so that mistyped dates with one buyer each do not distort the baseline.
    counts = [*buyers_per_day.values(), 1]
    baseline = np.quantile(counts, 0.25, weights=counts, method="inverted_cdf")
    event_days = [
        day for day, count in buyers_per_day.items() if count > EVENT_FACTOR * baseline
    ]
    return order_days.withColumn("is_event", col("order_date").isin(event_days))


def _build_purchase_features(
    order_days: DataFrame, periods: list[Holdout]
) -> DataFrame:
    """Build each existing buyer's features as of each period's cutoff, and the label for that period."""
    bounds = ", ".join(
        f"(DATE '{period.cutoff}', DATE '{period.last_day}')" for period in periods
    )
    in_period = "order_date > cutoff AND order_date <= last_day"
    return (
        order_days.selectExpr("*", f"inline(array({bounds})) AS (cutoff, last_day)")
        .selectExpr(
            "*",
            "IF(order_date <= cutoff, datediff(cutoff, order_date), NULL) AS days_ago",
        )
        .selectExpr("*", "IF(is_event, NULL, days_ago) AS habit_days_ago")
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min("days_ago").alias("recency_days"),
            F.min("habit_days_ago").alias("idle_days"),
            F.max("habit_days_ago").alias("tenure_days"),
            F.count("habit_days_ago").alias("order_days"),
            expr("count_if(habit_days_ago < 365) AS recent_order_days"),
            expr(f"bool_or({in_period} AND NOT is_event) AS ordered_again"),
        )
        .filter("recency_days IS NOT NULL")
    )


def _log_feature_vector(*columns: str) -> Column:
    return array_to_vector(
        array(*(log1p(greatest(column, lit(0))) for column in columns))
    )
