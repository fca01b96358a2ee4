"""Evaluate models against simple baselines on holdout data and check for data leakage."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when, xxhash64

from smeltery.jobs import models as jobs
from smeltery.jobs.specifications import load_specification
from smeltery.models import customers, forecast, products
from smeltery.models.periods import DEFAULT_HOLDOUT, Holdout
from smeltery.operators.rows import repeat_rows
from smeltery.plans.silver import DEFAULT_AS_OF, cleanse
from smeltery.session import create_small_dataframe
from smeltery.sources.extracts import read_extracts
from smeltery.sources.feeds import SALES
from tests.support import assert_same_rows, generated_source_dir, query_duckdb

CUTOFF = pd.Timestamp(DEFAULT_HOLDOUT.cutoff)
LAST_DAY = pd.Timestamp(DEFAULT_HOLDOUT.last_day)


@pytest.fixture(scope="module")
def source():
    return generated_source_dir("sf0.01")


@pytest.fixture(scope="module")
def sales(source):
    return query_duckdb(source, load_specification("sales_flat_table")).to_pandas(
        date_as_object=False
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_holdout_date_boundaries():
    holdout = Holdout(date(2023, 12, 1), months=3)
    assert (holdout.cutoff, holdout.last_day) == (date(2023, 11, 30), date(2024, 2, 29))
    assert holdout.shifted(-12) == Holdout(date(2022, 12, 1), months=3)
    with pytest.raises(ValueError):
        Holdout(date(2023, 12, 2), months=3)


def test_segments_converge_with_lower_inertia_than_spending_quartiles(
    spark, source, sales
):
    result = (
        jobs.customer_segments(spark, source)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )

    as_of = pd.Timestamp(DEFAULT_AS_OF)
    by_customer = sales[sales.order_date <= as_of].groupby("customer_id")
    assert (
        result.recency_days.tolist()
        == (as_of - by_customer.order_date.max()).dt.days.tolist()
    )
    assert result.order_count.tolist() == by_customer.order_number.nunique().tolist()
    assert result.sales_amount.tolist() == by_customer.sales_amount.sum().tolist()

    log_features = np.log1p(result.drop(columns="segment").clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std()
    centers = points.groupby(result.segment).mean()
    nearest = (
        ((points.to_numpy()[:, None] - centers.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    quartile = pd.qcut(result.sales_amount.rank(method="first"), 4, labels=False)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert centers.index.tolist() == [0, 1, 2, 3]
    assert (nearest == result.segment).mean() >= 0.95
    assert compute_inertia(result.segment) <= compute_inertia(quartile)


def test_repeat_purchase_beats_recency_and_constant_baselines(spark, source, sales):
    result = (
        jobs.repeat_purchase_model(spark, source).toPandas().sort_values("customer_id")
    )

    last_order = (
        sales[sales.order_date <= CUTOFF].groupby("customer_id").order_date.max()
    )
    holdout_buyers = sales[
        (sales.order_date > CUTOFF) & (sales.order_date <= LAST_DAY)
    ].customer_id
    assert result.recency_days.tolist() == (CUTOFF - last_order).dt.days.tolist()
    assert (
        result.ordered_again.tolist() == last_order.index.isin(holdout_buyers).tolist()
    )

    labels = result.ordered_again
    assert result.probability.between(0, 1).all()
    recency_auc = area_under_roc(-result.recency_days, labels)
    assert area_under_roc(result.probability, labels) > recency_auc
    assert ((result.probability - labels) ** 2).mean() < labels.var(ddof=0)


@pytest.mark.parametrize("day", ["20231124", "20240315"])
def test_repeat_purchase_is_robust_to_single_day_spike(spark, source, day):
    bronze = read_extracts(spark, source)
    skewed_date = when(xxhash64("*") % 3 == 0, day).otherwise(col("sls_order_dt"))
    silver = cleanse(
        bronze.replacing(SALES, bronze[SALES].withColumn("sls_order_dt", skewed_date))
    )
    result = customers.repeat_purchase(silver, DEFAULT_HOLDOUT).toPandas()

    labels = result.ordered_again
    recency_auc = area_under_roc(-result.recency_days, labels)
    assert area_under_roc(result.probability, labels) >= recency_auc - 0.03
    assert ((result.probability - labels) ** 2).mean() <= labels.var(ddof=0)


def test_forecast_beats_prior_year_baseline(spark, source, sales):
    result = jobs.category_sales_forecast(spark, source).toPandas()

    monthly = sales.groupby(
        ["category", sales.order_date.dt.to_period("M")]
    ).sales_amount.sum()
    assert len(result) == sales.category.nunique() * DEFAULT_HOLDOUT.months
    for row in result.itertuples():
        month = pd.Period(row.order_month, "M")
        assert row.actual_amount == monthly[row.category, month]
        assert row.prior_year_amount == monthly[row.category, month - 12]
    error = (result.forecast_amount - result.actual_amount).abs().sum()
    assert error < (result.prior_year_amount - result.actual_amount).abs().sum()


@pytest.mark.parametrize("month", ["202209", "202403"])
def test_forecast_is_robust_to_one_month_of_duplicate_lines(spark, source, month):
    bronze = read_extracts(spark, source)
    repeat_count = when(col("sls_order_dt").startswith(month), 20).otherwise(1)
    duplicated_df = repeat_rows(bronze[SALES], repeat_count, ["sls_ord_num"]).drop(
        "copy_no"
    )
    silver = cleanse(bronze.replacing(SALES, duplicated_df))
    result = forecast.category_forecast(silver, DEFAULT_HOLDOUT).toPandas()

    error = (result.forecast_amount - result.actual_amount).abs().sum()
    assert error < (result.prior_year_amount - result.actual_amount).abs().sum()


def test_product_line_imputation_is_comparable_to_first_word_baseline(spark, source):
    result = jobs.product_line_imputation(spark, source).toPandas()

    dimension = query_duckdb(source, load_specification("dim_products")).to_pandas()
    dimension["word"] = dimension.product_name.str.lower().str.split().str[0]
    labeled = dimension[dimension.product_line != "n/a"]
    train = labeled[labeled.product_key % 5 != 0]
    test = labeled[labeled.product_key % 5 == 0]
    mode_by_word = train.groupby("word").product_line.agg(lambda lines: lines.mode()[0])
    baseline = (
        test.word.map(mode_by_word).fillna(train.product_line.mode()[0])
        == test.product_line
    )

    test_result = result[result.split == "test"]
    assert set(test_result.product_key) == set(test.product_key)
    assert len(result) == len(dimension) - len(train)
    assert result.predicted_line.isin(train.product_line).all()
    assert (
        test_result.predicted_line == test_result.product_line
    ).mean() >= baseline.mean() - 0.03


def test_recommendations_beat_popularity_baseline(spark, source, sales):
    result = jobs.product_recommendations(spark, source).toPandas()

    def to_pairs(df):
        return set(
            df[["customer_id", "product_number"]].dropna().itertuples(False, None)
        )

    history = to_pairs(sales[sales.order_date <= CUTOFF])
    holdout_pairs = to_pairs(
        sales[(sales.order_date > CUTOFF) & (sales.order_date <= LAST_DAY)]
    )
    buyer_counts = Counter(product for _, product in history)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer in {customer for customer, _ in history}
        for product in [
            item for item in best_sellers if (customer, item) not in history
        ][:5]
    }

    assert len(to_pairs(result)) == len(result) == len(baseline)
    assert not to_pairs(result) & history
    assert to_pairs(result[result.bought_later]) == to_pairs(result) & holdout_pairs
    assert result.bought_later.sum() > len(baseline & holdout_pairs)


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(3)
    category = {f"P{i:02d}": rng.choice(["a", "b", "", None]) for i in range(30)}
    history = {
        (buyer, rng.choice(list(category))) for buyer in rng.choices(range(25), k=150)
    }
    history |= {(98, product) for product in category}
    history |= {(99, product) for product in list(category)[2:]}
    buyer_counts = Counter(product for _, product in history)
    category_totals = Counter(category[product] for _, product in history)
    purchases = Counter((customer, category[product]) for customer, product in history)

    def get_top_products(customer):
        def score(product):
            affinity = (
                purchases[customer, category[product]]
                / category_totals[category[product]]
            )
            return (
                affinity + products.POPULARITY_WEIGHT / len(history)
            ) * buyer_counts[product]

        candidates = (
            product for product in category if (customer, product) not in history
        )
        return sorted(candidates, key=lambda product: (-score(product), product))[:5]

    rows = [(customer, product, category[product]) for customer, product in history]
    df = create_small_dataframe(
        spark, rows, "customer_id bigint, product_number string, category string"
    )
    expected = [
        (customer, rank, product)
        for customer in {customer for customer, _ in history}
        for rank, product in enumerate(get_top_products(customer), start=1)
    ]
    assert_same_rows(products.recommend(df, 5), expected)


@pytest.mark.parametrize(
    ("model", "truth"),
    [
        (customers.repeat_purchase, "ordered_again"),
        (forecast.category_forecast, "actual_amount"),
        (products.tested_recommendations, "bought_later"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(spark, source, model, truth):
    silver = cleanse(read_extracts(spark, source))
    train_df = silver[SALES].where(f"sls_order_dt <= DATE '{DEFAULT_HOLDOUT.cutoff}'")
    assert_same_rows(
        model(silver, DEFAULT_HOLDOUT).drop(truth),
        model(silver.replacing(SALES, train_df), DEFAULT_HOLDOUT).drop(truth),
    )


@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (jobs.customer_segments, "segment"),
        (jobs.repeat_purchase_model, "probability"),
        (jobs.category_sales_forecast, "forecast_amount"),
        (jobs.product_line_imputation, "predicted_line"),
        (jobs.product_recommendations, "product_number"),
    ],
)
def test_models_handle_edge_cases_and_empty_tables(
    spark, awkward, empty, job, prediction
):
    predictions = job(spark, awkward).toPandas()[prediction]
    assert len(predictions) > 0 and predictions.notna().all()
    assert job(spark, empty).isEmpty()


def test_holdout_product_lines_are_excluded_from_training(spark):
    rows = [
        (key, f"P{key}", "Tent", "AA_BB", "Road" if key % 5 else "Touring")
        for key in range(1, 11)
    ]
    schema = (
        "product_key bigint, product_number string, product_name string, category_id string, "
        "product_line string"
    )
    products_df = create_small_dataframe(
        spark, [*rows, (11, None, None, None, "n/a")], schema
    )
    imputed_df = products.impute_product_lines(products_df).select(
        "product_key", "predicted_line"
    )
    assert_same_rows(imputed_df, [(5, "Road"), (10, "Road"), (11, "Road")])

    untrained_df = products.impute_product_lines(
        products_df.where("product_line != 'Road'")
    )
    assert_same_rows(untrained_df.select("predicted_line"), [(None,)] * 3)
