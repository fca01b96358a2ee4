"""A monthly sales forecast per product category."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    col,
    collect_list,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    year,
    zeroifnull,
)

from smeltery.functions import total
from smeltery.models.periods import Holdout
from smeltery.plans.lines import lines_with_attributes
from smeltery.sources.feeds import Layer
from smeltery.sources.scratch import materialize

HISTORY_START = date(2021, 1, 1)

# Number of values trimmed from each tail of a category's last twelve monthly shares.
TRIMMED_MONTHS = 2


def category_forecast(
    silver: Layer, holdout: Holdout, since: date = HISTORY_START
) -> DataFrame:
    """Forecast monthly sales per category over ``holdout``, alongside actual and prior-year sales.

    A single category is too noisy to estimate trend or seasonality, so both are fitted to total sales
    and the resulting curve is scaled to each category's last twelve months. Every step uses a median
    or a trimmed mean to stay robust to outliers, such as a month that was loaded twice.
    """
    train_months = (
        (holdout.first_day.year - since.year) * 12
        + holdout.first_day.month
        - since.month
    )
    if train_months < 12:
        raise ValueError("A seasonal forecast needs at least twelve months of history")
    month_no = (
        (year("order_date") - since.year) * 12 + F.month("order_date") - since.month
    )
    monthly_sales = materialize(
        lines_with_attributes(silver, product=["category"])
        .filter(
            isnotnull("category") & col("order_date").between(since, holdout.last_day)
        )
        .groupBy("category", month_no.alias("month_no"))
        .agg(total("sales_amount").alias("amount"))
    )
    totals = dict(
        monthly_sales.filter(f"month_no < {train_months}")
        .groupBy("month_no")
        .sum("amount")
        .collect()
    )
    history = np.array([totals.get(month, 0) for month in range(train_months)])
    curve = _forecast_seasonal_trend(history, holdout.months)

    categories = monthly_sales.groupBy("category").agg(
        F.min("month_no").alias("first_month"),
        map_from_entries(collect_list(struct("month_no", "amount"))).alias("amounts"),
    )
    forecast_totals = posexplode(lit(curve[train_months:].tolist())).alias(
        "ahead", "expected_total"
    )
    category_months = categories.filter(col("first_month") < train_months).select(
        "*", forecast_totals
    )
    month_offset = col("ahead")
    return category_months.select(
        "category",
        add_months(lit(holdout.first_day), month_offset).alias("order_month"),
        _monthly_amount(train_months + month_offset).alias("actual_amount"),
        _monthly_amount(train_months - 12 + month_offset).alias("prior_year_amount"),
        (_trimmed_mean_share(curve[:train_months]) * col("expected_total")).alias(
            "forecast_amount"
        ),
    )


def _monthly_amount(month_no: Column) -> Column:
    return zeroifnull(try_element_at("amounts", month_no))


def _trimmed_mean_share(curve: np.ndarray) -> Column:
    """Return the trimmed mean of a category's share of ``curve`` over the last twelve months."""
    shares = [
        zeroifnull(try_divide(_monthly_amount(lit(month_no)), lit(expected)))
        for month_no, expected in enumerate(curve[-12:].tolist(), start=len(curve) - 12)
    ]
    num_retained = 12 - 2 * TRIMMED_MONTHS
    trimmed_shares = F.slice(
        sort_array(array(*shares)), TRIMMED_MONTHS + 1, num_retained
    )
    share_sum = aggregate(trimmed_shares, lit(0.0), lambda acc, share: acc + share)
    return greatest(share_sum / num_retained, lit(0.0))


def _forecast_seasonal_trend(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Fit a linear trend with multiplicative monthly seasonality and extend it by ``horizon`` months."""
    observed = np.arange(len(totals))
    months = np.arange(len(totals) + horizon)
    slope = np.median(totals[12:] - totals[:-12]) / 12 if len(totals) > 12 else 0.0
    trend = (np.median(totals - slope * observed) + slope * months).clip(min=0)
    ratios = np.divide(
        totals, trend[observed], out=np.ones(len(totals)), where=trend[observed] > 0
    )
    seasonal_index = np.array(
        [np.median(ratios[month::12]) for month in range(12)]
    ).clip(min=0)
    return trend * seasonal_index[months % 12]
