"""Product line imputation and product recommendations."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bool_or, col, desc, get, lit

from smeltery.functions import NOT_AVAILABLE
from smeltery.models.periods import Holdout
from smeltery.operators.joins import lookup
from smeltery.operators.numbering import number_rows
from smeltery.operators.rows import repeat_rows, top_per_key, filter_without_pushdown
from smeltery.operators.skew import estimate_task_count
from smeltery.plans.gold import join_sales_to_dimensions, get_current_products
from smeltery.sources.feeds import CUSTOMERS, SALES, Layer
from smeltery.sources.scratch import materialize, materialize_all

# Hold out every fifth product with a known line to measure imputation accuracy.
TEST_EVERY = 5

# Global popularity has the same weight as this many of a customer's own purchases.
POPULARITY_WEIGHT = 5


def impute_product_lines(products: DataFrame) -> DataFrame:
    """Return a ``predicted_line`` for each product in the dimension whose line is unknown or held out.

    A sparse logistic regression predicts the line from the product name's tokens and the category.
    """
    tokens = "split(lower(trim(coalesce(product_name, ''))), ' +')"
    prefixed_terms = (
        f"array('first:' || {tokens}[0], concat_ws(':', 'category', category_id))"
    )
    dataset = products.selectExpr(
        "product_key",
        "product_number",
        "product_line",
        f"""CASE WHEN product_line = '{NOT_AVAILABLE}' THEN 'unknown'
                 WHEN product_key % {TEST_EVERY} = 0 THEN 'test'
                 ELSE 'training'
            END AS split""",
        f"array_union({tokens}, {prefixed_terms}) AS terms",
    )
    training = dataset.filter("split = 'training'")
    scoring = dataset.filter("split != 'training'")
    # Safe to collect: only a few distinct product lines remain after cleansing.
    classes = sorted(
        line for (line,) in training.select("product_line").distinct().collect()
    )
    class_array = lit(classes).cast("array<string>")
    if len(classes) > 1:
        stages = [
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=2**14, binary=True
            ),
            LogisticRegression(
                regParam=0.002, elasticNetParam=1, standardization=False, tol=1e-3
            ),
        ]
        label = array_position(class_array, col("product_line")) - 1
        scoring = (
            Pipeline(stages=stages)
            .fit(training.withColumn("label", label))
            .transform(scoring)
        )
    else:
        scoring = scoring.withColumn("prediction", lit(0))
    predicted_line = get(class_array, col("prediction").cast("int")).alias(
        "predicted_line"
    )
    return scoring.select(
        "product_key", "product_number", "product_line", "split", predicted_line
    )


def tested_recommendations(
    silver: Layer, holdout: Holdout, count: int = 5
) -> DataFrame:
    """Backtest :func:`recommend` on purchases before ``holdout``, flagging products bought during it."""
    keys = ["customer_id", "product_number"]
    sales = silver[SALES].select("sls_cust_id", "sls_prd_key", "sls_order_dt")
    num_partitions = estimate_task_count(sales)
    lines = join_sales_to_dimensions(
        filter_without_pushdown(sales, col("sls_order_dt") <= holdout.last_day),
        silver[CUSTOMERS].selectExpr("cst_id AS customer_id"),
        materialize(
            get_current_products(silver).select("product_number", "category").distinct()
        ),
    )
    purchases = materialize(
        lines.dropna(subset=keys)
        .repartition(num_partitions, *keys)
        .groupBy(*keys, "category")
        .agg(
            (F.min("sls_order_dt") <= holdout.cutoff).alias("earlier"),
            (F.max("sls_order_dt") > holdout.cutoff).alias("later"),
        )
    )
    actuals = (
        purchases.filter("later")
        .select(*keys, "later")
        .repartition(num_partitions, *keys)
        .distinct()
    )
    recommendations = recommend(purchases.filter("earlier"), count)
    return lookup(recommendations, actuals, keys, tasks=num_partitions).selectExpr(
        "customer_id",
        "recommendation_rank",
        "product_number",
        "later IS NOT NULL AS bought_later",
    )


def recommend(history: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products that each customer has not bought, ranked by score.

    ``history`` holds distinct rows of ``customer_id``, ``product_number`` and ``category``. A
    product's score is its share of its category's purchases times the customer's purchase count in
    that category, plus ``POPULARITY_WEIGHT`` times its share of all purchases.

    To avoid a customer-product cross join, products are ranked by popularity within groups (the
    ``shelf`` column): one per category and one global. If a customer has bought ``n`` products in a
    group, the best unpurchased ones are among its top ``count + n``, so scoring only those is exact.
    """
    group_expr = "explode(array('all', concat_ws(':', 'category', category))) AS shelf"
    num_partitions = estimate_task_count(history, growth=2)

    def count_per_group(key: str, output_col: str) -> DataFrame:
        exploded = history.repartition(num_partitions, key).selectExpr(key, group_expr)
        return exploded.groupBy("shelf", key).agg(F.count("*").alias(output_col))

    popularity = count_per_group("product_number", "buyers")
    rankings = number_rows(
        popularity, ["shelf", desc("buyers"), "product_number"], "place"
    )
    group_stats, customer_counts = materialize_all(
        rankings.groupBy("shelf").agg(
            F.min("place").alias("first_place"),
            F.count("*").alias("products"),
            F.sum("buyers").alias("purchases"),
        ),
        count_per_group("customer_id", "owned"),
    )
    popularity_weight = f"{POPULARITY_WEIGHT} / {history.count() or 1}"
    affinities = lookup(
        customer_counts, group_stats, ["shelf"], how="inner", hot_in=customer_counts
    ).selectExpr(
        "customer_id",
        "first_place",
        f"least(owned + {count}, products) AS depth",
        f"IF(shelf = 'all', 0, owned / purchases) + {popularity_weight} AS weight",
    )
    positions = repeat_rows(
        affinities, "depth", ["customer_id", "first_place"]
    ).selectExpr("customer_id", "weight", "first_place + copy_no - 1 AS place")
    joined = lookup(
        positions,
        rankings,
        ["place"],
        how="inner",
        hot_in=positions,
        tasks=num_partitions,
    )
    candidates = joined.selectExpr(
        "customer_id", "product_number", "weight * buyers AS score", "false AS bought"
    )
    purchased = history.selectExpr("customer_id", "product_number", "0D", "true")
    unpurchased = (
        candidates.union(purchased)
        .repartition(2 * num_partitions, "customer_id", "product_number")
        .groupBy("customer_id", "product_number")
        .agg(F.max("score").alias("score"), bool_or("bought").alias("bought"))
        .filter("NOT bought")
    )
    order_by = [desc("score"), "product_number"]
    top_products = top_per_key(
        unpurchased, ["customer_id"], order_by, count, "recommendation_rank"
    )
    return top_products.select("customer_id", "recommendation_rank", "product_number")
