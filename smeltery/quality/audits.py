"""Audits of how the cleansing rules and star schema joins affect row counts and sales amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    expr,
    isnull,
    lit,
    struct,
    substring,
    trim,
    when,
)

from smeltery.functions import (
    NOT_AVAILABLE,
    any_null,
    ascii_lower,
    breaks_amount_rule,
    digit_date,
    month_of,
    survivor,
    to_int,
    total,
)
from smeltery.operators.joins import lookup
from smeltery.operators.rows import (
    deduplicate_with_counts,
    with_source_labels,
    repeat_rows,
    union_all,
)
from smeltery.plans.gold import (
    SURROGATE_KEYS,
    StarSchema,
    join_sales_to_dimensions,
    get_current_products,
)
from smeltery.plans.lines import count_customer_copies, count_product_copies
from smeltery.plans.silver import cleanse_customers, cleanse_sales, get_latest_customers
from smeltery.quality.checks import (
    HAS_MISSING_DATE,
    HAS_INVALID_DATE_ORDER,
    SALES_MEASURES,
    Layers,
)
from smeltery.sources.feeds import (
    CUSTOMERS,
    EXTRAS,
    FEEDS,
    PRODUCTS,
    SALES,
    Feed,
    Layer,
)
from smeltery.sources.scratch import materialize_all


def reconcile_layers(layers: Layers) -> DataFrame:
    """Reconcile bronze sales counts and amounts with expected silver and gold, by order month.

    Sales lines are read once. Fact row counts are derived from each line's dimension match counts.
    """
    customers, products = materialize_all(
        count_customer_copies(layers.silver).withColumnRenamed(
            "copies", "customer_rows"
        ),
        count_product_copies(layers.silver).withColumnRenamed("copies", "product_rows"),
    )
    sales = join_sales_to_dimensions(
        _with_raw_measures(layers.bronze), customers, products
    )
    fact_row_count = coalesce("customer_rows", lit(1)) * coalesce(
        "product_rows", lit(1)
    )
    matched_row_count = col("customer_rows") * col("product_rows")
    return sales.groupBy(month_of("sls_order_dt").alias("order_month")).agg(
        count("*").alias("bronze_rows"),
        total("delivered_sales").alias("bronze_amount"),
        count("*").alias("silver_rows"),
        total("sls_sales").alias("silver_amount"),
        total(fact_row_count).alias("gold_rows"),
        total(col("sls_sales") * fact_row_count).alias("gold_amount"),
        total(col("sls_sales") * matched_row_count).alias("linked_amount"),
    )


def reconcile_stored_layers(layers: Layers, star: StarSchema) -> DataFrame:
    """Like :func:`reconcile_layers`, but count each layer independently to detect missing rows."""
    raw_sales = layers.bronze[SALES].select(
        digit_date("sls_order_dt"), to_int("sls_sales")
    )
    matched_amount = when(~any_null(SURROGATE_KEYS), col("sales_amount"))
    sales_by_layer = {
        "bronze": raw_sales.select("*", lit(0)),
        "silver": layers.silver[SALES].select("sls_order_dt", "sls_sales", lit(0)),
        "gold": star.fact_sales.select("order_date", "sales_amount", matched_amount),
    }
    combined = union_all(
        with_source_labels(df.toDF("day", "amount", "linked"), layer=name)
        for name, df in sales_by_layer.items()
    )
    aggregations = (
        total(when(col("layer") == name, value)).alias(f"{name}_{measure}")
        for name in sales_by_layer
        for measure, value in (("rows", 1), ("amount", col("amount")))
    )
    by_month = combined.groupBy(month_of("day").alias("order_month"))
    return by_month.agg(*aggregations, total("linked").alias("linked_amount"))


def sales_repairs(bronze: Layer) -> DataFrame:
    """Summarize line counts and before/after amounts by the repair applied to amount and price."""

    def classify_repair(before: Column, after: Column) -> Column:
        return (
            when(before == after, "kept")
            .when(before != after, "changed")
            .when(after.isNotNull(), "filled")
            .when(before.isNotNull(), "lost")
            .otherwise("missing")
        )

    return (
        _with_raw_measures(bronze)
        .groupBy(
            classify_repair(col("delivered_sales"), col("sls_sales")).alias(
                "sales_action"
            ),
            classify_repair(col("delivered_price"), col("sls_price")).alias(
                "price_action"
            ),
        )
        .agg(
            count("*").alias("line_count"),
            total("delivered_sales").alias("amount_before"),
            total("sls_sales").alias("amount_after"),
        )
    )


def sales_faults(silver: Layer) -> DataFrame:
    """Add ``reasons`` to each sales line: its comma-separated failed checks, or empty if valid."""
    customers = silver[CUSTOMERS].selectExpr("cst_id AS customer_id").distinct()
    products = silver[PRODUCTS].selectExpr("prd_key AS product_number").distinct()
    failure_conditions = {
        "amount": breaks_amount_rule(*SALES_MEASURES),
        "customer": isnull("customer_id"),
        "date": expr(f"{HAS_MISSING_DATE} OR {HAS_INVALID_DATE_ORDER}"),
        "product": isnull("product_number"),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    joined = join_sales_to_dimensions(silver[SALES], customers, products)
    return joined.withColumn("reasons", reasons).drop("customer_id", "product_number")


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Find orders that list a product on several lines, and the amount exact duplicates add."""
    grain = ["sls_ord_num", "sls_prd_key"]
    return (
        deduplicate_with_counts(sales.dropna(subset=grain))
        .groupBy(*grain)
        .agg(
            F.sum("copies").alias("line_count"),
            count("*").alias("distinct_lines"),
            total(col("sls_sales") * col("copies")).alias("total_amount"),
            total(col("sls_sales") * (col("copies") - 1)).alias("copied_amount"),
        )
        .filter("line_count > 1")
    )


def dropped_customer_rows(raw: DataFrame) -> DataFrame:
    """Return the cleansed customer rows excluded from silver, each with the reason."""
    customers = cleanse_customers(raw)
    row_struct = struct(*CUSTOMERS.columns)
    latest_date = col("kept.cst_create_date")
    latest = get_latest_customers(customers).select("cst_id", row_struct.alias("kept"))
    joined = lookup(
        deduplicate_with_counts(customers), latest, ["cst_id"], hot_in=customers
    )
    dropped_count = col("copies") - col("kept").eqNullSafe(row_struct).cast("int")
    reason = (
        when(isnull("cst_id"), "no_id")
        .when(col("cst_create_date").eqNullSafe(latest_date), "tie")
        .otherwise("older")
    )
    return repeat_rows(joined, dropped_count, CUSTOMERS.columns).select(
        *CUSTOMERS.columns,
        latest_date.alias("kept_create_date"),
        reason.alias("reason"),
    )


def gender_survivorship(silver: Layer) -> DataFrame:
    """Count customers by CRM and ERP gender, with the surviving value and its source system."""
    crm = silver[CUSTOMERS].selectExpr("cst_key AS cid", "cst_gndr AS crm_gender")
    erp = silver[EXTRAS].selectExpr("cid", "gen AS erp_gender").distinct()
    combinations = deduplicate_with_counts(
        lookup(crm, erp, ["cid"], hot_in=crm).drop("cid"), "customer_count"
    )
    has_crm_gender, has_erp_gender = (
        col(name) != NOT_AVAILABLE for name in ("crm_gender", "erp_gender")
    )
    is_conflict = (
        has_crm_gender & has_erp_gender & (col("crm_gender") != col("erp_gender"))
    )
    return combinations.select(
        "crm_gender",
        "erp_gender",
        survivor("crm_gender", "erp_gender").alias("gender"),
        when(has_crm_gender, "crm")
        .when(has_erp_gender, "erp")
        .otherwise("none")
        .alias("winning_source"),
        is_conflict.eqNullSafe(True).alias("is_conflict"),
        "customer_count",
    )


def fact_fanout(silver: Layer) -> DataFrame:
    """Find duplicate business keys in the dimensions, with the fact rows and amount they add."""

    def compute_fanout(dimension_counts: DataFrame, sales_key: str) -> DataFrame:
        duplicate_keys = (
            dimension_counts.toDF(sales_key, "dimension_rows")
            .dropna()
            .filter("dimension_rows > 1")
        )
        return duplicate_keys.join(
            _aggregate_sales_by(silver, sales_key), sales_key, "left"
        ).selectExpr(
            f"string({sales_key}) AS business_key",
            "dimension_rows",
            "coalesce(lines, 0) AS line_count",
            "coalesce(lines, 0) * (dimension_rows - 1) AS extra_rows",
            "coalesce(amount, 0) * (dimension_rows - 1) AS extra_amount",
        )

    customers = with_source_labels(
        compute_fanout(count_customer_copies(silver), "sls_cust_id"),
        dimension="customer",
    )
    products = with_source_labels(
        compute_fanout(count_product_copies(silver), "sls_prd_key"), dimension="product"
    )
    return customers.union(products)


def orphan_product_matches(silver: Layer) -> DataFrame:
    """Find product numbers in sales that match no current product, and suggest corrections.

    A candidate differs only in ASCII case and surrounding spaces, and is suggested only if unique.
    The line count and amount show the sales that would match once the source is corrected.
    """
    current_keys = (
        get_current_products(silver)
        .selectExpr("product_number AS sls_prd_key")
        .dropna()
        .distinct()
    )
    normalized_key = ascii_lower(trim("sls_prd_key"))
    candidates = current_keys.groupBy(normalized_key.alias("spelling")).agg(
        count("*").alias("candidates"), F.min("sls_prd_key").alias("candidate")
    )
    sales_by_product = _aggregate_sales_by(silver, "sls_prd_key").filter(
        "sls_prd_key IS NOT NULL"
    )
    orphans = sales_by_product.join(
        current_keys, "sls_prd_key", "left_anti"
    ).withColumn("spelling", normalized_key)
    return lookup(orphans, candidates, ["spelling"]).selectExpr(
        "sls_prd_key",
        "lines AS line_count",
        "coalesce(amount, 0) AS sales_amount",
        "coalesce(candidates, 0) AS candidate_count",
        "IF(candidates = 1, candidate, NULL) AS suggested_product_number",
    )


def key_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Find customers with a new or changed surrogate key, and the current owner of each old key."""
    old_keys = old.groupBy("customer_id").agg(F.min("customer_key").alias("old_key"))
    new_keys = new.groupBy("customer_id").agg(F.min("customer_key").alias("new_key"))
    changed = new_keys.join(old_keys, "customer_id", "left").filter(
        "NOT old_key <=> new_key"
    )
    key_owners = new.selectExpr(
        "customer_key AS old_key", "customer_id AS old_key_now_customer_id"
    )
    return lookup(changed, key_owners, ["old_key"]).selectExpr(
        "customer_id",
        "old_key",
        "new_key",
        "IF(old_key IS NULL, 'added', 'shifted') AS change_type",
        "old_key_now_customer_id",
    )


def row_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two versions of a table."""
    combined = union_all(
        [with_source_labels(old, _side="old"), with_source_labels(new, _side="new")]
    )
    row_counts = combined.groupBy(*old.columns).agg(
        expr("count_if(_side = 'old') AS old_count"),
        expr("count_if(_side = 'new') AS new_count"),
    )
    return row_counts.filter("old_count != new_count")


def fingerprints(silver: Layer) -> DataFrame:
    """Compute row counts and checksums for comparing the contents of two silver layers.

    The results are independent of row order and reproducible in any database with MD5, so a
    migrated or restored warehouse can be compared without moving its data. Each table is split
    into 16 buckets by the last hex digit of the row hash to help locate differences.
    """

    def hash_rows(feed: Feed) -> DataFrame:
        # Length prefixes disambiguate nulls, empty strings and field boundaries.
        fields = (
            f"coalesce(length(string({name})) || ':' || string({name}), '-')"
            for name in feed.silver_columns
        )
        hashed = silver[feed].selectExpr(f"md5(concat({', '.join(fields)})) AS hash")
        return with_source_labels(hashed, table_name=feed.name)

    numeric_hash = conv(substring("hash", 1, 15), 16, 10).cast("decimal(28, 0)")
    return (
        union_all(map(hash_rows, FEEDS))
        .groupBy("table_name", substring("hash", -1, 1).alias("bucket"))
        .agg(
            count("*").alias("row_count"),
            F.sum(numeric_hash).cast("string").alias("checksum"),
        )
    )


def _with_raw_measures(bronze: Layer) -> DataFrame:
    raw_measures = {
        "delivered_sales": to_int("sls_sales"),
        "delivered_price": to_int("sls_price"),
    }
    return cleanse_sales(bronze[SALES].withColumns(raw_measures))


def _aggregate_sales_by(silver: Layer, key: str) -> DataFrame:
    measures = count("*").alias("lines"), F.sum("sls_sales").alias("amount")
    return silver[SALES].groupBy(key).agg(*measures)
