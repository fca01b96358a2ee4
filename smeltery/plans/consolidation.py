"""Merge a branch's star schema into the main one. Surrogate keys start at 1 in both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltery.operators.joins import lookup
from smeltery.operators.numbering import number_rows
from smeltery.operators.parts import in_parts, lookup_by_part, write_parts
from smeltery.operators.rows import with_source_labels
from smeltery.plans.gold import StarSchema
from smeltery.session import run_in_parallel
from smeltery.sources.scratch import materialize, scratch_path


def consolidate(main: StarSchema, branch: StarSchema) -> tuple[StarSchema, DataFrame]:
    """Return the merged star schema and a mapping from each branch ``old_key`` to ``merged_key``.

    Main rows keep their keys and values. A branch row whose business key exists in main maps to
    main's lowest surrogate key for it. Other branch rows get new keys after main's highest. All fact
    rows from both schemas are kept and labeled with their ``site``. The input dimensions should be
    materialized.
    """
    spark = main.fact_sales.sparkSession
    (customers, customer_key_map), (products, product_key_map), branch_sales = (
        run_in_parallel(
            spark,
            lambda: _merge_dimension(
                main.dim_customers, branch.dim_customers, "customer_key", "customer_id"
            ),
            lambda: _merge_dimension(
                main.dim_products, branch.dim_products, "product_key", "product_number"
            ),
            lambda: write_parts(
                in_parts(branch.fact_sales), scratch_path(spark, "rows")
            ),
        )
    )
    key_maps = {"customer_key": customer_key_map, "product_key": product_key_map}
    join_specs = [
        (key_map.toDF("old_key", f"merged_{key}"), key, "old_key")
        for key, key_map in key_maps.items()
    ]
    mapped_sales = lookup_by_part(branch_sales, join_specs).withColumns(
        {key: col(f"merged_{key}") for key in key_maps}
    )
    rekeyed_sales = mapped_sales.select(*branch.fact_sales.columns)
    fact = with_source_labels(main.fact_sales, site="main").union(
        with_source_labels(rekeyed_sales, site="branch")
    )
    combined_key_map = with_source_labels(
        customer_key_map, dimension="dim_customers"
    ).union(with_source_labels(product_key_map, dimension="dim_products"))
    return StarSchema(customers, products, fact), combined_key_map


def _merge_dimension(
    main: DataFrame, branch: DataFrame, surrogate_key: str, business_key: str
) -> tuple[DataFrame, DataFrame]:
    main_keys = main.groupBy(business_key).agg(F.min(surrogate_key).alias("merged_key"))
    branch_members = branch.withColumnRenamed(surrogate_key, "old_key")
    joined = lookup(branch_members, main_keys, [business_key], hot_in=branch)
    unmatched = joined.filter("merged_key IS NULL").drop("merged_key")
    new_members = number_rows(
        unmatched,
        ["old_key"],
        surrogate_key,
        first=(main.agg(F.max(surrogate_key)).first()[0] or 0) + 1,
    )
    key_map = (
        joined.select("old_key", "merged_key")
        .dropna()
        .union(new_members.select("old_key", surrogate_key))
    )
    return main.unionByName(new_members.drop("old_key")), materialize(key_map)
