"""Market basket analysis: products that are frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc

from smeltery.operators.joins import lookup
from smeltery.operators.rows import union_all, top_per_key
from smeltery.operators.skew import estimate_task_count
from smeltery.sources.feeds import PRODUCTS, SALES, Layer
from smeltery.sources.scratch import materialize

MIN_ORDERS = 3

# Orders with more products than this are treated as large and split into tiles.
PRODUCTS_PER_TILE = 200

_PAIR_COLUMNS = ("product_a", "product_b", "orders_a", "orders_b")


def bought_together(
    silver: Layer,
    min_orders: int = MIN_ORDERS,
    products_per_tile: int = PRODUCTS_PER_TILE,
) -> DataFrame:
    """Return pairs of known products that co-occur in at least ``min_orders`` orders, with lift.

    Counts are exact for orders of any size, without generating every pair in a large order:

    * Products in fewer than ``min_orders`` orders are pruned.
    * Pair generation skips each product's ``min_orders - 1`` largest orders, if they are large.
      These alone cannot make a pair frequent, so they are only counted for candidate pairs from
      other orders (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). The cost of a
      catch-all order number is therefore linear in its line count.
    * The rest of a large order is split into tiles to distribute its pairs across tasks.
    """
    lines = (
        silver[SALES]
        .selectExpr("sls_ord_num AS basket", "sls_prd_key AS product")
        .dropna()
    )
    known_products = silver[PRODUCTS].selectExpr("prd_key AS product").distinct()
    # A pair generation task holds each item twice, once for each side of the self-join.
    num_partitions = estimate_task_count(lines)
    num_pair_partitions = estimate_task_count(lines, growth=2)
    matched_lines = lookup(
        lines,
        known_products,
        ["product"],
        how="left_semi",
        hot_in=lines,
        tasks=num_partitions,
    )
    items = materialize(
        matched_lines.repartition(num_partitions, "basket", "product").distinct()
    )
    baskets = items.repartition(num_partitions, "basket").groupBy("basket")
    basket_sizes = materialize(baskets.agg(count("*").alias("size")))
    large_baskets = materialize(basket_sizes.filter(f"size > {products_per_tile}"))
    large_basket_items = lookup(
        items, large_baskets, ["basket"], how="inner", hot_in=items
    )

    frequent_products = materialize(
        _frequent_products(items, large_basket_items, min_orders)
    )
    frequent_items = lookup(
        items,
        frequent_products,
        ["product"],
        how="inner",
        hot_in=items,
        tasks=num_partitions,
    )
    items_to_pair = frequent_items.filter("NOT array_contains(sat_out, basket)")
    pairs = _generate_pairs(
        lookup(items_to_pair, large_baskets, ["basket"], hot_in=items),
        products_per_tile,
        num_pair_partitions,
    )
    # Few pairs repeat within a task, so partial aggregation before the shuffle would waste memory.
    pair_counts = (
        pairs.repartition(num_pair_partitions, "product_a", "product_b")
        .groupBy(*pairs.columns)
        .count()
    )
    candidate_pairs = materialize(
        pair_counts.filter(f"count + size(sat_out_a || sat_out_b) >= {min_orders}")
    )

    lift = f"double(pair_orders) * {basket_sizes.count()} / (double(orders_a) * orders_b) AS lift"
    return (
        _add_skipped_basket_counts(candidate_pairs, large_basket_items, num_partitions)
        .filter(f"pair_orders >= {min_orders}")
        .selectExpr(
            "product_a", "product_b", "pair_orders", "orders_a", "orders_b", lift
        )
    )


def _frequent_products(
    items: DataFrame, large_basket_items: DataFrame, min_orders: int
) -> DataFrame:
    """Return products in at least ``min_orders`` orders, with skipped baskets in ``sat_out``."""
    largest_first = [desc("size"), "basket"]
    largest_baskets = top_per_key(
        large_basket_items, ["product"], largest_first, min_orders - 1, "place"
    )
    skipped_baskets = largest_baskets.groupBy("product").agg(
        collect_list("basket").alias("baskets")
    )
    return (
        items.groupBy("product")
        .agg(count("*").alias("orders"))
        .filter(f"orders >= {min_orders}")
        .join(skipped_baskets, "product", "left")
        .selectExpr("product", "orders", "coalesce(baskets, array()) AS sat_out")
    )


def _generate_pairs(
    items: DataFrame, products_per_tile: int, num_partitions: int
) -> DataFrame:
    """Self-join items into product pairs per basket, with columns suffixed ``_a`` and ``_b``."""
    tiled_items = items.selectExpr(
        "*",
        f"coalesce(ceil(size / {products_per_tile}), 1) AS tiles",
        "pmod(xxhash64(product), tiles) AS tile",
    )
    join_keys = ["basket", "tile_a", "tile_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        suffixed_columns = (
            f"{name} AS {name}_{side}" for name in ("product", "orders", "sat_out")
        )
        all_tiles = f"explode(sequence(0L, tiles - 1)) AS tile_{other_side}"
        df = tiled_items.selectExpr(
            "basket", f"tile AS tile_{side}", all_tiles, *suffixed_columns
        )
        return df.repartition(num_partitions, *join_keys)

    # Force a sort-merge join: Spark's size estimate ignores exploded rows, so it would broadcast.
    joined = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), join_keys
    )
    return joined.filter("product_a < product_b").drop(*join_keys)


def _add_skipped_basket_counts(
    pairs: DataFrame, large_basket_items: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute ``pair_orders`` as ``count`` plus the shared baskets skipped for either product."""
    skipped_by_both = "size(array_intersect(sat_out_a, sat_out_b))"
    base_counts = pairs.selectExpr(
        *_PAIR_COLUMNS, f"count + {skipped_by_both} AS count"
    )
    candidate_baskets = (
        pairs.selectExpr(
            *_PAIR_COLUMNS,
            f"explode(array_except(sat_out_{side}, sat_out_{other_side})) AS basket",
            f"product_{other_side} AS product",
        )
        for side, other_side in ("ab", "ba")
    )
    matched_baskets = lookup(
        union_all(candidate_baskets),
        large_basket_items,
        ["basket", "product"],
        how="left_semi",
    )
    counts = base_counts.union(
        matched_baskets.selectExpr(*_PAIR_COLUMNS, "1L")
    ).repartition(num_partitions, *_PAIR_COLUMNS)
    return counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("count").alias("pair_orders"))
