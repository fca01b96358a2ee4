"""Customer entity resolution: link accounts by shared customer number or by fuzzy matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    least,
    min_by,
    struct,
    unix_date,
    when,
)

from smeltery.functions import NOT_AVAILABLE, to_bigint
from smeltery.operators.components import connected_components
from smeltery.operators.joins import lookup
from smeltery.operators.similarity import similar_texts
from smeltery.plans.gold import enrich_customers
from smeltery.sources.feeds import Layer
from smeltery.sources.scratch import materialize

ATTRIBUTES = (
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
)

# Names are compared only between accounts that match on these columns.
_BLOCKING_KEY = ("birthdate", "country")
_MATCH_KEY = (*_BLOCKING_KEY, "full_name")


def build_identity_clusters(raw: DataFrame) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared customer numbers.

    Returns each id with the smallest id in its cluster and the cluster size.
    """
    ids = _select_customer_numbers(raw).select("customer_id").distinct()
    clusters = connected_components(_link_by_customer_number(raw)).toDF(
        "customer_id", "master_id"
    )
    sizes = clusters.groupBy("master_id").agg(count("*").alias("cluster_size"))
    clusters_with_size = lookup(clusters, sizes, ["master_id"], hot_in=clusters)
    return ids.join(clusters_with_size, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(master_id, customer_id) AS master_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def find_duplicate_candidates(silver: Layer) -> DataFrame:
    """Find account pairs with the same birth date and country, and names within edit distance 2."""
    customers = materialize(
        _select_match_attributes(enrich_customers(silver)).distinct()
    )
    exact_matches = customers.groupBy(*_MATCH_KEY).count().filter("count > 1")
    name_pairs = similar_texts(customers, _BLOCKING_KEY, "full_name").unionByName(
        exact_matches.selectExpr(
            *_BLOCKING_KEY,
            "full_name AS text_a",
            "full_name AS text_b",
            "0 AS distance",
        )
    )
    return (
        _with_customer_ids(name_pairs, customers, fan_out=True)
        .filter("id_a < id_b OR (id_a > id_b AND distance > 0)")
        .groupBy(
            least("id_a", "id_b").alias("customer_id_a"),
            greatest("id_a", "id_b").alias("customer_id_b"),
        )
        .agg(F.min("distance").alias("name_distance"))
    )


def build_golden_records(raw: DataFrame, silver: Layer) -> DataFrame:
    """Build one golden record per cluster of accounts linked by customer number or name similarity.

    Each attribute takes the latest known value in the cluster, so a record can combine values from
    several accounts.
    """
    accounts = materialize(enrich_customers(silver).drop("customer_number"))
    links = _link_by_customer_number(raw).union(_link_by_name_similarity(accounts))
    clusters = connected_components(links).toDF("customer_id", "master_id")
    return (
        lookup(accounts, clusters, ["customer_id"], hot_in=accounts)
        .groupBy(coalesce("master_id", "customer_id").alias("master_id"))
        .agg(
            count_distinct("customer_id").alias("account_count"),
            *map(_latest_known_value, ATTRIBUTES),
        )
    )


def _latest_known_value(attribute: str) -> Column:
    """Select the latest known value by creation date, breaking ties by dimension row order."""
    newest_first = isnull("create_date"), -unix_date("create_date")
    sort_key = struct(*newest_first, "customer_id", "country", "gender", "birthdate")
    is_known = ~col(attribute).cast("string").isin("", NOT_AVAILABLE)
    return min_by(attribute, when(is_known, sort_key)).alias(attribute)


def _select_customer_numbers(raw: DataFrame) -> DataFrame:
    typed = raw.select(to_bigint("cst_id").alias("customer_id"), "cst_key")
    return typed.filter("customer_id IS NOT NULL")


def _link_by_customer_number(raw: DataFrame) -> DataFrame:
    return _link_within_groups(
        _select_customer_numbers(raw).filter("trim(cst_key) != ''"), ("cst_key",)
    )


def _link_by_name_similarity(accounts: DataFrame) -> DataFrame:
    """Link accounts that share a blocking key and have identical or similar names.

    Exact matches are linked to each other, so fuzzy matches need only one representative per name.
    """
    customers = _select_match_attributes(accounts)
    representatives = customers.groupBy(*_MATCH_KEY).agg(
        F.min("customer_id").alias("customer_id")
    )
    fuzzy_matches = _with_customer_ids(
        similar_texts(customers, _BLOCKING_KEY, "full_name"), representatives
    )
    return _link_within_groups(customers, _MATCH_KEY).union(
        fuzzy_matches.select("id_a", "id_b")
    )


def _link_within_groups(accounts: DataFrame, group_keys: tuple[str, ...]) -> DataFrame:
    """Link each id to the smallest in its group, connecting the group without generating all pairs."""
    id_ranges = accounts.groupBy(*group_keys).agg(
        F.min("customer_id").alias("first_id"), F.max("customer_id").alias("last_id")
    )
    multi_id_groups = id_ranges.filter("first_id < last_id")
    links = lookup(accounts, multi_id_groups, group_keys, how="inner", hot_in=accounts)
    return links.select("customer_id", "first_id")


def _select_match_attributes(accounts: DataFrame) -> DataFrame:
    matchable = accounts.filter(
        f"birthdate IS NOT NULL AND country != '{NOT_AVAILABLE}' "
        "AND first_name != '' AND last_name != ''"
    )
    full_name = "lower(first_name || ' ' || last_name) AS full_name"
    return matchable.selectExpr(*_BLOCKING_KEY, full_name, "customer_id")


def _with_customer_ids(
    name_pairs: DataFrame, customers: DataFrame, *, fan_out: bool = False
) -> DataFrame:
    for side in "ab":
        join_keys = [*_BLOCKING_KEY, f"text_{side}"]
        ids_by_name = customers.toDF(*join_keys, f"id_{side}")
        name_pairs = lookup(
            name_pairs, ids_by_name, join_keys, how="inner", fan_out=fan_out
        )
    return name_pairs
