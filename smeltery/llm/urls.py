"""Classify URLs using allow/block rules and trust and distrust scores propagated over the link graph.

Trust is personalised PageRank seeded from trusted hosts. It follows outgoing links, since good hosts
seldom link to bad ones (Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust is seeded from blocked
hosts and propagates backwards to the hosts that link to them (Krishnan and Raj, 2006).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from smeltery.llm.frames import pack_passthrough_columns, unpack_passthrough_columns
from smeltery.operators import lookup
from smeltery.operators.rows import union_all
from smeltery.operators.skew import hot_keys
from smeltery.sources.scratch import Materializer, materialize, workspace

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)

# Round scores to this many decimals so that floating-point summation order cannot break a tie.
_SCORE_DECIMALS = 9
_SCORE_EPSILON = 0.1 ** (_SCORE_DECIMALS + 1)


@dataclass(frozen=True)
class Rule:
    """A verdict for a lower-case ``host`` and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and the path, such as ``example.net/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings and the threshold for blocking a host.

    Each seed starts with a score of 1. In each iteration, a host multiplies the score it just received
    by ``damping`` and splits it evenly among its neighbours. A host is blocked if its distrust is at
    least ``min_distrust`` and exceeds its trust. Propagation stops once all remaining iterations
    combined could neither add ``tolerance`` to any score nor change any verdict, regardless of the
    number of seeds.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    min_distrust: float = 0.25

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1:
            raise ValueError("Scores settle only with a damping from 0 to below 1")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    propagation: PropagationConfig = PropagationConfig(),
    *,
    seeds: DataFrame | None = None,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Classify each page as allowed or blocked, using the ``url`` and ``html`` columns.

    The longest matching rule applies, and block rules win ties. If no rule matches, the host's scores
    determine the verdict. A host whose root is blocked by a rule is a distrust seed. Any other host
    with an allowed root or page is a trust seed. ``seeds`` can supply any number of additional seeds
    as ``host`` and ``verdict`` rows.

    Returns ``host``, ``path``, ``rule`` (the matching rule's name, or null), ``verdict``, ``trust`` and
    ``distrust``. A null URL, or one without ``://``, gets an empty host and path and is allowed by
    default. A page without HTML contributes no links. Duplicate rows are preserved.
    """
    parsed = pages.select(
        pack_passthrough_columns(keep), *_parse_host_and_path(), "html"
    )
    parsed = parsed.withColumn("ruling", _match_rule(rules, col("path")))
    with workspace(pages.sparkSession) as store:
        links = store(extract_host_links(pages))
        all_seeds = _build_seed_hosts(parsed, links, rules)
        if seeds is not None:
            all_seeds = all_seeds.union(seeds.select("host", "verdict"))
        scores = materialize(_propagate_scores(links, all_seeds, propagation, store))

    scored = lookup(parsed.drop("html"), scores, ["host"], hot_in=parsed)
    distrust = col("distrust")
    is_distrusted = (distrust >= propagation.min_distrust) & (distrust > col("trust"))
    verdict = coalesce("ruling.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    classified = scored.fillna(0.0, ["trust", "distrust"]).withColumns(
        {"rule": col("ruling.name"), "verdict": verdict}
    )
    return unpack_passthrough_columns(
        classified, "host", "path", "rule", "verdict", "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct links from a ``source`` host to a ``target`` host, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    host, _ = _parse_host_and_path()
    links = pages.select(host.alias("source"), explode_outer(targets).alias("target"))
    links = links.withColumn("target", _lower_ascii(col("target")))
    return links.filter("source != '' AND source != target").distinct()


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_rule(rules: Sequence[Rule], path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the best rule matching ``host`` and ``path``, or null."""
    host, branches = col("host"), []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        branches.append(when(is_match, rule_struct))
    return coalesce(*branches, lit(None).cast("struct<name: string, verdict: string>"))


def _build_seed_hosts(
    pages: DataFrame, links: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each crawled or linked ``host`` with its rule-based ``verdict``, if any."""
    crawled = pages.select("host", (col("ruling.verdict") == ALLOW).alias("is_allowed"))
    hosts = crawled.union(links.select("target", lit(False)))
    page_verdict = when(bool_or("is_allowed"), ALLOW)
    verdict = coalesce(_match_rule(rules, lit("/")).getField("verdict"), page_verdict)
    return hosts.groupBy("host").agg(verdict.alias("verdict"))


def _propagate_scores(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig,
    store: Materializer,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reached by either score.

    Both propagate in the same iterations, keyed by ``verdict``. Each iteration is materialized.
    """
    trust_edges = links.select(
        lit(ALLOW).alias("verdict"), col("source").alias("host"), "target"
    )
    edges = trust_edges.union(links.select(lit(BLOCK), "target", "source"))
    keys = ["verdict", "host"]
    edge_weights = edges.groupBy(*keys).agg(
        (propagation.damping / count("*")).alias("share")
    )
    skewed_keys = hot_keys(edges, *keys)
    edges = store(lookup(edges, edge_weights, keys, hot=skewed_keys))

    delta = store(seeds.dropna().distinct().withColumn("score", lit(1.0)))
    deltas, threshold = [delta], propagation.tolerance
    while True:
        contributions = lookup(edges, delta, keys, how="inner", hot=skewed_keys)
        by_target = contributions.groupBy(col("target").alias("host"), "verdict")
        delta = store(by_target.agg(F.sum(col("score") * col("share")).alias("score")))
        deltas.append(delta)
        delta_total = delta.select(F.sum("score")).first()[0] or 0
        # Each delta totals at most ``damping`` times the previous one, and one host may receive it all.
        residual_bound = delta_total * propagation.damping / (1 - propagation.damping)
        if _SCORE_EPSILON <= residual_bound < threshold:
            deltas = [
                store(
                    union_all(deltas).groupBy(*keys).agg(F.sum("score").alias("score"))
                )
            ]
            threshold = _min_decision_margin(
                _sum_host_scores(deltas), propagation.min_distrust
            )
        if residual_bound < max(threshold, _SCORE_EPSILON):
            return _sum_host_scores(deltas)


def _min_decision_margin(scores: DataFrame, min_distrust: float) -> float:
    """Return the smallest score change that could flip any host's verdict, including unscored hosts."""
    margin = F.abs(col("distrust") - greatest("trust", lit(min_distrust)))
    return scores.select(least(F.min(margin), lit(min_distrust))).first()[0]


def _sum_host_scores(deltas: Sequence[DataFrame]) -> DataFrame:
    """Sum the score ``deltas`` into total ``trust`` and ``distrust`` per ``host``."""

    def sum_scores(verdict: str) -> Column:
        score = when(col("verdict") == verdict, col("score")).otherwise(0)
        return F.round(F.sum(score), _SCORE_DECIMALS)

    by_host = union_all(deltas).groupBy("host")
    return by_host.agg(
        sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust")
    )
