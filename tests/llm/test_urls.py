"""Test URL rules on known cases and score propagation against its closed form. Hosts are fake."""

from __future__ import annotations

import numpy as np
import pytest

from smeltery.llm import queries
from smeltery.llm.__main__ import main
from smeltery.llm.urls import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    Rule,
    extract_host_links,
    classify_urls,
)
from smeltery.session import create_small_dataframe
from tests.llm.corpus import table
from tests.support import assert_same_rows, generated_source_dir, collect_tuples


def make_pages(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return table(spark, rows_with_ids, "page_id bigint, url string, html string")


def make_site(host, *targets):
    return f"https://{host}/", "".join(
        f'<a href="https://{target}/">x</a>' for target in targets
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/En/x": ("a.example.net", "/En/x", "net/", BLOCK),
        "http://a.example.net/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/en": ("example.net", "/en", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", BLOCK),
        "http://example.com/x/de/": ("example.com", "/x/de/", None, ALLOW),
        "ftp://org/fr/a://b.net/": ("org", "/fr/a://b.net/", "org/fr/", ALLOW),
        "http://Ä.internet/": ("Ä.internet", "/", None, ALLOW),
        "http://b.net:80/": ("b.net:80", "/", None, ALLOW),
        "http://b.net?x=/": ("b.net", "", None, BLOCK),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = classify_urls(
        make_pages(spark, [(url, None) for url in cases] * 2), queries.URL_RULES
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_extracts_only_anchor_links_to_external_hosts(spark):
    html = (
        "<A class=x HREF = 'HTTP://One.test/a'><a href=//two.test><a href='http://one.test?b'>"
        "<a href='/local'><a href='http://own.test/'><img src='http://image.test/'>"
        f"<a data-href='http://data.test/'>{'<a ' * 50_000}"
    )
    links_df = extract_host_links(
        make_pages(spark, [("http://own.test/", html), (None, html), ("http://x/", "")])
    )
    assert_same_rows(links_df, [("own.test", "one.test"), ("own.test", "two.test")])


def test_hosts_linking_to_blocked_host_are_blocked_unless_trust_is_higher(as_if_large):
    sites = [
        make_site("spam.test", "victim.test"),
        *(
            make_site("promoter.test", "spam.test"),
            make_site("farm.test", "promoter.test"),
        ),
        *(make_site("good.test", "news.test"), make_site("news.test", "spam.test")),
        *(make_site("victim.test"), make_site("alone.test")),
    ]
    rules = [Rule(BLOCK, "spam.test"), Rule(ALLOW, "good.test")]
    blocked_df = classify_urls(make_pages(as_if_large, sites), rules).where(
        f"verdict = '{BLOCK}'"
    )
    expected = [("spam.test", 1.0), ("promoter.test", 0.425), ("farm.test", 0.36125)]
    assert_same_rows(blocked_df.select("host", "distrust"), expected)


@pytest.mark.parametrize("unlinked", [0, 3_000])
def test_unlinked_seeds_do_not_affect_verdicts(spark, unlinked):
    sites = [
        make_site("farm.com", "promoter.com"),
        make_site("promoter.com", "spam.net"),
    ]
    sites += [make_site(f"other{i}.net") for i in range(unlinked)]
    classified_df = classify_urls(make_pages(spark, sites), queries.URL_RULES).where(
        "rule IS NULL"
    )
    expected = [("farm.com", BLOCK, 0.7225), ("promoter.com", BLOCK, 0.85)]
    assert_same_rows(classified_df.select("host", "verdict", "distrust"), expected)


def test_distrust_from_many_seeds_propagates_through_long_chain(spark):
    sites = [make_site("h0", *(f"spam{i}.net" for i in range(512)))]
    sites += [make_site(f"h{i + 1}", f"h{i}") for i in range(11)]
    classified_df = classify_urls(
        make_pages(spark, sites), queries.URL_RULES, PropagationConfig(0.5)
    )
    expected = [(f"h{n}", BLOCK if n <= 10 else ALLOW, 256 / 2**n) for n in range(12)]
    assert_same_rows(classified_df.select("host", "verdict", "distrust"), expected)


def test_blocks_host_whose_distrust_converges_just_above_threshold(spark):
    sites = [
        make_site("one.com", "spam.net", "two.com"),
        make_site("two.com", "one.com"),
    ]
    # The distrust score of two.com converges to 1/3.
    config = PropagationConfig(0.5, min_distrust=0.3333)
    classified_df = classify_urls(make_pages(spark, sites), queries.URL_RULES, config)
    assert_same_rows(
        classified_df.select("host", "verdict"),
        [("one.com", BLOCK), ("two.com", BLOCK)],
    )


def test_scores_match_personalised_pagerank(spark):
    adjacency = (np.random.default_rng(0).random((25, 25)) < 0.12) & ~np.eye(
        25, dtype=bool
    )
    hosts = np.array([f"h{i}" for i in range(25)])
    sites = [make_site(host, *hosts[row]) for host, row in zip(hosts, adjacency)]
    seeds_df = create_small_dataframe(
        spark, [("h0", ALLOW), ("h1", BLOCK)], "host string, verdict string"
    )
    classified_df = classify_urls(
        make_pages(spark, sites),
        [],
        PropagationConfig(0.3, tolerance=1e-3),
        seeds=seeds_df,
    )
    scores = np.array(
        collect_tuples(classified_df.orderBy("page_id").select("trust", "distrust"))
    ).T
    for seed, edges in enumerate((adjacency, adjacency.T)):
        transition = 0.3 * edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        assert scores[seed] == pytest.approx(
            np.linalg.inv(np.eye(25) - transition)[seed], abs=1e-3
        )


def test_one_verdict_per_page_for_empty_and_generated_input(spark, tmp_path):
    assert classify_urls(make_pages(spark, []), queries.URL_RULES).count() == 0
    main(["url_verdicts", generated_source_dir("sf0.01"), str(tmp_path / "verdicts")])
    verdicts_pdf = spark.read.parquet(str(tmp_path / "verdicts")).toPandas()
    assert len(verdicts_pdf) == 250 and set(verdicts_pdf.verdict) == {ALLOW, BLOCK}
