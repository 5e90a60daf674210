"""Tests for explicit URL rules and for templates learned from synthetic crawls."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentmart.llm.jobs import URL_RULES
from rentmart.llm.url_filter import TreeSettings, learn_templates, with_url_verdicts
from rentmart.operators.frames import create_literal_df
from tests.support.comparison import get_final_plan, collect_sorted_rows

SHALLOW_TREE_SETTINGS = TreeSettings(levels=2)


def make_crawl_df(spark, labelled_urls):
    pages_df = create_literal_df(spark, labelled_urls, "url string, label boolean")
    conflicting_columns = (
        f"'own' AS {name}" for name in ("key", "shape", "host", "page", "_salt")
    )
    return pages_df.selectExpr("*", "hash(url) AS page_id", *conflicting_columns)


@pytest.fixture(scope="module")
def no_templates(spark):
    return learn_templates(make_crawl_df(spark, []), F.col("label"))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, no_templates):
    long_path = "/a1" * 50_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://A.Example.NET/x?y=/z": ("a.example.net", "/x", "net/", "block"),
        "http://example.net/en/1#top": (
            "example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://É.org/fr/\n://b.net/": ("É.org", "/fr/\n://b.net/", "org/fr/", "allow"),
        "https://m.example.com/de/": (
            "m.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        f"http://planet{long_path}": ("planet", long_path, None, "allow"),
    }
    pages_df = make_crawl_df(spark, [(url, None) for url in cases] * 2)
    verdicts_df = with_url_verdicts(pages_df, no_templates, URL_RULES)
    actual = collect_sorted_rows(
        verdicts_df, "url", "host", "path", "rule", "verdict", "key", "shape"
    )
    assert len(actual) == 2 * len(cases)
    assert {url: tuple(rest) for url, *rest in actual} == {
        u: (*v, "own", "own") for u, v in cases.items()
    }
    assert with_url_verdicts(make_crawl_df(spark, []), no_templates).isEmpty()


def test_learned_templates_generalize_merge_and_block_urls(spark, as_on_a_cluster):
    def make_labelled_urls(pattern: str, labels: list) -> list[tuple]:
        names = (chr(97 + n // 26) + chr(97 + n % 26) for n in range(len(labels)))
        return [
            (pattern.format(n=n, name=name), labels[n]) for n, name in enumerate(names)
        ]

    mostly_bad = [True] * 9 + [False, None]
    all_good = [False] * 30
    groups = {
        ("/tag/*", "block"): make_labelled_urls("http://a.test/tag/{name}", mostly_bad),
        ("/news/{n}.html", "allow"): make_labelled_urls(
            "http://a.test/news/{n}.html", all_good
        ),
        ("/shop/{n}", "allow"): make_labelled_urls(
            "http://a.test/shop/{n}", [None] * 9
        ),
        ("/tag/*", "allow"): make_labelled_urls("http://b.test/tag/{name}", all_good),
        ("/{alike}/{key}/**", "block"): [
            *make_labelled_urls("http://c.test/en/{n:032x}/{name}/x", mostly_bad),
            *make_labelled_urls(
                "http://c.test/fr/{n:032x}/y", [True, True, True, False, False]
            ),
        ],
        ("/*", "allow"): [("http://d.test/one-bad-label-is-too-few", True)],
        ("", "allow"): [(None, False), ("http://d.test", None)],
    }
    pages_df = make_crawl_df(
        spark, [page for group in groups.values() for page in group]
    )
    tree = learn_templates(pages_df, F.col("label"), SHALLOW_TREE_SETTINGS)
    verdicts = collect_sorted_rows(
        with_url_verdicts(pages_df, tree), "url", "template", "verdict"
    )
    expected = {url: outcome for outcome, group in groups.items() for url, _ in group}
    assert {url: tuple(outcome) for url, *outcome in verdicts} == expected

    base_rate = 22 / 87
    purity = (
        tree.leaves.filter("host = 'a.test' AND template = '/tag/*'").first().purity
    )
    assert purity == pytest.approx((9 + 2 * base_rate) / (10 + 2))

    next_crawl = {
        "http://a.test/tag/never-seen": ("/tag/*", "block"),
        "http://b.test/tag/never-seen": ("/tag/*", "allow"),
        f"http://c.test/fr/{77:032x}/new/page": ("/{alike}/{key}/**", "block"),
        "http://a.test/tag/never-seen/deeper": (None, "allow"),
        "http://a.test/other/never-seen": (None, "allow"),
        "http://c.test/": (None, "allow"),
        "http://new.test/tag/aa": (None, "allow"),
    }
    verdicts = with_url_verdicts(
        make_crawl_df(spark, [(url, None) for url in next_crawl]), tree
    )
    actual = collect_sorted_rows(verdicts, "url", "template", "verdict")
    assert {url: tuple(outcome) for url, *outcome in actual} == next_crawl


def test_url_verdicts_prune_unused_columns(
    spark, as_on_a_cluster, sample_store, no_templates
):
    verdicts_df = with_url_verdicts(
        spark.read.parquet(f"{sample_store}/pages.parquet"), no_templates
    )
    plan = get_final_plan(verdicts_df.select("page_id", "verdict"))
    assert "html" not in plan and "Python" not in plan
