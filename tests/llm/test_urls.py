"""Tests for URL filtering rules and path templates. All URLs are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from featuretide.llm.queries import URL_RULES, url_verdicts
from featuretide.llm.tables import PAGES
from featuretide.llm.urls import TreeSettings, filter_urls, looks_unwanted
from tests.llm.corpus import (
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import evaluate_expression, create_df

SCHEMA = "page_id bigint, url string, label int"


def plain_reading(url):
    """Return the expected host, path and longest matching rule for a URL."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.name), default=None),
    )


def assert_matches_reference_rules(rows, urls):
    for row, (host, path, rule) in zip(rows, map(plain_reading, urls), strict=True):
        assert (row["host"], row["path"], row["rule"]) == (
            host,
            path,
            rule and rule.name,
        )
        assert row["verdict"] in ([rule.verdict] if rule else ["allow", "block"])


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    urls = [
        "https://WWW.Example.COM/en/1?next=http://other.net/es/",
        "http://m.example.com/en/2#top",
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com",
        "http://example.com:80/en/",
        "x://net/es/a\nb",
        "http://É.net?/fr/",
        "example.com/en/",
        "://",
        "http://long.org/" + "a/" * 50_000,
        "",
        None,
        None,
    ]
    pages_df = create_df(
        spark,
        SCHEMA,
        [(None if url is None else n, url, None) for n, url in enumerate(urls)],
    )
    verdicts_df = filter_urls(
        with_conflicting_columns(pages_df),
        F.col("label") == 1,
        URL_RULES,
        TreeSettings(max_depth=1),
    )
    rows = collect_sorted_by_id(verdicts_df, "page_id")
    assert_matches_reference_rules(rows, urls)
    assert rows[10]["template"] == "/*/**"
    assert (rows[-1]["verdict"], rows[-1]["purity"]) == ("allow", pytest.approx(0.1))


@pytest.mark.usefixtures("no_broadcasts")
def test_merges_similar_branches_and_blocks_high_purity_template(spark):
    slugs = generate_text(1, 30).lower().replace(".", "").split()
    labeled_urls = [
        (f"a.org/{section}/{n}", int(n == 0))
        for section in ("news", "blog", "help")
        for n in range(200)
    ]
    labeled_urls += [(f"a.org/tag/{slug}", 1) for slug in slugs] + [
        (f"b.org/tag/{slug}", 0) for slug in slugs
    ]
    labeled_urls += [("c.org/once", 1)]
    expected = {
        "a.org/tag/unseen": ("/tag/*", "block"),
        "b.org/tag/unseen": ("/tag/*", "allow"),
        "a.org/news/0": ("/*/{n}", "allow"),
        "a.org/shop/12345/": ("/*/{n}", "allow"),
        "c.org/once": ("/*", "allow"),
    }
    rows = [*((url, None) for url in expected), *labeled_urls]
    pages_df = create_df(
        spark,
        SCHEMA,
        [(n, f"https://{url}", label) for n, (url, label) in enumerate(rows)],
    )
    actual = collect_sorted_by_id(filter_urls(pages_df, F.col("label") == 1), "page_id")
    assert len(actual) == len(rows)
    assert [
        (row["template"], row["verdict"]) for row in actual[: len(expected)]
    ] == list(expected.values())
    assert actual[0]["purity"] == pytest.approx((30 + 3 * (33 + 0.3) / 633) / 33)


@pytest.mark.parametrize("depth", [6, 2000])
def test_splits_branches_by_label_at_any_depth(spark, depth):
    prefix = "/a" * depth
    section_labels = {
        "casino/live": 1,
        "casino/slots": 1,
        "news/ads": 1,
        "news/world": 0,
    }
    labeled_paths = [
        (f"{prefix}/{section}/{n}", label)
        for section, label in section_labels.items()
        for n in range(30)
    ]
    expected = {
        f"{prefix}/casino/live/99": (f"{prefix}/casino/*/{{n}}", "block"),
        f"{prefix}/news/ads/99": (f"{prefix}/news/ads/{{n}}", "block"),
        f"{prefix}/news/world/99": (f"{prefix}/news/world/{{n}}", "allow"),
    }
    rows = [
        *(
            (path, None)
            for path in [*expected, f"{prefix}/news/world/1/no/labels", "/a/a"]
        ),
        *labeled_paths,
    ]
    pages_df = create_df(
        spark,
        SCHEMA,
        [(n, f"https://a.org{path}", label) for n, (path, label) in enumerate(rows)],
    )
    actual = collect_sorted_by_id(filter_urls(pages_df, F.col("label") == 1), "page_id")
    assert len(actual) == len(rows)
    assert [(row["template"], row["verdict"]) for row in actual[:3]] == list(
        expected.values()
    )
    assert [row["template"] for row in actual[3:5]] == [
        f"{prefix}/news/world/{{n}}/**",
        "/a/a",
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            create_df(spark, SCHEMA, []), F.col("label") == 1, URL_RULES
        ).count()
        == 0
    )


def test_weak_label_uses_text_and_ignores_markup(spark):
    pages = [
        "<p>Visit our CASINO</p>",
        "<p>buy$$$ now!!</p>",
        '<a href="#casino">Fish &amp; chips</a>',
        None,
    ]
    labels = evaluate_expression(
        spark, "html string", [(page,) for page in pages], looks_unwanted(F.col("html"))
    )
    assert labels == [True, True, False, None]


def test_url_verdicts_match_reference_rules_on_sample(spark, medium_sample):
    urls = (
        pq.read_table(PAGES.path(medium_sample)).sort_by("page_id")["url"].to_pylist()
    )
    assert_matches_reference_rules(
        collect_sorted_by_id(url_verdicts(spark, medium_sample), "page_id"), urls
    )
