"""Tests for URL filtering. All URLs are synthetic."""

import pytest

from outskirts.llm.jobs import URL_RULES
from outskirts.llm.url_filter import fit_template_tree, classify_urls
from outskirts.operators import skew
from tests.helpers import collect_sorted
from tests.llm.corpus import make_documents_df


def fit(spark, labeled_urls, **options):
    return fit_template_tree(
        make_documents_df(spark, labeled_urls, "url string, is_bad boolean"), **options
    )


def run_url_filter(spark, tree, urls, *columns, rules=()):
    pages_df = make_documents_df(spark, enumerate(urls), "page_id bigint, url string")
    return [
        row[1:]
        for row in collect_sorted(
            classify_urls(pages_df, tree, rules), "page_id", *columns
        )
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Shop.EXAMPLE.com/en/A?x=/y#z": (
            "shop.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/1": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://net/fr/\nhttp://example.com/": (
            "net",
            "/fr/\nhttp://example.com/",
            "net/fr/",
            "block",
        ),
        "http://Ä.example.net/es#/": ("Ä.example.net", "/es", None, "allow"),
        "http://example.net/es"
        + "/a" * 20_000: ("example.net", "/es" + "/a" * 20_000, "net/es/", "block"),
        "example.com/en/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = run_url_filter(
        spark, fit(spark, []), cases, "host", "path", "rule", "verdict", rules=URL_RULES
    )
    assert actual == list(cases.values())


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_templates_generalize_to_unseen_urls(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    names = [first + second for first in "abcdefgh" for second in "vwxyz"]
    labeled_urls = [
        (None, True),
        ("junk", False),
        ("http://a.example/news/1", None),
        ("http://c.example/new/1", True),
    ]
    for i, name in enumerate(names):
        labeled_urls += [
            (f"http://a.example/{segment}/{i}", segment in ("ads", "tag"))
            for segment in ("ads", "tag", "news")
        ]
        labeled_urls += [
            (f"http://a.example/docs/{name}", False),
            (f"http://b.example/ads/{i}", False),
        ]
        labeled_urls += [
            (f"http://u.example/{name}/posts", False),
            (f"http://u.example/{name}/likes", i > 1),
        ]
    cases = {
        "http://a.example/ads/123456": ("a.example/{ads and 1 more}/*", "block"),
        "http://a.example/tag/9/?page=2": ("a.example/{ads and 1 more}/*", "block"),
        "http://a.example/news/777": ("a.example/{docs and 1 more}/*", "allow"),
        "http://b.example/ads/5": ("b.example/*/*", "allow"),
        "http://c.example/new/1": ("c.example/*/*", "allow"),
        "http://u.example/stranger/likes": ("u.example/*/likes", "block"),
        "http://u.example/stranger/posts": ("u.example/*/posts", "allow"),
        "http://unknown.example/ads/1/2": ("unknown.example/*/*/*", "allow"),
    }
    assert run_url_filter(
        spark, fit(spark, labeled_urls), cases, "template", "verdict"
    ) == list(cases.values())


def test_templates_normalize_numbers_and_ids_and_keep_segments_beyond_max_depth(spark):
    labeled_urls = []
    for i in range(30):
        labeled_urls += [(f"http://a.example/x/{i}/page-{i}.html", False)]
        labeled_urls += [(f"http://a.example/x/{i}/{hash((i, 1)) % 2**64:016x}", True)]
    urls = [
        "http://a.example/x/99/page-100.html",
        "http://a.example/x/7/123e4567-e89b-12d3-a456-426614174000",
    ]
    expected = [
        ("a.example/*/{n}/page-{n}.html", "allow"),
        ("a.example/*/{n}/{id}", "block"),
    ]
    assert (
        run_url_filter(
            spark, fit(spark, labeled_urls, max_depth=2), urls, "template", "verdict"
        )
        == expected
    )


def test_returns_one_verdict_per_input_row(spark):
    tree = fit(spark, [("http://a.example/x", True)] * 30)
    rows = [(1, "http://a.example/y")] * 2 + [(None, "http://a.example/z")]
    pages_df = make_documents_df(spark, rows, "page_id int, url string")
    assert collect_sorted(classify_urls(pages_df, tree), "page_id", "verdict") == [
        (1, "block"),
        (1, "block"),
        (None, "block"),
    ]
    assert run_url_filter(spark, tree, []) == []
