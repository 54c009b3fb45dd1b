"""Tests for URL canonicalization and filtering. All URLs and blocklists are synthetic."""

import pytest
from pyspark.sql.functions import col

from cropmart.llm import urls
from cropmart.llm.corpus import PAGES
from cropmart.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from tests.llm.made_up import with_conflicting_columns
from tests.support import frame, sort_rows, to_sorted_tuples, to_tuples

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "a.example.org", "/e"),
    UrlRule(BLOCK, "com", "/de/"),
]


def test_canonicalizes_valid_urls_and_returns_null_for_invalid_urls(spark):
    cases = {
        "HTTPS://me@WWW.Example.COM.:443/a/./x/../%62//?z=1&utm_source=f&&a=%7e#top": "example.com/a/b?a=~&z=1",
        "http://example.com": "example.com/",
        "http://example.com:8080/../A%2fb%zz%?fbclid=1": "example.com:8080/A%2Fb%zz%",
        "http://example.com?next=http://other.example/#a?b": "example.com/?next=http://other.example/",
        "http:///path": None,
        "example.com/a": None,
        None: None,
    }
    result_df = frame(spark, "url string", zip(cases)).select(
        "url", urls.canonicalize_url(col("url"))
    )
    assert dict(to_tuples(result_df)) == cases


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" + "a/" * 100_000
    cases = [
        (
            "http://WWW.Example.ORG/es/1?x",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        ("http://a.example.org/es/", "a.example.org", "/es/", "example.org/es/", BLOCK),
        ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", ALLOW),
        ("http://example.org/listed", "example.org", "/listed", "org/", ALLOW),
        ("http://example.org#/es/", "example.org", "", None, ALLOW),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
        ("x://COM/de/\n", "com", "/de/\n", "com/de/", BLOCK),
        ("http://É.example.com/DE/", "É.example.com", "/DE/", None, ALLOW),
        *[("https://example.net/listed/#top", "example.net", "/listed/", None, BLOCK)]
        * 2,
        (f"http://example.net{long_path}", "example.net", long_path, None, ALLOW),
        *((url, "", "", None, ALLOW) for url in (None, "", "example.org/es/")),
    ]
    blocklist_urls = [
        "http://example.org/listed",
        *["http://www.example.net/listed"] * 2,
        None,
        "",
        "example.org/es/",
    ]
    pages = with_conflicting_columns(
        frame(spark, PAGES, [(len(url or "") or None, url) for url, *_ in cases])
    )
    blocklist_df = with_conflicting_columns(
        frame(spark, "url string", zip(blocklist_urls))
    )
    verdicts = to_sorted_tuples(
        judge_urls(pages, blocklist_df, RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert verdicts == sort_rows(
        (len(url or "") or None, *expected) for url, *expected in cases
    )
    assert set(
        to_sorted_tuples(judge_urls(pages, blocklist_df.limit(0)), "rule", "verdict")
    ) == {(None, ALLOW)}
    assert judge_urls(pages.limit(0), blocklist_df, RULES).isEmpty()


@pytest.mark.parametrize(
    "max_filter_bytes, false_positives", [(1 << 20, (0, 0.005)), (2_000, (0.1, 1))]
)
def test_exact_join_removes_bloom_filter_false_positives(
    spark, max_filter_bytes, false_positives
):
    pages = spark.range(40_000).selectExpr(
        "id AS page_id", "concat('http://example.net/', id) AS url"
    )
    verdicts = judge_urls(
        pages, pages.filter("page_id % 10 = 0"), max_filter_bytes=max_filter_bytes
    )
    assert to_sorted_tuples(
        verdicts.filter(col("verdict") == BLOCK), "page_id"
    ) == list(zip(range(0, 40_000, 10)))
    min_rate, max_rate = false_positives
    assert (
        min_rate
        <= verdicts.filter("possible_hit AND NOT listed").count() / 36_000
        <= max_rate
    )
