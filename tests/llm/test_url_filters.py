"""All URLs in this module are synthetic test data."""

import pytest

from cellarwork.errors import SettingError
from cellarwork.llm import queries
from cellarwork.llm.queries_sql import LONGEST_MATCHING_URL_RULES
from cellarwork.llm.url_filters import UrlRule, UrlVocabulary, classify_urls
from tests.llm.corpus import assert_matches_sql, physical_plan


def run_url_filter(spark, urls, *args):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    classified_df = classify_urls(
        pages_df.selectExpr("*", "1 AS host", "2 AS verdict", "3 AS id"), *args
    )
    assert "Exchange" not in physical_plan(classified_df)
    return {urls[row.page_id]: row for row in classified_df.collect()}


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/porn": ("example.org", "/ES/porn", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?to=/es/": ("example.org", "", None, "allow"),
        "https://É.com/de/a://b.org/": ("É.com", "/de/a://b.org/", "com/de/", "block"),
        "https://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "https://telecom/de/": ("telecom", "/de/", None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = run_url_filter(spark, list(expected), queries.SITE_RULES)
    assert {url: row[1:5] for url, row in actual.items()} == expected


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://a.net/PORN/porn2": ("block", 2, 0),
        "http://a.net/%78xx": ("block", 1, 0),
        "http://a.net/online_casino": ("block", 1, 1),
        "http://poker.net/?q=jackpot": ("block", 0, 2),
        "http://cheap-pills.net/": ("block", 0, 2),
        "http://a.net/" + "long/" * 50_000 + "warez": ("block", 1, 0),
        "http://poker.net/poker/poker": ("allow", 0, 1),
        "http://a.net/buy-cheap-free-range-eggs": ("allow", 0, 3),
        "http://essex.net/alphabet/sextant/pornic/béterotic": ("allow", 0, 0),
    }
    actual = run_url_filter(spark, list(expected))
    assert {
        url: (row.verdict, row.strict_hits, row.soft_hits)
        for url, row in actual.items()
    } == expected


def test_tie_break_prefers_longer_host_then_block_rule(spark):
    rules = [UrlRule("block", "net", "/abc"), UrlRule("allow", "a.net", "/a")]
    rules += [UrlRule("allow", "io"), UrlRule("block", "io")]
    urls = ["http://a.net/abc", "http://b.io/", "http://c.com/xxx"]
    actual = run_url_filter(spark, urls, rules, UrlVocabulary((), {}))
    assert [actual[url].verdict for url in urls] == ["allow", "block", "allow"]
    with pytest.raises(SettingError):
        UrlRule("deny", "net")


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages_df = spark.sql(
        "SELECT explode(array(1, 1, NULL)) AS page_id, 'http://xxx.net' AS url"
    )
    assert [row.verdict for row in classify_urls(pages_df).collect()] == ["block"] * 3
    assert run_url_filter(spark, []) == {}


def test_sample_pages_match_sql(spark, data_dir):
    actual = queries.url_verdicts(spark, data_dir).toArrow()
    assert_matches_sql(actual, data_dir, LONGEST_MATCHING_URL_RULES)
