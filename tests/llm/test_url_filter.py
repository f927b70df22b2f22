"""Test the URL filter against a brute-force match of every rule against every URL."""

import random
import re

import pytest

from showledger.llm import queries
from showledger.llm.url_filter import _build_rule_index, filter_urls
from tests.llm.corpora import (
    ascii_lower,
    get_data_folder,
    uses_python_udf,
    read_test_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

RULES = [
    *queries.URL_RULES,
    ("example.net", "/en/", "allow"),
    ("ADS.*", None, "block"),
    ("*", "/*.exe", "block"),
    ("a.org", "/e", "block"),
    ("a.org", "/e", "allow"),
    ("com", "/a+(b)/", "block"),
    (None, "/", "block"),
    ("com", "/", None),
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://",
    "http://net",
    "http://a.net?x=/en/",
    "HTTP://WWW.Example.NET/en/",
    "http://É.example.net/EN/",
    "http://example.net:80/en/",
    "http://badexample.net/en/",
    "http://example.net.a.org/en/",
    "x?u=http://example.com/de/#://b.net/",
    "http://a\n.net/\n",
    "http://example.com/de/" + "long/" * 50_000,
]


def make_pages_and_rules_dfs(spark, pages, rules):
    return (
        with_conflicting_columns(make_df(spark, pages, "page_id long, url string")),
        with_conflicting_columns(
            make_df(spark, rules, "host string, path string, verdict string")
        ),
    )


def brute_force_url_filter(pages, rules):
    def wildcard_to_regex(pattern):
        return ".*".join(map(re.escape, pattern.split("*")))

    rules = [
        (ascii_lower(h), p or "", verdict) for h, p, verdict in rules if h and verdict
    ]
    for page_id, url in set(pages):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = ascii_lower(host)
        matching_rules = [
            (len(h + p), verdict, h + p)
            for h, p, verdict in rules
            if re.fullmatch(rf"(?s)(.*\.)?{wildcard_to_regex(h)}", host)
            and re.match(wildcard_to_regex(p), path, re.S)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        yield page_id, host, path, rule, verdict


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_verdicts_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(8)
    host_labels = "a ads example net com org".split()
    segments = ["en", "de", "fr", "", "a+(b)", "b.exe"]
    urls = [
        "/".join(
            [
                "https:/",
                ".".join(rng.choices(host_labels, k=rng.randint(1, 3))),
                *path_segments,
            ]
        )
        for path_segments in (
            rng.choices(segments, k=rng.randrange(4)) for _ in range(3000)
        )
    ]
    pages = [*enumerate(urls + EDGE_CASE_URLS), (0, urls[0]), (None, "http://a.net/")]
    result_df = filter_urls(
        *make_pages_and_rules_dfs(spark, pages, RULES), broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(result_df, brute_force_url_filter(pages, RULES))


def test_indexes_rule_by_least_frequent_token(spark):
    _, rules_df = make_pages_and_rules_dfs(
        spark, [], [("example.net", "/en/x", "allow"), ("*", "/*", "block")]
    )
    tokens_df = make_df(
        spark, [("example",), ("net",), ("net",)] * 2 + [("/en",)], "token string"
    )
    index_df = _build_rule_index(rules_df, tokens_df).select("rule", "token")
    assert_same_rows(index_df, [("example.net/en/x", "/en"), ("*/*", "*")])


def test_empty_tables(spark):
    assert filter_urls(*make_pages_and_rules_dfs(spark, [], RULES)).collect() == []
    result_df = filter_urls(
        *make_pages_and_rules_dfs(spark, [(1, "ftp://a/b")], []), default="block"
    )
    assert_same_rows(result_df, [(1, "a", "/b", None, "block")])


def test_query_matches_brute_force_on_stored_pages(spark):
    result_df = queries.url_verdicts(spark, str(get_data_folder()))
    assert_same_rows(
        result_df,
        brute_force_url_filter(
            read_test_table("pages", "page_id", "url"), queries.URL_RULES
        ),
    )
    assert not uses_python_udf(result_df)
