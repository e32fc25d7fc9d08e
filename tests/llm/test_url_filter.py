"""Test that indexed URL rule matching agrees with brute-force matching. All URLs are synthetic."""

import itertools
import re

import pytest

from poolsight.llm import url_filter
from poolsight.llm.queries import SITE_RULES
from tests.llm.support import (
    assert_native_plan,
    collect_by_id,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

HOSTS = [
    *(
        "com",
        "example.com",
        "WWW.Example.COM",
        "a.www.example.com",
        "awww.example.com",
        "net",
    ),
    *(
        "notexample.com",
        "example.com.org",
        "x.net",
        "xnet",
        "example.com:80",
        "me@example.com",
    ),
    *("É.net", "é.example.com", ".com", "example.com.", "", "a\nb.net", "exampleXcom"),
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/a?b#c",
    "/es/x",
    "?/en/",
    "#/fr/",
    "/example.com/en/",
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "a://net/fr/b://com/",
    "x://net/es/" + "y/" * 10**5,
]


def make_pages_df(spark, urls, ids=None):
    return spark.createDataFrame(
        [*zip(ids or range(len(urls)), urls)], "page_id long, url string"
    )


def make_site_rules(spark, rows=SITE_RULES):
    schema = "host string, path string, verdict string"
    return url_filter.build_site_rules(spark.createDataFrame(rows, schema))


def make_wildcard_rules(spark, rows):
    schema = "pattern string, host_only boolean, verdict string"
    return url_filter.build_wildcard_rules(spark.createDataFrame(rows, schema))


def reference_url_verdict(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in SITE_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"]
)
def test_site_rules_match_brute_force(spark, max_broadcast_bytes):
    urls = EDGE_CASE_URLS + [
        f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)
    ]
    classified_df = url_filter.classify_urls(
        make_pages_df(spark, urls), make_site_rules(spark), "allow", max_broadcast_bytes
    )
    expected = [
        (page_id, *reference_url_verdict(url)) for page_id, url in enumerate(urls)
    ]
    assert_same_rows(
        collect_sorted_rows(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        ),
        expected,
    )


def test_wildcards_match_whole_tokens_and_site_rules_take_precedence(spark):
    wildcard_rules_df = make_wildcard_rules(
        spark,
        [
            *(
                ("bets", True, "block"),
                ("buy-*-pills", False, "block"),
                ("*~*", False, "block"),
            ),
            *(
                ("bets.help", True, "allow"),
                ("tie", True, "allow"),
                ("tie", True, "block"),
            ),
            *((None, True, "block"), ("org", True, None)),
        ],
    )
    expected = {
        "http://free-BETS.org/": ("bets", "block"),
        "http://alphabets.org/": (None, "review"),
        "http://a.org/bets": (None, "review"),
        "http://bets.help.org/": ("bets.help", "allow"),
        "http://bets.com/": ("com/", "allow"),
        "http://a.org/Buy-blue-pills/": ("buy-*-pills", "block"),
        "http://a.org/buy-a/b-pills": (None, "review"),
        "http://a.org/~me": ("*~*", "block"),
        "http://tie.org": ("tie", "block"),
    }
    all_rules_df = wildcard_rules_df.unionByName(make_site_rules(spark))
    classified_df = url_filter.classify_urls(
        make_pages_df(spark, list(expected)), all_rules_df, default="review"
    )
    assert classified_df.orderBy("page_id").select("rule", "verdict").collect() == list(
        expected.values()
    )


def test_each_rule_is_indexed_under_its_rarest_token(spark):
    urls = [
        "x://www.example.com/en/",
        "x://example.com/en/",
        "x://example.com/es/",
        "x://net/es/",
    ]
    index_df = url_filter.build_rule_index(
        make_pages_df(spark, urls), make_site_rules(spark)
    ).select("rank.rule", "token")
    assert collect_by_id(index_df, "token", key="rule") == {
        "com/": "com",
        "example.com/en/": "en",
        "www.example.com/en/": "www",
        "net/es/": "net",
        "net/fr/": "fr",
    }


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    pages_df = make_pages_df(
        spark, ["x://net/es/"] * 3 + ["x://com/"], [1, 1, None, None]
    )
    pages_df = with_conflicting_columns(pages_df).selectExpr("*", "1 AS host")
    classified_df = url_filter.classify_urls(pages_df, make_site_rules(spark))
    expected = [(1, "block"), (1, "block"), (None, "allow"), (None, "block")]
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == expected
    assert_native_plan(classified_df)


def test_empty_tables(spark):
    assert url_filter.classify_urls(
        make_pages_df(spark, []), make_site_rules(spark)
    ).isEmpty()
    unmatched_df = url_filter.classify_urls(
        make_pages_df(spark, ["x://com/"]), make_site_rules(spark, []), default="block"
    )
    assert collect_sorted_rows(unmatched_df, "rule", "verdict") == [(None, "block")]
