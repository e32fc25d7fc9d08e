"""Classify URLs against a list of pattern rules, using only built-in DataFrame functions.

A rule is a regular expression plus its literal tokens: alphanumeric runs that every matching URL
must contain as complete tokens. Each rule is indexed by its least frequent token across the URLs.
URL tokens are equi-joined to this index and only the candidate rules' regexes are evaluated, so the
cost does not grow with the length of the rule list.

Rules match against a URL's address: its host followed by its path. Build them with
`build_site_rules` and `build_wildcard_rules`, and combine rule lists with `unionByName`.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from poolsight.llm.frames import materialize

MAX_BROADCAST_BYTES = 32 << 20

# Added to every URL's tokens. Rules with no literal tokens are indexed by it.
_CATCH_ALL_TOKEN = ""
_BYTES_PER_RULE = 64


def extract_host(url: Column) -> Column:
    """Extract the host between the first `://` and `/`, `?` or `#`, lowercasing A-Z; else empty."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path between the host and `?` or `#`; empty if the URL is null or lacks `://`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from (`host`, `path`, `verdict`) rows, named by host and path.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. A null path
    is treated as empty and matches every path. Site rules take precedence over wildcard rules.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    # The path is a prefix match, so its last token may be only part of a URL token.
    literal = concat(host, lit("/"), regexp_replace(path, r"[A-Za-z0-9]+\z", ""))
    regex = concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        lit("(?![^/])"),
        _escape_regex(path),
    )
    return _rules(sites, "site", 1, concat(host, path), regex, literal)


def build_wildcard_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from (`pattern`, `host_only`, `verdict`) rows, named by their pattern.

    A pattern matches anywhere in the address, or in the host only, ignoring ASCII case. A `*`
    matches any characters except `/`. Otherwise a match cannot start or end inside a token, so
    `bets` matches `free-bets.example` but not `alphabets.example`.
    """
    pattern = col("pattern")
    body = array_join(transform(split(pattern, r"\*+"), _escape_regex), "[^/]*")
    regex = concat(
        when(col("host_only"), r"(?i)\A[^/]*?").otherwise("(?i)"),
        when(pattern.rlike(r"\A[A-Za-z0-9]"), "(?<![a-z0-9])").otherwise(""),
        body,
        when(pattern.rlike(r"[A-Za-z0-9]\z"), "(?![a-z0-9])").otherwise(""),
    )
    literal = regexp_replace(pattern, r"[A-Za-z0-9]*\*[A-Za-z0-9]*", "/")
    return _rules(patterns, "wildcard", 0, pattern, regex, literal)


def build_rule_index(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Index each rule by its `token` that occurs in the fewest page URLs."""
    token_counts = _with_url_parts(pages).select(_url_tokens()).groupBy("token").count()
    rule_tokens = rules.select("*", explode("tokens").alias("token")).drop("tokens")
    frequency_key = struct(coalesce("count", lit(0)), "token")
    return (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("rank", "regex")
        .agg(F.min(frequency_key)["token"].alias("token"))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule_kind`, `rule` and `verdict` for each row of `pages`.

    Among matching rules, precedence goes to site rules over wildcards, then to the longest rule,
    then to `block` over `allow`. If no rule matches, or the URL is null or has no `://`, the rule is
    null and the verdict is `default`. Rules with a null name or verdict are ignored. Null ids and
    duplicate rows are classified normally, other columns are ignored, and empty input gives no rows.

    The index is broadcast if its estimated size is at most `max_broadcast_bytes`. A larger index
    uses a shuffle join, where adaptive query execution splits partitions skewed by frequent tokens.
    """
    index = materialize(build_rule_index(pages, rules))
    rule_bytes = (
        octet_length("regex") + octet_length("rank.rule") + octet_length("token")
    )
    if (
        index.agg(F.sum(rule_bytes + _BYTES_PER_RULE)).first()[0] or 0
    ) <= max_broadcast_bytes:
        index = broadcast(index)

    # Salt with a hash of the page id to avoid skew when many pages share an address.
    salted_pages = _with_url_parts(pages).withColumn("salt", xxhash64("page_id"))
    best_matches = (
        salted_pages.filter("address <> ''")
        .select("address", "salt", _url_tokens())
        .join(index, "token")
        .filter(regexp_like("address", col("regex")))
        .groupBy("address", "salt")
        .agg(F.max("rank").alias("winner"))
    )
    return salted_pages.join(best_matches, ["address", "salt"], "left").select(
        "page_id",
        "host",
        "path",
        col("winner.kind").alias("rule_kind"),
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _rules(
    df: DataFrame,
    kind: str,
    priority: int,
    name: Column,
    regex: Column,
    literal: Column,
) -> DataFrame:
    """Convert rows to the common rule schema, in which the highest `rank` takes precedence."""
    rank = struct(
        lit(priority).alias("priority"),
        length(name).alias("length"),
        "verdict",
        name.alias("rule"),
        lit(kind).alias("kind"),
    )
    tokens = _tokens(literal)
    index_tokens = when(size(tokens) > 0, tokens).otherwise(
        array(lit(_CATCH_ALL_TOKEN))
    )
    valid_df = df.filter(name.isNotNull() & col("verdict").isNotNull())
    return valid_df.select(
        rank.alias("rank"), regex.alias("regex"), index_tokens.alias("tokens")
    )


def _with_url_parts(pages: DataFrame) -> DataFrame:
    url = col("url")
    url_parts = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    return url_parts.withColumn("address", concat("host", "path"))


def _url_tokens() -> Column:
    return explode(array_append(_tokens(col("address")), _CATCH_ALL_TOKEN)).alias(
        "token"
    )


def _tokens(text: Column) -> Column:
    return array_distinct(regexp_extract_all(_ascii_lower(text), lit("[a-z0-9]+"), 0))


def _escape_regex(text: Column) -> Column:
    """Escape the text so that it matches literally in a regular expression."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
