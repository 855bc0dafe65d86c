"""Classify pages by URL alone, before any content is fetched or read.

Manually maintained site rules take precedence. If none matches, association rules mined from
labelled URLs apply: token combinations that almost always indicate an unwanted page. Both rule
sets are tables of arbitrary size and are matched with equi-joins.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnull,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from stakeline.functions.text import null_as_empty
from stakeline.llm.association_rules import RuleThresholds, match_best_rules, mine_rules
from stakeline.operators.joins import lookup_join
from stakeline.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

URL_PARTS = ("host", "path", "query")
URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
TOKEN_PATTERN = r"\p{L}+|\p{N}+"


def build_site_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a site rules DataFrame from a mapping such as ``{"example.org/ads/": BLOCK}``."""
    if not set(verdicts.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a verdict must be {ALLOW} or {BLOCK}")
    parts = [[*name.partition("/"), verdict] for name, verdict in verdicts.items()]
    rule = explode(lit(parts).cast("array<array<string>>"))
    host, slash, rest, verdict = (col("rule")[i] for i in range(4))
    rules = spark.range(1, numPartitions=1).select(rule.alias("rule"))
    return rules.select(host, concat(slash, rest), verdict).toDF(
        "host", "path", "verdict"
    )


def apply_site_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and any matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and has A-Z lowercased; the path ends at the query or
    fragment. Both are empty if the URL is null or has no ``://``. A rule (``host``, ``path``,
    ``verdict``) matches its host and all subdomains by path prefix. The longest rule takes
    precedence, with ties resolved to block. A rule without a path matches every path, and rules
    without a host or a valid verdict are ignored. All input rows are preserved.
    """
    rules = _clean_site_rules(rules)
    max_labels = rules.agg(F.max(size(split("site", r"\.")))).first()[0] or 1
    sites = array([substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    # Look up each path once per distinct prefix length for its site, rather than once per rule.
    prefix_lengths = rules.groupBy("site").agg(
        collect_set(length("prefix")).alias("lengths")
    )

    parsed = pages.select(
        "page_id",
        "url",
        _url_key(),
        _ascii_lower(_url_part("host")).alias("host"),
        _url_part("path"),
    )
    host_suffixes = parsed.select(
        "key", "path", explode(array_distinct(sites)).alias("site")
    )
    path_prefixes = (
        lookup_join(host_suffixes, prefix_lengths, "site", "inner")
        .withColumn("length", explode("lengths"))
        .select("key", "site", left("path", "length").alias("prefix"))
    )
    name = concat("site", "prefix")
    best_matches = (
        lookup_join(path_prefixes, rules, ["site", "prefix"], "inner")
        .groupBy("key")
        .agg(F.max(struct(length(name), "verdict", name.alias("rule"))).alias("winner"))
    )
    return lookup_join(parsed, best_matches, "key").select(
        "page_id", "url", "host", "path", "winner.rule", "winner.verdict"
    )


def learn_url_rules(
    labelled: DataFrame, thresholds: RuleThresholds | None = None
) -> DataFrame:
    """Mine blocking rules from rows with a ``url`` and a boolean ``unwanted`` label.

    A token is a sequence of letters or of digits, lowercased and prefixed with its URL component,
    as in ``host:casino``. URLs are never truncated. Rows with a null URL or label are dropped. URLs
    are deduplicated and count as unwanted if any of their rows is labelled unwanted. Other columns
    are ignored, and empty input produces no rules.
    """
    examples = (
        labelled.select(col("url").cast("string"), col("unwanted").cast("boolean"))
        .dropna()
        .groupBy("url")
        .agg(bool_or("unwanted").alias("positive"))
        .select(_url_key(), _url_tokens(), "positive")
    )
    return mine_rules(
        materialize(examples, "labelled_urls"), thresholds or RuleThresholds()
    )


def classify_urls(
    pages: DataFrame, site_rules: DataFrame, learned_rules: DataFrame
) -> DataFrame:
    """Return the columns of :func:`apply_site_rules`, with a ``verdict`` for every row.

    If no site rule matches, a page is blocked when its URL contains all tokens of a rule in
    ``learned_rules``, and allowed otherwise. Null or empty URLs are allowed. ``antecedent`` and
    ``confidence`` describe the best matching learned rule, even if a site rule overrides it.
    Each input row produces one output row, including duplicates and rows with a null ID. Other
    columns are ignored, and empty input produces an empty result.
    """
    learned_matches = match_best_rules(
        pages.select(_url_key(), _url_tokens()), learned_rules
    )
    site_verdicts = apply_site_rules(pages, site_rules).select("*", _url_key())
    learned_verdict = when(isnull("antecedent"), ALLOW).otherwise(BLOCK)
    joined = lookup_join(site_verdicts, learned_matches, "key").drop("key")
    return joined.withColumn("verdict", coalesce("verdict", learned_verdict))


def _clean_site_rules(rules: DataFrame) -> DataFrame:
    site = _ascii_lower(col("host")).alias("site")
    prefix = null_as_empty("path").alias("prefix")
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    deduplicated = valid_rules.groupBy(site, prefix).agg(
        F.max("verdict").alias("verdict")
    )
    return materialize(deduplicated, "site_rules")


def _url() -> Column:
    return null_as_empty(col("url").cast("string"))


def _url_key() -> Column:
    """Hash the URL to a fixed-size join key, so per-token rows need not repeat the full URL."""
    return unhex(sha2(_url(), 256)).alias("key")


def _url_part(name: str) -> Column:
    return regexp_extract(_url(), URL_PATTERN, URL_PARTS.index(name) + 1).alias(name)


def _url_tokens() -> Column:
    def tokenize_part(part: str) -> Column:
        words = regexp_extract_all(lower(_url_part(part)), lit(TOKEN_PATTERN), 0)
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(concat(*map(tokenize_part, URL_PARTS))).alias("tokens")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
