"""Test site rules on handwritten cases and mined rules against brute force. URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import lit

from stakeline.llm.association_rules import RuleThresholds
from stakeline.llm.url_filters import (
    ALLOW,
    BLOCK,
    apply_site_rules,
    classify_urls,
    learn_url_rules,
    build_site_rules,
)
from tests.llm.made_up import to_sorted_tuples, with_conflicting_columns

WORDS = "free win shop news blog mail best deal game home".split()


def make_pages_df(spark, rows):
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    conflicting_names = ("host", "path", "key", "tokens", "rule", "verdict", "site")
    return df.withColumns({name: lit(name) for name in conflicting_names})


def make_labelled_urls_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "url string, unwanted boolean")
    )


def tokenize_url(url):
    parts = zip(("host", "path", "query"), urlsplit(url.lower())[1:4])
    return {
        f"{name}:{word}"
        for name, part in parts
        for word in re.findall("[a-z]+|[0-9]+", part)
    }


def is_spam(url):
    """Return whether the URL has every token of a spam pattern. No single token is sufficient."""
    return any(
        spam_tokens <= tokenize_url(url)
        for spam_tokens in (
            {"host:free", "host:win"},
            {"host:shop", "path:deal", "query:ref"},
        )
    )


def random_urls(seed, count):
    rng = random.Random(seed)
    return [
        f"https://{'-'.join(rng.sample(WORDS, 3))}.example/{'/'.join(rng.sample(WORDS, 3))}"
        f"/{rng.randrange(10**6)}{rng.choice(['', '?REF=a', '#free'])}"
        for _ in range(count)
    ]


def reference_url_rules(rows, thresholds):
    total_counts = Counter()
    unwanted_counts = Counter()
    for url, is_unwanted in rows:
        for size in range(1, thresholds.max_tokens + 1):
            for antecedent in combinations(sorted(tokenize_url(url)), size):
                total_counts[antecedent] += 1
                unwanted_counts[antecedent] += is_unwanted
    min_count = max(thresholds.min_examples, thresholds.min_support * len(rows))
    rules = {
        antecedent: (count / len(rows), count / total_counts[antecedent])
        for antecedent, count in unwanted_counts.items()
        if count >= min_count
        and count / total_counts[antecedent] >= thresholds.min_confidence
    }
    return [
        (list(rule), *metrics)
        for rule, metrics in rules.items()
        if not any(
            subset in rules
            for size in range(len(rule))
            for subset in combinations(rule, size)
        )
    ]


@pytest.fixture(scope="module")
def learned(spark):
    """Learn URL rules from training data with 1% label noise."""
    rows = [
        (url, is_spam(url) != (i % 100 == 0))
        for i, url in enumerate(random_urls(1, 6000))
    ]
    return learn_url_rules(make_labelled_urls_df(spark, rows))


def test_longest_matching_site_rule_takes_precedence(spark):
    site_rules = build_site_rules(
        spark, {"net/": BLOCK, "Example.net/en/": ALLOW, "a.org/xy": ALLOW}
    )
    extra_rules = [
        ("org", "/xyz1", BLOCK),
        ("b.org", None, BLOCK),
        (None, "/", BLOCK),
        ("com", "/", None),
    ]
    site_rules = site_rules.union(
        spark.createDataFrame(extra_rules * 2, "host string, path string, v string")
    )
    expected = {
        "http://WWW.Example.NET/en/1?x#y": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?to=/en/": ("example.net", "", None, None),
        "http://internet/": ("internet", "/", None, None),
        "http://É.com/a://b.net/\n#c": ("É.com", "/a://b.net/\n", None, None),
        "http://a.org/xyz1": ("a.org", "/xyz1", "org/xyz1", BLOCK),
        "http://b.org": ("b.org", "", "b.org", BLOCK),
        **dict.fromkeys(["example.net/en/", "", None], ("", "", None, None)),
    }
    result = apply_site_rules(
        make_pages_df(spark, list(enumerate(expected))), site_rules
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (i, url, *expected[url]) for i, url in enumerate(expected)
    )


def test_mined_rules_match_brute_force_reference(spark):
    """Include a site whose URLs all share 30 tokens, so its rules span multiple token chunks."""
    rng = random.Random(0)
    thresholds = RuleThresholds(0.01, 5, 0.6)
    rows = [(url, is_spam(url) or rng.random() < 0.2) for url in random_urls(2, 700)]
    long_path = "/".join(a + b for a in "bcdef" for b in "uvwxyz")
    for number in range(120):
        first = rng.choice(["aa", "ab"])
        last = rng.choice(["zy", "zz"])
        rows.append(
            (f"x://long/{first}/{long_path}/{last}/{number}", first + last == "aazz")
        )
    ignored_rows = [rows[0], (None, True), ("https://free-win.example/", None)] * 50
    mined_rules = learn_url_rules(
        make_labelled_urls_df(spark, rows + ignored_rows), thresholds
    ).drop("key_token")
    expected = reference_url_rules(rows, thresholds)
    assert ["path:aa", "path:zz"] in [rule for rule, *_ in expected]
    assert to_sorted_tuples(mined_rules) == to_sorted_tuples(expected)


def test_blocks_held_out_spam_and_allows_other_urls(spark, learned):
    urls = random_urls(3, 2000)
    classified = classify_urls(
        make_pages_df(spark, list(enumerate(urls))),
        build_site_rules(spark, {}),
        learned,
    )
    assert sum(map(is_spam, urls)) > 100
    assert to_sorted_tuples(classified.select("url", "verdict")) == to_sorted_tuples(
        (url, BLOCK if is_spam(url) else ALLOW) for url in urls
    )


def test_site_rules_override_learned_rules_and_edge_cases_are_classified(
    spark, learned
):
    spam_url = "http://free.win/"
    trusted_url = "http://free.win.trusted/"
    long_url = "http://free." + ".".join(map(str, range(100_000))) + ".win/"
    rows = [
        (1, spam_url),
        (1, spam_url),
        (None, spam_url),
        (2, trusted_url),
        (3, None),
        (4, ""),
        (5, long_url),
    ]
    site_rules = build_site_rules(spark, {"trusted/": ALLOW})
    classified = classify_urls(make_pages_df(spark, rows), site_rules, learned)
    rule = ["host:free", "host:win"]
    assert to_sorted_tuples(
        classified.select("page_id", "verdict", "antecedent")
    ) == to_sorted_tuples(
        [(i, BLOCK, rule) for i in (1, 1, None, 5)]
        + [(2, ALLOW, rule), (3, ALLOW, None), (4, ALLOW, None)]
    )
    assert classify_urls(make_pages_df(spark, []), site_rules, learned).collect() == []


def test_blocks_no_urls_without_labels(spark):
    empty_rules = learn_url_rules(make_labelled_urls_df(spark, []))
    classified = classify_urls(
        make_pages_df(spark, [(1, "http://free.win/")]),
        build_site_rules(spark, {}),
        empty_rules,
    )
    assert empty_rules.collect() == [] and classified.first().verdict == ALLOW
