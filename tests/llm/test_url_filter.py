"""Test URL filtering against a brute-force reference that checks every rule for every URL."""

from __future__ import annotations

import re
from random import Random

import pytest

from ordermill.llm.queries import URL_RULES
from ordermill.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_same_rows,
    with_clashing_columns,
)
from tests.support import create_df


def judged(spark, urls, rules, **options):
    return apply_url_rules(
        create_df(spark, zip(urls), "url string"),
        create_rule_table(spark, rules),
        **options,
    )


def brute_force_url_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_known_urls_get_expected_verdicts(spark):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (
            "https://Blog.EXAMPLE.net/en/1?x=/de/#top",
            "blog.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://É.org/fr/a://b\n", "É.org", "/fr/a://b\n", "org/fr/", "allow"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *[("ftp://example.com/de/", "example.com", "/de/", "example.com/de/", "block")]
        * 2,
        ("file:///net/", "", "/net/", None, "allow"),
        *((url, "", "", None, "allow") for url in ("example.net/", "", None)),
    ]
    assert_same_rows(judged(spark, [case[0] for case in cases], URL_RULES), cases)


@pytest.mark.parametrize("seed", [1, 2])
def test_deeply_nested_rules_match_brute_force_across_partitions(
    spark, like_a_cluster, seed
):
    rng = Random(seed)

    def random_host_path(max_labels, max_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("ab/\x00\U0010ffff", k=max_length)))[
                : rng.randint(0, max_length)
            ],
        )

    rules = [
        (*random_host_path(3, 4), rng.choice(["allow", "block"])) for _ in range(500)
    ]
    urls = ["http://" + "".join(random_host_path(4, 6)) for _ in range(2000)] + [
        f"http://a.b/a{n}" for n in range(1000)
    ]
    assert_same_rows(
        judged(spark, urls, rules),
        [brute_force_url_verdict(url, rules) for url in urls],
    )


def test_handles_null_rule_fields_and_default_verdict(spark):
    rules = [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("a", "/", None),
        ("B", None, "allow"),
    ]
    result = judged(
        spark, ["http://a/", "http://b", None], rules, default="block"
    ).select("host", "rule", "verdict")
    assert_same_rows(
        result, [("a", None, "block"), ("b", "b", "allow"), ("", None, "block")]
    )


def test_empty_tables(spark):
    assert judged(spark, [], URL_RULES).isEmpty() and judged(spark, [], []).isEmpty()
    assert judged(spark, ["http://a.net/"], []).first().verdict == "allow"


def test_preserves_other_columns(spark):
    pages_df = with_clashing_columns(
        create_df(spark, [("http://a.net/",)], "url string")
    )
    assert_clashing_columns_preserved(
        apply_url_rules(pages_df, create_rule_table(spark, URL_RULES)),
        "host",
        "verdict",
    )
