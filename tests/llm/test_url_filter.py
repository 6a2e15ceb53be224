from __future__ import annotations

import itertools
import random
import re

import pytest

from cohortwatch.llm.queries import URL_RULES, url_verdicts
from cohortwatch.llm.url_filter import RuleTrie, classify_urls
from cohortwatch.operators.small_tables import local_table
from tests.llm.corpora import assert_rows_equal, read_rows

RULES_SCHEMA = "verdict string, host string, path string"


def match_rules_by_brute_force(page_id, url, rules, default_verdict):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if (not domain or f".{host}".endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matches, default=(0, default_verdict, None))
    return page_id, host, path, rule, verdict


def test_verdicts_match_brute_force(spark, corpus):
    pages = read_rows(corpus, "pages", "page_id", "url")
    expected = [match_rules_by_brute_force(*page, URL_RULES, "allow") for page in pages]
    assert_rows_equal(url_verdicts(spark, corpus), expected)


@pytest.mark.parametrize("trie_bytes", [1 << 20, 500])
def test_resolves_overlapping_rules_in_single_or_multiple_tries(spark, trie_bytes):
    rng = random.Random(5)
    hosts = ["", "a", "b.a", "bb.a", "c.b.a", "b"]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y", "/x//", "/x/y/z"]
    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths[1:]))
        for _ in range(40)
    ]
    pages = list(
        enumerate(f"http://{h}{p}" for h, p in itertools.product(hosts, paths))
    )
    rules_df = local_table(
        spark, [*rules, (None, "a", "/"), ("block", None, "/")], RULES_SCHEMA
    )
    pages_df = local_table(spark, pages, "page_id long, url string")
    actual = classify_urls(pages_df, rules_df, "block", trie_bytes)
    assert_rows_equal(
        actual, [match_rules_by_brute_force(*page, rules, "block") for page in pages]
    )


def test_uses_default_verdict_without_rules(spark):
    pages = local_table(spark, [(1, "http://a/b")], "page_id long, url string")
    assert_rows_equal(
        classify_urls(pages, local_table(spark, [], RULES_SCHEMA)),
        [(1, "a", "/b", None, "allow")],
    )


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="not allow or block"):
        RuleTrie([("maybe", "org", "/")])
