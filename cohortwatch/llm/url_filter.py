"""URL allowlists and blocklists, stored in a trie of reversed host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract,
    translate,
    when,
)

from cohortwatch.llm.corpus import iter_distinct_blocks, store, text_or_empty
from cohortwatch.session import ship_package

PAGE_ID = "page_id"
ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MATCH_TYPE = pa.struct(
    {"length": pa.int32(), "blocks": pa.bool_(), "rule": pa.string()}
)
_MATCH_DDL = "struct<length: int, blocks: boolean, rule: string>"


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _HOST_AND_PATH, 2)


class Match(NamedTuple):
    """A matching rule, ordered by precedence: the longest wins, and block rules win ties."""

    length: int
    blocks: bool
    rule: str


class RuleTrie:
    """A trie of nested dictionaries, keyed by reversed host labels and then by path segments.

    A rule's path may end mid-segment, so each rule is stored under its complete segments and
    indexed by the prefix that the next segment must match.
    """

    _PATHS, _RULES = 0, 1

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._root: dict = {}
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(
                    f"the rule for {host}{path} says {verdict!r}, not allow or block"
                )
            *segments, prefix = path.split("/")
            labels = reversed(host.split(".")) if host else ()
            node = self._root
            for key in (*labels, self._PATHS, *segments, self._RULES):
                node = node.setdefault(key, {})
            match = Match(len(host + path), verdict == BLOCK, host + path)
            by_prefix = node.setdefault(len(prefix), {})
            by_prefix[prefix] = max(match, by_prefix.get(prefix, match))

    @staticmethod
    def _walk(node: dict | None, keys: Iterable[str]) -> Iterator[dict]:
        keys = iter(keys)
        while node is not None:
            yield node
            node = node.get(next(keys, None))

    def matches(self, host: str, path: str) -> Iterator[Match]:
        segments = path.split("/")
        for host_node in self._walk(self._root, reversed(host.split("."))):
            path_nodes = self._walk(host_node.get(self._PATHS), segments)
            for segment, path_node in zip(segments, path_nodes, strict=False):
                for length, by_prefix in path_node.get(self._RULES, {}).items():
                    if match := by_prefix.get(segment[:length]):
                        yield match


def _apply(urls: DataFrame, rules: pa.Table) -> DataFrame:
    """Replace each row's ``match`` if one of these rules takes precedence."""
    rows = zip(*rules.to_pydict().values(), strict=True)
    trie = urls.sparkSession.sparkContext.broadcast(RuleTrie(rows))

    @arrow_udf(_MATCH_DDL)
    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches_per_url = map(trie.value.matches, hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [max(matches, default=None) for matches in matches_per_url], _MATCH_TYPE
        )

    return urls.withColumn(
        "match", greatest("match", find_longest_match("host", "path"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, trie_bytes: int = 4 << 20
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule matches by path prefix on its host and
    all subdomains; an empty host matches all hosts. The longest rule wins, and block rules win
    ties. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are preserved.
    Rules with a null verdict or host are ignored, and a null path is treated as empty. Rule sets
    larger than ``trie_bytes`` are split into several tries, applied in one pass each.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError("the default verdict must be allow or block")
    ship_package(pages.sparkSession)
    url = text_or_empty("url")
    urls = pages.select(
        PAGE_ID,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        lit(None).cast(_MATCH_DDL).alias("match"),
    )
    normalized_rules = rules.select(
        "verdict",
        _lower_ascii(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    for index, rule_batch in enumerate(
        iter_distinct_blocks(normalized_rules.dropna(), trie_bytes)
    ):
        urls = _apply(store(urls, "judged-urls") if index else urls, rule_batch)
    is_blocked = coalesce("match.blocks", lit(default == BLOCK))
    verdict = when(is_blocked, BLOCK).otherwise(ALLOW)
    return urls.select(PAGE_ID, "host", "path", "match.rule", verdict.alias("verdict"))
