from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from cohortwatch.llm.components import connected_components
from cohortwatch.llm.hamming_join import close_pairs, spanning_links
from cohortwatch.llm.queries import read_corpus_table, simhash_groups
from cohortwatch.llm.simhash import drop_near_duplicates
from cohortwatch.operators.small_tables import local_table
from tests.llm.corpora import assert_rows_equal, read_texts


def fingerprint_by_brute_force(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    starts = range(max(1, len(words) - 2)) if words else ()
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest() for i in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def components_by_brute_force(values, max_distance):
    """Map each value to the smallest value in its connected component."""
    roots = {}
    for start in sorted(set(values)):
        stack = [] if start in roots else [start]
        roots.setdefault(start, start)
        while stack:
            value = stack.pop()
            neighbors = {
                v
                for v in values
                if v not in roots and hamming_distance(v, value) <= max_distance
            }
            roots.update(dict.fromkeys(neighbors, start))
            stack += neighbors
    return roots


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints(count):
    """Generate signed 64-bit fingerprints from random walks that flip a few bits per step."""
    rng, values = random.Random(3), {0, 2**64 - 1}
    while len(values) < count:
        value = (
            rng.getrandbits(64) if rng.random() < 0.1 else rng.choice(sorted(values))
        )
        for bit in rng.choices([*range(64), *range(56, 64)], k=rng.randint(1, 3)):
            value ^= 1 << bit
        values.add(value)
    return np.array(sorted(values), np.uint64).view(np.int64)


def test_groups_match_brute_force(spark, corpus):
    rows = [
        (doc_id, fingerprint_by_brute_force(text))
        for doc_id, text in read_texts(corpus)
    ]
    roots = components_by_brute_force({value for _, value in rows}, 2)
    first_doc_by_root = {}
    for doc_id, value in sorted(row for row in rows if row[0] is not None):
        first_doc_by_root.setdefault(roots[value], doc_id)
    expected = [
        (doc_id, f"{value:016x}", first_doc_by_root.get(roots[value]))
        for doc_id, value in rows
    ]
    assert_rows_equal(simhash_groups(spark, corpus), expected)


@pytest.mark.parametrize("budget", [0, 1, 2, 4])
def test_trie_traversal_finds_each_close_pair_once(budget):
    values = make_clustered_fingerprints(500)
    actual = [
        tuple(sorted(pair))
        for batch in close_pairs(values, None, budget)
        for pair in zip(*(side.tolist() for side in batch), strict=True)
    ]
    fingerprints = values.tolist()
    expected = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= budget
    ]
    assert sorted(actual) == sorted(expected)


def test_small_node_size_preserves_connected_components(spark):
    values = make_clustered_fingerprints(600).tolist()
    df = local_table(spark, [(value,) for value in values], "fingerprint long")
    actual = connected_components(spanning_links(df, 2, node_size=60))
    roots = components_by_brute_force(values, 2)
    assert_rows_equal(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(4).sample(range(200), 200)
    edges = local_table(
        spark, zip(nodes, nodes[1:], strict=False), "left long, right long"
    )
    assert_rows_equal(
        connected_components(edges), [(node, 0) for node in range(1, 200)]
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, odd_corpus):
    documents = read_corpus_table(spark, odd_corpus, "documents")
    representative_ids = {
        row.component_id for row in simhash_groups(spark, odd_corpus).collect()
    }
    expected = {
        tuple(row) for row in documents.collect() if row.doc_id in representative_ids
    }
    assert_rows_equal(drop_near_duplicates(documents), expected)
