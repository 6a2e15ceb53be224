"""Self-join of 64-bit fingerprints by Hamming distance, using a binary trie.

Node pairs are traversed top-down, accumulating the Hamming distance between their paths, and are
pruned once they exceed the maximum distance. Spark joins expand the top of the trie four levels at
a time until every node fits in a task, so dense regions are split more deeply. Tasks then traverse
the remaining candidate pairs one bit at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    count,
    length,
    lit,
    lower,
    lpad,
    struct,
)

from cohortwatch.llm.components import spanning_stars
from cohortwatch.llm.corpus import store, store_with_size, task_count
from cohortwatch.operators.groups import lookup_join
from cohortwatch.operators.small_tables import local_table
from cohortwatch.session import ship_package

FINGERPRINT = "fingerprint"

_PAIR_BATCH_SIZE = 32_768


def as_hex(fingerprint: Column | str) -> Column:
    return lpad(lower(F.hex(fingerprint)), 16, "0")


class _Trie:
    """Implicit binary trie over sorted fingerprints, where each node is an index range."""

    def __init__(self, fingerprints: np.ndarray):
        self.leaves = np.sort(fingerprints.view(np.uint64))
        self._zeros_before: dict[int, np.ndarray] = {}

    def children(self, low: np.ndarray, high: np.ndarray, bit: int) -> list[tuple]:
        """Split each node's range into the child ranges where ``bit`` is 0 and where it is 1."""
        if bit not in self._zeros_before:
            is_zero = (self.leaves >> np.uint64(bit)) & np.uint64(1) == 0
            self._zeros_before[bit] = np.append(0, np.cumsum(is_zero)).astype(np.int32)
        split_idx = low + self._zeros_before[bit][high] - self._zeros_before[bit][low]
        return [(low, split_idx), (split_idx, high)]


def close_pairs(
    left: np.ndarray, right: np.ndarray | None, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of unequal pairs within ``max_distance``; self-join if ``right`` is None."""
    left_trie = _Trie(left)
    right_trie = left_trie if right is None else _Trie(right)
    roots = np.array(
        [[0], [len(left_trie.leaves)], [0], [len(right_trie.leaves)], [0]], np.int32
    )
    stack = [(63, roots)]
    while stack:
        bit, pairs = stack.pop()
        # Single-leaf nodes cannot branch further, so compute their full distance directly.
        at_leaves = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        lhs = left_trie.leaves[pairs[0, at_leaves]]
        rhs = right_trie.leaves[pairs[2, at_leaves]]
        is_match = (np.bitwise_count(lhs ^ rhs) <= max_distance) & (lhs != rhs)
        if is_match.any():
            yield lhs[is_match].view(np.int64), rhs[is_match].view(np.int64)
        if at_leaves.all():
            continue
        left_low, left_high, right_low, right_high, prefix_distance = pairs[
            :, ~at_leaves
        ]
        child_pairs = []
        right_children = right_trie.children(right_low, right_high, bit)
        for left_bit, (a, b) in enumerate(left_trie.children(left_low, left_high, bit)):
            for right_bit, (c, d) in enumerate(right_children):
                distance = prefix_distance + (left_bit != right_bit)
                is_candidate = (a < b) & (c < d) & (distance <= max_distance)
                if right is None:
                    is_candidate &= a <= c
                child_pairs.append(
                    np.stack([arr[is_candidate] for arr in (a, b, c, d, distance)])
                )
        pairs = np.concatenate(child_pairs, axis=1)
        for start in range(0, pairs.shape[1], _PAIR_BATCH_SIZE):
            stack.append((bit - 1, pairs[:, start : start + _PAIR_BATCH_SIZE]))


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Return child pairs within ``max_distance``, comparing only bits constant in both nodes."""
    a, b = (nodes.select(struct("*").alias(side)) for side in "ab")

    def exclusive_bits(side: str, other_side: str) -> Column:
        return col(f"{side}.always").bitwiseAND(bitwise_not(f"{other_side}.ever"))

    min_distance = bit_count(
        exclusive_bits("a", "b").bitwiseOR(exclusive_bits("b", "a"))
    )
    return (
        pairs.join(a, col("left") == col("a.parent"))
        .join(b, col("right") == col("b.parent"))
        .filter((col("a.path") <= col("b.path")) & (min_distance <= max_distance))
        .select(col("a.path").alias("left"), col("b.path").alias("right"))
    )


def _partition_trie(
    fingerprints: DataFrame, max_distance: int, node_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each fingerprint's node as a hex prefix (``path``), and the candidate node pairs."""
    pairs = local_table(
        fingerprints.sparkSession, [("", "")], "left string, right string"
    )
    assigned = fingerprints.withColumns({"path": lit(""), "crowded": lit(True)})
    while True:
        depth = length("path") + col("crowded").isNotNull().cast("int")
        path = F.left(as_hex(FINGERPRINT), depth).alias("path")
        assigned = assigned.select(FINGERPRINT, col("path").alias("parent"), path)
        node_stats = assigned.groupBy("parent", "path").agg(
            (count("*") > node_size).alias("crowded"),
            bit_and(FINGERPRINT).alias("always"),
            bit_or(FINGERPRINT).alias("ever"),
        )
        nodes = store(node_stats, "trie-nodes")
        pairs = store(_expand_node_pairs(pairs, nodes, max_distance), "trie-pairs")
        oversized = store_with_size(nodes.filter("crowded").select("path", "crowded"))
        if oversized.is_empty:
            return assigned, pairs
        assigned = store(
            lookup_join(assigned, oversized, ["path"], col(FINGERPRINT)), "trie-leaves"
        )


def spanning_links(
    fingerprints: DataFrame, max_distance: int, node_size: int = 32_768
) -> DataFrame:
    """Return edges (``left``, ``right``) between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` bits, but each
    task emits at most one edge per fingerprint it holds. ``node_size`` limits the fingerprints per
    trie node and does not affect the components.
    """
    spark = fingerprints.sparkSession
    ship_package(spark)
    assigned, pairs = _partition_trie(
        fingerprints.select(FINGERPRINT), max_distance, node_size
    )
    nodes = assigned.groupBy("path").agg(collect_list(FINGERPRINT).alias("leaves"))

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                left, right = (
                    batch[side][row].values.to_numpy() for side in ("ours", "theirs")
                )
                is_self_join = batch["left"][row] == batch["right"][row]
                edges = np.zeros((2, 0), np.int64)
                for matches in close_pairs(
                    left, None if is_self_join else right, max_distance
                ):
                    edges = spanning_stars(*np.concatenate([edges, matches], axis=1))
                yield pa.record_batch(list(edges), ["left", "right"])

    return (
        pairs.join(nodes.toDF("left", "ours"), "left")
        .repartition(task_count(spark), "right")
        .join(nodes.toDF("right", "theirs"), "right")
        .mapInArrow(compute_edges, "left long, right long")
    )
