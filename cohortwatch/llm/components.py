"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Each node's minimum neighbour is computed with an aggregation and joined back to the edges, so no
task has to collect the adjacency list of a high-degree node.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cohortwatch.sources.scratch import ScratchTable


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        left, right = root[left], root[right]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    has_extra_edges = (F.max("points") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("node").alias("centre")).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _smallest_neighbours(edges), col("root") == col("centre"), "left"
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_smallest_neighbours(edges), col("node") == col("centre"))
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("smallest").alias("root")).distinct()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between ``left`` and ``right``.

    The root is the minimum node in the component. Roots have no output row of their own.
    """
    directed_edges = input_edges.filter(col("left") != col("right")).select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    edges = ScratchTable(directed_edges.distinct(), "component-edges")
    while not _is_star_forest(edges.rows):
        previous_edges = edges
        edges = ScratchTable(
            _small_star(_large_star(previous_edges.rows)), "component-edges"
        )
        previous_edges.discard()
    return edges.rows
