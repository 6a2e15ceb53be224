"""Histogram aggregation and split search run in blocks to avoid copying full histograms."""

from __future__ import annotations

import tracemalloc

import numpy as np

from cohortwatch.models import trees
from cohortwatch.models.saplings import GrowingTree
from cohortwatch.models.settings import BoostingSettings


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_boosting_histograms_are_unpacked_in_feature_blocks():
    rng = np.random.default_rng(0)
    size = 20_000
    bins = 32
    nodes = 64
    binned = rng.integers(bins, size=(121, size), dtype="u1")
    node_ids = rng.integers(nodes, size=size)
    left_sums = trees._packed_left_sums(
        binned, np.full((2, size), 1 + 1j, np.complex64), bins
    )
    actual, peak_bytes = measure_peak_memory(
        lambda: left_sums(np.arange(size), node_ids, nodes)
    )
    counts = np.column_stack(
        [
            np.bincount(node_ids * bins + bin_ids, None, nodes * bins)
            for bin_ids in binned
        ]
    )
    np.testing.assert_array_equal(
        actual, [counts.reshape(nodes, bins, -1).cumsum(axis=1)] * 4
    )
    assert peak_bytes < 3 * actual.nbytes


def test_forest_split_search_processes_wide_level_in_node_blocks():
    rng, nodes = np.random.default_rng(0), 1500
    tree = GrowingTree(np.array([10, 10, 0]), 161, 9, rng)
    tree._add_level(np.tile([[10], [10], [0]], nodes))
    best_idx = rng.integers(13, size=nodes)
    split_bins = rng.integers(31, size=nodes)
    histograms = np.zeros((32, 3, 13, nodes), np.float32)
    node_ids = np.arange(nodes)
    histograms[split_bins, :2, :, node_ids] = 10
    (
        histograms[split_bins, 1, best_idx, node_ids],
        histograms[split_bins + 1, 1, best_idx, node_ids],
    ) = (0, 10)
    expected = tree.candidates[best_idx, node_ids], split_bins
    actual, peak_bytes = measure_peak_memory(
        lambda: tree.split(histograms, np.ones(3), 5)
    )
    np.testing.assert_array_equal(actual[:2], expected)
    assert peak_bytes < histograms.nbytes


def test_boosting_round_reads_sampled_features_without_copying():
    by_feature = np.random.default_rng(0).integers(32, size=(1000, 45_000), dtype="u1")
    binned = trees.BinnedFeatures(np.zeros((1000, 32)), by_feature)
    labels = by_feature[7] // 16
    settings = BoostingSettings(max_depth=1, feature_share=1.0)
    rounds = trees.boost_binned(binned, labels, labels > 2, settings)
    (tree, *_), peak_bytes = measure_peak_memory(lambda: next(rounds))
    assert tree.feature[0] == 7
    assert peak_bytes < 1.5 * by_feature.nbytes
