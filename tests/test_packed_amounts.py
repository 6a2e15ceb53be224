"""For large cohorts, gradients, Hessians and counts are aggregated in a single pass."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from cohortwatch.models import trees
from cohortwatch.models.settings import BoostingSettings


def test_each_feature_pair_is_aggregated_in_one_pass(monkeypatch):
    features = np.random.default_rng(0).normal(size=(50_000, 6)).astype(np.float32)
    labels = np.digitize(features[:, 0], [0.4, 1.5])
    monkeypatch.setattr(np, "add", Mock(wraps=np.add))
    next(
        trees.boost(
            features,
            labels,
            labels < 0,
            BoostingSettings(max_depth=1, feature_share=1.0),
        )
    )
    assert np.add.at.call_count == 3


@pytest.mark.parametrize("nodes", [1, 250])
def test_packed_statistics_match_separate_sums(nodes):
    rng = np.random.default_rng(0)
    size = 200_000
    bins = 32
    binned = rng.integers(bins, size=(3, size), dtype="u1")
    node_ids = rng.integers(nodes, size=size)
    grad_x = rng.normal(-1, 2, size)
    grad_y = rng.normal(1, 2, size)
    hessian = rng.random(size)
    packed_stats = np.array([grad_x + 1j * grad_y, hessian + 1j], np.complex64)
    actual = trees._packed_left_sums(binned, packed_stats, bins)(
        np.arange(size), node_ids, nodes
    )
    for sums, weights, tol_scale in zip(
        actual, (grad_x, hessian, grad_y, None), (1, 1, 1, 0), strict=True
    ):
        expected = np.column_stack(
            [np.bincount(node_ids * bins + bin_ids, weights) for bin_ids in binned]
        )
        expected = expected.reshape(nodes, bins, -1).cumsum(axis=1)
        np.testing.assert_allclose(
            sums, expected, rtol=1e-4 * tol_scale, atol=0.01 * tol_scale
        )
