"""For large cohorts, each pass over the rows builds the histograms for two features."""

from __future__ import annotations

import numpy as np
import pytest

from cohortwatch.models import trees
from cohortwatch.models.settings import BoostingSettings


@pytest.mark.parametrize("width", [1, 6, 7])
def test_paired_and_per_feature_histograms_produce_same_trees(monkeypatch, width):
    rng, size = np.random.default_rng(0), 50_000
    features = rng.normal(size=(size, width)).astype(np.float32)
    labels = np.digitize(
        features[:, 0] + features[:, -1] + rng.normal(size=size), [0.4, 1.5]
    )
    train_data = features, labels, np.zeros(size, bool)
    settings = BoostingSettings(rounds=3, max_depth=3, feature_share=1.0)
    with monkeypatch.context() as patch:
        patch.setattr(trees, "BLOCK", size)
        baseline = list(trees.boost(*train_data, settings))

    monkeypatch.setattr(
        trees, "_left_sums", lambda *_: pytest.fail("a pass per feature")
    )
    for (tree, *_), (expected, *_) in zip(
        trees.boost(*train_data, settings), baseline, strict=True
    ):
        for field, expected_field in zip(tree, expected, strict=True):
            np.testing.assert_array_equal(field, expected_field)
