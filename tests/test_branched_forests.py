"""Check that large forests train in bounded partitions while each tree still uses all students."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from cohortwatch.models.saplings import GrowingTree
from cohortwatch.models.trees import bin_numbers
from cohortwatch.operators.matrices import to_list_array
from tests.support import to_probability_matrix

SIZE, CELL = 1500, 400
FEATURES = np.random.default_rng(0).normal(size=(SIZE, 6)).astype(np.float32)
LABELS = np.digitize(FEATURES[:, 0] + FEATURES[:, 1], [0.4, 1.5])


def table(spark, features):
    columns = {
        "student_id": np.arange(SIZE),
        "dropout_risk": LABELS.astype(np.int32),
        "features": to_list_array(features.astype(float)),
    }
    return spark.createDataFrame(pa.table(columns))


def predict_probabilities(model, students):
    return to_probability_matrix(model.score(students).toArrow().sort_by("student_id"))


def test_node_selects_best_valid_split_among_candidate_features():
    bins = np.digitize(FEATURES, [-2, -1, 0, 1, 2])
    class_weights = 1 / np.bincount(LABELS)

    def compute_purity(feature, threshold):
        child_labels = (
            LABELS[bins[:, feature] <= threshold],
            LABELS[bins[:, feature] > threshold],
        )
        if min(map(len, child_labels)) < 300:
            return 0
        weighted_counts = [
            np.bincount(labels, minlength=3) * class_weights for labels in child_labels
        ]
        return sum(counts @ counts / counts.sum() for counts in weighted_counts)

    for seed in range(20):
        tree = GrowingTree(np.bincount(LABELS), 6, 1, np.random.default_rng(seed))
        candidates = set(tree.candidates[:, 0])
        histograms = tree.histograms(
            bins, (6 * np.arange(SIZE), 0 * LABELS, LABELS, None), 6
        )
        (feature,), (threshold,), _ = tree.split(histograms, class_weights, 300)
        best_purity = max(
            compute_purity(candidate, bin_index)
            for candidate in candidates
            for bin_index in range(5)
        )
        assert len(candidates) == 3
        assert compute_purity(feature, threshold) == pytest.approx(best_purity)
