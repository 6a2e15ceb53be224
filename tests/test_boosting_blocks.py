"""Check that boosting and scoring use bounded blocks regardless of student and tree counts."""

from __future__ import annotations

import tracemalloc

import numpy as np

from cohortwatch.models import boosting
from cohortwatch.models.settings import BoostingSettings
from cohortwatch.models.trees import boost, softmax


def make_cohort(n_students, width):
    features = (
        np.random.default_rng(0).normal(size=(n_students, width)).astype(np.float32)
    )
    return (
        features,
        np.digitize(features[:, 0] + features[:, 1], [0.4, 1.5]),
        np.zeros(n_students, bool),
    )


def test_boosting_round_does_not_copy_gradients_per_feature():
    features, labels, holdout_mask = make_cohort(40_000, 100)
    rounds = boost(features, labels, holdout_mask, BoostingSettings())
    next(rounds)
    tracemalloc.start()
    try:
        next(rounds)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * features.nbytes


def test_scores_accumulate_across_uneven_tree_and_student_blocks():
    features, labels, holdout_mask = make_cohort(700, 5)
    trees = boosting._run_boosting_rounds(
        0, boost(features, labels, holdout_mask, BoostingSettings(rounds=150)), None
    )
    true_class_probs = softmax(boosting._predict_margins(trees, features, 8))[
        np.arange(700), labels
    ]
    np.testing.assert_allclose(
        -np.log(true_class_probs).mean(), trees["train_loss"][-1].as_py(), rtol=1e-6
    )
