"""Verify boosting rounds against an exhaustive split search and reference Newton steps."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from cohortwatch.models.settings import BASE_MODELS, BOOSTED_TREES, STACKING_BOOSTER
from cohortwatch.models.trees import boost, candidate_thresholds, softmax

SIZE, WIDTH = 400, 8
ALL_FALSE_MASK = np.zeros(SIZE, bool)


def make_cohort():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(SIZE, WIDTH)).round(1).astype(np.float32)
    signal = features[:, 0] * features[:, 1] + features[:, 2] + rng.normal(0, 0.5, SIZE)
    return features, np.digitize(signal, [0.4, 1.5])


def group_students_by_node(tree, features, row_indices):
    rows_by_node, depths = {0: row_indices}, {0: 0}
    for node, left in enumerate(tree.left):
        if left != node:
            right_mask = (
                features[rows_by_node[node], tree.feature[node]] > tree.threshold[node]
            )
            rows_by_node |= {
                left: rows_by_node[node][~right_mask],
                left + 1: rows_by_node[node][right_mask],
            }
            depths |= dict.fromkeys([left, left + 1], depths[node] + 1)
    return rows_by_node, depths


@pytest.mark.parametrize(
    "settings", [BOOSTED_TREES, BASE_MODELS["boost_c"], STACKING_BOOSTER]
)
def test_each_round_uses_best_splits_and_newton_step_from_updated_gradients(settings):
    features, labels = make_cohort()
    thresholds = candidate_thresholds(features, settings.bins)
    rng = np.random.default_rng(settings.seed)
    weights = (SIZE / 3 / np.bincount(labels))[labels, None] if settings.balanced else 1
    margins = np.zeros((SIZE, 3))
    for tree, loss, _ in boost(
        features, labels, ALL_FALSE_MASK, replace(settings, rounds=4)
    ):
        sampled_rows = rng.permutation(SIZE)[: round(settings.row_share * SIZE)]
        sampled_features = rng.permutation(WIDTH)[
            : round(settings.feature_share * WIDTH)
        ]
        probabilities = softmax(margins)
        gradients = weights * (np.eye(3)[labels] - probabilities)
        hessians = 1.5 * weights * probabilities * (1 - probabilities)

        def score_split(
            rows, feature, threshold, gradients=gradients, hessians=hessians
        ):
            score = 0
            for child_rows in (
                rows[features[rows, feature] <= threshold],
                rows[features[rows, feature] > threshold],
            ):
                child_weight = hessians[child_rows].sum() / 3
                if (
                    len(child_rows) < settings.min_leaf
                    or child_weight < settings.min_leaf_weight - 1e-4
                ):
                    return 0
                gradient_sum = gradients[child_rows].sum(axis=0)
                score += (
                    gradient_sum @ gradient_sum / (child_weight + settings.l2_penalty)
                )
            return score

        sampled_rows_by_node, depths = group_students_by_node(
            tree, features, sampled_rows
        )
        all_rows_by_node, _ = group_students_by_node(tree, features, np.arange(SIZE))
        assert 1 < max(depths.values()) <= settings.max_depth
        assert len(sampled_rows_by_node) < 2 * (settings.max_leaves or SIZE)
        for node, rows in sampled_rows_by_node.items():
            if tree.left[node] != node:
                best_score = max(
                    score_split(rows, feature, threshold)
                    for feature in sampled_features
                    for threshold in thresholds[feature]
                )
                chosen_score = score_split(
                    rows, tree.feature[node], tree.threshold[node]
                )
                assert chosen_score == pytest.approx(best_score, rel=1e-3)
                continue
            gradient_sum = gradients[rows].sum(axis=0)
            gradient_sum = np.sign(gradient_sum) * np.maximum(
                np.abs(gradient_sum) - settings.l1_penalty, 0
            )
            newton_step = gradient_sum / (
                hessians[rows].sum(axis=0) + settings.l2_penalty
            )
            margins[all_rows_by_node[node]] += settings.learning_rate * newton_step
        assert loss == pytest.approx(
            -np.log(softmax(margins)[np.arange(SIZE), labels]).mean()
        )


def test_tree_grows_to_exactly_max_leaves():
    ((tree, _, _),) = boost(
        *make_cohort(), ALL_FALSE_MASK, replace(BOOSTED_TREES, rounds=1, max_leaves=5)
    )
    assert np.sum(tree.left == np.arange(len(tree.left))) == 5


def test_validation_rows_do_not_affect_fitted_trees():
    (features, labels), validation_mask = make_cohort(), np.arange(SIZE) % 4 == 0
    settings = replace(BOOSTED_TREES, rounds=3)
    with_validation = boost(features, labels, validation_mask, settings)
    train_only = boost(
        features[~validation_mask],
        labels[~validation_mask],
        ALL_FALSE_MASK[~validation_mask],
        settings,
    )
    np.testing.assert_equal(
        [result[:2] for result in with_validation],
        [result[:2] for result in train_only],
    )


def test_thresholds_cover_all_low_cardinality_splits_and_high_cardinality_tails():
    ranks = np.arange(1000.0)
    features = np.column_stack([np.minimum(ranks, 2), ranks, 0 * ranks])
    low_cardinality, high_cardinality, constant = candidate_thresholds(features, 32)
    assert low_cardinality[np.isfinite(low_cardinality)].tolist() == [0.5, 1.5]
    assert (
        high_cardinality[0] < 5
        and high_cardinality[30] > 994
        and np.isinf(constant).all()
    )
