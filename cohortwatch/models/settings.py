"""Hyperparameters and presets for gradient-boosted trees and forests."""

from __future__ import annotations

from dataclasses import dataclass, replace

from cohortwatch.names import SEED


@dataclass(frozen=True, kw_only=True)
class BoostingSettings:
    """Settings for gradient boosting with softmax loss and one multi-output tree per round.

    Attributes:
        min_leaf: Minimum number of students per leaf, counted over the round's row sample.
        min_leaf_weight: Minimum Hessian sum per leaf, over the same sample.
        row_share: Fraction of the training students sampled in each round.
        feature_share: Fraction of the features sampled in each round. Every split considers all
            sampled features.
        bins: Maximum number of bins per feature. A feature with at most this many distinct values
            can be split between any two of them; otherwise thresholds are placed at quantiles.
        balanced: Give each class the same total weight.
        patience: If set, students flagged ``validates`` are held out for early stopping, and
            training stops after this many rounds without an improvement in validation loss.
        max_students: Maximum number of labelled students per model. Larger sets are downsampled to
            the students with the lowest ID hashes. None trains on all students, at the cost of one
            Spark job per level of every tree.
    """

    rounds: int = 2000
    learning_rate: float = 0.02
    max_depth: int = 8
    max_leaves: int | None = 127
    min_leaf: int = 15
    min_leaf_weight: float = 0.0
    row_share: float = 0.75
    feature_share: float = 0.75
    l1_penalty: float = 0.2
    l2_penalty: float = 1.5
    bins: int = 32
    balanced: bool = True
    patience: int | None = None
    max_students: int | None = 200_000
    seed: int = SEED


@dataclass(frozen=True, kw_only=True)
class ForestSettings:
    """Settings for a forest that trains on all students and averages per-tree class probabilities.

    Trees are independent, except that in a large forest up to 50 of them share the splits of nodes
    with more than 32,768 students (see ``branched_forests``).

    Attributes:
        bootstrap: Train each tree on its own bootstrap sample.
        bins: See ``BoostingSettings``.
        random_cuts: If set, use this many random thresholds per feature instead of quantiles.
        trees_per_part: Number of trees per training batch. A batch shares its random thresholds.
    """

    trees: int = 800
    max_depth: int = 18
    min_leaf: int = 5
    bootstrap: bool = True
    bins: int = 32
    random_cuts: int | None = None
    trees_per_part: int = 200
    balanced: bool = True
    seed: int = SEED


TreeSettings = BoostingSettings | ForestSettings

BOOSTED_TREES = BoostingSettings()
EARLY_STOPPED_TREES = replace(BOOSTED_TREES, patience=100)
# Each tree level scans all students, so use a few shallow trees with a high learning rate.
WHOLE_COHORT_TREES = BoostingSettings(
    rounds=30, learning_rate=0.3, max_depth=4, max_students=None
)
RANDOM_FOREST = ForestSettings()
EXTRA_TREES = ForestSettings(trees=1000, max_depth=20, bootstrap=False, random_cuts=6)

# Base models for stacking: five boosters of varying depth and regularisation, and two forests.
BASE_MODELS: dict[str, TreeSettings] = {
    "boost_a": EARLY_STOPPED_TREES,
    "boost_b": BoostingSettings(
        rounds=1500,
        learning_rate=0.03,
        max_depth=6,
        max_leaves=63,
        min_leaf=30,
        row_share=0.8,
        feature_share=0.7,
        l1_penalty=0.5,
        l2_penalty=2.0,
        patience=100,
        seed=123,
    ),
    "boost_c": BoostingSettings(
        rounds=1500,
        learning_rate=0.03,
        max_depth=7,
        max_leaves=None,
        min_leaf=1,
        min_leaf_weight=5,
        l2_penalty=2.0,
        balanced=False,
        patience=100,
    ),
    "boost_d": BoostingSettings(
        rounds=1000,
        learning_rate=0.05,
        max_depth=5,
        max_leaves=None,
        min_leaf=1,
        min_leaf_weight=10,
        row_share=0.8,
        feature_share=0.8,
        l1_penalty=0.5,
        l2_penalty=3.0,
        balanced=False,
        patience=50,
        seed=99,
    ),
    "boost_e": BoostingSettings(
        rounds=1000,
        learning_rate=0.05,
        max_depth=7,
        feature_share=1.0,
        l1_penalty=0.0,
        l2_penalty=3.0,
        patience=50,
    ),
    "extra_trees": EXTRA_TREES,
    "forest": RANDOM_FOREST,
}

# Boosted meta-learner, trained on the base models' probabilities.
STACKING_BOOSTER = BoostingSettings(
    rounds=500,
    max_depth=4,
    max_leaves=15,
    min_leaf=20,
    row_share=0.8,
    feature_share=0.8,
    l1_penalty=1.0,
    l2_penalty=2.0,
    patience=50,
)
