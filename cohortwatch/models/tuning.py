"""Tune boosting hyperparameters by cross-validated macro F1.

Trials are generated up front by Latin hypercube sampling, which covers every range evenly. They
are independent, so all trials and folds run in parallel; an adaptive search would leave most
cores idle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortwatch.models.settings import BoostingSettings
from cohortwatch.models.validation import cross_validate
from cohortwatch.names import FOLD, LABEL, MODEL, SEED
from cohortwatch.operators.folds import TUNING_FOLDS
from cohortwatch.operators.small_tables import local_table
from cohortwatch.scores.evaluation import macro_f1_by


@dataclass(frozen=True)
class ParamRange:
    """An inclusive range for one hyperparameter. Integer bounds produce integer values."""

    low: float
    high: float
    logarithmic: bool = False

    def at(self, share: float) -> float:
        if isinstance(self.low, int):
            return self.low + int(share * (self.high - self.low + 1))
        if self.logarithmic:
            return self.low * (self.high / self.low) ** share
        return self.low + share * (self.high - self.low)


@dataclass(frozen=True)
class Search:
    """A search over ``trials`` variations of ``base``, with ``spans`` as the search space."""

    name: str
    trials: int
    base: BoostingSettings
    spans: Mapping[str, ParamRange]

    def candidates(self, seed: int = SEED) -> list[BoostingSettings]:
        rng = np.random.default_rng(seed)
        trials = [{} for _ in range(self.trials)]
        for name, param_range in self.spans.items():
            quantiles = (
                rng.permutation(self.trials) + rng.random(self.trials)
            ) / self.trials
            for trial, quantile in zip(trials, quantiles.tolist(), strict=True):
                trial[name] = param_range.at(quantile)
        return [replace(self.base, **trial) for trial in trials]


_COMMON_RANGES = {
    "learning_rate": ParamRange(0.01, 0.1, logarithmic=True),
    "row_share": ParamRange(0.6, 1.0),
    "feature_share": ParamRange(0.5, 1.0),
    "l1_penalty": ParamRange(0.01, 2.0, logarithmic=True),
    "l2_penalty": ParamRange(0.01, 5.0, logarithmic=True),
}
WEIGHTED_SEARCH = Search(
    "weighted",
    trials=40,
    base=BoostingSettings(patience=50),
    spans={
        "rounds": ParamRange(500, 2000),
        "max_depth": ParamRange(4, 10),
        "max_leaves": ParamRange(31, 255),
        "min_leaf": ParamRange(10, 50),
        **_COMMON_RANGES,
    },
)
UNWEIGHTED_SEARCH = Search(
    "unweighted",
    trials=30,
    base=BoostingSettings(balanced=False, max_leaves=None, min_leaf=1, patience=50),
    spans={
        "rounds": ParamRange(300, 1500),
        "max_depth": ParamRange(3, 9),
        "min_leaf_weight": ParamRange(1, 20),
        **_COMMON_RANGES,
    },
)


@dataclass(frozen=True)
class Trial:
    search: str
    number: int
    settings: BoostingSettings
    fold_f1: list[float]

    @property
    def mean_f1(self) -> float:
        return fmean(self.fold_f1)


def run_searches(
    students: DataFrame,
    searches: Sequence[Search] = (WEIGHTED_SEARCH, UNWEIGHTED_SEARCH),
    folds: int = TUNING_FOLDS,
    seed: int = SEED,
) -> list[Trial]:
    """Cross-validate every candidate on the labelled rows from ``shuffle_students``."""
    candidates = {
        f"{search.name} {number}": (search.name, number, settings)
        for search in searches
        for number, settings in enumerate(search.candidates(seed), start=1)
    }
    models = {name: settings for name, (_, _, settings) in candidates.items()}
    scores = cross_validate(students.filter(col(LABEL).isNotNull()), models, folds)
    fold_metrics = macro_f1_by(scores, MODEL, FOLD).collect()
    f1 = {(row[MODEL], row[FOLD]): row["macro_f1"] for row in fold_metrics}
    return [
        Trial(*candidate, [f1.get((name, fold), 0.0) for fold in range(1, folds + 1)])
        for name, candidate in candidates.items()
    ]


def best_trial(trials: Sequence[Trial], search_name: str) -> Trial:
    """Return the search's trial with the highest mean macro F1; ties go to the earliest."""
    search_trials = [trial for trial in trials if trial.search == search_name]
    return max(search_trials, key=lambda trial: trial.mean_f1)


def trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial. ``min_leaf`` holds ``min_leaf_weight`` where that was tuned."""

    def to_row(trial: Trial) -> tuple:
        settings = trial.settings
        return (
            *(
                trial.search,
                trial.number,
                settings.rounds,
                settings.max_depth,
                settings.max_leaves,
            ),
            int(settings.min_leaf_weight) or settings.min_leaf,
            *(settings.learning_rate, settings.row_share, settings.feature_share),
            *(settings.l1_penalty, settings.l2_penalty),
            *(trial.fold_f1, trial.mean_f1, trial is best_trial(trials, trial.search)),
        )

    schema = (
        "search_name string, trial_no int, max_rounds int, max_depth int, max_leaves int, "
        "min_leaf int, learning_rate double, row_share double, feature_share double, "
        "l1_penalty double, l2_penalty double, "
        "fold_f1 array<double>, mean_f1 double, is_best boolean"
    )
    return local_table(spark, map(to_row, trials), schema)
