"""Fit boosted trees and forests on one training set or on many concurrently."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from threading import BoundedSemaphore
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cohortwatch.models.boosting import FIT, BoostedModels
from cohortwatch.models.forests import ForestModel
from cohortwatch.models.settings import BoostingSettings, ForestSettings, TreeSettings
from cohortwatch.names import LABEL, MODEL
from cohortwatch.session import run_concurrently
from cohortwatch.sources.scratch import materialize

# Spark ML holds each forest entirely in memory, so limit the number of concurrent forests.
_forest_semaphore = BoundedSemaphore(3)


class Split(NamedTuple):
    """A train/test split: labelled students to train on and held-out students to score."""

    training: DataFrame
    unseen: DataFrame


def require_labels(students: DataFrame) -> DataFrame:
    """Return the labelled students, raising ``ValueError`` if there are none."""
    labelled = students.filter(col(LABEL).isNotNull())
    if labelled.isEmpty():
        raise ValueError("there are no labelled students to train on")
    return labelled


def fit(students: DataFrame, settings: TreeSettings) -> BoostedModels | ForestModel:
    """Fit one model on the labelled rows.

    Requires a ``validates`` column and a ``features`` column with no missing values.
    """
    if isinstance(settings, ForestSettings):
        return ForestModel.fit(require_labels(students), settings)
    return BoostedModels.fit([require_labels(students)], [settings])


def score_splits(
    splits: Sequence[Split], models: Mapping[str, TreeSettings]
) -> DataFrame:
    """Fit each model on each split; return held-out rows with probabilities and ``model_name``."""
    boosters = {
        name: config
        for name, config in models.items()
        if isinstance(config, BoostingSettings)
    }
    num_forests = len(splits) * (len(models) - len(boosters))

    def score_boosters() -> DataFrame:
        fitted = BoostedModels.fit(
            [split.training for split in splits], list(boosters.values())
        )
        scored = fitted.score_sets([split.unseen for split in splits])
        return scored.withColumn(
            MODEL, lit(list(boosters))[col(FIT) % len(boosters)]
        ).drop(FIT)

    def score_forest(name: str, split: Split) -> DataFrame:
        with _forest_semaphore:
            scored = ForestModel.fit(split.training, models[name], num_forests).score(
                split.unseen
            )
            return materialize(scored.withColumn(MODEL, lit(name)), "forest-scores")

    tasks = [score_boosters] if boosters else []
    tasks += [
        partial(score_forest, n, split)
        for n in models
        if n not in boosters
        for split in splits
    ]
    return reduce(
        DataFrame.unionByName, run_concurrently(splits[0].unseen.sparkSession, tasks)
    )
