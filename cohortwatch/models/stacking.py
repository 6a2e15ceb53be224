"""Stacking: train meta-learners on the base models' out-of-fold probabilities."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat

from cohortwatch.functions.numeric import array_mean
from cohortwatch.functions.probabilities import (
    from_array,
    argmax_class,
    blend_probabilities,
)
from cohortwatch.models.logistic import LogisticModel, Rotation
from cohortwatch.models.scoring import average_fold_scores
from cohortwatch.models.settings import STACKING_BOOSTER, TreeSettings
from cohortwatch.models.validation import (
    cross_validate,
    fold_splits,
    assign_folds,
    shuffle_students,
)
from cohortwatch.names import (
    CLASSES,
    FEATURES,
    FOLD,
    LABEL,
    PREDICTED,
    PROBABILITIES,
    RISK_CLASSES,
    SEED,
    STUDENT,
)
from cohortwatch.operators.folds import class_counts
from cohortwatch.report import Report
from cohortwatch.scores.evaluation import macro_f1_by_stage
from cohortwatch.scores.meta_features import (
    HARD_PREDICTIONS,
    SCALED_FEATURES,
    meta_features,
)
from cohortwatch.session import run_concurrently
from cohortwatch.sources.scratch import materialize

META_FOLDS = 5
# Blend weights for the base model average and the two meta-learners.
STACK_WEIGHTS = {"p_direct": 0.4, "p_boosted": 0.35, "p_logistic": 0.25}


def stack(
    scores: DataFrame,
    outcomes: DataFrame,
    report: Report,
    booster: TreeSettings = STACKING_BOOSTER,
    with_hard_predictions: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Return ``p_direct``, ``p_boosted``, ``p_logistic`` and ``p_stacked`` arrays per student.

    Labelled students are scored out of fold, by ``meta_fold``; others get the mean of the five fold
    models. ``with_hard_predictions`` adds each base model's predicted class to the meta-features.
    """
    features = col(SCALED_FEATURES)
    if with_hard_predictions:
        features = concat(features, col(HARD_PREDICTIONS).cast("array<double>"))
    meta_df = meta_features(scores, outcomes)
    mean_probs = array(*map(_mean_over_models, RISK_CLASSES)).alias("p_direct")
    students = shuffle_students(
        meta_df.select(STUDENT, LABEL, mean_probs, features.alias(FEATURES)), seed
    )

    tasks = [
        partial(cross_validate, students, {"boosted": booster}, META_FOLDS),
        partial(_cross_validate_logistic, students),
    ]
    boosted, logistic = run_concurrently(scores.sparkSession, tasks)
    probs = array(*PROBABILITIES)
    logistic = logistic.select(STUDENT, probs.alias("p_logistic"))
    joined = boosted.withColumn("p_boosted", probs).join(logistic, STUDENT)
    blend = blend_probabilities(
        *[(weight, from_array(col(name))) for name, weight in STACK_WEIGHTS.items()]
    )
    stacked = joined.select(
        STUDENT,
        LABEL,
        col(FOLD).alias("meta_fold"),
        *STACK_WEIGHTS,
        array(*blend).alias("p_stacked"),
        argmax_class(blend, tolerance=0.0).alias(PREDICTED),
    )
    stacked = materialize(stacked, "stacked-scores")
    report.add(
        "stacking_macro_f1", macro_f1_by_stage(stacked, [*STACK_WEIGHTS, "p_stacked"])
    )
    return stacked


def _mean_over_models(risk: int) -> Column:
    """Average the probability of class ``risk`` across the base models.

    Missing models are already imputed with this mean, so they do not affect the result.
    """
    return array_mean(F.filter(FEATURES, lambda _, index: index % CLASSES == risk))


def _cross_validate_logistic(students: DataFrame) -> DataFrame:
    rotation = Rotation.fit(students) if len(class_counts(students)) > 1 else None

    def score_fold(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        return LogisticModel.fit(train_df, rotation=rotation).score(test_df)

    splits = fold_splits(assign_folds(students, META_FOLDS), META_FOLDS)
    scores = run_concurrently(
        students.sparkSession, [partial(score_fold, *split) for split in splits]
    )
    return average_fold_scores(reduce(DataFrame.unionByName, scores))
