"""Average scores across folds and blend them across models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, when

from cohortwatch.functions.probabilities import (
    argmax_class,
    mean_probabilities,
    blend_probabilities,
    alias_probabilities,
    probability_columns,
)
from cohortwatch.limits import repartition_by_row_limit
from cohortwatch.names import FOLD, LABEL, MODEL, PREDICTED, PROBABILITIES, STUDENT

# Model weights for each stage; the remaining weight goes to the previous stage's blend.
BLEND_STAGES = ({"boost_a": 0.35, "forest": 0.25}, {"boost_b": 0.3})


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate scores, repartitioning by student so later steps can reuse the partitioning."""
    return repartition_by_row_limit(
        scores.select(STUDENT, MODEL, FOLD, *PROBABILITIES), STUDENT
    ).distinct()


def average_scores_by_model(scores: DataFrame) -> DataFrame:
    """Average scores across folds for each student and model. Duplicate rows count once."""
    grouped = deduplicate_scores(scores).groupBy(STUDENT, MODEL)
    return grouped.agg(
        count("*").alias("fold_count"), *alias_probabilities(mean_probabilities())
    )


def equal_blend(scores: DataFrame) -> DataFrame:
    """Average each student's model scores with equal weights, regardless of fold count."""
    grouped = average_scores_by_model(scores).groupBy(STUDENT)
    return grouped.agg(
        count("*").alias("model_count"), *alias_probabilities(mean_probabilities())
    )


def model_score_or_blend(model: str) -> list[Column]:
    """Return aggregate expressions for the model's scores, falling back to the equal blend.

    Apply them to the output of ``average_scores_by_model``, grouped by student.
    """
    return [
        coalesce(F.max(when(col(MODEL) == model, col(name))), avg(name))
        for name in PROBABILITIES
    ]


def weighted_blend(
    scores: DataFrame, stages: Sequence[Mapping[str, float]] = BLEND_STAGES
) -> DataFrame:
    """Start from the equal blend and apply each stage's model weights in order."""
    blend = mean_probabilities()
    for weights in stages:
        weighted_scores = [
            (weight, model_score_or_blend(model)) for model, weight in weights.items()
        ]
        blend = blend_probabilities(
            (1 - sum(weights.values()), blend), *weighted_scores
        )
    return (
        average_scores_by_model(scores)
        .groupBy(STUDENT)
        .agg(*alias_probabilities(blend))
    )


def with_predicted_risk(scores: DataFrame) -> DataFrame:
    return scores.withColumn(PREDICTED, argmax_class(probability_columns()))


def join_labels(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join the ``dropout_risk`` label to the scores, keeping only students with a known outcome."""
    return scores.join(outcomes.select(STUDENT, LABEL), STUDENT)


def filter_unlabelled(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    return scores.join(outcomes, STUDENT, "left_anti")
