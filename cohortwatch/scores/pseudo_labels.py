"""Pseudo-labelling: use high-confidence predictions as training labels."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from cohortwatch.functions.constants import double_array_literal
from cohortwatch.functions.probabilities import (
    TIE_TOLERANCE,
    Probabilities,
    confidence,
    argmax_class,
    probability_columns,
)
from cohortwatch.names import LABEL, STUDENT
from cohortwatch.operators.folds import balanced_weights, class_counts
from cohortwatch.scores import blending
from cohortwatch.sources.scratch import materialize

PSEUDO_LABEL = "pseudo_label"

# Minimum probability for a pseudo-label, and the count that must be exceeded to train on them.
MIN_CONFIDENCE = 0.85
PSEUDO_LABEL_COUNT_THRESHOLD = 100


def pseudo_label(
    probabilities: Probabilities, min_confidence: float = MIN_CONFIDENCE
) -> Column:
    """Return the most probable class if it meets ``min_confidence``, otherwise null."""
    is_confident = confidence(probabilities) >= min_confidence - TIE_TOLERANCE
    return when(is_confident, argmax_class(probabilities))


def select_confident_students(
    scores: DataFrame, outcomes: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the pseudo-label and confidence of unlabelled students with a confident equal blend."""
    blend_df = blending.filter_unlabelled(blending.equal_blend(scores), outcomes)
    return blend_df.select(
        STUDENT,
        pseudo_label(probability_columns(), min_confidence).alias(PSEUDO_LABEL),
        confidence(probability_columns()).alias("confidence"),
    ).filter(col(PSEUDO_LABEL).isNotNull())


def build_training_set(
    scores: DataFrame,
    outcomes: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    count_threshold: int = PSEUDO_LABEL_COUNT_THRESHOLD,
) -> DataFrame:
    """Union the true labels and pseudo-labels, and add balanced class weights.

    Pseudo-labels are included only if there are more than ``count_threshold`` of them.
    """
    confident_df = select_confident_students(scores, outcomes, min_confidence)
    pseudo_df = confident_df.select(STUDENT, col(PSEUDO_LABEL).alias(LABEL))
    pseudo_df = materialize(pseudo_df, "pseudo-labels")
    labels = outcomes.select(STUDENT, LABEL, lit("true").alias("label_source"))
    counts = Counter(class_counts(labels))
    pseudo_counts = Counter(class_counts(pseudo_df))
    if pseudo_counts.total() > count_threshold:
        labels = labels.unionByName(pseudo_df.withColumn("label_source", lit("pseudo")))
        counts += pseudo_counts
    return labels.withColumn(
        "class_weight", double_array_literal(balanced_weights(counts))[col(LABEL)]
    )
