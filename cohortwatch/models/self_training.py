"""Self-training: retrain with high-confidence pseudo-labels for unlabelled students."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from cohortwatch.functions.probabilities import (
    from_array,
    argmax_class,
    blend_probabilities,
)
from cohortwatch.models.settings import EARLY_STOPPED_TREES, TreeSettings
from cohortwatch.models.validation import cross_validate, assign_folds
from cohortwatch.names import FOLD, LABEL, PREDICTED, PROBABILITIES, ROSTER, STUDENT
from cohortwatch.operators.folds import TRAINING_FOLDS, class_counts
from cohortwatch.report import Report
from cohortwatch.scores.evaluation import macro_f1_by_stage
from cohortwatch.scores.pseudo_labels import (
    MIN_CONFIDENCE,
    PSEUDO_LABEL,
    PSEUDO_LABEL_COUNT_THRESHOLD,
    pseudo_label,
)
from cohortwatch.sources.scratch import materialize

# Weight of the retrained model in the final probability blend.
RETRAINED_WEIGHT = 0.3


def refine_with_pseudo_labels(
    students: DataFrame,
    initial_scores: DataFrame,
    report: Report,
    settings: TreeSettings = EARLY_STOPPED_TREES,
    folds: int = TRAINING_FOLDS,
    min_confidence: float = MIN_CONFIDENCE,
    count_threshold: int = PSEUDO_LABEL_COUNT_THRESHOLD,
) -> DataFrame:
    """Retrain with pseudo-labels and blend with the ``p_first`` array in ``initial_scores``.

    ``students`` must come from ``shuffle_students``. Pseudo-labelled students are added to every
    fold's training set, but validation uses only true labels. With at most ``count_threshold``
    pseudo-labels, retraining is skipped: ``p_retrained`` is null and ``p_final`` is ``p_first``.
    """
    initial_probs = from_array(col("p_first"))
    label_expr = when(col(LABEL).isNull(), pseudo_label(initial_probs, min_confidence))
    pseudo_labelled = (
        assign_folds(students, folds)
        .join(initial_scores.select(STUDENT, "p_first"), STUDENT)
        .select(ROSTER, STUDENT, LABEL, FOLD, "p_first", label_expr.alias(PSEUDO_LABEL))
    )
    pseudo_labelled = materialize(pseudo_labelled, "pseudo-labels")
    counts = class_counts(pseudo_labelled, PSEUDO_LABEL)
    should_retrain = sum(counts.values()) > count_threshold
    report.add("pseudo_labels", {"per_class": counts, "used": should_retrain})

    if should_retrain:
        augmented = students.join(
            pseudo_labelled.select(STUDENT, PSEUDO_LABEL), STUDENT
        )
        augmented = augmented.withColumn(LABEL, coalesce(LABEL, PSEUDO_LABEL))
        retrained = cross_validate(augmented, {"retrained": settings}, folds)
        retrained = retrained.select(
            STUDENT, array(*PROBABILITIES).alias("p_retrained")
        )
        retrained_probs = from_array(col("p_retrained"))
        blend = blend_probabilities(
            (1 - RETRAINED_WEIGHT, initial_probs), (RETRAINED_WEIGHT, retrained_probs)
        )
        refined = pseudo_labelled.join(retrained, STUDENT).withColumn(
            "p_final", array(*blend)
        )
        refined = materialize(refined, "refined-scores")
    else:
        refined = pseudo_labelled.withColumns(
            {"p_retrained": lit(None).cast("array<double>"), "p_final": col("p_first")}
        )

    stages = ["p_first", "p_retrained", "p_final"]
    report.add("self_training_macro_f1", macro_f1_by_stage(refined, stages))
    risk = argmax_class(from_array(col("p_final")), tolerance=0.0)
    return refined.select(
        *pseudo_labelled.columns, "p_retrained", "p_final", risk.alias(PREDICTED)
    )
