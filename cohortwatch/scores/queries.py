"""Jobs over the stored scores and outcomes of a prior intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.functions.probabilities import (
    confidence,
    argmax_class,
    probability_columns,
)
from cohortwatch.names import PROBABILITIES, STUDENT
from cohortwatch.operators.small_tables import local_table
from cohortwatch.scores import (
    blending,
    evaluation,
    multipliers,
    pseudo_labels,
    submission,
)
from cohortwatch.scores.meta_features import fold_scaler_statistics, meta_features
from cohortwatch.sources.scratch import resolve_output_folder
from cohortwatch.sources.tables import read_scores_and_outcomes, read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_scores")


def _blend_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, outcomes = read_scores_and_outcomes(spark, data_dir)
    return blending.equal_blend(scores).join(outcomes, STUDENT, "left")


def fold_averaged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's probabilities across folds and add predicted class and confidence."""
    averaged_df = blending.average_scores_by_model(_scores(spark, data_dir))
    confidence_df = averaged_df.withColumn(
        "confidence", confidence(probability_columns())
    )
    return blending.with_predicted_risk(confidence_df)


def equal_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one score per student, weighting all models equally."""
    return blending.with_predicted_risk(blending.equal_blend(_scores(spark, data_dir)))


def weighted_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equal blend with selected models upweighted in two stages."""
    return blending.with_predicted_risk(
        blending.weighted_blend(_scores(spark, data_dir))
    )


def adjusted_risk_scores(
    spark: SparkSession, data_dir: str, medium: float = 0.95, high: float = 1.10
) -> DataFrame:
    """Apply class multipliers to the equal blend and add the predicted class before and after."""
    risk = argmax_class(probability_columns())
    blend_df = blending.equal_blend(_scores(spark, data_dir)).withColumn(
        "risk_before", risk
    )
    adjusted_df = multipliers.apply_multipliers(blend_df, medium, high)
    return adjusted_df.select(
        STUDENT, *PROBABILITIES, "risk_before", risk.alias("risk_after")
    )


def meta_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot base-model probabilities and predicted classes into meta-learner features."""
    return meta_features(*read_scores_and_outcomes(spark, data_dir))


def fold_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust scaler statistics for the meta-features, holding out each fold in turn."""
    return fold_scaler_statistics(*read_scores_and_outcomes(spark, data_dir))


def confident_pseudo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlabelled students whose blended prediction is confident enough to train on."""
    return pseudo_labels.select_confident_students(
        *read_scores_and_outcomes(spark, data_dir)
    )


def pseudo_label_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union true labels and pseudo-labels, with class weights balanced over both."""
    return pseudo_labels.build_training_set(*read_scores_and_outcomes(spark, data_dir))


def model_macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold macro F1 and accuracy for each base model."""
    return evaluation.evaluate_by_model(*read_scores_and_outcomes(spark, data_dir))


def fold_macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold macro F1 for each model and for the equal blend."""
    scores, outcomes = read_scores_and_outcomes(spark, data_dir)
    return evaluation.evaluate_by_fold(
        blending.join_labels(blending.deduplicate_scores(scores), outcomes)
    )


def risk_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each base model."""
    return evaluation.confusion_counts(*read_scores_and_outcomes(spark, data_dir))


def risk_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and average precision, recall and F1 for the equal blend."""
    return evaluation.classification_report(_blend_with_labels(spark, data_dir))


def multiplier_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro F1 for every pair of class multipliers and flag the best pair."""
    grid = multipliers.search(_blend_with_labels(spark, data_dir))
    best = multipliers.select_best_point(grid)
    rows = [
        (point.medium_percent, point.high_percent, point.macro_f1, point is best)
        for point in grid
    ]
    schema = "medium_percent int, high_percent int, macro_f1 double, is_best boolean"
    return local_table(spark, rows, schema)


def multiplier_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gain from tuned multipliers on held-out folds."""
    return multipliers.cross_validate_multipliers(
        *read_scores_and_outcomes(spark, data_dir)
    )
