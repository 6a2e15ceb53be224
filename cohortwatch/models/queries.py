"""Model jobs that run on a directory of input tables.

Jobs that produce metrics log them and also record them in ``report`` if one is given.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortwatch.models import oversampling, tuning
from cohortwatch.models.logistic import LogisticModel
from cohortwatch.models.scoring import with_predicted_risk
from cohortwatch.models.self_training import refine_with_pseudo_labels
from cohortwatch.models.settings import (
    BASE_MODELS,
    BOOSTED_TREES,
    EARLY_STOPPED_TREES,
    EXTRA_TREES,
    RANDOM_FOREST,
    WHOLE_COHORT_TREES,
    BoostingSettings,
    ForestSettings,
    TreeSettings,
)
from cohortwatch.models.stacking import stack
from cohortwatch.models.training import fit
from cohortwatch.models.validation import (
    cross_validate,
    held_out_scores,
    assign_folds,
    report_folds,
)
from cohortwatch.names import (
    FEATURES,
    FOLD,
    LABEL,
    MODEL,
    PREDICTED,
    PROBABILITIES,
    ROSTER,
    SEED,
    STUDENT,
)
from cohortwatch.operators.folds import TRAINING_FOLDS
from cohortwatch.plans.feature_matrix import read_feature_matrix
from cohortwatch.scores.meta_features import SCALED_FEATURES, meta_features
from cohortwatch.sources.scratch import materialize, resolve_output_folder
from cohortwatch.sources.tables import (
    TRAINING_TABLES,
    fingerprint_tables,
    read_scores_and_outcomes,
)


def _read_all_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feature_matrix(spark, data_dir, shuffle_seed=SEED).rows


def _read_labelled_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feature_matrix(
        spark, data_dir, labelled_only=True, shuffle_seed=SEED
    ).rows


def boosted_trees_risk(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BOOSTED_TREES
) -> DataFrame:
    """Score all students with boosted trees, holding out 20% of labelled rows."""
    return held_out_scores(_read_all_students(spark, data_dir), settings)


def whole_cohort_boosting(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = WHOLE_COHORT_TREES
) -> DataFrame:
    """Score a whole cohort of any size with boosted trees, holding out 20% of labelled rows."""
    return held_out_scores(_read_all_students(spark, data_dir), settings)


def random_forest_risk(
    spark: SparkSession, data_dir: str, settings: ForestSettings = RANDOM_FOREST
) -> DataFrame:
    """Score all students with a random forest, holding out 20% of labelled rows."""
    return held_out_scores(_read_all_students(spark, data_dir), settings)


def extra_trees_risk(
    spark: SparkSession, data_dir: str, settings: ForestSettings = EXTRA_TREES
) -> DataFrame:
    """Score all students with extremely randomised trees, holding out 20% of labelled rows."""
    return held_out_scores(_read_all_students(spark, data_dir), settings)


def boosted_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = EARLY_STOPPED_TREES,
) -> DataFrame:
    """Boost until validation loss stops improving, save the best model and return the loss curve."""
    model = fit(
        assign_folds(_read_labelled_students(spark, data_dir), TRAINING_FOLDS), settings
    )
    model.save(
        spark,
        f"{resolve_output_folder(spark, 'early-stopping', output_dir)}/classifier",
    )
    return model.rounds.select(
        "round_no",
        lit(settings.rounds).alias("round_limit"),
        lit(settings.patience).cast("int").alias("patience"),
        "train_loss",
        "validation_loss",
        (col("round_no") == model.rounds.filter("is_kept").count()).alias("is_best"),
    )


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[tuning.Search] = (
        tuning.WEIGHTED_SEARCH,
        tuning.UNWEIGHTED_SEARCH,
    ),
) -> DataFrame:
    """Run the hyperparameter searches and return each trial's settings and five-fold macro F1."""
    return tuning.trial_table(
        spark, tuning.run_searches(_read_labelled_students(spark, data_dir), searches)
    )


def logistic_meta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all students with a class-balanced logistic regression on the base model scores."""
    matrix = meta_features(*read_scores_and_outcomes(spark, data_dir))
    students = matrix.select(STUDENT, LABEL, col(SCALED_FEATURES).alias(FEATURES))
    return with_predicted_risk(LogisticModel.fit(students).score(students))


def minority_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic students that balance the risk classes of the labelled roster."""
    scaled = read_feature_matrix(spark, data_dir, labelled_only=True).scaled()
    return oversampling.generate_synthetic_students(
        materialize(scaled.rows, "scaled-features")
    )


def oversampled_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-fold cross-validation scores, oversampling and scaling within each training set."""
    matrix = read_feature_matrix(spark, data_dir, labelled_only=True, shuffle_seed=SEED)
    return oversampling.cross_validate_oversampled(
        matrix.rows, len(matrix.layout.names)
    )
