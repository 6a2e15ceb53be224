"""Roster jobs that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortwatch.names import FOLD, LABEL, ROSTER, SEED, STUDENT, TEST, TRAIN
from cohortwatch.operators import folds
from cohortwatch.roster import audit, grades, preprocessing
from cohortwatch.roster.codes import CategoryCodes
from cohortwatch.roster.columns import CATEGORY, columns_with_role, read_rosters
from cohortwatch.roster.features import build_features
from cohortwatch.sources.tables import read_table


def _read_train_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students_train")


def roster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both rosters and add grade statistics and grade-attendance interactions."""
    return build_features(read_rosters(spark, data_dir).drop(LABEL))


def grade_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's grade summary statistics, trend, and failing and warning counts."""
    rosters = grades.with_value_arrays(read_rosters(spark, data_dir))
    return rosters.select(
        ROSTER, STUDENT, *grades.grade_features(), grades.warning_count()
    )


def grade_attendance_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported attendance, its product and ratio with the mean grade, and a risk score."""
    rosters = grades.with_value_arrays(read_rosters(spark, data_dir))
    features = [*grades.reported_attendance_features(), *grades.interaction_features()]
    return rosters.select(ROSTER, STUDENT, *features)


def category_codes_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical columns of both rosters with codes fitted on the training roster."""
    rosters = read_rosters(spark, data_dir)
    categorical_df = rosters.select(
        ROSTER, STUDENT, *columns_with_role(rosters, CATEGORY)
    )
    return CategoryCodes.fit(categorical_df.filter(col(ROSTER) == TRAIN)).apply(
        categorical_df
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the numeric columns of both rosters with the training roster's medians."""
    return preprocessing.impute_medians(read_rosters(spark, data_dir))


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the numeric columns of both rosters using the training roster's quartiles."""
    return preprocessing.apply_robust_scaling(read_rosters(spark, data_dir))


def approx_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of the training roster's numeric columns."""
    return preprocessing.approximate_quartiles(_read_train_roster(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and balanced training weight of each risk class."""
    return folds.class_sizes(_read_train_roster(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each labelled student to one of ten training folds and one of five tuning folds."""
    shuffled = folds.shuffle_within_classes(
        _read_train_roster(spark, data_dir).select(STUDENT, LABEL), seed
    )
    return shuffled.select(
        STUDENT,
        LABEL,
        folds.fold_number(folds.TRAINING_FOLDS).alias(FOLD),
        folds.fold_number(folds.TUNING_FOLDS).alias("tuning_fold"),
    )


def roster_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both rosters: role, missing and distinct counts, min and max."""
    train, test = (
        audit.profile_roster(read_table(spark, data_dir, f"students_{roster}")).select(
            lit(roster).alias(ROSTER), "*"
        )
        for roster in (TRAIN, TEST)
    )
    return train.unionByName(test)


def student_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing attendance or notes, IDs on no roster, and submission template mismatches."""
    return audit.source_coverage(
        train=_read_train_roster(spark, data_dir),
        test=read_table(spark, data_dir, "students_test"),
        attendance=read_table(spark, data_dir, "attendance_series"),
        notes=read_table(spark, data_dir, "counsellor_notes"),
        template=read_table(spark, data_dir, "submission_template"),
    )
