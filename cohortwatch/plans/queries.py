"""Jobs that combine the roster, attendance and note tables in an input directory.

Jobs that write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.names import FEATURES, LABEL, ROSTER, STUDENT
from cohortwatch.notes.cues import CueTerms
from cohortwatch.plans.end_to_end import FULL_METHOD, predict_dropout_risk
from cohortwatch.plans.feature_matrix import read_feature_matrix
from cohortwatch.plans.inputs import StudentRecords, WordLists
from cohortwatch.plans.interactions import cross_source_features
from cohortwatch.sources import files
from cohortwatch.sources.scratch import resolve_output_folder
from cohortwatch.sources.tables import read_table

REFRESH_FROM = datetime(2025, 8, 1, tzinfo=UTC)
BACKTEST_CUTOFFS = tuple(
    datetime(year, month, 1, tzinfo=UTC)
    for year, month in ((2024, 7), (2025, 1), (2025, 7), (2026, 1))
)


def dropout_risk_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline, write the submission and report, and return each student's final risk."""
    return predict_dropout_risk(
        spark, data_dir, resolve_output_folder(spark, "dropout-risk", output_dir)
    )


def dropout_risk_full_method(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline with all options enabled and return the scores with the extra features."""
    output_features = (
        *("sent_compound", "att_streak_count", "att_current_streak"),
        *("note_count", "mean_note_chars", "max_note_chars", "grade_warning_count"),
        *("grade_x_sentiment", "att_x_risk_words", "combined_decline"),
    )
    folder = resolve_output_folder(spark, "dropout-risk", output_dir)
    return predict_dropout_risk(
        spark, data_dir, folder, replace(FULL_METHOD, shown=output_features)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined, median-imputed roster, attendance and note features for both rosters."""
    return read_feature_matrix(spark, data_dir).as_columns()


def scaled_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the robust-scaled feature matrix, split into ``features`` and ``topic_features``.

    Feature names are stored in the column metadata and written to ``feature_names.json``.
    """
    matrix = read_feature_matrix(spark, data_dir).scaled()
    names = matrix.layout.names
    folder = resolve_output_folder(spark, "feature-vectors", output_dir)
    files.write_json(spark, f"{folder}/feature_names.json", names)

    def slice_features(name: str, start: int, end: int) -> Column:
        values = F.slice(FEATURES, start + 1, end - start)
        return values.alias(name, metadata={"names": names[start:end]})

    topics_start = len(names) - matrix.layout.components
    vector_cols = [
        slice_features(FEATURES, 0, topics_start),
        slice_features("topic_features", topics_start, len(names)),
    ]
    return matrix.rows.select(ROSTER, STUDENT, LABEL, *vector_cols)


def cross_source_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grade x sentiment, attendance x risk cues and a grade-and-attendance decline flag."""
    cues = CueTerms.from_table(read_table(spark, data_dir, "cue_terms"))
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    return cross_source_features(StudentRecords.read(spark, data_dir), cues, lexicon)
