"""Interaction features across the roster, the attendance log and notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cohortwatch.attendance import levels, semesters, streaks
from cohortwatch.functions.missing import flag
from cohortwatch.functions.numeric import NOISE
from cohortwatch.names import ROSTER, STUDENT
from cohortwatch.notes.cues import CueTerms, cue_counts
from cohortwatch.notes.documents import Documents, note_lengths
from cohortwatch.notes.sentiment import sentiment
from cohortwatch.plans.histories import HistoryFeatures
from cohortwatch.plans.inputs import StudentRecords
from cohortwatch.roster import grades


def cross_source_features(
    records: StudentRecords, cues: CueTerms, lexicon: DataFrame
) -> DataFrame:
    """Compute mean grade x sentiment, mean attendance x risk cue count, and a joint decline flag.

    A product is null if the student is missing from either source; nothing is imputed.
    """
    documents = Documents.of(records.notes)
    rosters = grades.with_value_arrays(records.rosters)
    students = rosters.select(ROSTER, STUDENT, *grades.grade_features())
    for features_df in (
        levels.moments(records.attendance),
        semesters.decline(records.attendance),
        sentiment(documents, lexicon),
        cue_counts(documents, cues),
    ):
        students = students.join(features_df, STUDENT, "left")
    return students.select(ROSTER, STUDENT, *_interaction_columns())


def extra_features(records: StudentRecords, histories: HistoryFeatures) -> DataFrame:
    """Compute streak, note, low-grade and interaction features for each roster student."""
    streak_counts = streaks.streaks(records.attendance).drop("att_max_streak")
    note_stats = note_lengths(records.notes)
    rosters = grades.with_value_arrays(records.rosters)
    grade_stats = rosters.select(
        STUDENT, *grades.grade_features(), grades.warning_count()
    )
    interactions = histories.attach_to(grade_stats).select(
        STUDENT, "grade_warning_count", *_interaction_columns()
    )
    return interactions.join(streak_counts, STUDENT, "left").join(
        note_stats, STUDENT, "left"
    )


def _interaction_columns() -> list[Column]:
    both_declining = (col("att_is_declining") == 1) & (col("grade_trend") < -NOISE)
    return [
        (col("grade_mean") * col("sent_compound")).alias("grade_x_sentiment"),
        (col("att_mean") * col("nlp_risk_word_count")).alias("att_x_risk_words"),
        flag(both_declining).alias("combined_decline"),
    ]
