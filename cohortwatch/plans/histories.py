"""Per-student features aggregated from attendance and note history.

The aggregations are independent, so their Spark jobs run concurrently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cohortwatch.attendance.features import build_features
from cohortwatch.attendance.subjects import list_subjects
from cohortwatch.names import STUDENT
from cohortwatch.notes.cues import CueTerms
from cohortwatch.notes.documents import Documents
from cohortwatch.notes.features import scalar_features
from cohortwatch.notes.sentiment_rules import SentimentRules
from cohortwatch.notes.topics import TopicModel, fit_and_project
from cohortwatch.operators.small_tables import JoinSide
from cohortwatch.plans.inputs import StudentRecords, WordLists
from cohortwatch.session import run_concurrently
from cohortwatch.sources.scratch import materialize


@dataclass(frozen=True)
class HistoryFeatures:
    """Materialized feature tables with one row per student, ready to join to any roster."""

    attendance: DataFrame
    notes: DataFrame
    topics: DataFrame

    def of_students(self, students: DataFrame) -> HistoryFeatures:
        """Filter the tables to ``students`` if that set is small, so later joins shuffle less."""
        ids = JoinSide(students.select(STUDENT))
        if not ids.is_small:
            return self
        tables = (self.attendance, self.notes, self.topics)
        return HistoryFeatures(
            *[table.join(ids.rows, STUDENT, "left_semi") for table in tables]
        )

    def attach_to(self, roster: DataFrame) -> DataFrame:
        for features in (self.attendance, self.notes, self.topics):
            roster = roster.join(features, STUDENT, "left")
        return roster


@dataclass(frozen=True)
class HistoryFeatureSpec:
    """The configuration and fitted state that define the attendance and note features."""

    subjects: list[str]
    cues: CueTerms
    lexicon: DataFrame
    topics: TopicModel
    rules: SentimentRules | None = None

    @classmethod
    def fit_and_apply(
        cls,
        records: StudentRecords,
        word_lists: WordLists,
        subjects_of: DataFrame | None = None,
        topics_of: DataFrame | None = None,
        rules: SentimentRules | None = None,
    ) -> tuple[HistoryFeatureSpec, HistoryFeatures]:
        """Fit the spec and compute the history features.

        ``subjects_of`` and ``topics_of`` select the students used to fit the subject list and the
        topic model. Both default to all students.
        """
        spark = records.notes.sparkSession
        cues = word_lists.cues
        lexicon = word_lists.lexicon

        def build_attendance_features() -> tuple[list[str], DataFrame]:
            subjects = list_subjects(records.attendance, subjects_of)
            return subjects, _materialize_attendance_features(
                records.attendance, subjects
            )

        def build_topic_features(documents: Documents) -> tuple[TopicModel, DataFrame]:
            model, projected = fit_and_project(
                documents, word_lists.stop_words, topics_of
            )
            return model, materialize(projected, "note-topics")

        def build_note_features() -> list:
            documents = Documents.of(records.notes).stored()
            build_scalars = partial(
                _materialize_note_features, documents, cues, lexicon, rules
            )
            return run_concurrently(
                spark, [partial(build_topic_features, documents), build_scalars]
            )

        (subjects, attendance), note_results = run_concurrently(
            spark, [build_attendance_features, build_note_features]
        )
        (model, topics), notes = note_results
        return cls(subjects, cues, lexicon, model, rules), HistoryFeatures(
            attendance, notes, topics
        )

    def apply(self, attendance: DataFrame, notes: DataFrame) -> HistoryFeatures:
        documents = Documents.of(notes).stored()
        tasks = [
            lambda: _materialize_attendance_features(attendance, self.subjects),
            lambda: _materialize_note_features(
                documents, self.cues, self.lexicon, self.rules
            ),
            lambda: materialize(self.topics.project(documents), "note-topics"),
        ]
        return HistoryFeatures(*run_concurrently(notes.sparkSession, tasks))


def _materialize_attendance_features(
    attendance: DataFrame, subjects: Sequence[str]
) -> DataFrame:
    return materialize(build_features(attendance, subjects), "attendance-features")


def _materialize_note_features(
    documents: Documents,
    cues: CueTerms,
    lexicon: DataFrame,
    rules: SentimentRules | None,
) -> DataFrame:
    return materialize(
        scalar_features(documents, cues, lexicon, rules), "note-features"
    )
