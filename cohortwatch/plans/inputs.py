"""The raw tables that features are built from."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from cohortwatch.names import STUDENT
from cohortwatch.notes import default_words
from cohortwatch.notes.cues import CueTerms
from cohortwatch.notes.terms import read_stop_words
from cohortwatch.operators.groups import rows_with_keys
from cohortwatch.operators.small_tables import local_table
from cohortwatch.roster.columns import union_rosters, read_rosters
from cohortwatch.sources.schemas import SCHEMAS
from cohortwatch.sources.tables import has_table, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StudentRecords:
    """Raw roster, attendance and note tables. ``rosters`` has a ``roster`` column."""

    rosters: DataFrame
    attendance: DataFrame
    notes: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, labelled_only: bool = False
    ) -> StudentRecords:
        if labelled_only:
            rosters = union_rosters(read_table(spark, data_dir, "students_train"))
        else:
            rosters = read_rosters(spark, data_dir)
        attendance = read_table(spark, data_dir, "attendance_series")
        return cls(rosters, attendance, read_table(spark, data_dir, "counsellor_notes"))

    def divided_at(self, cutoff: datetime) -> tuple[StudentRecords, StudentRecords]:
        """Split attendance and notes into records before ``cutoff`` and records at or after it."""
        recorded_before = col("recorded_at") < cutoff
        written_before = col("written_at") < cutoff
        return (
            StudentRecords(
                self.rosters,
                self.attendance.filter(recorded_before),
                self.notes.filter(written_before),
            ),
            StudentRecords(
                self.rosters,
                self.attendance.filter(~recorded_before),
                self.notes.filter(~written_before),
            ),
        )

    def extended_by(self, other: StudentRecords) -> StudentRecords:
        attendance = self.attendance.unionByName(other.attendance)
        return replace(
            self, attendance=attendance, notes=self.notes.unionByName(other.notes)
        )

    def of_students(self, students: DataFrame) -> StudentRecords:
        student_ids = students.select(STUDENT)
        return StudentRecords(
            rows_with_keys(self.rosters, student_ids, col(STUDENT)),
            rows_with_keys(self.attendance, student_ids, col("entry_id")),
            rows_with_keys(self.notes, student_ids, col("note_id")),
        )

    def row_counts(self) -> DataFrame:
        """Count ``attendance_rows`` and ``note_rows`` per student, including duplicates.

        Students with no rows in either table are omitted.
        """
        entries = self.attendance.select(STUDENT, lit(True).alias("is_entry"))
        combined_df = entries.union(self.notes.select(STUDENT, lit(False))).dropna()
        return combined_df.groupBy(STUDENT).agg(
            count_if("is_entry").alias("attendance_rows"),
            count_if(~col("is_entry")).alias("note_rows"),
        )


@dataclass(frozen=True)
class WordLists:
    cues: CueTerms
    stop_words: list[str]
    lexicon: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> WordLists:
        """Read the word lists in ``data_dir``, using English defaults for any that are missing."""

        def read_or_default(name: str) -> DataFrame:
            if has_table(spark, data_dir, name):
                return read_table(spark, data_dir, name)
            log.warning("%s holds no %s; the default list is used", data_dir, name)
            return local_table(spark, _default_rows(name), SCHEMAS[name].toDDL())

        return cls(
            cues=CueTerms.from_table(read_or_default("cue_terms")),
            stop_words=read_stop_words(read_or_default("stop_words")),
            lexicon=read_or_default("sentiment_lexicon"),
        )


def _default_rows(name: str) -> list[tuple]:
    if name == "stop_words":
        return [(word,) for word in StopWordsRemover.loadDefaultStopWords("english")]
    if name == "sentiment_lexicon":
        return default_words.SENTIMENT_LEXICON
    cues = {"risk": default_words.RISK_CUES, "positive": default_words.POSITIVE_CUES}
    return [(term, kind) for kind, terms in cues.items() for term in terms]
