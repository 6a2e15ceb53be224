"""Streaming monitor for counsellor notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from cohortwatch.functions.text import contained_terms
from cohortwatch.names import STUDENT
from cohortwatch.notes.cues import CueTerms
from cohortwatch.notes.documents import NOTE, TEXT
from cohortwatch.sources.batch_log import KeyedTable
from cohortwatch.sources.schemas import SCHEMAS
from cohortwatch.streaming.monitor import TotalsMonitor


class RiskCues(TotalsMonitor):
    """Track the note count and first and last occurrence per student and risk term."""

    feed_schema = SCHEMAS["counsellor_notes"]

    def __init__(self, spark: SparkSession, folder: str, cues: CueTerms):
        cue_table = KeyedTable(spark, f"{folder}/cues", [STUDENT, "term"])
        super().__init__(spark, folder, cue_table, NOTE)
        self._cues = cues

    def transform(self, feed: DataFrame) -> DataFrame:
        # Match first so that only the matched terms are shuffled, not the full note text.
        terms = contained_terms(col(TEXT), self._cues.risk).alias("terms")
        return feed.dropna(subset=[STUDENT, TEXT]).select(
            NOTE, STUDENT, "written_at", terms
        )

    def totals(self, records: DataFrame) -> DataFrame:
        return (
            records.withColumn("term", explode("terms"))
            .groupBy(STUDENT, "term")
            .agg(
                count("*").alias("note_count"),
                F.min("written_at").alias("first_seen"),
                F.max("written_at").alias("last_seen"),
            )
        )

    def merged(self) -> list[Column]:
        return [
            F.sum("note_count").alias("note_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        ]
