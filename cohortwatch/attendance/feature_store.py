"""A persisted, incrementally updated table of attendance features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from cohortwatch.attendance.features import ROW_COUNT, SCALAR_FEATURES, build_features
from cohortwatch.attendance.series import ENTRY, clean_entries
from cohortwatch.attendance.subjects import SUBJECT_VECTOR
from cohortwatch.names import CHANGE_KIND, INSERTED, KEPT, STUDENT, UPDATED
from cohortwatch.operators.groups import rows_with_keys
from cohortwatch.sources.batch_log import KeyedTable
from cohortwatch.sources.scratch import materialize


class AttendanceFeatureStore:
    """Feature store with one row of scalar features per student.

    ``change_kind`` records whether the row was 'kept' from the initial load, or 'inserted' or
    'updated' by an incremental refresh.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, [STUDENT])

    def read(self) -> DataFrame:
        return self.table.read().select(STUDENT, CHANGE_KIND, *SCALAR_FEATURES)

    def initialise(self, attendance: DataFrame) -> None:
        """Write the initial features for all students, unless an earlier run already did."""
        self.table.append(
            _scalar_features(attendance).withColumn(CHANGE_KIND, lit(KEPT)), 0
        )

    def refresh(self, history: DataFrame, increment: DataFrame) -> None:
        """Upsert features for the students in ``increment``, the entries added since ``history``.

        New entries can arrive out of order, so affected students are recomputed from all their
        entries. The result does not depend on the stored rows, so the refresh is idempotent.
        """
        new_counts = (
            clean_entries(increment).groupBy(STUDENT).agg(count("*").alias("new_rows"))
        )
        new_counts = materialize(new_counts, "touched-students")
        affected_history = rows_with_keys(
            history, new_counts.select(STUDENT), col(ENTRY)
        )
        features = _scalar_features(
            affected_history.unionByName(increment), count_rows=True
        )
        change_kind = when(col(ROW_COUNT) > col("new_rows"), UPDATED).otherwise(
            INSERTED
        )
        upserts = features.join(new_counts, STUDENT).withColumn(
            CHANGE_KIND, change_kind
        )
        self.table.append(upserts.drop(ROW_COUNT, "new_rows"))


def _scalar_features(attendance: DataFrame, count_rows: bool = False) -> DataFrame:
    return build_features(attendance, subjects=[], count_rows=count_rows).drop(
        SUBJECT_VECTOR
    )
