"""Partition count scales with text volume, so partition size stays bounded. Notes are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from cohortwatch import limits
from cohortwatch.notes.documents import Documents
from tests.support import session_settings


def test_partition_size_stays_bounded_as_note_count_grows(spark):
    def get_max_partition_size(num_notes):
        columns = [
            "id as note_id",
            "id as student_id",
            "repeat('late ', 128) as note_text",
        ]
        documents = Documents.of(spark.range(num_notes).selectExpr(*columns))
        partition_sizes = (
            documents.whole.groupBy(spark_partition_id()).count().collect()
        )
        assert sum(size for _, size in partition_sizes) == num_notes
        return max(size for _, size in partition_sizes)

    num_notes = 200 * spark.sparkContext.defaultParallelism
    with session_settings(spark, {limits.TASK_ROWS: 2_000}):
        assert get_max_partition_size(4 * num_notes) < 1.5 * get_max_partition_size(
            num_notes
        )
