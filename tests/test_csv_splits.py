from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from cohortwatch import limits
from cohortwatch.sources import csv_files
from tests.support import assert_same_rows, session_settings


@pytest.mark.parametrize(
    ("text", "is_split"), [('a "b", c', True), ("a\nb", False), ("\r", False)]
)
def test_large_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, monkeypatch, text, is_split
):
    monkeypatch.setattr(csv_files, "_WHOLE_FILE_BYTES", 1000)
    source_df = spark.range(0, 500, numPartitions=1).withColumn("text", lit(text))
    csv_files.write_csv(source_df, str(tmp_path / "table"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        loaded_df = csv_files.read_csv(
            spark, str(tmp_path / "table"), source_df.schema.toNullable()
        )
        assert (loaded_df.rdd.getNumPartitions() > 1) == is_split
        assert_same_rows(loaded_df, source_df)


def test_large_partition_is_written_as_multiple_files(spark, tmp_path):
    with session_settings(spark, {limits.TASK_ROWS: 100}):
        csv_files.write_csv(
            spark.range(0, 450, numPartitions=1), str(tmp_path / "table")
        )
    assert len(list(tmp_path.glob("table/*.csv"))) == 5
