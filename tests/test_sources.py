from __future__ import annotations

import math
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from cohortwatch.operators.profiling import profile_columns
from cohortwatch.operators.small_tables import local_table
from cohortwatch.sources import files, scratch
from cohortwatch.sources.csv_files import read_csv, write_csv
from cohortwatch.sources.outputs import publish_table
from cohortwatch.sources.schemas import SCHEMAS, MissingInputError
from cohortwatch.sources.tables import read_table
from tests.support import NOON, session_settings

TEMPLATE_SCHEMA = SCHEMAS["submission_template"]


class TestCsv:
    # Synthetic strings that cover CSV parsing edge cases.
    TEXTS = (
        *(
            "plain",
            " outer ",
            " ",
            "\t",
            "NA",
            "null",
            "NaN",
            "#hash",
            "é 状 🙂",
            "x" * 70_000,
        ),
        *(
            '"',
            '""',
            'a "b", c',
            "\\",
            '\\"',
            "end\\",
            ",",
            '",',
            "﻿mark",
            "nul\0inside",
        ),
        *(
            "a\nb",
            "a\r\nb",
            "a\rb",
            "\r",
            "\n",
            "\r\n",
            "\n\n",
            "id,text,number,instant",
        ),
    )
    NUMBERS = (0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0)

    def round_trip(self, spark, tmp_path, rows):
        df = local_table(
            spark, rows, "id long, text string, number double, instant timestamp"
        )
        write_csv(df, str(tmp_path / "table"))
        return sorted(df.collect()), sorted(
            read_csv(spark, str(tmp_path / "table"), df.schema).collect()
        )

    @pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
    def test_round_trip_preserves_values(self, spark, tmp_path, zone):
        rows = [
            (
                2**62 + index,
                text,
                self.NUMBERS[index % 4],
                NOON + timedelta(microseconds=index),
            )
            for index, text in enumerate(self.TEXTS)
        ]
        with session_settings(spark, {"spark.sql.session.timeZone": zone}):
            written, loaded = self.round_trip(spark, tmp_path, rows)
        assert loaded == written

    def test_empty_string_and_nan_load_as_null(self, spark, tmp_path):
        _, loaded = self.round_trip(
            spark, tmp_path, [(1, "", math.nan, None), (2, None, None, None)]
        )
        assert loaded == [(1, None, None, None), (2, None, None, None)]

    def test_columns_are_matched_by_name(self, spark, tmp_path):
        (tmp_path / "t.csv").write_bytes(b"extra,dropout_risk,student_id\r\nx,2,7\r\n")
        assert read_csv(spark, str(tmp_path / "t.csv"), TEMPLATE_SCHEMA).collect() == [
            (7, 2)
        ]

    def test_missing_file_or_column_raises(self, spark, tmp_path):
        with pytest.raises(MissingInputError, match="neither"):
            read_table(spark, str(tmp_path), "submission_template")
        (tmp_path / "submission_template.csv").write_text("student_id\n7\n")
        with pytest.raises(MissingInputError, match="dropout_risk"):
            read_table(spark, str(tmp_path), "submission_template")

    def test_type_mismatch_raises(self, spark, tmp_path):
        (tmp_path / "t.csv").write_text("student_id,dropout_risk\n7,high\n")
        with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
            read_csv(spark, str(tmp_path / "t.csv"), TEMPLATE_SCHEMA).collect()


def test_profile_distinguishes_large_ids_and_close_timestamps(spark):
    rows = [
        (2**62, "🙂a", NOON),
        (2**62 + 1, "🙂a", NOON + timedelta(microseconds=1)),
        (None, "", None),
    ]
    df = local_table(spark, rows, "id long, text string, instant timestamp")
    assert sorted(profile_columns(df).collect()) == [
        ("id", 1, 3, 1, 2, None, 2.0**62, 2.0**62),
        ("instant", 3, 3, 1, 2, None, None, None),
        ("text", 2, 3, 0, 2, 4, None, None),
    ]
    empty_df = df.select("text").limit(0)
    assert profile_columns(empty_df).collect() == [("text", 1, 0, 0, 0, 0, None, None)]


def test_scratch_tables_are_written_under_shared_root(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    shared_root = scratch.get_shared_root(spark).removeprefix("file:")
    assert materialized_df.count() == 3
    assert all(shared_root in path for path in materialized_df.inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope():
        scoped_files = scratch.materialize(outer_df, "freed").inputFiles()
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    publish_table(spark.range(2), str(tmp_path), "numbers")
    failing_df = spark.range(1).filter(raise_error("stopped halfway").isNull())
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped halfway"):
        publish_table(failing_df, str(tmp_path), "numbers")
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 2
    assert publish_table(spark.range(5), str(tmp_path), "numbers").count() == 5
