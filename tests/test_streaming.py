"""Test each monitor on edge-case data with out-of-order batches, restarts and crashes."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from cohortwatch.attendance import levels, streaks
from cohortwatch.notes.cues import CueTerms
from cohortwatch.sources.tables import read_table
from cohortwatch.streaming import attendance
from cohortwatch.streaming.notes import RiskCues
from tests.support import NOON, assert_same_rows, make_input_table, session_settings

SLOT_KEYS = ["student_id", "semester", "week", "subject"]


def run_stream_with_restarts(make_monitor, df, base_dir):
    """Stream ``df`` as four files across three monitor runs, injecting a crash in the second."""
    spark = df.sparkSession
    source_dir = str(base_dir / "feed")
    state_dir = str(base_dir / "monitor")
    table = df.toArrow()

    def write_batches(*batch_ids):
        for batch_id in batch_ids:
            batch = table.take(list(range(batch_id, len(table), 4)))
            spark.createDataFrame(batch).coalesce(1).write.parquet(source_dir, "append")

    write_batches(0, 1)
    make_monitor(spark, state_dir).catch_up(source_dir, files_per_batch=1)
    write_batches(2, 3)

    failing_monitor = make_monitor(spark, state_dir)
    original_store = failing_monitor.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("stopped before the batch was committed")

    failing_monitor.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="stopped before"):
        failing_monitor.catch_up(source_dir, files_per_batch=1)

    monitor = make_monitor(spark, state_dir)
    monitor.catch_up(source_dir, files_per_batch=1)
    assert monitor.table.numbers() == [0, 1, 2, 3]
    return monitor


def to_arrow_table(pdf: pd.DataFrame, reference_df) -> pa.Table:
    return pa.Table.from_pandas(
        pdf, reference_df.toArrow().schema, preserve_index=False
    )


@pytest.fixture
def log(spark, odd_dir):
    return read_table(spark, odd_dir, "attendance_series")


def test_streaming_summary_matches_batch_results(log, tmp_path):
    summary_df = run_stream_with_restarts(
        attendance.AttendanceSummary, log, tmp_path
    ).read()
    for expected_df in (levels.moments(log), levels.threshold_shares(log)):
        common_cols = [
            name for name in summary_df.columns if name in expected_df.columns
        ]
        assert_same_rows(
            summary_df.select(common_cols), expected_df.select(common_cols)
        )


def test_streaks_are_recomputed_for_late_entries(log, tmp_path):
    streaks_df = run_stream_with_restarts(
        attendance.AttendanceStreaks, log, tmp_path
    ).read()
    assert_same_rows(streaks_df.drop("row_count"), streaks.streaks(log))


def test_streak_continues_across_semesters_in_separate_batches(spark, tmp_path):
    monitor = attendance.AttendanceStreaks(spark, str(tmp_path / "monitor"))
    for entry_id, semester in enumerate([1, None, 2, None, 2], start=1):
        low_attendance_df = make_input_table(
            spark, "attendance_series", [(entry_id, 7, semester, 1, "Law", 0.1, NOON)]
        )
        low_attendance_df.coalesce(1).write.parquet(str(tmp_path / "feed"), "append")
        assert monitor.catch_up(str(tmp_path / "feed")).collect() == [
            (7, entry_id, entry_id, 1, entry_id)
        ]


def test_weeks_start_on_monday_in_utc_and_count_each_entry_once(spark, log, tmp_path):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        weekly_df = run_stream_with_restarts(
            attendance.WeeklyAttendance, log, tmp_path
        ).read()
    valid_df = log.dropna(subset=["student_id", "subject"])
    entries_pdf = valid_df.toArrow().to_pandas().drop_duplicates("entry_id")
    day = entries_pdf["recorded_at"].dt.floor("D")
    entries_pdf["week_start"] = day - pd.to_timedelta(day.dt.weekday, unit="D")
    expected_pdf = entries_pdf.groupby(["week_start", "subject"], as_index=False)[
        "attendance_pct"
    ].agg(
        entry_count="size",
        missing_count=lambda values: values.isna().sum(),
        low_count=lambda values: (values < 0.75).sum(),
        mean_attendance="mean",
    )
    assert_same_rows(weekly_df, to_arrow_table(expected_pdf, weekly_df))


def test_keeps_latest_valid_entry_per_key(log, tmp_path):
    monitor = run_stream_with_restarts(attendance.CurrentAttendance, log, tmp_path)
    entries_pdf = log.dropna(subset=SLOT_KEYS).toArrow().to_pandas()
    valid_pdf = entries_pdf[entries_pdf["attendance_pct"].fillna(0).between(0, 1)]
    latest_pdf = valid_pdf.sort_values(["recorded_at", "entry_id"]).drop_duplicates(
        SLOT_KEYS, keep="last"
    )
    assert_same_rows(monitor.read(), to_arrow_table(latest_pdf, monitor.read()))
    assert monitor.quarantine.read().count() == log.count() - len(valid_pdf)


def test_cues_are_counted_once_per_note(spark, odd_dir, tmp_path):
    notes_df = read_table(spark, odd_dir, "counsellor_notes")
    cues = CueTerms.from_table(read_table(spark, odd_dir, "cue_terms"))
    actual_df = run_stream_with_restarts(
        lambda session, path: RiskCues(session, path, cues), notes_df, tmp_path
    ).read()
    deduped_pdf = notes_df.dropna().toArrow().to_pandas().drop_duplicates("note_id")
    deduped_pdf["term"] = [
        [term for term in cues.risk if term in text.lower()]
        for text in deduped_pdf["note_text"]
    ]
    exploded_pdf = deduped_pdf.explode("term")
    occurrences = exploded_pdf.groupby(["student_id", "term"], as_index=False)[
        "written_at"
    ]
    assert_same_rows(
        actual_df,
        to_arrow_table(
            occurrences.agg(note_count="size", first_seen="min", last_seen="max"),
            actual_df,
        ),
    )
