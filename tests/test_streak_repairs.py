from __future__ import annotations

import pytest

from cohortwatch import limits
from cohortwatch.attendance import streaks
from cohortwatch.streaming import attendance
from tests.support import NOON, assert_same_rows, make_input_table, session_settings


@pytest.mark.parametrize("broadcast_rows", [1000, 4])
def test_batch_with_late_data_sorts_each_entry_at_most_once(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    def make_entries(*semester_weeks):
        rows = [
            (
                100 * student_id + 10 * semester + week,
                student_id,
                semester,
                week,
                "Law",
                week % student_id / 2,
                NOON,
            )
            for student_id in range(1, 9)
            for semester, week in semester_weeks
        ]
        return make_input_table(spark, "attendance_series", rows)

    def spy_semester_streaks(df):
        sorted_row_counts.append(df.count())
        return streaks.semester_streaks(df)

    first_df = make_entries((1, 1), (1, 3), (2, 1))
    second_df = make_entries((1, 2), (2, 2))
    sorted_row_counts = []
    monitor = attendance.AttendanceStreaks(spark, str(tmp_path), buckets=2)
    monitor.store(monitor.transform(first_df), 0)
    monkeypatch.setattr(attendance, "semester_streaks", spy_semester_streaks)
    with session_settings(spark, {limits.BROADCAST_ROWS: broadcast_rows}):
        monitor.store(monitor.transform(second_df), 1)
    assert sorted(sorted_row_counts) == [8, 3 * 8]
    assert_same_rows(
        monitor.read().drop("row_count"), streaks.streaks(first_df.union(second_df))
    )
