from __future__ import annotations

import pytest

from cohortwatch.streaming.attendance import WeeklyAttendance
from tests.support import NOON, make_input_table


def test_deduplicates_redelivered_entries_without_streaming_state(spark, tmp_path):
    attendance_by_id = {
        -(2**63): 0.1,
        -1: 0.2,
        0: None,
        63: 0.9,
        64: 1.0,
        2**63 - 1: 0.8,
        1: 0.3,
    }
    entry_ids = list(attendance_by_id)
    source_dir = str(tmp_path / "feed")
    for batch in (entry_ids[:4] * 2, [], entry_ids):
        rows = [
            (entry_id, 7, 1, 1, "Law", attendance_by_id[entry_id], NOON)
            for entry_id in batch
        ]
        make_input_table(spark, "attendance_series", rows).coalesce(1).write.parquet(
            source_dir, "append"
        )
    monitor = WeeklyAttendance(spark, str(tmp_path / "monitor"))
    query = monitor.start(source_dir, files_per_batch=1)
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[]] * 3
    (week,) = monitor.read().collect()
    assert week[1:] == ("Law", 7, 1, 3, pytest.approx(3.3 / 6))
