from __future__ import annotations

from cohortwatch.attendance.feature_store import AttendanceFeatureStore
from tests.support import NOON, make_input_table


def test_refresh_scans_history_at_most_twice(spark, tmp_path):
    def make_entries(*rows):
        full_rows = [
            (entry_id, student_id, 1, entry_id, "Art", value, NOON)
            for entry_id, student_id, value in rows
        ]
        return make_input_table(spark, "attendance_series", full_rows).coalesce(1)

    history_df = make_entries((1, 1, 0.5), (2, 2, None), (3, 3, 0.5))
    increment_df = make_entries(
        (4, 2, 1.0), (5, 3, None), (6, 4, 1.0), (6, 4, 1.0), (7, None, 1.0)
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    store = AttendanceFeatureStore(spark, str(tmp_path))
    store.initialise(history_df)
    store.refresh(
        history_df.mapInArrow(count_rows_read, history_df.schema), increment_df
    )
    actual = sorted(
        store.read().select("student_id", "change_kind", "att_count").collect()
    )
    assert actual == [
        (1, "kept", 1),
        (2, "updated", 1),
        (3, "updated", 1),
        (4, "inserted", 2),
    ]
    assert rows_read.value <= 2 * 3
