from __future__ import annotations

from cohortwatch.attendance.features import build_features
from cohortwatch.sources.scratch import materialize
from tests.support import NOON, make_input_table


def test_all_attendance_features_share_one_scan_and_one_shuffle(spark, capsys):
    rows = [
        (n, n % 2, n % 3 or None, n, "Art" if n else None, n / 8, NOON)
        for n in range(8)
    ]
    features_df = build_features(
        materialize(make_input_table(spark, "attendance_series", rows), "log")
    )
    actual = {
        row.student_id: (row.att_mean, row.att_subj) for row in features_df.collect()
    }
    assert actual == {0: (3 / 8, [4 / 8]), 1: (4 / 8, [4 / 8])}
    features_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == final_plan.count("- Exchange") == 1
