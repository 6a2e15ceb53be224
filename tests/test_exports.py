"""Tests on synthetic raw exports: string IDs, custom roster columns, no row IDs or timestamps."""

from __future__ import annotations

import pytest
from cohortwatch.roster.columns import union_rosters
from cohortwatch.roster.features import build_features
from cohortwatch.sources.tables import read_table

ATTENDANCE_HEADER = "student_id,semester,week,subject,attendance_pct"


def write_lines(path, *lines) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_csv_roster_preserves_custom_columns(spark, tmp_path):
    write_lines(
        tmp_path / "students_test.csv", "student_id,age,Term_GPA,club", "1,20,80,chess"
    )
    features = build_features(
        union_rosters(read_table(spark, str(tmp_path), "students_test"))
    ).first()
    assert (features.age, features.Term_GPA, features.club, features.grade_mean) == (
        20,
        80,
        0,
        80,
    )
