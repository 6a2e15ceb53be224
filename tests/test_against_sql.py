"""Check that each job with a SQL definition returns the same rows as that definition."""

from __future__ import annotations

import pytest

from cohortwatch.catalogue import JOBS
from cohortwatch.sql_definitions import SqlDefinitions
from tests.support import assert_same_rows, run_sql

DEFINITIONS = SqlDefinitions()
JOBS_WITH_SQL = [name for name in JOBS if name in DEFINITIONS]

# Jobs whose plan changes when a group is too large for one task.
SIZE_AWARE_JOBS = [
    "attendance_features",
    "attendance_rolling_series",
    "attendance_streaks",
    "attendance_low_spells",
    "attendance_semester_snapshots",
    "attendance_features_refresh",
    "notes_per_student",
    "note_text_stats",
    "note_cue_counts",
    "cue_term_audit",
    "note_sentiment",
    "note_term_counts",
    "note_tfidf_train_fit",
    "roster_features",
    "category_codes_train_fit",
    "robust_scale",
    "meta_feature_matrix",
    "fold_scaler_stats",
]


def assert_job_matches_sql(spark, name, data_dir):
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(DEFINITIONS.statement(name), data_dir)
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name not in SIZE_AWARE_JOBS]
)
def test_job_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_job_matches_sql(spark, name, odd_dir)
