"""Tests for jobs that use a trained model or extend the end-to-end pipeline."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pytest

from cohortwatch.catalogue import JOBS
from cohortwatch.models.settings import BoostingSettings, ForestSettings
from cohortwatch.notes.cues import CueTerms, cue_counts
from cohortwatch.notes.documents import Documents
from cohortwatch.plans import queries
from cohortwatch.sources.tables import TRAINING_TABLES, fingerprint_tables
from tests.support import (
    NOON,
    assert_same_rows,
    make_input_table,
    macro_f1,
)


def assert_columns_match(scores_df, reference_df, *cols):
    expected_df = scores_df.select("student_id").join(
        reference_df, "student_id", "left"
    )
    assert_same_rows(
        scores_df.select("student_id", *cols), expected_df.select("student_id", *cols)
    )


def test_full_method_uses_extended_features(spark, medium_dir, tmp_path, monkeypatch):
    fast_boosting = BoostingSettings(rounds=30, learning_rate=0.15, patience=10)
    models = {"boosted": fast_boosting, "forest": ForestSettings(trees=30)}
    overrides = {
        "base_models": models,
        "searches": {},
        "retrained_model": fast_boosting,
        "folds": 3,
    }
    monkeypatch.setattr(
        queries, "FULL_METHOD", replace(queries.FULL_METHOD, **overrides)
    )
    scored_df = queries.dropout_risk_full_method(spark, medium_dir, str(tmp_path))
    assert (
        scored_df.count() == 1500
        and macro_f1(scored_df.filter("roster = 'train'").toArrow()) > 0.62
    )

    columns_by_job = {
        "note_sentiment_full_rules": ["sent_compound"],
        "attendance_streaks": ["att_streak_count", "att_current_streak"],
        "notes_per_student": ["note_count", "mean_note_chars", "max_note_chars"],
        "grade_statistics": ["grade_warning_count"],
        "cross_source_interactions": ["att_x_risk_words", "combined_decline"],
    }
    report = json.loads((tmp_path / "report.json").read_text())
    for job, columns in columns_by_job.items():
        assert_columns_match(scored_df, JOBS[job](spark, medium_dir), *columns)
        assert set(columns) <= set(report["features"])
    assert [name for name, enabled in report["choices"].items() if not enabled] == [
        "whole_word_cues"
    ]


@pytest.mark.usefixtures("any_plan")
def test_cue_counts_support_whole_word_matching(spark):
    texts = [
        "unmissed",
        "MISS!",
        "miss_ 𝒜miss émiss miss2",
        "no",
        "show",
        "x " * 99 + "no",
    ]
    texts.append("shows")
    student_ids = [1, 2, 3, 4, 4, 5, 5]
    rows = [
        (n, *note, NOON) for n, note in enumerate(zip(student_ids, texts, strict=True))
    ]
    documents = Documents.of(make_input_table(spark, "counsellor_notes", rows))
    for whole_words, expected in ((False, [1, 1, 1, 1, 1]), (True, [0, 1, 0, 1, 0])):
        counts = cue_counts(
            documents, CueTerms(["miss", "no show"], [], whole_words)
        ).collect()
        assert [row.nlp_risk_word_count for row in sorted(counts)] == expected


def test_fingerprint_is_stable_and_differs_between_datasets(spark, small_dir, odd_dir):
    fingerprints = [
        fingerprint_tables(spark, d, TRAINING_TABLES)
        for d in (small_dir, small_dir, odd_dir)
    ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
