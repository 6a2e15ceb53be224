"""Check the physical plan properties that keep jobs efficient on large tables."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import numpy as np
import pytest
from pyspark.sql import DataFrame

from cohortwatch import limits
from cohortwatch.catalogue import JOBS
from cohortwatch.models.logistic import LogisticModel
from cohortwatch.notes.documents import Documents
from cohortwatch.notes.features import scalar_features
from cohortwatch.operators.small_tables import MAX_BYTES, JoinSide
from cohortwatch.plans.inputs import StudentRecords, WordLists
from tests.support import session_settings


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_query_plan(JOBS["semester_attendance"](spark, small_dir))
    assert (
        "ReadSchema: struct<student_id:bigint,semester:int,attendance_pct:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(student_id), IsNotNull(semester)]" in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("grade_statistics", 0),
        ("roster_features", 0),
        ("robust_scale", 0),
        ("attendance_moments", 1),
        ("attendance_rolling_series", 1),
        ("attendance_low_spells", 1),
        ("attendance_semester_snapshots", 1),
        ("attendance_features", 3),
        ("note_sentiment", 1),
        ("note_term_counts", 1),
        ("note_tfidf", 1),
        ("student_source_coverage", 1),
        ("fold_averaged_scores", 1),
        ("equal_blend", 1),
        ("weighted_blend", 1),
    ],
)
def test_jobs_run_in_jvm_with_expected_shuffle_count(spark, small_dir, name, shuffles):
    plan = get_query_plan(JOBS[name](spark, small_dir))
    assert extract_operators(plan).count("Exchange") == shuffles
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|SinglePartition|from_json", plan
    )


def test_ordered_attendance_features_share_two_window_operators(spark, small_dir):
    assert (
        extract_operators(
            get_query_plan(JOBS["attendance_features"](spark, small_dir))
        ).count("Window")
        == 2
    )


def test_note_features_scan_materialized_documents_twice_and_skip_raw_notes(
    spark, small_dir
):
    documents = Documents.of(StudentRecords.read(spark, small_dir).notes).stored()
    word_lists = WordLists.read(spark, small_dir)
    plan = get_query_plan(
        scalar_features(documents, word_lists.cues, word_lists.lexicon)
    )
    assert plan.count("/documents-") == 2 and "counsellor_notes" not in plan


def test_lexicon_too_large_to_broadcast_uses_salted_join(spark, small_dir):
    with session_settings(spark, {limits.BROADCAST_ROWS: 50}):
        plan = get_query_plan(JOBS["note_sentiment"](spark, small_dir))
    word_exchanges = re.findall(r"hashpartitioning\(coalesce\((?:word|term)#.*", plan)
    assert len(word_exchanges) == 4 and all(
        "_salt" in exchange for exchange in word_exchanges
    )


def test_oversized_rows_are_not_collected_or_broadcast(spark):
    join_side = JoinSide(
        spark.range(3).selectExpr("id", f"repeat(id, {MAX_BYTES // 2}) as text")
    )
    assert (join_side.table.count(), join_side.is_small) == (3, False)
    assert not re.search(
        "LocalTableScan|Broadcast",
        get_query_plan(spark.range(9).join(join_side.rows, "id")),
    )


def test_logistic_scoring_avoids_python_udfs_and_shuffles(spark):
    model = LogisticModel([0, 2], np.eye(2), np.zeros(2))
    plan = get_query_plan(
        model.score(spark.range(3).selectExpr("array(id, 0.5d) as features"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
