"""Tests for note features. All notes in this file are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortwatch import limits
from cohortwatch.notes import queries, terms
from cohortwatch.notes.cues import CueTerms, cue_counts
from cohortwatch.notes.documents import Documents
from cohortwatch.notes.sentiment import sentiment
from cohortwatch.notes.sentiment_rules import rule_based_sentiment
from cohortwatch.notes.text_stats import text_statistics
from cohortwatch.notes.topics import fit_and_project
from cohortwatch.sources.tables import read_table
from tests.odd_tables import LEXICON
from tests.support import (
    NOON,
    assert_same_rows,
    collect_by_student,
    make_input_table,
    session_settings,
)


def make_documents(spark, *notes_per_student):
    """Build documents from one list of notes per student, assigning student IDs from 0."""
    rows = [
        (1000 * student_id + note_idx, student_id, text, NOON)
        for student_id, texts in enumerate(notes_per_student)
        for note_idx, text in enumerate(texts)
    ]
    return Documents.of(make_input_table(spark, "counsellor_notes", rows[::-1]))


def compound(total):
    return total / math.sqrt(total * total + 15)


@pytest.fixture(scope="module")
def lexicon(spark):
    return make_input_table(spark, "sentiment_lexicon", LEXICON)


def test_text_statistics_match_expected_values(spark):
    rows = collect_by_student(
        text_statistics(
            make_documents(spark, ["Hi! Ok? Yes."], [None], ["Ⅷ\xa0🙂", "🙂"])
        )
    )
    assert rows[0][1:] == pytest.approx((3, 12, 3, 10 / 3, 3, 1, 1, 1, 0.25))
    assert set(rows[1][1:]) == {0}
    assert rows[2][1:] == pytest.approx((3, 5, 1, 1, 2, 2 / 3, 0, 0, 0.2))


def test_cues_match_substrings_across_notes_and_count_once(spark):
    cues = CueTerms(
        risk=["slip", "slipping", "drop out", "unsettled"], positive=["settled"]
    )
    documents = make_documents(
        spark,
        ["SLIPPING, slipping"],
        ["may drop", "out"],
        ["drop", "", "out"],
        ["unsettled"],
    )
    counts = [row[1:3] for row in sorted(cue_counts(documents, cues).collect())]
    assert counts == [(2, 0), (1, 0), (0, 0), (1, 1)]


def test_boosters_and_negators_apply_within_three_word_window(spark, lexicon):
    texts = [
        ["Not very happy!"],
        ["not", "one two", "happy"],
        ["not one two three happy"],
        ["very late"],
    ]
    rows = sorted(sentiment(make_documents(spark, *texts), lexicon).collect())
    expected = [2.7 * -0.75, 2.4 * -0.75, 2.4, -1.5]
    assert [row.sent_compound for row in rows] == pytest.approx(
        list(map(compound, expected))
    )


class TestFullRules:
    TOTALS = {
        "feels happy": 2.4,
        "feels HAPPY": 2.4 + 0.733,
        "FEELS HAPPY": 2.4,
        "feels happy!!": 2.4 + 2 * 0.292,
        "feels happy!!!!!!": 2.4 + 4 * 0.292,
        "late?": -1.2,
        "late???": -1.2 - 3 * 0.18,
        "late?????": -1.2 - 0.96,
        "nothing to say!!": 0,
        "": 0,
        "very happy": 2.4 + 0.3,
        "VERY happy": 2.4 + 0.3 + 0.733,
        "very much more happy": 2.4 + 0.3 * 0.9,
        "kind of late": -1.2 + 0.293,
        "happy but late": 0.5 * 2.4 - 1.5 * 1.2,
        "wasn't happy": 2.4 * -0.74,
        "never happy": 2.4 * -0.5,
        "never so happy": 2.4 * 1.25,
        "the least happy": 2.4 * -0.74,
        "at least happy": 2.4,
        "is over the moon": 3.0,
        "not over the moon today": 3.0 * -0.75,
        "better late than never": 0.8,
    }

    @pytest.fixture(scope="class")
    @classmethod
    def scored(cls, spark, lexicon):
        documents = make_documents(spark, *[[text] for text in cls.TOTALS])
        rows = sorted(rule_based_sentiment(documents, lexicon).collect())
        return dict(zip(cls.TOTALS, rows, strict=True))

    @pytest.mark.parametrize("text", TOTALS)
    def test_rule_produces_expected_score(self, scored, text):
        row = scored[text]
        assert row.sent_compound == pytest.approx(compound(self.TOTALS[text]))
        assert row.sent_pos + row.sent_neg + row.sent_neu == pytest.approx(
            1 if text else 0
        )

    def test_rules_apply_across_notes_in_oversized_document(self, spark, lexicon):
        single_word_notes = " ".join(self.TOTALS).split(" ")
        expected = rule_based_sentiment(
            make_documents(spark, single_word_notes), lexicon
        ).toArrow()
        with session_settings(spark, {limits.GROUP_ROWS: 16}):
            documents = make_documents(spark, single_word_notes)
            assert documents.whole.isEmpty()
            assert_same_rows(rule_based_sentiment(documents, lexicon), expected)

    def test_scores_correlate_with_basic_sentiment(self, spark, small_dir):
        basic = collect_by_student(queries.note_sentiment(spark, small_dir))
        full = collect_by_student(queries.note_sentiment_full_rules(spark, small_dir))
        assert full.keys() == basic.keys()
        pairs = [
            (basic[student].sent_compound, full[student].sent_compound)
            for student in basic
        ]
        assert np.corrcoef(pairs, rowvar=False)[0, 1] > 0.9


@pytest.mark.parametrize(
    ("tables", "size"), [("medium_dir", 500), ("medium_dir", 5), ("odd_dir", 10_000)]
)
def test_frequent_terms_match_exact_counts(spark, request, tables, size):
    data_dir = request.getfixturevalue(tables)
    documents = Documents.of(read_table(spark, data_dir, "counsellor_notes"))
    expected_df = terms.vocabulary_table(documents, ["the"], size).select(
        "term", "term_count"
    )
    assert_same_rows(
        terms.frequent_terms(documents, ["the"], size, error=0), expected_df
    )


def test_frequent_terms_exclude_single_document_terms(spark):
    repeated_note = " ".join(f"word{number}" for number in range(40))
    documents = make_documents(spark, [repeated_note] * 9, ["shared"], ["shared"])
    assert terms.frequent_terms(documents, [], size=1).collect() == [("shared", 2)]


class TestTopics:
    @pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
    def test_components_are_singular_vectors_of_tfidf_matrix(
        self, spark, request, tables
    ):
        data_dir = request.getfixturevalue(tables)
        tfidf = queries.note_tfidf(spark, data_dir).toPandas()
        weights = tfidf.pivot(
            index="student_id", columns="term", values="weight"
        ).fillna(0)
        num_components = min(60, np.linalg.matrix_rank(weights))
        singular_values = np.linalg.svd(weights, compute_uv=False)[:num_components]

        topic_terms = queries.note_topic_terms(spark, data_dir).toPandas()
        loadings = topic_terms.pivot(
            index="term", columns="component", values="loading"
        )
        basis = loadings.loc[weights.columns].to_numpy()
        np.testing.assert_allclose(
            topic_terms.groupby("component")["singular_value"].max(), singular_values
        )
        np.testing.assert_allclose(basis.T @ basis, np.eye(num_components), atol=1e-9)
        np.testing.assert_allclose(
            np.linalg.norm(weights @ basis, axis=0), singular_values
        )
        np.testing.assert_allclose(basis.max(axis=0), np.abs(basis).max(axis=0))

        topics = collect_by_student(queries.note_topics(spark, data_dir))
        assert (
            topics.keys()
            == collect_by_student(queries.notes_per_student(spark, data_dir)).keys()
        )
        expected = np.zeros((len(topics), 60))
        expected[:, :num_components] = (
            weights.reindex(list(topics), fill_value=0) @ basis
        )
        np.testing.assert_allclose(
            [row.tfidf_svd for row in topics.values()], expected, atol=1e-7
        )

    def test_components_are_zero_without_shared_terms(self, spark):
        documents = make_documents(spark, ["alone"], [""])
        model, _ = fit_and_project(documents, [])
        assert model.term_loadings(spark).isEmpty()
        assert [row.tfidf_svd for row in model.project(documents).collect()] == [
            [0.0] * 60
        ] * 2


@pytest.mark.usefixtures("any_plan")
def test_note_features_match_individual_queries(spark, odd_dir):
    features = queries.note_features(spark, odd_dir).toArrow()
    for feature_query in (
        queries.note_sentiment,
        queries.note_text_stats,
        queries.note_cue_counts,
        queries.note_topics,
    ):
        expected_df = feature_query(spark, odd_dir)
        assert_same_rows(features.select(expected_df.columns), expected_df)
