"""Check that terms are counted within each document's row. All notes are synthetic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortwatch.functions.arrays import lookup_indices, array_value_counts
from cohortwatch.functions.constants import string_array_literal
from cohortwatch.notes import terms
from cohortwatch.notes.documents import Documents
from tests.support import NOON, make_input_table


@pytest.fixture(scope="module")
def documents(spark):
    notes = [(1, 1, "late late", NOON), (2, 1, "the café", NOON), (3, 2, "?", NOON)]
    return Documents.of(make_input_table(spark, "counsellor_notes", notes)).stored()


def test_term_counts_require_no_aggregation(documents, capsys):
    counts_df = terms.term_counts(documents, ["the"])
    counts_df.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert sorted(counts_df.collect()) == [
        (1, "café", 1, 1),
        (1, "late", 1, 2),
        (1, "late café", 2, 1),
        (1, "late late", 2, 1),
        (1, "late late café", 3, 1),
    ]


def test_tfidf_vectors_require_no_shuffle(documents, capsys):
    vocabulary = terms.Vocabulary(["the"], ["absent", "late", "late café"], [5, 1, 2])
    vectors_df = vocabulary.vectors(documents)
    vectors_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    raw_weights = [1 + math.log(2), 2]
    expected_weights = pytest.approx(
        [weight / math.hypot(*raw_weights) for weight in raw_weights]
    )
    assert sorted(vectors_df.collect()) == [(1, [1, 2], expected_weights), (2, [], [])]


def test_lookup_handles_hash_collisions(spark):
    vocabulary = [f"é{n}" for n in range(0, 600, 2)]
    tokens = [f"é{n % 600}" for n in range(1200)]
    (actual,) = (
        spark.range(1)
        .select(
            array_value_counts(lookup_indices(vocabulary, string_array_literal(tokens)))
        )
        .first()
    )
    assert actual == [(index, 2) for index in range(300)]
