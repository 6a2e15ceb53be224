"""Toxicity model tests. All insults, plain and obfuscated, are synthetic test data."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from cohortwatch.llm.disguises import ObfuscationRules
from cohortwatch.llm.queries import read_corpus_table, toxicity_scores
from cohortwatch.llm.sentences import Sentences
from cohortwatch.llm.string_kernel import Landmarks, SubsequenceKernel, fit_svm
from cohortwatch.llm.toxicity import ToxicityModel, TrainingSettings, fit_toxicity
from cohortwatch.operators.small_tables import local_table
from tests.llm.corpora import make_documents, generate_text, read_rows, read_texts

INSULTS = ["idiot", "stupid", "moron", "worthless"]


def kernel_by_brute_force(left, right, kernel):
    def extract_features(word):
        padded, weights = f"<{word}>", Counter()
        for indices in combinations(range(len(padded)), kernel.order):
            span = indices[-1] - indices[0] + 1
            if span <= kernel.max_span:
                weights[tuple(padded[i] for i in indices)] += kernel.decay ** (
                    span - kernel.order
                )
        return weights

    a = extract_features(left)
    b = extract_features(right)
    dot_product = sum(weight * b[subsequence] for subsequence, weight in a.items())
    return (
        dot_product / math.hypot(*a.values()) / math.hypot(*b.values())
    ) ** kernel.degree


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(2, 8, 0.5, 1)]
)
def test_kernel_matches_brute_force(kernel):
    landmarks = ["idiot", "banana", "é😀"]
    words = ["idxiot", "nanana", "é😀é", "q", "idiot"]
    actual = np.concatenate(list(Landmarks(landmarks, kernel).compare(words)))
    expected = [
        [kernel_by_brute_force(w, landmark, kernel) for landmark in landmarks]
        for w in words
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_nystroem_features_reproduce_landmark_gram_matrix():
    landmarks = Landmarks(["idiot", "idiom", "riot", "stupid"], SubsequenceKernel())
    gram = np.concatenate(list(landmarks.compare(landmarks.words)))
    features = gram @ landmarks.nystroem_map()
    np.testing.assert_allclose(features @ features.T, gram, atol=1e-5)


def test_svm_finds_maximum_margin():
    points = np.array([[0.0, 5.0], [0.0, -5.0], [2.0, 5.0], [2.0, -5.0], [9.0, 0.0]])
    weights = fit_svm(points, np.array([-1.0, -1, 1, 1, 1]), np.full(5, 1e4), bias=-1.0)
    np.testing.assert_allclose(weights, [1, 0], atol=1e-3)


def test_sentences_cover_every_word():
    unpunctuated_text = " ".join(f"w{n}" for n in range(70))
    sentences = Sentences.of(
        pa.array(["One, t.w.o. THREE\nfour", "", unpunctuated_text])
    )
    words = np.split(
        np.array(sentences.vocabulary)[sentences.codes], sentences.edges[1:-1]
    )
    actual = [
        (row, tokens.tolist())
        for row, tokens in zip(sentences.rows, words, strict=True)
    ]
    assert actual[:4] == [(0, ["one", "two"]), (0, ["three"]), (0, ["four"]), (1, [""])]
    assert [len(words) for _, words in actual[4:]] == [32, 32, 6]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 5)} {INSULTS[n // 3 % 4] * (n % 3 == 0)} {generate_text(-n - 999, 4)}".replace(
            ".", ""
        )
        for n in range(300)
    ]
    labels = local_table(
        spark, [(n, n % 3 == 0) for n in range(300)], "doc_id long, toxic boolean"
    )
    settings = TrainingSettings(max_examples=280, landmarks=64)
    return fit_toxicity(make_documents(spark, texts), labels, settings)


def score_texts(spark, model, texts):
    return [
        row.score
        for row in model.score(make_documents(spark, texts)).sort("doc_id").collect()
    ]


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "IDIOT",
        "i.d.i.o.t",
        "m o r o n",
        "idiiot",
        "stuupid",
        "worthxless",
        "mor0on",
    ]
    texts = [
        f"{generate_text(n, 8)} {word} {generate_text(n + 50, 8)}"
        for n, word in enumerate(obfuscated, 2000)
    ]
    assert min(score_texts(spark, model, texts)) >= 0.3
    assert (
        max(
            score_texts(
                spark, model, [None, "", "studio monitor", generate_text(3000, 500)]
            )
        )
        < 0.3
    )


@pytest.mark.parametrize("filler", ["x", "e", "0", "qz", " "])
def test_detects_insults_with_insertion_at_any_position(spark, model, filler):
    texts = [
        word[:i] + filler + word[i:] for word in INSULTS for i in range(1, len(word))
    ]
    assert min(score_texts(spark, model, texts)) >= 0.3


def test_detects_insults_split_into_three_tokens(spark, model):
    splits = [
        (word, *indices)
        for word in INSULTS
        for indices in combinations(range(1, len(word)), 2)
    ]
    texts = [f"{word[:a]} {word[a:b]} {word[b:]}" for word, a, b in splits]
    assert min(score_texts(spark, model, texts)) >= 0.3


def test_learns_abusive_phrases_made_of_harmless_words(spark):
    # These phrases are synthetic test data.
    abusive = ["go kill yourself", "drop dead"]
    harmless = [
        "go kill weeds yourself",
        "dead leaves drop",
        "drop it and go",
        "kill dead time",
    ]
    phrases = [*abusive, *harmless, "help yourself"]
    texts = [
        f"{generate_text(n, 5)} {phrases[n % 7]} {generate_text(-n - 999, 4)}"
        for n in range(350)
    ]
    labels = local_table(
        spark, [(n, n % 7 < 2) for n in range(350)], "doc_id long, toxic boolean"
    )
    fitted_model = fit_toxicity(make_documents(spark, texts), labels)
    scores = score_texts(
        spark,
        fitted_model,
        [f"{generate_text(4000, 6)} {phrase}" for phrase in phrases],
    )
    assert max(scores[2:]) < 0.3 <= min(scores[:2])


def test_digits_map_to_letters_only_inside_words():
    assert Sentences.of(pa.array(["M0r0n 1d10t 455"])).vocabulary == [
        "moron",
        "idiot",
        "455",
    ]


def test_split_words_are_merged_only_within_a_sentence():
    texts = pa.array(["id iot", "id. iot", "id", "iot", "iot id"])
    sentences = Sentences.of(texts, [("id", "iot")])
    words = [sentences.vocabulary[code] for code in sentences.codes]
    assert words == "idiot iot id iot id iot iot id".split()


def test_obfuscation_rules_avoid_matching_non_toxic_words(spark):
    non_toxic_words = local_table(
        spark, zip(["scrum", "lo", "ser", "lobster"]), "word string"
    )
    rules = ObfuscationRules.learn({"scum", "loser", "idiot"}, non_toxic_words)
    assert rules.tolerance == {"scum": 0, "loser": 1, "idiot": 2}
    assert ("los", "er") in rules.halves and ("lo", "ser") not in rules.halves
    words = ["scrum", "lobster", "losxer", "ixdixot", "idoitt", "idiot", ""]
    assert list(rules.paddings(words)) == [
        ("losxer", "loser", 1),
        ("ixdixot", "idiot", 2),
    ]


def test_detects_single_insult_at_end_of_long_text(spark, model):
    clean_score, toxic_score = score_texts(
        spark, model, [generate_text(5, 100_000), generate_text(5, 100_000) + " moron"]
    )
    assert clean_score < 0.3 <= toxic_score


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    texts = ["you idiot", "good day", "you id iot", "you idqziot"]
    assert score_texts(spark, loaded_model, texts) == score_texts(spark, model, texts)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, None)], [(0, 1), (1, 1)]])
def test_scores_are_zero_when_training_labels_lack_a_class(spark, labels):
    documents = make_documents(spark, ["you idiot", "good day"])
    fitted_model = fit_toxicity(
        documents, local_table(spark, labels, "doc_id long, toxic int")
    )
    assert score_texts(spark, fitted_model, ["you idiot", None]) == [0, 0]


def test_scores_are_constant_when_training_texts_have_no_words(spark):
    labels = local_table(spark, [(0, 0), (1, 1)], "doc_id long, toxic int")
    fitted_model = fit_toxicity(make_documents(spark, ["", "?!"]), labels)
    assert len(set(score_texts(spark, fitted_model, ["you idiot", None]))) == 1


def test_scores_every_row(spark, corpus):
    rows = toxicity_scores(spark, corpus).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in read_texts(corpus)
    )
    for row in rows:
        hash_bucket = (
            row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 4
        )
        assert row.held_out == (hash_bucket == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    true_labels = dict(read_rows(medium_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, medium_dir).sort("doc_id").collect()
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.8
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels = read_corpus_table(spark, medium_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    documents = read_corpus_table(spark, medium_dir, "documents").select(
        "doc_id", "text"
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    rescored = toxicity_scores(spark, str(tmp_path)).sort("doc_id").collect()
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in rows], abs=1e-3
    )
