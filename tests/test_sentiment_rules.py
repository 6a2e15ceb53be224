"""Compare the full sentiment rules against a sequential Python reference implementation."""

from __future__ import annotations

import math
import random
import string

import numpy as np
import pytest

from cohortwatch.notes.documents import Documents
from cohortwatch.notes.sentiment_rules import HEDGES, IDIOMS, rule_based_sentiment
from tests.odd_tables import LEXICON
from tests.support import NOON, collect_by_student, make_input_table

VALENCES, BOOSTERS, NEGATORS = (
    {term: weight for term, kind, weight in LEXICON if kind == target_kind}
    for target_kind in ("valence", "booster", "negator")
)
# Synthetic fragments that cover every rule, plus some that trigger none.
FRAGMENTS = [
    *(
        "happy",
        "HAPPY!",
        "(late)",
        "LATE?",
        "ok",
        "ÉTÉ",
        "very",
        "VERY",
        "slightly",
        "not",
    ),
    *(
        "never so",
        "isn't",
        "without doubt",
        "least",
        "at least",
        "but",
        "BUT",
        "kind of",
    ),
    *(
        "lost interest",
        "better late than never",
        "over the",
        "a",
        "42",
        "🙂🙂",
        "...",
        "",
    ),
]


def compute_valences(words: list[str]) -> list[float]:
    valences = [VALENCES.get(word, 0.0) for word in words]
    for idiom, valence in IDIOMS.items():
        idiom_words = idiom.split()
        for start in range(len(words)):
            if words[start : start + len(idiom_words)] == idiom_words:
                valences[start : start + len(idiom_words)] = [valence] + [0.0] * (
                    len(idiom_words) - 1
                )
    return valences


def get_negation_factor(words: list[str], index: int, distance: int) -> float:
    word, next_word = words[index : index + 2]
    if word == "never" and next_word in ("so", "this"):
        return 1.25
    follows_at_or_very = index > 0 and words[index - 1] in ("at", "very")
    is_negation = word.endswith("n't") or (
        distance == 1 and word == "least" and not follows_at_or_very
    )
    return NEGATORS.get(word, -0.74 if is_negation else 1.0)


def word_scores(text: str) -> np.ndarray:
    tokens = [
        stripped
        for word in text.split()
        if len(stripped := word.strip(string.punctuation)) > 1
    ]
    words = [word.lower() for word in tokens]
    caps_boosts = [
        0.733 * (word.isupper() and not all(map(str.isupper, tokens)))
        for word in tokens
    ]
    scores = []
    for index, valence in enumerate(compute_valences(words)):
        emphasis, factor = caps_boosts[index], 1.0
        for distance, decay in list(enumerate((1.0, 0.95, 0.9), start=1))[:index]:
            prev_index = index - distance
            if boost := BOOSTERS.get(words[prev_index]):
                emphasis += decay * (
                    boost + math.copysign(caps_boosts[prev_index], boost)
                )
            elif (
                prev_index > 0
                and " ".join(words[prev_index - 1 : prev_index + 1]) in HEDGES
            ):
                emphasis -= decay * 0.293
            factor *= get_negation_factor(words, prev_index, distance)
        if "but" in words:
            factor *= 0.5 if index < words.index("but") else 1.5
        scores.append((valence + np.sign(valence) * emphasis) * factor)
    return np.array(scores)


def score_sentiment(text: str) -> list[float]:
    scores = word_scores(text)
    question_count = text.count("?")
    question_boost = {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(question_count, 0.96)
    emphasis = 0.292 * min(text.count("!"), 4) + question_boost
    total = scores.sum() + np.sign(scores.sum().round(9)) * emphasis
    polarity_sums = [
        (1 + scores[scores > 0]).sum(),
        (1 - scores[scores < 0]).sum(),
        (scores == 0).sum(),
    ]
    if net_polarity := round(polarity_sums[0] - polarity_sums[1], 9):
        polarity_sums[0 if net_polarity > 0 else 1] += emphasis
    return [
        total / math.sqrt(total**2 + 15),
        *[value / (sum(polarity_sums) or 1) for value in polarity_sums],
    ]


@pytest.mark.usefixtures("any_plan")
def test_sentiment_matches_reference_on_random_documents(spark):
    rng = random.Random(3)
    lengths = [300, 60, 60, *[rng.randrange(1, 9) for _ in range(120)]]
    # Use one word per note so phrases and modifiers span chunk boundaries in long documents.
    notes = [
        " ".join(rng.choices(FRAGMENTS, k=length)).split(" ") for length in lengths
    ]
    notes += [["VERY", "HAPPY"] * 20, [""] * 30]
    rows = [
        (1000 * student_id + note_index, student_id, text, NOON)
        for student_id, texts in enumerate(notes)
        for note_index, text in enumerate(texts)
    ]
    documents = Documents.of(make_input_table(spark, "counsellor_notes", rows))
    lexicon_df = make_input_table(spark, "sentiment_lexicon", LEXICON)
    actual = collect_by_student(rule_based_sentiment(documents, lexicon_df))
    for student_id, texts in enumerate(notes):
        assert actual[student_id][1:5] == pytest.approx(
            score_sentiment(" ".join(texts)), abs=1e-9
        ), texts
