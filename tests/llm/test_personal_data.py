"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import re

import pytest

from cohortwatch.llm.personal_data import BootstrapSettings, PersonalData
from cohortwatch.llm.queries import personal_data_spans
from cohortwatch.operators.small_tables import local_table
from tests.llm.corpora import assert_rows_equal, make_documents, read_texts


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def spans_by_brute_force(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_structured_pii_detection_matches_brute_force(spark, corpus):
    expected_spans = [
        (doc_id, spans_by_brute_force(text)) for doc_id, text in read_texts(corpus)
    ]
    expected = [
        (
            doc_id,
            *(sum(span.startswith(kind) for span in spans) for kind in PII_FORMATS),
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        for doc_id, spans in expected_spans
    ]
    actual = personal_data_spans(spark, corpus)
    assert_rows_equal(actual.drop("spans"), expected)
    actual_spans = {row.doc_id: row.spans for row in actual.collect()}
    for doc_id, spans in expected_spans:
        assert (
            actual_spans[doc_id].startswith(",".join(spans))
            and "identifier" not in actual_spans[doc_id]
        )


# Email addresses seed the "reach me at" pattern. The handles it finds then seed "badge".
CHAINED_PII_TEXTS = [
    *[f"Reach me at user{n}@example.org." for n in range(8)],
    *[f"Reach me at handle_{n}." for n in range(4)],
    *[f"Badge: handle_{n}" for n in range(4)],
    "Badge: ZX-99120",
    *[f"the user{n}@example.org" for n in range(8)],
    "the model-2000 " + "and the dog at the door " * 20,
]


def extract_span_texts(texts, pii):
    spans = pii.spans.filter("kind = 'identifier'").collect()
    return {texts[span.doc_id][span.start : span.end] for span in spans}


@pytest.mark.usefixtures("any_plan")
def test_bootstrapped_patterns_detect_unseen_identifiers(spark):
    pii = PersonalData(make_documents(spark, CHAINED_PII_TEXTS))
    assert extract_span_texts(CHAINED_PII_TEXTS, pii) == {
        "ZX-99120",
        *(f"handle_{n}" for n in range(4)),
    }
    assert_rows_equal(
        pii.patterns.select("side", "phrase"),
        [("before", "me at"), ("before", "badge")],
    )


def test_max_iterations_limits_bootstrap_depth(spark):
    pii = PersonalData(
        make_documents(spark, CHAINED_PII_TEXTS),
        settings=BootstrapSettings(max_iterations=1),
    )
    assert extract_span_texts(CHAINED_PII_TEXTS, pii) == {
        f"handle_{n}" for n in range(4)
    }


def test_custom_seeds_bootstrap_new_pattern(spark):
    texts = [f"P-{n}0001 was admitted" for n in range(6)]
    seeds = local_table(
        spark, [("P-00001",), ("P-10001",), ("P-20001",), (None,)], "value string"
    )
    pii = PersonalData(make_documents(spark, texts), seeds)
    assert extract_span_texts(texts, pii) == {text.split()[0] for text in texts}


def test_titled_names_seed_detection_of_other_names_and_handles(spark):
    titled_names = ["Ann Lee", "Émile Roux", "Pat O'Neil", "Kim Berg-Olsen"]
    cases = {
        **{f"Dr. {name}": "Dr. [NAME]" for name in titled_names},
        **{f"Dear {name},": "Dear [NAME]," for name in [*titled_names, "Jo Fox"]},
        "Dear @jofox,": "Dear [HANDLE],",
        "In New York, use @override.": "In New York, use @override.",
    }
    assert_rows_equal(
        PersonalData(make_documents(spark, cases)).masked(), enumerate(cases.values())
    )


def test_masking_replaces_only_detected_pii(spark):
    cases = {
        None: None,
        "": "",
        "version 1.2.3 of 2024": "version 1.2.3 of 2024",
        "😀 ann@example.org, 10.0.0.1": "😀 [EMAIL], [IP]",
        "10.0.0.1@example.org called +1 (202) 555-0143.": "[EMAIL] called [PHONE].",
        'password=hunter22x and token = "0a1b2c3d4e"': 'password=[SECRET] and token = "[SECRET]"',
        "4111-1111-1111-1111": "[CARD]",
        "order 20240105 5500000000000004": "order 20240105 [ACCOUNT]",
    }
    assert_rows_equal(
        PersonalData(make_documents(spark, cases)).masked(), enumerate(cases.values())
    )


def test_secret_detection_does_not_require_digits_or_minimum_length(spark):
    # These passwords and keys are synthetic test data.
    cases = {
        "password=correcthorse": "password=[SECRET]",
        "😀 password=abc12, then TOKEN:  x.": "😀 password=[SECRET], then TOKEN:  [SECRET].",
        f"use AKIA{'X' * 16} or ghp_{'x' * 36}": "use [SECRET] or [SECRET]",
        "DB_PASSWORD=pa$$w#rd! next": "DB_PASSWORD=[SECRET] next",
        '{"api_key": "two words", "token": ""}': '{"api_key": "[SECRET]", "token": ""}',
        "my password is weak if token == other": "my password is weak if token == other",
    }
    assert_rows_equal(
        PersonalData(make_documents(spark, cases)).masked(), enumerate(cases.values())
    )
