from __future__ import annotations

import re

import pytest

from cohortwatch.llm.license_automata import TemplateAutomaton
from cohortwatch.llm.licenses import scan_licenses
from cohortwatch.llm.queries import license_scan
from cohortwatch.llm.words import tokenize
from tests.llm.corpora import assert_rows_equal, make_documents, read_texts

LICENSE_LABELS = {
    b"mit license": "mit",
    b"apache license": "apache",
    b"general public license": "gpl",
}
LICENSE_TEMPLATE = """
    Granted to <<var;name="holder";words="1,3">> for <<beginOptional>> private
    <<beginOptional>> and public <<endOptional>><<endOptional>> use of the
    <<var;name="work";match="program|source code">>
"""
BSD_NOTICE = """/* Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials provided
 *    with the distribution.
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
 * IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
 * FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
 * CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
 * DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
 * DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
 * WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
 * WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE. */"""
MIT_NOTICE = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the “Software”), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def count_matches_by_brute_force(doc_id, text):
    tokens = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
    matches = [
        (pos, label)
        for name, label in LICENSE_LABELS.items()
        for pos in range(len(tokens))
        if b" ".join(tokens[pos : pos + name.count(b" ") + 1]) == name
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first_pos = min(starts, default=None)
    last_pos = max(starts, default=None)
    return doc_id, len(tokens), len(matches), first_pos, last_pos, labels


def test_license_name_detection_matches_brute_force(spark, corpus):
    actual = license_scan(spark, corpus)
    expected = [count_matches_by_brute_force(*row) for row in read_texts(corpus)]
    assert_rows_equal(actual.drop("labels", "score"), expected)
    for row in actual.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("granted to Ann for use of the program", [(0, 8)]),
        (
            "It is GRANTED to Ann B. Cole, for private use of the source code.",
            [(2, 14)],
        ),
        ("granted to for for private and public use of the program", [(0, 11)]),
        ("granted to Ann for and public use of the program", []),
        ("granted to for use of the program", []),
        ("granted to one two three four for use of the program", []),
        ("granted to Ann for no use of the program", []),
        ("granted to Ann for use of the source", []),
    ],
)
def test_template_allows_variation_only_in_marked_regions(text, spans):
    assert list(TemplateAutomaton(LICENSE_TEMPLATE).find(tokenize(text))) == spans


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<x>>",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
    ],
)
def test_rejects_invalid_template_markup(markup):
    with pytest.raises(ValueError, match="licence template"):
        TemplateAutomaton(markup)


def test_notices_score_higher_than_statements_and_names(spark):
    cases = {
        BSD_NOTICE: {"bsd": 1.0},
        BSD_NOTICE.replace("1. ", "").replace("above ", ""): {"bsd": 1.0},
        BSD_NOTICE.replace("are permitted", "are not permitted"): {},
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc": 0.8},
        "released under a Creative Commons Attribution-ShareAlike licence": {
            "cc-by-sa": 0.8
        },
        "Is the MIT licence short? All rights reserved.": {
            "mit": 0.5,
            "all-rights-reserved": 0.5,
        },
    }
    rows = scan_licenses(make_documents(spark, cases)).orderBy("doc_id").collect()
    for row, expected in zip(rows, cases.values(), strict=True):
        assert (
            dict(sorted((match.label, match.confidence) for match in row.matches))
            == expected
        )


def test_full_confidence_requires_complete_unmodified_notice(spark):
    # The modified notices are synthetic test data.
    restrictive_clause = (
        "The Software shall be used for Good, not Evil. THE SOFTWARE IS"
    )
    cases = {
        MIT_NOTICE: {"mit": 1.0},
        MIT_NOTICE.replace("THE SOFTWARE IS", restrictive_clause): {"mit": 0.7},
        BSD_NOTICE.partition("2. ")[0]: {"bsd": 0.7},
        BSD_NOTICE.replace("must reproduce", "must not reproduce"): {"bsd": 0.7},
        BSD_NOTICE.replace("* THIS", "3. No military use. THIS"): {"bsd": 0.7},
    }
    rows = scan_licenses(make_documents(spark, cases)).orderBy("doc_id").collect()
    for row, expected in zip(rows, cases.values(), strict=True):
        assert (
            dict(sorted((match.label, match.confidence) for match in row.matches))
            == expected
        )
