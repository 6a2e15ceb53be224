"""Scans documents for licence text in a single pass with no shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwatch.llm.corpus import DOC_ID, TEXT, keyed_texts
from cohortwatch.llm.license_automata import TemplateAutomaton
from cohortwatch.llm.license_templates import TEMPLATES, Template
from cohortwatch.llm.words import tokenize
from cohortwatch.session import ship_package

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "confidence": pa.float64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {DOC_ID: pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


class _Scanner:
    """Matches templates against a text, skipping automata whose required words are missing."""

    def __init__(self, templates: Sequence[Template]):
        self._templates = templates
        self._automata = [TemplateAutomaton(template.markup) for template in templates]
        required = [
            words for automaton in self._automata for words in automaton.required
        ]
        self._vocabulary = frozenset().union(*required)

    def matches_in(self, words: list[bytes]) -> list[tuple]:
        present_words = self._vocabulary.intersection(words)
        return sorted(
            (
                start,
                end,
                index,
                self._templates[index].label,
                self._templates[index].confidence,
            )
            for index, automaton in enumerate(self._automata)
            if not any(map(present_words.isdisjoint, automaton.required))
            for start, end in automaton.find(words)
        )


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all template ``matches``, in text order, for each row.

    Each match holds the half-open word span from ``start`` to ``end``, the ``template`` index, and
    that template's ``label`` and ``confidence``. Null and empty texts have no words and no matches.
    Duplicate rows and rows with a null ID are scanned like any other.
    """
    ship_package(documents.sparkSession)
    scanner = _Scanner(templates)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_counts, matches = [], []
            for text in batch[TEXT].cast(pa.large_binary()):
                words = tokenize(text.as_py())
                word_counts.append(len(words))
                matches.append(scanner.matches_in(words))
            yield pa.record_batch(
                [batch[DOC_ID], word_counts, matches], schema=_SCAN_SCHEMA
            )

    return (
        keyed_texts(documents)
        .select(DOC_ID, TEXT)
        .mapInArrow(scan_batches, from_arrow_schema(_SCAN_SCHEMA))
    )
