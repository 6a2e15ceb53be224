"""Cue terms: keywords and phrases that indicate risk or positive progress."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    bool_or,
    col,
    concat,
    count_if,
    inline_outer,
    lit,
    lower,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from cohortwatch.functions.numeric import smoothed_ratio
from cohortwatch.functions.text import contained_terms, contains_whole_term
from cohortwatch.names import LABEL, RISK_CLASSES, STUDENT
from cohortwatch.notes.documents import CONTEXT, TEXT, Documents
from cohortwatch.operators.groups import union_groups
from cohortwatch.operators.small_tables import collect_rows

FEATURES = (
    "nlp_risk_word_count",
    "nlp_pos_word_count",
    "nlp_risk_pos_ratio",
    "nlp_net_sentiment",
)


@dataclass(frozen=True)
class CueTerms:
    """Lower-case terms by kind, matched as substrings unless ``whole_words`` is set."""

    risk: list[str]
    positive: list[str]
    whole_words: bool = False

    @classmethod
    def from_table(cls, cue_terms: DataFrame, whole_words: bool = False) -> CueTerms:
        rows = collect_rows(cue_terms.select("term", "kind"), "cue terms")
        return cls(
            risk=[term for term, kind in rows if kind == "risk"],
            positive=[term for term, kind in rows if kind == "positive"],
            whole_words=whole_words,
        )


def cue_counts(documents: Documents, cues: CueTerms) -> DataFrame:
    """Count distinct risk and positive terms per document, with their ratio and difference."""
    counts = documents.whole.select(STUDENT, *count_by_document(cues))
    if documents.oversized is not None:
        counts = union_groups(counts, count_by_passage(documents, cues))
    return counts.select(STUDENT, *feature_columns())


def feature_columns() -> list[Column]:
    """Build the ``FEATURES`` columns from the ``risk`` and ``positive`` counts."""
    risk, positive = col("risk"), col("positive")
    return [
        risk.alias("nlp_risk_word_count"),
        positive.alias("nlp_pos_word_count"),
        smoothed_ratio(risk, positive).alias("nlp_risk_pos_ratio"),
        (positive - risk).alias("nlp_net_sentiment"),
    ]


def count_by_document(cues: CueTerms) -> list[Column]:
    return [
        size(contained_terms(col(TEXT), terms, cues.whole_words))
        .cast("long")
        .alias(kind)
        for kind, terms in (("risk", cues.risk), ("positive", cues.positive))
    ]


def count_by_passage(documents: Documents, cues: CueTerms) -> DataFrame:
    term = when(col("is_whole"), col("term")) if cues.whole_words else col("term")
    return (
        _match_terms_by_passage(documents, [*cues.risk, *cues.positive])
        .groupBy(STUDENT)
        .agg(
            count_if(term.isin(cues.risk)).alias("risk"),
            count_if(term.isin(cues.positive)).alias("positive"),
        )
    )


def audit_terms(
    documents: Documents, cue_terms: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Return per-term student counts and high-risk rates for substring and whole-word matches."""
    cues = CueTerms.from_table(cue_terms)
    terms = [*cues.risk, *cues.positive]
    matches = _match_terms(documents.whole, terms, lit(True))
    if documents.oversized is not None:
        matches = union_groups(matches, _match_terms_by_passage(documents, terms))
    is_whole = col("is_whole")
    is_high_risk = (col(LABEL) == max(RISK_CLASSES)).cast("int")
    counts = {
        "substring_students": F.count("*"),
        "whole_word_students": count_if(is_whole),
        "embedded_only_students": count_if(~is_whole),
    }
    term_stats = (
        matches.join(labelled.select(STUDENT, LABEL), STUDENT, "left")
        .groupBy("term")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            avg(is_high_risk).alias("substring_high_share"),
            avg(when(is_whole, is_high_risk)).alias("whole_word_high_share"),
        )
    )
    return (
        cue_terms.select("term", "kind")
        .join(term_stats, "term", "left")
        .fillna(0, list(counts))
    )


def _match_terms(
    texts: DataFrame, terms: list[str], starts_cleanly: Column
) -> DataFrame:
    """Return one row per text and matched ``term``, with ``is_whole``; nulls if nothing matches."""

    def find_matches(lower_text: Column) -> Column:
        return transform(
            contained_terms(lower_text, terms),
            lambda term: struct(
                term, contains_whole_term(lower_text, term, starts_cleanly)
            ),
        )

    matches = transform(array(lower(TEXT)), find_matches)[0]
    return texts.select(STUDENT, inline_outer(matches).alias("term", "is_whole"))


def _match_terms_by_passage(documents: Documents, terms: list[str]) -> DataFrame:
    overlap = max(map(len, terms), default=0) + 1

    def get_trailing_chars(text: Column) -> Column:
        return split(right(concat(text, lit(" ")), lit(overlap)), "")

    # A phrase can span a passage boundary, so overlap passages by more than the longest term.
    text_with_context = concat(array_join(CONTEXT, ""), TEXT)
    passages = documents.oversized_in_context(get_trailing_chars, overlap).withColumn(
        TEXT, text_with_context
    )
    matches = _match_terms(passages, terms, starts_cleanly=size(CONTEXT) < overlap)
    return matches.groupBy(STUDENT, "term").agg(bool_or("is_whole").alias("is_whole"))
