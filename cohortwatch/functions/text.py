"""Column expressions for tokenisation, term matching and character counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    replace,
    transform,
    when,
)

from cohortwatch.functions.constants import string_array_literal

# Java regexes. Unicode whitespace includes the no-break space; Punct is ASCII punctuation.
_SPACE = r"\p{IsWhite_Space}"
_WORD = rf"[^{_SPACE}]+"
_BARE_WORD = rf"[^{_SPACE}\p{{Punct}}][^{_SPACE}]*[^{_SPACE}\p{{Punct}}]"
_TOKEN = r"[\p{L}\p{N}_]{2,}"
_BOUNDARY = r"[^\p{L}\p{N}_\p{Cs}]"
_SENTENCE_OR_STOP = rf"([^.!?{_SPACE}])[^.!?]*|[.!?]+"
_UPPER_CASE = r"\p{IsUppercase}"


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def words(text: Column) -> Column:
    """Split text on whitespace, keeping punctuation."""
    return _matches(text, _WORD)


def bare_words(text: Column) -> Column:
    """Extract words with at least two characters after stripping surrounding punctuation."""
    return _matches(text, _BARE_WORD)


def tokens(text: Column, stop_words: Sequence[str]) -> Column:
    """Extract lowercase tokens of 2+ letters, numbers or underscores, excluding stop words."""
    all_tokens = _matches(lower(text), _TOKEN)
    return F.filter(all_tokens, lambda token: ~token.isin(list(stop_words)))


def sentence_marks(text: Column) -> Column:
    """Return flags in text order: true for each sentence body, false for each run of ``.!?``."""
    return transform(
        _matches(text, _SENTENCE_OR_STOP, 1), lambda first_char: first_char != ""
    )


def contained_terms(
    text: Column, terms: Sequence[str], whole_words: bool = False
) -> Column:
    """Return the terms found in the lowercased text, using substring matching by default."""

    def match_terms(lowered: Column) -> Column:
        found = F.filter(
            string_array_literal(terms), lambda term: lowered.contains(term)
        )
        return (
            F.filter(found, lambda term: contains_whole_term(lowered, term))
            if whole_words
            else found
        )

    # Bind the text to a lambda variable so it is lowercased once rather than once per term.
    return transform(array(lower(text)), match_terms)[0]


def contains_whole_term(
    lowered: Column, term: Column, at_boundary: Column | None = None
) -> Column:
    """Check whether the term occurs with no letter, number or underscore on either side.

    For an excerpt, ``at_boundary`` indicates whether the text starts at a word boundary.
    """
    start_anchor = when(
        lit(True) if at_boundary is None else at_boundary, r"\A|"
    ).otherwise("")
    pattern_parts = [
        "(?:",
        start_anchor,
        rf"{_BOUNDARY})\Q",
        term,
        rf"\E(?:\z|{_BOUNDARY})",
    ]
    return regexp_like(lowered, concat(*map(lit, pattern_parts)))


def character_count(text: Column, character: str) -> Column:
    return length(text) - length(replace(text, lit(character)))


def upper_case_count(text: Column) -> Column:
    return regexp_count(text, lit(_UPPER_CASE))
