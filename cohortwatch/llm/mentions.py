"""Finds well-formed personal data (PII) and candidate identifiers, with their surrounding context.

Possessive quantifiers and lookbehinds keep every pattern linear and free of recursion on long
runs of letters or digits; they do not change what matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    forall,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from cohortwatch.llm.corpus import ROW_KEY, TEXT

EMAIL = "email"
IP = "ip"
CARD = "card"
PHONE = "phone"
SECRET, ACCOUNT = "secret", "account"
IDENTIFIER = "identifier"
HANDLE = "handle"
NAME = "name"
STRUCTURED_KINDS = (EMAIL, IP, CARD, PHONE)
CANDIDATE_KINDS = (IDENTIFIER, HANDLE, NAME)
KINDS = (*STRUCTURED_KINDS, SECRET, ACCOUNT, *CANDIDATE_KINDS)

_MAILBOX = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?+\p{Ll}\p{L}*+(?:-\p{L}++)*+"
# Documented access key prefixes, and the keywords that precede a credential in configuration.
_KEY_FORMAT = (
    r"(?<!\w)(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_\w{36}|xox[abps]-[\w-]{10,}+)(?!\w)"
)
_KEY_CUE = r"""(?i:password|passwd|secret|token|api[ _-]?key)["']?+\h*+[=:]\h*+["']?+"""
# A quoted value ends at its closing quote; an unquoted one at whitespace, minus trailing punctuation.
_KEY_VALUE = (
    r"""(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|(?![=:])[^\s"]*[^\s"'.,;:)\]}>]"""
)
_PATTERNS = {
    EMAIL: rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[ -]?[0-9])++",
    PHONE: r"\+[0-9][ ().0-9-]+[0-9]",
    SECRET: f"{_KEY_CUE}(?:{_KEY_VALUE})|{_KEY_FORMAT}",
    IDENTIFIER: r"(?<![\w.@/+-])(?=[A-Za-z_.@/+-]*+[0-9])\w++(?:[.@/+-]\w++)*+",
    HANDLE: r"@(?<![\w.@]@)\w{3,}+",
    # Match the last two words of a capitalised run, since the first may just start a sentence.
    NAME: r"\p{Lu}(?<!\p{L}.)\p{Ll}++" + f" {_CAPITALISED}(?! {_CAPITALISED})",
}
# Only the name and secret patterns can match a text that has none of these characters.
_TRIGGER_CHARACTERS = "[0-9@]"
_MIN_IDENTIFIER_LENGTH = 6
_TITLE_CUE = r"(?<!\p{L})(?:Mr|Mrs|Ms|Mx|Dr|Prof)\.? \z"
_CONTEXT_CHARACTERS = 80


def context_words(text: Column) -> Column:
    """Extract the lowercased alphabetic tokens used to build lexical patterns."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _passes_luhn(digits: Column) -> Column:
    def compute_checksum_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0)
    checksum = aggregate(
        transform(reversed_digits, compute_checksum_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return checksum % 10 == 0


def _is_card(digits: Column) -> Column:
    return when(length(digits).between(13, 19), _passes_luhn(digits))


def _is_well_formed(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return (
        when(kind == IP, has_valid_octets)
        .when(kind == CARD, _is_card(digits))
        .when(kind == PHONE, length(digits).between(9, 15))
        .when(kind == IDENTIFIER, length(value) >= _MIN_IDENTIFIER_LENGTH)
        .otherwise(True)
    )


def _find_pattern_matches(texts: DataFrame) -> DataFrame:
    """Return all matches of every pattern, with their offsets and surrounding context.

    Spark does not expose match offsets, so they are computed as a running sum of the lengths of
    the matches and the gaps between them.
    """

    def extract_matches(kind: str) -> Column:
        values = regexp_extract_all(TEXT, lit(_PATTERNS[kind]), 0)
        can_match = col("has_signs") | lit(kind in (NAME, SECRET))
        return struct(lit(kind).alias("kind"), when(can_match, values).alias("value"))

    gaps = coalesce(
        *[
            when(col("kind") == kind, split(TEXT, regex))
            for kind, regex in _PATTERNS.items()
        ]
    )
    n_matches = size("value")
    context_length = lit(_CONTEXT_CHARACTERS)
    matches_with_context = arrays_zip(
        "value",
        F.slice("gaps", 1, n_matches).alias("before"),
        F.slice("gaps", 2, n_matches).alias("after"),
    )
    match_window = Window.partitionBy(*ROW_KEY, "kind").orderBy("number")
    # A secret's match includes its cue (e.g. "password="), which belongs in the preceding context.
    cue = when(col("kind") == SECRET, regexp_extract("value", f"^{_KEY_CUE}", 0))
    return (
        texts.withColumn("has_signs", col(TEXT).rlike(_TRIGGER_CHARACTERS))
        .select(*ROW_KEY, TEXT, inline(array(*map(extract_matches, _PATTERNS))))
        .filter(n_matches > 0)
        .withColumn("gaps", gaps)
        .select(
            *ROW_KEY, "kind", posexplode(matches_with_context).alias("number", "match")
        )
        .select(
            *ROW_KEY,
            "kind",
            "number",
            "match.value",
            (length("match.before") + length("match.value")).alias("advance"),
            right("match.before", context_length).alias("before"),
            left("match.after", context_length).alias("after"),
        )
        .distinct()
        .repartition(*ROW_KEY)
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumn("cue", cue.otherwise(""))
        .withColumn("before", right(concat("before", "cue"), context_length))
        .withColumn("value", substr("value", length("cue") + 1))
        .withColumn("start", col("end") - length("value"))
    )


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return mentions in keyed texts, with ``kind``, ``value``, ``start``, ``end`` and context.

    Tokens with a digit (``identifier``), words after an @ (``handle``) and pairs of capitalised
    words (``name``) are only candidates, and are dropped if they overlap a well-formed mention.
    ``is_seed`` flags all other mentions, plus names preceded by a title. An ``account`` is a valid
    card number that the card pattern misses because it is adjacent to another number. ``before``
    and ``after`` hold the surrounding text.
    """
    kind = col("kind")
    digits = translate("value", "-", "")
    is_account = when(
        (kind == IDENTIFIER) & digits.rlike("^[0-9]++$"), _is_card(digits)
    )
    has_title = (kind == NAME) & col("before").rlike(_TITLE_CUE)
    doc_window = Window.partitionBy(*ROW_KEY)
    is_confirmed = ~kind.isin(*CANDIDATE_KINDS)
    prev_confirmed_end = F.max(when(is_confirmed, col("end"))).over(
        doc_window.orderBy("start")
    )
    next_confirmed_start = F.min(when(is_confirmed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (prev_confirmed_end > col("start")) | (next_confirmed_start < col("end"))
    return (
        _find_pattern_matches(texts)
        .filter(_is_well_formed(kind, col("value")))
        .withColumn("stands", is_confirmed | ~coalesce(overlaps, lit(False)))
        .filter("stands")
        .select(*ROW_KEY, "kind", "value", "start", "end", "before", "after")
        .withColumn("kind", when(is_account, ACCOUNT).otherwise(kind))
        .withColumn("is_seed", is_confirmed | has_title)
    )
