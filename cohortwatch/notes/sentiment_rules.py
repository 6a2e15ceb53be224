"""Sentiment scoring with the full VADER rule set (Hutto and Gilbert, ICWSM 2014).

In addition to boosters and negation, the rules cover all-caps words, exclamation and question
marks, the contrast word "but", booster decay with distance, idioms, and "least" and "never so".
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import add, and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    forall,
    least,
    lit,
    lower,
    signum,
    size,
    struct,
    when,
)

from cohortwatch.functions.text import bare_words, character_count
from cohortwatch.names import STUDENT
from cohortwatch.notes.default_words import IDIOMS
from cohortwatch.notes.documents import (
    PASSAGE,
    TEXT,
    UNITS,
    Documents,
    neighbour_column,
    words_in_context,
)
from cohortwatch.notes.sentiment import (
    DISTANCES,
    score_aggregates,
    feature_columns,
    with_modifiers,
    with_valence,
)
from cohortwatch.operators.small_tables import JoinSide

# Phrases that dampen the following words, like a negative booster.
HEDGES = ("kind of", "sort of", "just enough")

# Enough context for a two-word hedge that ends three words back.
_LOOKBACK_WORDS = 4


@dataclass(frozen=True)
class SentimentRules:
    """Rule weights, defaulting to the published values. The default idioms are project-specific."""

    shout: float = 0.733
    hedge: float = -0.293
    fading: Sequence[float] = (1.0, 0.95, 0.9)
    negation: float = -0.74
    never_so: float = 1.25
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    per_exclamation: float = 0.292
    max_exclamations: int = 4
    per_question: float = 0.18
    many_questions: float = 0.96
    contrast_words: Sequence[str] = ("but",)
    idioms: Mapping[str, float] = field(default_factory=lambda: IDIOMS)


def rule_based_sentiment(
    documents: Documents, lexicon: DataFrame, rules: SentimentRules | None = None
) -> DataFrame:
    """Score each document with the full rule set, returning the same columns as ``sentiment``."""
    rules = rules or SentimentRules()
    scored_words = _score_words(documents, JoinSide(lexicon), rules)
    totals = scored_words.groupBy(STUDENT).agg(*score_aggregates())
    document_scores = _document_counts(documents, rules).join(totals, STUDENT, "left")

    # Punctuation amplifies the dominant polarity.
    emphasis = col("emphasis")
    positive = col("positive")
    negative = col("negative")
    amplified_scores = {
        "total": col("total") + signum(F.round("total", 9)) * emphasis,
        "positive": positive
        + when(F.round(positive - negative, 9) > 0, emphasis).otherwise(0),
        "negative": negative
        + when(F.round(negative - positive, 9) > 0, emphasis).otherwise(0),
    }
    return (
        document_scores.fillna(0)
        .withColumns(amplified_scores)
        .select(STUDENT, *feature_columns())
    )


def _score_words(
    documents: Documents, lexicon: JoinSide, rules: SentimentRules
) -> DataFrame:
    """Score valence words, contrast words and first words of idioms; no other rows are needed."""
    max_idiom_words = max((len(idiom.split()) for idiom in rules.idioms), default=1)
    before = max(_LOOKBACK_WORDS, max_idiom_words - 1)
    after = max_idiom_words - 1
    neighbour_columns = [
        neighbour_column(offset) for offset in range(-before, after + 1) if offset
    ]
    caps_flags = {
        f"capitals_{d}": _is_all_caps(col(neighbour_column(-d))) for d in DISTANCES
    }
    caps_flags["capitals_0"] = _is_all_caps(col("as_written"))
    trigger_words = [
        *rules.contrast_words,
        *[idiom.split()[0] for idiom in rules.idioms],
    ]
    position = struct(PASSAGE, "word_no").alias("place")
    valence = _valence(rules)
    score = _word_score(rules).alias("score")

    def score_candidates(passages: DataFrame) -> DataFrame:
        words = words_in_context(passages, before, after)
        lowercased = words.withColumns(
            {"as_written": col("word"), "word": lower("word")}
        )
        candidates = (
            with_valence(lowercased, lexicon)
            .filter(col("valence").isNotNull() | col("word").isin(trigger_words))
            .withColumns(caps_flags | {name: lower(name) for name in neighbour_columns})
            .withColumn("valence", valence)
        )
        return with_modifiers(candidates, lexicon).select(
            STUDENT, "word", position, score
        )

    first_contrast_position = F.min(
        when(col("word").isin(*rules.contrast_words), col("place"))
    )
    return (
        documents.passages(bare_words, reach=before + after)
        .with_group_aggregate("all_capitals", bool_and(forall(UNITS, _is_all_caps)))
        .transform(score_candidates)
        .with_group_aggregate("contrast_place", first_contrast_position)
        .rows()
        .withColumn("score", col("score") * _contrast_factor(rules))
    )


def _is_all_caps(word: Column) -> Column:
    return coalesce(word.rlike(r"\A\P{Ll}*+\z") & word.rlike(r"\p{Lu}"), lit(False))


def _is_phrase(phrase: str, start_offset: int) -> Column:
    """Check whether ``phrase`` begins ``start_offset`` words from the current word."""
    words = enumerate(phrase.split(), start_offset)
    return reduce(
        and_, [col(neighbour_column(offset)).eqNullSafe(word) for offset, word in words]
    )


def _caps_emphasis(distance: int, rules: SentimentRules) -> Column:
    """Return the emphasis for an all-caps word, or 0 if the entire document is in all caps."""
    is_emphasised = col(f"capitals_{distance}") & ~col("all_capitals")
    return when(is_emphasised, rules.shout).otherwise(0.0)


def _boost(distance: int, rules: SentimentRules) -> Column:
    booster = col(f"booster_{distance}")
    boost = when(
        booster.isNotNull(), booster + signum(booster) * _caps_emphasis(distance, rules)
    )
    for hedge in HEDGES:
        boost = boost.when(_is_phrase(hedge, -distance - 1), rules.hedge)
    return boost.otherwise(0.0) * rules.fading[distance - 1]


def _negation_factor(distance: int, rules: SentimentRules) -> Column:
    word = col(neighbour_column(-distance))
    next_word = col(neighbour_column(1 - distance))
    factor = (
        when((word == "never") & next_word.isin("so", "this"), rules.never_so)
        .when((word == "without") & (next_word == "doubt"), 1.0)
        .when(col(f"negator_{distance}").isNotNull(), col(f"negator_{distance}"))
        .when(word.endswith("n't"), rules.negation)
    )
    if distance == 1:
        is_non_negating = _is_phrase("at least", -2) | _is_phrase("very least", -2)
        factor = factor.when((word == "least") & ~is_non_negating, rules.negation)
    return factor.otherwise(1.0)


def _valence(rules: SentimentRules) -> Column:
    """Return each word's valence, assigning an idiom's to its first word and 0 to the rest."""
    idiom_overrides = [
        when(_is_phrase(idiom, -position), valence if position == 0 else 0.0)
        for idiom, valence in rules.idioms.items()
        for position in range(len(idiom.split()))
    ]
    return coalesce(*idiom_overrides, "valence", lit(0.0))


def _word_score(rules: SentimentRules) -> Column:
    valence = col("valence")
    emphasis = reduce(
        add,
        [_boost(distance, rules) for distance in DISTANCES],
        _caps_emphasis(0, rules),
    )
    negations = [_negation_factor(distance, rules) for distance in DISTANCES]
    score = reduce(mul, negations, valence + signum(valence) * emphasis)
    return when(valence != 0, score).otherwise(0.0)


def _contrast_factor(rules: SentimentRules) -> Column:
    """Down-weight words before a document's first contrast word and up-weight words after it."""
    return (
        when(col("place") < col("contrast_place"), rules.before_contrast)
        .when(col("place") > col("contrast_place"), rules.after_contrast)
        .otherwise(1.0)
    )


def _document_counts(documents: Documents, rules: SentimentRules) -> DataFrame:
    """Compute each document's word count (``words``) and punctuation ``emphasis``."""
    word_count = F.sum(size(bare_words(col(TEXT))))
    exclamation_count = F.sum(character_count(col(TEXT), "!"))
    question_count = F.sum(character_count(col(TEXT), "?"))
    exclamation_emphasis = (
        least(exclamation_count, lit(rules.max_exclamations)) * rules.per_exclamation
    )
    question_emphasis = (
        when(question_count > 3, rules.many_questions)
        .when(question_count > 1, question_count * rules.per_question)
        .otherwise(0.0)
    )
    emphasis = exclamation_emphasis + question_emphasis
    return (
        documents.texts()
        .groupBy(STUDENT)
        .agg(word_count.alias("words"), emphasis.alias("emphasis"))
    )
