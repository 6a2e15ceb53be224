"""Document sentiment scoring with a lexicon of valence words, boosters and negators.

The lexicon is joined to the words rather than compiled into the plan, so its size does not matter.
"""

from __future__ import annotations

from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    signum,
    sqrt,
    struct,
    when,
)

from cohortwatch.functions.numeric import ratio_or_zero, smoothed_ratio
from cohortwatch.functions.text import bare_words
from cohortwatch.names import STUDENT
from cohortwatch.notes.documents import (
    PASSAGE,
    Documents,
    neighbour_column,
    words_in_context,
)
from cohortwatch.operators.groups import lookup_join
from cohortwatch.operators.small_tables import JoinSide

FEATURES = ("sent_compound", "sent_pos", "sent_neg", "sent_neu", "sent_neg_pos_ratio")

# Lookback distances, in words, at which a booster or negator applies.
DISTANCES = (1, 2, 3)
# The compound score is s / sqrt(s * s + SATURATION), which maps a sum s into (-1, 1).
SATURATION = 15


def sentiment(documents: Documents, lexicon: DataFrame) -> DataFrame:
    """Compute one row of sentiment ``FEATURES`` per document.

    A valence word's score is its weight, shifted away from zero by each booster in the preceding
    three words, then multiplied by each negator among them. Other words score 0.
    """
    valence = col("valence")
    lexicon_lookup = JoinSide(lexicon)
    boosts = [coalesce(f"booster_{d}", lit(0.0)) * signum(valence) for d in DISTANCES]
    negations = [coalesce(f"negator_{d}", lit(1.0)) for d in DISTANCES]
    score = reduce(mul, negations, reduce(add, boosts, valence))

    def aggregate_scores(passages: DataFrame) -> DataFrame:
        words = with_valence(
            words_in_context(passages, before=len(DISTANCES)), lexicon_lookup
        )
        scored_words = with_modifiers(words, lexicon_lookup).withColumn("score", score)
        return scored_words.groupBy(STUDENT).agg(
            count("word").alias("words"), *score_aggregates()
        )

    passages = documents.passages(
        lambda text: bare_words(lower(text)), reach=len(DISTANCES)
    )
    return (
        passages.transform(aggregate_scores).rows().select(STUDENT, *feature_columns())
    )


def _weight(kind: str) -> Column:
    return when(col("kind") == kind, col("weight"))


def _word_position() -> Column:
    return struct(STUDENT, PASSAGE, "word_no")


def with_valence(words: DataFrame, lexicon: JoinSide) -> DataFrame:
    """Add each word's ``valence`` from the lexicon, or null if it has none."""
    valences = lexicon.select(
        col("term").alias("word"), _weight("valence").alias("valence")
    )
    return lookup_join(words, valences, ["word"], _word_position())


def with_modifiers(words: DataFrame, lexicon: JoinSide) -> DataFrame:
    """Add the preceding words' ``booster_N`` and ``negator_N`` weights to each valence word."""
    for distance in DISTANCES:
        modifiers = lexicon.select(
            "term",
            _weight("booster").alias(f"booster_{distance}"),
            _weight("negator").alias(f"negator_{distance}"),
        )
        join_key = when(col("valence").isNotNull(), col(neighbour_column(-distance)))
        words = lookup_join(
            words.withColumn("term", join_key), modifiers, ["term"], _word_position()
        )
    return words.drop("term")


def score_aggregates() -> list[Column]:
    """Return the aggregate expressions over the per-word ``score``.

    ``total`` sums the scores, ``positive`` and ``negative`` sum abs(score) + 1 over words of that
    sign, and ``toned`` counts non-zero scores. Neutral words get weight 1 in ``feature_columns``.
    """
    score = coalesce("score", lit(0.0))
    return [
        F.sum(score).alias("total"),
        F.sum(when(score > 0, score + 1).otherwise(0.0)).alias("positive"),
        F.sum(when(score < 0, 1 - score).otherwise(0.0)).alias("negative"),
        count_if(score != 0).alias("toned"),
    ]


def feature_columns() -> list[Column]:
    """Build the ``FEATURES`` columns from ``score_aggregates`` and the ``words`` count."""
    total = col("total")
    weights = [col("positive"), col("negative"), col("words") - col("toned")]
    positive, negative, neutral = [
        ratio_or_zero(weight, reduce(add, weights)) for weight in weights
    ]
    return [
        (total / sqrt(total * total + SATURATION)).alias("sent_compound"),
        positive.alias("sent_pos"),
        negative.alias("sent_neg"),
        neutral.alias("sent_neu"),
        smoothed_ratio(negative, positive).alias("sent_neg_pos_ratio"),
    ]
