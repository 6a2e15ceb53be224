"""Scalar text features for each student."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortwatch.names import STUDENT
from cohortwatch.notes import cues, sentiment, text_stats
from cohortwatch.notes.documents import Documents
from cohortwatch.notes.sentiment_rules import SentimentRules, rule_based_sentiment
from cohortwatch.operators.groups import union_groups

# Listed in model input order.
SCALAR_FEATURES = (*sentiment.FEATURES, *text_stats.FEATURES, *cues.FEATURES)


def scalar_features(
    documents: Documents,
    cue_terms: cues.CueTerms,
    lexicon: DataFrame,
    rules: SentimentRules | None = None,
) -> DataFrame:
    """Compute ``SCALAR_FEATURES`` per document. Pass ``rules`` for full rule-based sentiment."""
    counts = text_stats.count_whole(documents.whole, *cues.count_by_document(cue_terms))
    if documents.oversized is not None:
        cue_counts = cues.count_by_passage(documents, cue_terms)
        counts = union_groups(
            counts, text_stats.count_by_passage(documents).join(cue_counts, STUDENT)
        )
    if rules is None:
        sentiment_features = sentiment.sentiment(documents, lexicon)
    else:
        sentiment_features = rule_based_sentiment(documents, lexicon, rules)
    count_features = counts.select(
        STUDENT, *text_stats.feature_columns(), *cues.feature_columns()
    )
    return count_features.join(sentiment_features, STUDENT).select(
        STUDENT, *SCALAR_FEATURES
    )
