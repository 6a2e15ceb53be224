"""Length, lexical diversity, punctuation and uppercase statistics for each student's document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    count_if,
    explode_outer,
    get,
    length,
    size,
)

from cohortwatch.functions import text
from cohortwatch.functions.numeric import ratio_or_zero, smoothed_ratio
from cohortwatch.names import STUDENT
from cohortwatch.notes.documents import CONTEXT, TEXT, Documents
from cohortwatch.operators.groups import union_groups

FEATURES = (
    "nlp_word_count",
    "nlp_char_count",
    "nlp_sent_count",
    "nlp_avg_word_len",
    "nlp_unique_words",
    "nlp_lexical_diversity",
    "nlp_exclamation",
    "nlp_question",
    "nlp_uppercase_ratio",
)


def text_statistics(documents: Documents) -> DataFrame:
    """Compute ``FEATURES`` per document. Lengths are in code points; words are case-sensitive.

    A sentence is a non-blank segment delimited by '.', '!' or '?'.
    """
    counts = count_whole(documents.whole)
    if documents.oversized is not None:
        counts = union_groups(counts, count_by_passage(documents))
    return counts.select(STUDENT, *feature_columns())


def feature_columns() -> list[Column]:
    """Build the ``FEATURES`` columns from the raw counts."""
    word_count = col("words")
    char_count = col("characters")
    unique_word_count = col("unique_words")
    return [
        word_count.cast("long").alias("nlp_word_count"),
        char_count.cast("long").alias("nlp_char_count"),
        col("sentences").cast("long").alias("nlp_sent_count"),
        ratio_or_zero(col("word_characters"), word_count).alias("nlp_avg_word_len"),
        unique_word_count.cast("long").alias("nlp_unique_words"),
        smoothed_ratio(unique_word_count, word_count).alias("nlp_lexical_diversity"),
        col("exclamations").cast("long").alias("nlp_exclamation"),
        col("questions").cast("long").alias("nlp_question"),
        smoothed_ratio(col("capitals"), char_count).alias("nlp_uppercase_ratio"),
    ]


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("word_list", text.words(col(TEXT)))


def _additive_counts() -> dict[str, Column]:
    """Return the counts that can be summed over passages to give the document total."""
    return {
        "words": size("word_list"),
        "word_characters": length(array_join("word_list", "")),
        "exclamations": text.character_count(col(TEXT), "!"),
        "questions": text.character_count(col(TEXT), "?"),
        "capitals": text.upper_case_count(col(TEXT)),
    }


def _count_sentences(marks: Column) -> Column:
    return size(array_remove(marks, False))


def count_whole(texts: DataFrame, *extra_columns: Column) -> DataFrame:
    return _with_words(texts).select(
        STUDENT,
        *[count.alias(name) for name, count in _additive_counts().items()],
        length(TEXT).alias("characters"),
        size(array_distinct("word_list")).alias("unique_words"),
        _count_sentences(text.sentence_marks(col(TEXT))).alias("sentences"),
        *extra_columns,
    )


def count_by_passage(documents: Documents) -> DataFrame:
    passages = documents.oversized_in_context(text.sentence_marks, reach=1)
    marked_passages = _with_words(passages).withColumn(
        "marks", text.sentence_marks(col(TEXT))
    )
    # Avoid double-counting a sentence that continues from the previous passage.
    continues_sentence = get(CONTEXT, 0) & get("marks", 0)
    totals = marked_passages.groupBy(STUDENT).agg(
        *[F.sum(count).alias(name) for name, count in _additive_counts().items()],
        (F.sum(length(TEXT) + 1) - 1).alias("characters"),
        (F.sum(_count_sentences(col("marks"))) - count_if(continues_sentence)).alias(
            "sentences"
        ),
    )
    word = explode_outer(text.words(col(TEXT))).alias("word")
    distinct_words = (
        documents.oversized.select(STUDENT, word).distinct().groupBy(STUDENT)
    )
    return totals.join(
        distinct_words.agg(F.count("word").alias("unique_words")), STUDENT
    )
