"""Term counting, vocabulary fitting and TF-IDF weighting.

A term is an n-gram of one to three tokens, extracted from a document after stop word removal.
Terms are counted within their passage's row, so no task holds the terms of many documents at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode_outer,
    get,
    inline,
    inline_outer,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortwatch.functions.arrays import (
    evaluate_once,
    lookup_indices,
    array_value_counts,
)
from cohortwatch.functions.constants import double_array_literal, string_array_literal
from cohortwatch.functions.text import character_count, tokens
from cohortwatch.names import STUDENT
from cohortwatch.notes.documents import CONTEXT, UNITS, Documents
from cohortwatch.operators.groups import Groups, union_groups
from cohortwatch.operators.small_tables import MAX_ROWS, collect_values, local_table

MAX_TOKENS = 3
VOCABULARY_SIZE = 500
MIN_DOCUMENTS = 2

# Number of hash buckets in ``frequent_terms``; bounds each task's memory use and shuffle output.
_HASH_BUCKETS = 1 << 18


def read_stop_words(stop_words: DataFrame) -> list[str]:
    return collect_values(stop_words.select("word"), "stop words")


def term_counts(
    documents: Documents, stop_words: Sequence[str], max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Return the count of each term per document, along with the term's ``token_count``."""
    counts = _merge_passage_counts(
        _passage_terms(documents, stop_words, max_tokens).transform(
            _count_passage_terms
        )
    )
    token_count = character_count(col("term"), " ") + 1
    return counts.select(
        STUDENT, "term", token_count.alias("token_count"), "term_count"
    )


def vocabulary_table(
    documents: Documents,
    stop_words: Sequence[str],
    size: int = VOCABULARY_SIZE,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return the ``size`` most frequent terms that occur in at least ``min_documents`` documents.

    Code-point order breaks ties and determines ``term_index``. ``idf`` is smoothed as if one extra
    document contained every term, and 1 is added so that no term has zero weight.
    """
    document_count = documents.students().count()
    idf = log((1 + document_count) / (1 + col("doc_count"))) + 1
    return (
        _top_terms(term_counts(documents, stop_words), size, min_documents)
        .agg(sort_array(collect_list(struct("*"))).alias("entries"))
        .select(posexplode("entries").alias("term_index", "entry"))
        .select("entry.term", "term_index", "entry.term_count", "entry.doc_count")
        .withColumn("idf", idf)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A fitted ``vocabulary_table`` that computes TF-IDF weights for any documents."""

    stop_words: list[str]
    terms: list[str]
    idf: list[float]

    @classmethod
    def fit(
        cls,
        documents: Documents,
        stop_words: Sequence[str],
        size: int = VOCABULARY_SIZE,
    ) -> Vocabulary:
        if size > MAX_ROWS:
            raise ValueError(
                f"a vocabulary is broadcast and may have at most {MAX_ROWS} terms"
            )
        table = (
            vocabulary_table(documents, stop_words, size)
            .toArrow()
            .sort_by("term_index")
        )
        return cls(
            list(stop_words), table["term"].to_pylist(), table["idf"].to_pylist()
        )

    def vectors(self, documents: Documents) -> DataFrame:
        """Return a sparse TF-IDF vector per document, as the arrays ``indices`` and ``weights``.

        Each weight is (1 + ln count) * idf, and the vector is L2-normalised. Both arrays are empty
        for a document with no vocabulary terms.
        """
        indexed_passages = _passage_terms(documents, self.stop_words).transform(
            lambda passages: passages.withColumn(
                "terms", lookup_indices(self.terms, col("terms"))
            )
        )
        whole = indexed_passages.small.select(
            STUDENT, array_value_counts(col("terms")).alias("entries")
        )
        oversized = None
        if indexed_passages.large is not None:
            # A null term keeps documents with no vocabulary terms in the result.
            passage_counts = inline_outer(array_value_counts(col("terms"))).alias(
                "term", "term_count"
            )
            per_student = _sum_term_counts(
                indexed_passages.large.select(STUDENT, passage_counts)
            ).groupBy(STUDENT)
            entry = struct(col("term").alias("value"), col("term_count").alias("count"))
            entries = collect_list(when(col("term").isNotNull(), entry))
            oversized = per_student.agg(sort_array(entries).alias("entries"))

        def tfidf_weight(entry: Column) -> Column:
            return (1 + log(entry["count"])) * double_array_literal(self.idf)[
                entry["value"]
            ]

        def l2_normalise(vector: Column) -> Column:
            sum_of_squares = aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)
            return evaluate_once(
                sqrt(sum_of_squares), lambda norm: transform(vector, lambda w: w / norm)
            )

        weights = evaluate_once(transform("entries", tfidf_weight), l2_normalise)
        return union_groups(whole, oversized).select(
            STUDENT, col("entries.value").alias("indices"), weights.alias("weights")
        )

    def one_row_per_term(self, vectors: DataFrame) -> DataFrame:
        """Explode ``vectors`` into rows of ``term`` and ``weight``."""
        passthrough_columns = vectors.drop("indices", "weights").columns
        entries = vectors.select(
            *passthrough_columns, inline(arrays_zip("indices", "weights"))
        )
        term = string_array_literal(self.terms)[col("indices")]
        return entries.select(
            *passthrough_columns, term.alias("term"), col("weights").alias("weight")
        )


def frequent_terms(
    documents: Documents,
    stop_words: Sequence[str],
    size: int = VOCABULARY_SIZE,
    min_documents: int = MIN_DOCUMENTS,
    error: float = 2e-5,
) -> DataFrame:
    """Find the most frequent terms without shuffling the long tail of rare n-grams.

    The first pass counts occurrences per hash bucket, an upper bound for each term in the bucket.
    The second computes exact counts for terms in the top buckets only. Buckets are added until no
    omitted term's count can exceed a returned one's by more than ``error`` times total occurrences.
    """
    bucket = pmod(xxhash64("term"), lit(_HASH_BUCKETS))
    passages = _passage_terms(documents, stop_words)
    occurrences = passages.rows().select(explode_outer("terms").alias("term")).dropna()
    histogram = occurrences.groupBy(bucket.alias("bucket")).count().toArrow()
    histogram = histogram.sort_by([("count", "descending"), ("bucket", "ascending")])
    bucket_counts = histogram["count"].to_pylist()
    spark = documents.whole.sparkSession
    tolerance = error * sum(bucket_counts)

    def top_terms_in_buckets(num_buckets: int) -> DataFrame:
        top_buckets = broadcast(
            spark.createDataFrame(histogram.select(["bucket"]).slice(0, num_buckets))
        )
        counts = passages.transform(
            lambda df: _count_passage_terms(df).join(
                top_buckets, bucket == col("bucket"), "semi"
            )
        )
        return _top_terms(_merge_passage_counts(counts), size, min_documents).select(
            "term", "term_count"
        )

    bucket_limit = 4 * size
    while bucket_limit < len(bucket_counts):
        top_terms = top_terms_in_buckets(bucket_limit).toArrow()
        if (
            len(top_terms) == size
            and top_terms["term_count"][-1].as_py() + tolerance
            >= bucket_counts[bucket_limit]
        ):
            return spark.createDataFrame(top_terms)
        bucket_limit *= 8
    return top_terms_in_buckets(bucket_limit)


def _passage_terms(
    documents: Documents, stop_words: Sequence[str], max_tokens: int = MAX_TOKENS
) -> Groups:
    """Return one row per passage, with every n-gram occurrence that ends in it as ``terms``."""

    def build_ngrams(words: Column) -> Column:
        def extend_ngrams(ngrams: Column, offset: int) -> Column:
            def prepend_word(ngram: Column, index: Column) -> Column:
                return concat(
                    get(words, F.size(CONTEXT) + index - offset), lit(" "), ngram
                )

            return transform(ngrams, prepend_word)

        ngrams_by_length = [F.slice(words, F.size(CONTEXT) + 1, F.size(words))]
        for offset in range(1, max_tokens):
            ngrams_by_length.append(extend_ngrams(ngrams_by_length[-1], offset))
        return array_compact(concat(*ngrams_by_length))

    terms = evaluate_once(concat(CONTEXT, UNITS), build_ngrams).alias("terms")
    passages = documents.passages(
        lambda text: tokens(text, stop_words), reach=max_tokens - 1
    )
    return passages.transform(lambda df: df.select(STUDENT, terms))


def _count_passage_terms(passages: DataFrame) -> DataFrame:
    return passages.select(
        STUDENT, inline(array_value_counts(col("terms"))).alias("term", "term_count")
    )


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(STUDENT, "term").agg(F.sum("term_count").alias("term_count"))


def _merge_passage_counts(counts: Groups) -> DataFrame:
    """Aggregate passage counts per document. Only oversized documents have multiple passages."""
    return union_groups(
        counts.small, None if counts.large is None else _sum_term_counts(counts.large)
    )


def _top_terms(counts: DataFrame, size: int, min_documents: int) -> DataFrame:
    return (
        counts.groupBy("term")
        .agg(F.sum("term_count").alias("term_count"), count("*").alias("doc_count"))
        .filter(col("doc_count") >= min_documents)
        .orderBy(desc("term_count"), "term")
        .limit(size)
    )
