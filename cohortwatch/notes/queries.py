"""Note-processing jobs that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.names import ROSTER, STUDENT
from cohortwatch.notes import terms
from cohortwatch.notes.cues import CueTerms, audit_terms, cue_counts
from cohortwatch.notes.documents import Documents, document_texts, note_lengths
from cohortwatch.notes.features import scalar_features
from cohortwatch.notes.sentiment import sentiment
from cohortwatch.notes.sentiment_rules import SentimentRules, rule_based_sentiment
from cohortwatch.notes.text_stats import text_statistics
from cohortwatch.notes.topics import TopicModel, fit_and_project
from cohortwatch.roster.columns import read_rosters
from cohortwatch.session import run_concurrently
from cohortwatch.sources.scratch import materialize
from cohortwatch.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> Documents:
    return Documents.of(read_table(spark, data_dir, "counsellor_notes"))


def _load_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return terms.read_stop_words(read_table(spark, data_dir, "stop_words"))


def _load_cue_terms(
    spark: SparkSession, data_dir: str, whole_words: bool = False
) -> CueTerms:
    return CueTerms.from_table(read_table(spark, data_dir, "cue_terms"), whole_words)


def _load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")


def note_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment, text statistics, cue counts and latent components per student."""
    documents = _documents(spark, data_dir).stored()

    def compute_scalars() -> DataFrame:
        cue_terms = _load_cue_terms(spark, data_dir)
        lexicon = _load_lexicon(spark, data_dir)
        return materialize(
            scalar_features(documents, cue_terms, lexicon), "note-features"
        )

    def compute_topics() -> DataFrame:
        return fit_and_project(documents, _load_stop_words(spark, data_dir))[1]

    scalars, topic_vectors = run_concurrently(spark, [compute_scalars, compute_topics])
    return scalars.join(topic_vectors, STUDENT)


def notes_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's concatenated notes, with the note count and length statistics."""
    notes = read_table(spark, data_dir, "counsellor_notes")
    return document_texts(notes).join(note_lengths(notes), STUDENT)


def note_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, sentences and punctuation in each student's notes."""
    return text_statistics(_documents(spark, data_dir))


def note_cue_counts(
    spark: SparkSession, data_dir: str, whole_words: bool = False
) -> DataFrame:
    """Count the risk and positive cue terms in each student's notes."""
    return cue_counts(
        _documents(spark, data_dir), _load_cue_terms(spark, data_dir, whole_words)
    )


def cue_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cue term's substring-only matches and how well it indicates high risk."""
    cue_terms, train_students = (
        read_table(spark, data_dir, name) for name in ("cue_terms", "students_train")
    )
    return audit_terms(_documents(spark, data_dir), cue_terms, train_students)


def note_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each student's notes, applying boosters and negation."""
    return sentiment(_documents(spark, data_dir), _load_lexicon(spark, data_dir))


def note_sentiment_full_rules(
    spark: SparkSession, data_dir: str, rules: SentimentRules | None = None
) -> DataFrame:
    """Score sentiment per student, adding the all-caps, punctuation, contrast and idiom rules."""
    return rule_based_sentiment(
        _documents(spark, data_dir), _load_lexicon(spark, data_dir), rules
    )


def note_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams, bigrams and trigrams in each student's notes."""
    return terms.term_counts(
        _documents(spark, data_dir), _load_stop_words(spark, data_dir)
    )


def note_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most frequent terms with their inverse document frequencies."""
    return terms.vocabulary_table(
        _documents(spark, data_dir), _load_stop_words(spark, data_dir)
    )


def approx_note_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 500 terms, prefiltered using a fixed number of hash buckets."""
    return terms.frequent_terms(
        _documents(spark, data_dir), _load_stop_words(spark, data_dir)
    )


def note_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the vocabulary terms in each student's notes."""
    documents = _documents(spark, data_dir)
    vocabulary = terms.Vocabulary.fit(documents, _load_stop_words(spark, data_dir))
    return vocabulary.one_row_per_term(vocabulary.vectors(documents))


def note_tfidf_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for both rosters, fitting the vocabulary on the training set only."""
    documents = _documents(spark, data_dir)
    train_documents = documents.of_students(
        read_table(spark, data_dir, "students_train")
    )
    vocabulary = terms.Vocabulary.fit(
        train_documents, _load_stop_words(spark, data_dir)
    )
    rosters = read_rosters(spark, data_dir).select(ROSTER, STUDENT)
    weights = vocabulary.one_row_per_term(
        vocabulary.vectors(documents).join(rosters, STUDENT)
    )
    return weights.select(ROSTER, STUDENT, "term", "weight")


def note_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each student's notes onto 60 latent semantic components."""
    return fit_and_project(
        _documents(spark, data_dir), _load_stop_words(spark, data_dir)
    )[1]


def note_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term loadings and singular value of each latent component."""
    documents = _documents(spark, data_dir)
    vocabulary = terms.Vocabulary.fit(documents, _load_stop_words(spark, data_dir))
    return TopicModel.fit(vocabulary, vocabulary.vectors(documents)).term_loadings(
        spark
    )
