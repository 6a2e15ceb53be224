"""A toxicity classifier: a string-kernel support vector machine trained on labelled sentences.

The model is a multiple-instance SVM (Andrews, Tsochantaridis and Hofmann 2002): a sentence takes
the margin of its highest-scoring word, its *witness*, and training alternates between selecting
witnesses and fitting the SVM. Harmless words therefore neither accumulate nor dilute an insult, and
each distinct word is compared with the landmarks only once. A text is scored by its two
highest-scoring sentences, regardless of its length.

Labels may apply to single sentences or whole documents: all sentences of a clean text are treated
as clean, and the highest-scoring sentences of a toxic text as toxic. High-confidence insults are
augmented with single-character insertions, which widens the margin around them. A word containing
such an insult as a gapped subsequence receives at least the insult's score, multiplied by the
kernel's decay for each skipped character.

In both training and scoring, two or three adjacent words are merged into one token if they spell a
high-confidence insult, or if the labels show that the phrase is abusive although its words are not.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    desc,
    least,
    length,
    lit,
    log,
    log1p,
    make_valid_utf8,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from cohortwatch.llm.arrays import run_starts, split_batches
from cohortwatch.llm.corpus import (
    DOC_ID,
    TEXT,
    keyed_texts,
    store,
    store_with_size,
    text_or_empty,
)
from cohortwatch.llm.disguises import ObfuscationRules
from cohortwatch.llm.sentences import WINDOW_WORDS, Halves, Sentences
from cohortwatch.llm.string_kernel import (
    Landmarks,
    SubsequenceKernel,
    fit_sigmoid,
    fit_svm,
    sigmoid,
)
from cohortwatch.operators.small_tables import collect_values
from cohortwatch.session import ship_package
from cohortwatch.sources import files

TOXIC = "toxic"

_BATCH_BYTES = 2 << 20
_WORD_CACHE_SIZE = 400_000
_MAX_WORD_LENGTH = 32
_STEM_LENGTH = 5
_SENTENCES_PER_TEXT = 4
# A word with no similarity to any landmark lies on the clean class's margin.
_BIAS = -1.0
# Weights of the two highest-scoring sentences in a text's margin.
_POOLING_WEIGHTS = np.array([2 / 3, 1 / 3])
# Words with at least this evidence score are treated as insults that may be obfuscated.
_STRONG_EVIDENCE_THRESHOLD = 10


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the classifier.

    ``max_examples`` caps the number of labelled training texts, with at most half from each class,
    sampled by id hash. ``landmarks`` is the rank of the Nystroem approximation, ``cost`` is the
    penalty for margin violations, and ``passes`` is the number of times the training sentences
    are reselected.
    """

    max_examples: int = 8_000
    landmarks: int = 512
    cost: float = 1.0
    passes: int = 3
    kernel: SubsequenceKernel = field(default_factory=SubsequenceKernel)


@dataclass(frozen=True)
class ToxicityModel:
    """A model scoring words as ``kernel(word, landmarks) @ coefficients``; margins add ``bias``."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0
    disguises: ObfuscationRules = field(default_factory=ObfuscationRules)

    def word_scores(self, words: list[str], cache: dict[str, float]) -> np.ndarray:
        """Score each word. To bound memory, long words take the maximum over overlapping chunks."""
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        uncached = [word for word in words if word not in cache]
        short_words = [word for word in uncached if len(word) <= _MAX_WORD_LENGTH]
        cache.update(zip(short_words, self._scores(short_words).tolist(), strict=True))
        padded = list(self.disguises.paddings(short_words))
        insult_scores = self._scores([insult for _, insult, _ in padded])
        for (word, _, num_inserted), score in zip(padded, insult_scores, strict=True):
            cache[word] = max(
                cache[word], score * self.landmarks.kernel.decay**num_inserted
            )
        for word in (word for word in uncached if len(word) > _MAX_WORD_LENGTH):
            starts = range(0, len(word) - _MAX_WORD_LENGTH // 2, _MAX_WORD_LENGTH // 2)
            cache[word] = self._scores(
                [word[i : i + _MAX_WORD_LENGTH] for i in starts]
            ).max()
        return np.fromiter(map(cache.__getitem__, words), np.float64, len(words))

    def _scores(self, words: list[str]) -> np.ndarray:
        return np.concatenate(
            [block @ self.coefficients for block in self.landmarks.compare(words)]
        )

    def text_margins(
        self, batch: pa.RecordBatch, cache: dict[str, float]
    ) -> np.ndarray:
        """Return the weighted sum of each text's top sentence scores, after log scaling."""
        margins = [np.zeros(0)]
        for chunk in split_batches([batch], TEXT, _BATCH_BYTES):
            sentences = Sentences.of(chunk[TEXT], self.disguises.halves)
            scores = self.word_scores(sentences.vocabulary, cache)
            max_scores = scores[sentences.peaks(scores)]
            order, rank = sentences.ranked(max_scores)
            is_top = rank < len(_POOLING_WEIGHTS)
            pooled = (
                np.log1p(np.maximum(max_scores[order[is_top]], 0))
                * _POOLING_WEIGHTS[rank[is_top]]
            )
            margins.append(np.bincount(sentences.rows[is_top], pooled, len(chunk)))
        return np.concatenate(margins)

    def probability(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null text is treated as empty."""

        @arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache: dict[str, float] = {}
            for texts in batches:
                margins = self.text_margins(pa.record_batch({TEXT: texts}), cache)
                yield pa.array(sigmoid(self.slope * margins + self.intercept))

        return probability(make_valid_utf8(coalesce(text, lit(""))))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row, including duplicates and null ids."""
        ship_package(documents.sparkSession)
        return documents.select(
            DOC_ID, self.probability(text_or_empty()).alias("score")
        )

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows scoring below ``threshold``, preserving all columns."""
        ship_package(documents.sparkSession)
        return documents.filter(self.probability(text_or_empty()) < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        payload = {
            "kernel": asdict(self.landmarks.kernel),
            "landmarks": self.landmarks.words,
            "numbers": [
                self.coefficients.tolist(),
                self.bias,
                self.slope,
                self.intercept,
            ],
            "disguises": asdict(self.disguises),
        }
        files.write_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        payload = files.read_json(spark, path)
        landmarks = Landmarks(
            payload["landmarks"], SubsequenceKernel(**payload["kernel"])
        )
        coefficients, *scalar_params = payload["numbers"]
        obfuscation_rules = ObfuscationRules(**payload.get("disguises", {}))
        return cls(
            landmarks,
            np.array(coefficients, np.float32),
            *scalar_params,
            obfuscation_rules,
        )


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` labelled documents and return their deduplicated texts and labels."""
    texts = keyed_texts(documents)
    labelled = labels.select(DOC_ID, F.col(TOXIC).cast("boolean")).dropna()
    labelled = labelled.groupBy(DOC_ID).agg(F.max(TOXIC).alias(TOXIC))
    labelled = store(
        labelled.join(texts.select(DOC_ID), DOC_ID, "left_semi"), "toxicity-labels"
    )
    toxic, clean = (
        labelled.filter(F.col(TOXIC) == label)
        .orderBy(xxhash64(DOC_ID), DOC_ID)
        .limit(limit // 2)
        for label in (True, False)
    )
    sample = texts.join(broadcast(toxic.unionByName(clean)), DOC_ID).select(TEXT, TOXIC)
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    distinct = (
        sample.repartition(num_partitions, TEXT)
        .groupBy(TEXT)
        .agg(F.max(TOXIC).alias(TOXIC))
    )
    return store(distinct, "toxicity-examples")


def _count_words(
    batch: pa.RecordBatch, insults: frozenset[str], phrases: Halves
) -> pa.RecordBatch:
    sentences = Sentences.of(batch[TEXT], phrases)
    vocab_size = len(sentences.vocabulary)
    rows = np.repeat(sentences.rows, np.diff(sentences.edges))
    pairs = np.sort(rows * vocab_size + sentences.codes)
    row_ids, word_ids = np.divmod(pairs[run_starts(pairs)], vocab_size)
    is_toxic = batch[TOXIC].to_numpy(zero_copy_only=False)[row_ids]
    is_insult = np.array([word in insults for word in sentences.vocabulary])
    unexplained = is_toxic & (np.bincount(row_ids, is_insult[word_ids]) == 0)[row_ids]
    counts = [
        np.bincount(word_ids[mask], minlength=vocab_size)
        for mask in (unexplained, ~is_toxic)
    ]
    attribution = np.bincount(
        word_ids, unexplained / np.bincount(row_ids)[row_ids], vocab_size
    )
    words = pa.array(sentences.vocabulary, pa.string())
    return pa.record_batch(
        [words, *counts, attribution], ["word", "in_toxic", "in_clean", "blame"]
    )


def _evidence_score(n_toxic: Column, n_clean: Column, toxic_prior: float) -> Column:
    rate = (n_toxic + toxic_prior) / (n_toxic + n_clean + 1)
    log_ratio = n_toxic * log(rate / toxic_prior) + n_clean * log(
        (1 - rate) / (1 - toxic_prior)
    )
    return when(rate > (1 + toxic_prior) / 2 - 1e-9, log_ratio)


def _find_abusive_phrases(
    examples: DataFrame, toxic_prior: float, insults: frozenset[str]
) -> Halves:
    """Find word n-grams strongly associated with toxic texts that contain no known insult."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TEXT, _BATCH_BYTES):
            sentences = Sentences.of(batch[TEXT])
            is_insult = np.array([word in insults for word in sentences.vocabulary])
            explained = (
                np.bincount(sentences.rows, is_insult[sentences.peaks(is_insult)]) > 0
            )
            explained &= batch[TOXIC].to_numpy(zero_copy_only=False)
            for ngrams in map(sentences.windows, WINDOW_WORDS):
                ngrams = ngrams.filter(pa.array(~explained[ngrams["row"].to_numpy()]))
                distinct = ngrams.group_by(
                    ["row", "phrase"], use_threads=False
                ).aggregate([])
                yield from distinct.select(["phrase"]).to_batches()

    def get_phrases(is_toxic: bool) -> DataFrame:
        return examples.filter(F.col(TOXIC) == is_toxic).mapInArrow(
            extract_ngrams, "phrase string"
        )

    def has_strong_evidence(n_clean: Column) -> Column:
        return (
            _evidence_score(F.col("in_toxic"), n_clean, toxic_prior)
            >= _STRONG_EVIDENCE_THRESHOLD
        )

    toxic_counts = (
        get_phrases(True).groupBy("phrase").agg(F.count("*").alias("in_toxic"))
    )
    candidates = store_with_size(toxic_counts.filter(has_strong_evidence(lit(0))))
    if candidates.is_empty:
        return []
    clean_counts = (
        get_phrases(False)
        .join(candidates.rows, "phrase", "left_semi")
        .groupBy("phrase")
        .count()
    )
    abusive = candidates.table.join(clean_counts, "phrase", "left").filter(
        has_strong_evidence(zeroifnull("count"))
    )
    phrases = collect_values(abusive.select("phrase"), "abusive phrases")
    return [tuple(phrase.split(" ")) for phrase in phrases]


def _vocabulary(
    examples: DataFrame,
    toxic_prior: float,
    insults: frozenset[str],
    phrases: Halves = (),
) -> DataFrame:
    """Build the vocabulary, with ``evidence`` that each word is overrepresented in toxic texts.

    Evidence is the log-likelihood ratio of a word's toxic rate against the overall rate, plus a
    bonus if words with the same stem agree, since individual forms of an insult may be rare.
    Each toxic text also splits one unit of ``blame`` among its words, favouring those in short texts.
    Toxic texts containing any known ``insults`` are already explained and excluded from the counts.
    """

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TEXT, _BATCH_BYTES):
            yield _count_words(batch, insults, phrases)

    batch_counts = examples.mapInArrow(
        count_batch_words, "word string, in_toxic long, in_clean long, blame double"
    )
    by_word = batch_counts.filter(length("word").between(1, _MAX_WORD_LENGTH)).groupBy(
        "word"
    )
    totals = by_word.agg(
        *[F.round(F.sum(name), 9).alias(name) for name in batch_counts.columns[1:]]
    )

    count_cols = [F.col("in_toxic"), F.col("in_clean")]
    stem_window = Window.partitionBy(substring("word", 1, _STEM_LENGTH))
    stem_score = _evidence_score(
        *[F.sum(col).over(stem_window) for col in count_cols], toxic_prior
    )
    word_score = _evidence_score(*count_cols, toxic_prior)
    evidence = (
        word_score
        + least(coalesce(stem_score, lit(0.0)), lit(_STRONG_EVIDENCE_THRESHOLD)) / 2
    )
    return store(
        totals.withColumn("evidence", coalesce(evidence, lit(0.0))), "toxic-words"
    )


def _top_words_by_evidence(vocabulary: DataFrame, limit: int) -> dict[str, float]:
    ranked = vocabulary.orderBy(
        desc("evidence"), "in_clean", desc("blame"), xxhash64("word")
    )
    return dict(ranked.limit(limit).select("word", "evidence").collect())


def _fit_initial_model(
    examples: DataFrame, toxic_prior: float, settings: TrainingSettings
) -> ToxicityModel:
    """Select the landmarks and build an initial model with evidence scores as coefficients.

    Up to half of the landmarks are candidate toxic words, taken first from all toxic texts, then
    from those without a high-confidence insult. The rest are the most similar clean words, which
    the SVM needs as hard negatives to separate the classes.
    """
    likely_toxic = _vocabulary(examples, toxic_prior, frozenset())
    likely_toxic = likely_toxic.filter(
        F.col("evidence") >= _STRONG_EVIDENCE_THRESHOLD / 2
    )
    candidates = _top_words_by_evidence(likely_toxic, settings.landmarks * 3 // 8)
    insults = frozenset(
        word for word in candidates if candidates[word] >= _STRONG_EVIDENCE_THRESHOLD
    )
    phrases = _find_abusive_phrases(examples, toxic_prior, insults)
    vocabulary = _vocabulary(examples, toxic_prior, insults, phrases)
    remaining = vocabulary.filter(
        (F.col("blame") > 0) & ~F.col("word").isin(list(candidates))
    )
    candidates |= _top_words_by_evidence(
        remaining, settings.landmarks // 2 - len(candidates)
    )
    words = list(candidates)
    evidence = np.array(list(candidates.values()), np.float32) + 1e-3
    seed_model = ToxicityModel(Landmarks(words, settings.kernel), evidence, 0.0)

    @arrow_udf("double")
    def score_similarity(column: pa.Array) -> pa.Array:
        return pa.array(seed_model.word_scores(column.to_pylist(), {}))

    clean_words = vocabulary.filter(
        (F.col("in_clean") > 0) & ~F.col("word").isin(words)
    )
    risk = F.round(score_similarity("word") * log1p("in_clean"), 3)
    confusable = clean_words.withColumn("risk", risk).orderBy(desc("risk"), "word")
    confusable = confusable.limit(settings.landmarks - len(words))
    hard_negatives = [row["word"] for row in confusable.collect() if row["risk"] > 0]
    landmarks = Landmarks(words + hard_negatives, settings.kernel)
    rules = ObfuscationRules.learn(
        insults, vocabulary.filter(F.col("in_clean") > 0).select("word")
    )
    rules = replace(rules, halves=[*rules.halves, *phrases])
    evidence = np.pad(evidence, (0, len(hard_negatives)))
    return ToxicityModel(
        landmarks, evidence, -_STRONG_EVIDENCE_THRESHOLD, disguises=rules
    )


def _count_witness_words(
    examples: DataFrame, model: ToxicityModel
) -> tuple[Counter[str], Counter[str]]:
    """Count how often each word is the witness of a toxic and of a clean training sentence.

    Uses each text's highest-scoring sentence, plus a few more near or above the decision boundary.
    """

    def select_witnesses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, float] = {}
        for batch in split_batches(batches, TEXT, _BATCH_BYTES):
            sentences = Sentences.of(batch[TEXT], model.disguises.halves)
            scores = model.word_scores(sentences.vocabulary, cache)
            witness = sentences.peaks(scores)
            order, rank = sentences.ranked(scores[witness])
            is_candidate = (rank < _SENTENCES_PER_TEXT) & (
                scores[witness[order]] + model.bias > -0.5
            )
            selected = order[
                ((rank == 0) | is_candidate) & (scores[witness[order]] > 0)
            ]
            words = pa.array(
                [sentences.vocabulary[code] for code in witness[selected]], pa.string()
            )
            yield pa.record_batch(
                {"word": words, TOXIC: batch[TOXIC].take(sentences.rows[selected])}
            )

    witnesses = examples.mapInArrow(select_witnesses, f"word string, {TOXIC} boolean")
    witnesses = witnesses.filter(length("word") <= _MAX_WORD_LENGTH).groupBy(
        "word", TOXIC
    )
    toxic_counts, clean_counts = Counter(), Counter()
    for word, is_toxic, num_sentences in sorted(witnesses.count().collect()):
        (toxic_counts if is_toxic else clean_counts)[word] = num_sentences
    return toxic_counts, clean_counts


def _generate_obfuscations(
    witness_counts: Counter[str], insults: frozenset[str]
) -> dict[str, float]:
    """Generate single-insertion variants of each insult, splitting its count evenly among them."""
    return {
        f"{word[:position]}_{word[position:]}": count / (len(word) - 1)
        for word, count in witness_counts.items()
        if word in insults
        for position in range(1, len(word))
    }


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    @arrow_udf("double")
    def predict_margin(texts: pa.Array) -> pa.Array:
        return pa.array(model.text_margins(pa.record_batch({TEXT: texts}), {}))

    scored = (
        examples.select(predict_margin(TEXT).alias("margin"), TOXIC)
        .toArrow()
        .sort_by("margin")
    )
    slope, intercept = fit_sigmoid(
        scored["margin"].to_numpy(), scored[TOXIC].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a classifier on the documents that have a ``toxic`` value in ``labels``.

    Null labels and ids are ignored, and null texts are treated as empty. Duplicate texts count
    once, and as toxic if any of their labels is toxic. Training requires both classes; otherwise
    the returned model scores every text as 0.
    """
    ship_package(documents.sparkSession)
    examples = _sample_examples(documents, labels, settings.max_examples)
    examples = examples.withColumn(TEXT, make_valid_utf8(TEXT))
    toxic_prior = examples.agg(avg(F.col(TOXIC).cast("int"))).first()[0]
    if toxic_prior in (None, 0, 1):
        empty_landmarks = Landmarks([], settings.kernel)
        return ToxicityModel(
            empty_landmarks, np.zeros(0, np.float32), 0.0, intercept=-1000.0
        )

    model = _fit_initial_model(examples, toxic_prior, settings)
    basis = model.landmarks.nystroem_map()
    insults = frozenset(
        compress(
            model.landmarks.words, model.coefficients >= _STRONG_EVIDENCE_THRESHOLD
        )
    )
    clean: Counter[str] = Counter()
    for _ in range(settings.passes):
        toxic, hard_negatives = _count_witness_words(examples, model)
        toxic, clean = {
            **toxic,
            **_generate_obfuscations(toxic, insults),
        }, clean | hard_negatives
        features = [
            block @ basis for block in model.landmarks.compare([*toxic, *clean])
        ]
        signs = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
        costs = settings.cost * np.array([*toxic.values(), *clean.values()])
        weights = fit_svm(np.concatenate(features), signs, costs, _BIAS)
        model = replace(
            model, coefficients=(basis @ weights).astype(np.float32), bias=_BIAS
        )
    return _calibrate_model(model, examples)
