"""Detects and masks personal data (PII) by bootstrapping from seeds, with DataFrame functions only.

The seeds are well-formed addresses, numbers and keys, and names that follow a title. Their context
words become lexical patterns. Patterns and the values they match form a bipartite graph, over which
confidence is propagated iteratively, as in Snowball (Agichtein and Gravano 2000). High-confidence
patterns then detect codes, handles and names with no fixed format, which support further patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    product,
    size,
    sort_array,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from cohortwatch.llm.corpus import (
    DOC_ID,
    ROW,
    ROW_KEY,
    TEXT,
    keyed_rows,
    keyed_texts,
    store,
    store_with_size,
)
from cohortwatch.llm.mentions import KINDS, context_words, find_mentions
from cohortwatch.operators.groups import join_on_keys, lookup_join

_PATTERN_KEY = ["side", "phrase"]


@dataclass(frozen=True)
class BootstrapSettings:
    """Acceptance thresholds and iteration limit for pattern bootstrapping.

    A pattern needs at least ``min_support`` distinct known values and a confidence of at least
    ``min_confidence``. Each iteration, up to ``max_iterations``, propagates confidence one pattern
    further from the seeds.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    max_iterations: int = 4


def _count_value_contexts(mentions: DataFrame) -> DataFrame:
    """Count co-occurrences (``times``) of each value and each adjacent one- or two-word phrase."""

    def build_pattern(side: str, start: int, n_words: int) -> Column:
        phrase = when(
            size(side) >= n_words, array_join(F.slice(side, start, n_words), " ")
        )
        return struct(lit(side).alias("side"), phrase.alias("phrase"))

    patterns = [build_pattern("before", -n_words, n_words) for n_words in (1, 2)]
    patterns += [build_pattern("after", 1, n_words) for n_words in (1, 2)]
    return (
        mentions.withColumns(
            {side: context_words(col(side)) for side in ("before", "after")}
        )
        .select("value", inline(array(*patterns)))
        .dropna()
        .groupBy(*_PATTERN_KEY, "value")
        .agg(count("*").alias("times"))
    )


def _phrase_counts(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count each phrase's occurrences across the corpus, regardless of context."""
    lookup = store_with_size(phrases)
    next_words = F.slice("word", 2, size("word")).alias("following")
    bigram = concat("word", lit(" "), "following")
    occurrences = (
        texts.select(context_words(col(TEXT)).alias("word"))
        .select(inline(arrays_zip("word", next_words)))
        .select(explode(array("word", bigram)).alias("phrase"))
    )
    total = count("*").alias("occurrences")
    if lookup.is_small:
        return occurrences.join(lookup.rows, "phrase").groupBy("phrase").agg(total)
    return occurrences.groupBy("phrase").agg(total).join(lookup.rows, "phrase")


def _pattern_graph(
    texts: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Build pattern-to-value edges, pruning patterns that can never meet the thresholds.

    A pattern's ``selectivity`` is the fraction of its phrase's occurrences with a mention in the
    slot. It filters out words like "the", which often precede identifiers but are common elsewhere.
    """
    contexts = store(_count_value_contexts(mentions), "pattern-slots")
    counts = contexts.groupBy(*_PATTERN_KEY).agg(
        count("*").alias("fillers"), F.sum("times").alias("filled")
    )
    supported = store(counts.filter(col("fillers") >= settings.min_support), "patterns")
    selectivity = col("filled") / greatest("filled", "occurrences")
    candidates = (
        supported.join(
            _phrase_counts(texts, supported.select("phrase").distinct()), "phrase"
        )
        .select(*_PATTERN_KEY, "fillers", selectivity.alias("selectivity"))
        .filter(col("selectivity") >= settings.min_confidence)
    )
    edges = lookup_join(
        contexts, store_with_size(candidates), _PATTERN_KEY, col("value")
    )
    return store(edges.dropna(), "pattern-graph")


def _score_patterns(
    edges: DataFrame, value_scores: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Score patterns and return those that meet the support and confidence thresholds.

    Confidence is the geometric mean of the fractions of slots with any value and with a known one.
    """
    evidence = lookup_join(
        edges, store_with_size(value_scores), ["value"], col("phrase")
    )
    known_fraction = col("selectivity") * F.sum("confidence") / (col("fillers") + 1)
    return (
        evidence.groupBy(*_PATTERN_KEY, "fillers", "selectivity")
        .agg(
            count("confidence").alias("support"),
            F.round(sqrt(col("selectivity") * known_fraction), 9).alias("confidence"),
        )
        .filter(col("support") >= settings.min_support)
        .filter(col("confidence") >= settings.min_confidence)
        .select(*_PATTERN_KEY, "support", "confidence")
    )


def _propagate(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return accepted patterns and the ``confidence`` of every seed and discovered ``value``."""
    value_scores = seeds = seeds.withColumn("confidence", lit(1.0))
    pattern_count = 0
    for _ in range(max(1, settings.max_iterations)):
        patterns = store_with_size(_score_patterns(edges, value_scores, settings))
        previous_count = pattern_count
        pattern_count = patterns.table.count()
        if pattern_count == previous_count:
            break
        matched = lookup_join(edges, patterns, _PATTERN_KEY, col("value")).dropna()
        # Phrases on the same side overlap, so only the two sides count as independent evidence.
        by_side = matched.groupBy("value", "side").agg(
            F.max("confidence").alias("confidence")
        )
        noisy_or = (1 - product(1 - col("confidence"))).alias("confidence")
        evidence = by_side.drop("side").unionByName(seeds)
        value_scores = store(evidence.groupBy("value").agg(noisy_or), "known-values")
    return patterns.table, value_scores


class PersonalData:
    """Detects and masks personal data in a corpus.

    ``seeds`` may list known codes, @handles and two-word names in a ``value`` column. ``patterns``
    holds the learned patterns. ``spans`` has one row per detection: the document key, ``kind``,
    ``start`` and ``end`` (code points, half-open) and ``confidence``. Spans of different kinds may
    overlap.

    Null and empty texts produce no spans. Duplicate rows and rows without an id are processed
    normally. With too few seeds, no patterns are learned and only the seeds are detected.
    """

    def __init__(
        self,
        documents: DataFrame,
        seeds: DataFrame | None = None,
        settings: BootstrapSettings = BootstrapSettings(),
    ):
        self._documents = documents
        texts = keyed_texts(documents)
        mentions = store(find_mentions(texts), "mentions")
        values = mentions.filter("is_seed").select("value")
        if seeds is not None:
            values = values.unionByName(seeds.select("value").dropna())
        edges = _pattern_graph(texts, mentions, settings)
        self.patterns, value_scores = _propagate(
            edges, store(values.distinct(), "seeds"), settings
        )
        scored = lookup_join(
            mentions, store_with_size(value_scores), ["value"], col(DOC_ID)
        )
        self.spans = scored.filter(col("confidence").isNotNull()).select(
            *ROW_KEY, "kind", "start", "end", "confidence"
        )

    def per_document(self) -> DataFrame:
        """Return each input row's ``doc_id`` and ``spans``, sorted by KINDS order, then start."""
        order = array_position(lit(list(KINDS)), col("kind")).alias("order")
        ordered = sort_array(
            collect_list(struct(order, "kind", "start", "end", "confidence"))
        )
        spans = transform(ordered, lambda span: span.dropFields("order")).alias("spans")
        doc_spans = self.spans.groupBy(*ROW_KEY).agg(spans)
        joined = join_on_keys(
            keyed_texts(self._documents).drop(TEXT), doc_spans, ROW_KEY, "left"
        )
        return joined.select(DOC_ID, coalesce("spans", array()).alias("spans"))

    def masked(self, length_column: str | None = None) -> DataFrame:
        """Replace each detected span with a tag such as ``[EMAIL]``, preserving all columns.

        Overlapping spans are merged under the first span's tag. Texts without spans are unchanged.
        For modified texts, ``length_column`` is updated to the new character count.
        """
        window = Window.partitionBy(*ROW_KEY).orderBy("start", desc("end"), "kind")
        previous_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        edit = when(col("start") >= col("resume"), struct("resume", "start", "kind"))
        edits = (
            self.spans.withColumn("resume", coalesce(previous_end, lit(0)))
            .groupBy(*ROW_KEY)
            .agg(
                sort_array(collect_list(edit)).alias("cuts"), F.max("end").alias("tail")
            )
        )
        text = col(ROW)[TEXT]

        def render_edit(edit: Column) -> Column:
            prefix = substring(text, edit["resume"] + 1, edit["start"] - edit["resume"])
            return concat(prefix, lit("["), upper(edit["kind"]), lit("]"))

        masked_text = concat(
            array_join(transform("cuts", render_edit), ""),
            substr(text, col("tail") + 1),
        )
        rows = keyed_rows(self._documents)
        joined = join_on_keys(rows, store_with_size(edits).rows, ROW_KEY, "left")
        masked_row = col(ROW).withField(TEXT, coalesce("rewritten", text))
        if length_column is not None:
            length = coalesce(F.length("rewritten"), col(ROW)[length_column])
            masked_row = masked_row.withField(length_column, length)
        joined = joined.withColumn("rewritten", masked_text)
        return joined.select(masked_row.alias(ROW)).select(f"{ROW}.*")
