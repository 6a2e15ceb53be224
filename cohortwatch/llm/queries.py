"""The corpus jobs with their production settings, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from cohortwatch.limits import ensure_min_parallelism
from cohortwatch.llm import mixing
from cohortwatch.llm.corpus import DOC_ID, TEXT
from cohortwatch.llm.decontamination import contamination
from cohortwatch.llm.hamming_join import FINGERPRINT, as_hex
from cohortwatch.llm.html_templates import extract_main_text
from cohortwatch.llm.license_templates import NAMED, TEMPLATES, Template
from cohortwatch.llm.licenses import scan_licenses
from cohortwatch.llm.mentions import STRUCTURED_KINDS
from cohortwatch.llm.personal_data import PersonalData
from cohortwatch.llm.phrase_index import PositionalIndex
from cohortwatch.llm.repeated_passages import remove_repeated_passages
from cohortwatch.llm.simhash import COMPONENT_ID, near_duplicate_groups
from cohortwatch.llm.top_k import VEC_ID, WEIGHTS, quantize, top_k_search
from cohortwatch.llm.toxicity import ToxicityModel, fit_toxicity
from cohortwatch.llm.url_filter import ALLOW, BLOCK, PAGE_ID, classify_urls
from cohortwatch.operators.small_tables import local_table

TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
BENCHMARK_WINDOW = 10

# Licence names for which every occurrence is counted.
COUNTED_LICENSES = (
    Template("mit", NAMED, "mit license"),
    Template("apache", NAMED, "apache license"),
    Template("gpl", NAMED, "general public license"),
)
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_corpus_table(spark, data_dir, "documents"), DOC_ID
    )


def _is_held_out() -> Column:
    """Flag the quarter of document ids held out for classifier evaluation."""
    return coalesce(crc32(col(DOC_ID).cast("string")) % 4 == 2, lit(False))


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on ``documents``, excluding held-out labels."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity(documents, labels.filter(~_is_held_out()))


def mix_plan(documents: DataFrame) -> DataFrame:
    """Plan a 1.5x corpus mix with round-robin source weights 5, 2, 1 and at most two copies."""
    return mixing.plan_mix(
        documents, mixing.cycled_weights([5, 2, 1]), volume=1.5, max_copies=2
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counted licence positions, detected labels and maximum confidence."""
    scanned = scan_licenses(
        _documents(spark, data_dir), (*COUNTED_LICENSES, *TEMPLATES)
    )
    matches = col("matches")
    base_matches = F.filter(
        matches, lambda match: match["template"] < len(COUNTED_LICENSES)
    )

    def format_labels(license_matches: Column) -> Column:
        return array_join(sort_array(array_distinct(license_matches["label"])), ",")

    return scanned.select(
        DOC_ID,
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["confidence"]), lit(0.0)).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth vector by quantized inner product."""
    weights = quantize(col("embedding"), 256).alias(WEIGHTS)
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(VEC_ID, weights)
    return top_k_search(
        vectors, vectors.filter(col(VEC_ID) % 50 == 0), k=5, exclude_own_id=True
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    model = toxicity_model(read_corpus_table(spark, data_dir, "documents"), data_dir)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = model.score(_documents(spark, data_dir))
    return scored.select(DOC_ID, _is_held_out().alias("held_out"), "score", predicted)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document of its near-duplicate group."""
    groups = near_duplicate_groups(
        _documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(DOC_ID, as_hex(FINGERPRINT).alias(FINGERPRINT), COMPONENT_ID)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the mix, along with its source's size and target."""
    plan = mix_plan(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        DOC_ID, "size", "source_size", "target", sampled_words, "copies", "inclusion"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page URL. Unmatched URLs are allowed."""
    rules = local_table(spark, URL_RULES, "verdict string, host string, path string")
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(
        ensure_min_parallelism(read_corpus_table(spark, data_dir, "pages"), PAGE_ID)
    )
    return texts.withColumn("n_chars", length(TEXT).cast("long"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 50 bytes against earlier documents.

    Return each document's removal counts and a digest of its remaining content.
    """
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), 50
    )
    return cleaned.select(
        DOC_ID,
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's structured PII spans, plus all its spans."""
    doc_spans = PersonalData(
        read_corpus_table(spark, data_dir, "documents")
    ).per_document()

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return doc_spans.select(
        DOC_ID,
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRUCTURED_KINDS
        ],
        sha2(format_spans(filter_spans(*STRUCTURED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the matched item ids."""
    index = PositionalIndex.build(_documents(spark, data_dir))
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return contamination(index, benchmark, BENCHMARK_WINDOW).select(
        DOC_ID,
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
