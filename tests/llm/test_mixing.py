from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, repeat, when

from cohortwatch.llm.mixing import apply_mix, named_weights, plan_mix
from cohortwatch.llm.queries import mix_plan, read_corpus_table, source_mix
from tests.llm.corpora import assert_rows_equal, read_rows


def targets_by_redistribution(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while weights:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in weights if shares[name] > 2 * sizes[name]
        }
        targets |= capped or shares
        budget -= sum(capped.values())
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def make_sized_documents(spark, n_docs):
    """Create documents of 1 to 20 words, alternating between two sources."""
    text = repeat(lit("word "), (col("id") / 2 % 20 + 1).cast("int"))
    source = when(col("id") % 2 == 0, "books").otherwise("web")
    return (
        spark.range(n_docs).select("id", text, source).toDF("doc_id", "text", "source")
    )


def test_sampled_source_sizes_are_within_tolerance_of_targets(spark, corpus):
    documents = read_rows(corpus, "documents", "doc_id", "text", "source")
    doc_sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text, _ in documents
    }
    doc_sources = {doc_id: source for doc_id, _, source in documents}
    source_sizes = defaultdict(int)
    for doc_id, _, source in documents:
        source_sizes[source] += doc_sizes[doc_id]
    targets = targets_by_redistribution(source_sizes)
    rows = source_mix(spark, corpus).collect()

    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _, _ in documents
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if doc_sources[row.doc_id] == source]
        for row in source_rows:
            assert (row["size"], row.source_size) == (
                doc_sizes[row.doc_id],
                source_sizes[source],
            )
            assert row.target == pytest.approx(target)
            assert row.taken == row.copies * row["size"] and 0 <= row.copies <= 2
        max_candidate_size = max(
            (row["size"] for row in source_rows if 0 < row.inclusion < 1), default=0
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max_candidate_size / 2 + 1e-6
        )


def test_sampling_rates_match_inclusion_probabilities(spark):
    plan = plan_mix(
        make_sized_documents(spark, 40_000), named_weights({"books": 9, "web": 1})
    )
    rates = (
        plan.groupBy("source", "size").agg(avg("copies"), avg("inclusion")).collect()
    )
    for source, _, avg_copies, avg_inclusion in rates:
        assert avg_copies == pytest.approx(
            (source == "books") + avg_inclusion, abs=0.05
        )
    web_rates = sorted(rate for rate in rates if rate.source == "web")
    np.testing.assert_allclose(
        [rate[3] / rate["size"] for rate in web_rates], web_rates[0][3]
    )
    assert_rows_equal(
        plan.filter("inclusion = 1").select("source", "copies").distinct(),
        [("books", 2)],
    )


@pytest.mark.usefixtures("any_plan")
def test_mix_plan_is_deterministic_regardless_of_partitioning(spark):
    documents = make_sized_documents(spark, 500)
    assert_rows_equal(
        mix_plan(documents.repartition(7)), map(tuple, mix_plan(documents).collect())
    )


def test_max_copies_is_enforced_when_target_volume_is_unreachable(spark):
    documents = make_sized_documents(spark, 100)
    plan = plan_mix(documents, named_weights({"books": 1}), volume=9, max_copies=3)
    assert_rows_equal(
        plan.select("source", "copies").distinct(), [("books", 3), ("web", 0)]
    )


def test_apply_mix_replicates_rows_with_all_columns(spark, odd_corpus):
    documents = read_corpus_table(spark, odd_corpus, "documents")
    plan = mix_plan(documents)
    rows_by_id = {row.doc_id: tuple(row) for row in documents.collect()}
    expected = [
        rows_by_id[row.doc_id] for row in plan.collect() for _ in range(row.copies)
    ]
    assert_rows_equal(apply_mix(documents, plan), expected)
