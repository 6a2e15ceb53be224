from __future__ import annotations

import re
from collections import Counter

import pytest

from cohortwatch.llm.corpus import store
from cohortwatch.llm.queries import read_corpus_table
from corpus_pipeline import STAGES, run
from tests.llm.corpora import read_rows
from tests.llm.test_decontamination import contamination_by_brute_force
from tests.llm.test_personal_data import spans_by_brute_force


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents")
    input_dtypes = docs.dtypes
    results = [docs.collect()]
    for name, stage in STAGES:
        docs = store(stage(spark, docs, medium_dir), name)
        assert docs.dtypes == input_dtypes
        results.append(docs.collect())
    raw, non_toxic, deduplicated, decontaminated, masked, _ = (
        {r.doc_id: r for r in rows} for rows in results
    )

    labels = read_rows(medium_dir, "labels", "doc_id", "toxic")
    outcomes = Counter((toxic, doc_id in non_toxic) for doc_id, toxic in labels)
    assert outcomes[1, False] > 9 * outcomes[1, True]
    assert outcomes[0, True] > 50 * outcomes[0, False]

    assert (
        len({row.text for row in deduplicated.values()})
        == len(deduplicated)
        < len(non_toxic)
    )
    contaminated_ids = {
        row[0] for row in contamination_by_brute_force(medium_dir) if row[-1]
    }
    assert (
        decontaminated.keys()
        == deduplicated.keys() - contaminated_ids
        != deduplicated.keys()
    )

    assert masked.keys() == decontaminated.keys() and masked != decontaminated
    for doc_id, row in masked.items():
        assert not spans_by_brute_force(row.text) and row.n_chars == len(row.text)
        assert row == raw[doc_id] or re.search(r"\[[A-Z]+\]", row.text)

    assert all(row == masked[row.doc_id] for row in results[-1])
    word_counts = [sum(len(row.text.split()) for row in rows) for rows in results[-2:]]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    documents = read_corpus_table(spark, data_dir, "documents")
    mixture = run(spark, data_dir)
    assert mixture.dtypes == documents.dtypes
    assert mixture.isEmpty() == documents.isEmpty()
