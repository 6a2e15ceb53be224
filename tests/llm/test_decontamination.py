from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cohortwatch.llm.decontamination import drop_contaminated
from cohortwatch.llm.phrase_index import PositionalIndex
from cohortwatch.llm.queries import benchmark_contamination, read_corpus_table
from cohortwatch.operators.small_tables import local_table
from tests.llm.corpora import assert_rows_equal, make_documents, read_rows, read_texts

BENCHMARK_SCHEMA = "item_id long, text string"


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def windows(tokens, size):
    return [
        tokens[pos : pos + size]
        for pos in range(max(1, len(tokens) - size + 1))
        if tokens
    ]


def contamination_by_brute_force(corpus):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in read_rows(corpus, "benchmark", "item_id", "text"):
        for ngram in windows(words(text), 10):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in read_texts(corpus):
        tokens = words(text)
        matched_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for pos in range(len(tokens) - size + 1):
                if tokens[pos : pos + size] in item_ids_by_ngram:
                    matched_positions.update(range(pos, pos + size))
                    item_ids |= item_ids_by_ngram[tokens[pos : pos + size]] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        yield doc_id, len(tokens), len(matched_positions), len(item_ids), digest, bool(
            matched_positions
        )


def near_spans_by_brute_force(text, item_text, ngram_size, slop):
    tokens = words(text)
    match_mask = bytearray(len(tokens))
    for ngram in windows(words(item_text), ngram_size):
        for start in (pos for pos, token in enumerate(tokens) if token == ngram[0]):
            remaining = list(ngram)
            for end, token in enumerate(
                tokens[start : start + len(ngram) + slop], start + 1
            ):
                if token == remaining[0] and not (remaining := remaining[1:]):
                    match_mask[start:end] = b"x" * (end - start)
                    break
    return [match.span() for match in re.finditer(b"x+", match_mask)]


def test_contamination_matches_brute_force(spark, corpus):
    assert_rows_equal(
        benchmark_contamination(spark, corpus), contamination_by_brute_force(corpus)
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_proximity_matches_across_segments_and_item_blocks(spark, slop):
    rng = random.Random(slop)
    texts = [" ".join(rng.choices("aabbcde", k=rng.randint(0, 40))) for _ in range(60)]
    items = [" ".join(rng.choices("abcdef", k=rng.randint(0, 7))) for _ in range(15)]
    index = PositionalIndex.build(
        make_documents(spark, texts).coalesce(2), segment_bytes=300
    )
    actual = index.search(
        local_table(spark, enumerate(items), BENCHMARK_SCHEMA), 4, slop, block_bytes=150
    )
    expected = [
        (doc_id, str(item_id), *span)
        for doc_id, text in enumerate(texts)
        for item_id, item_text in enumerate(items)
        for span in near_spans_by_brute_force(text, item_text, 4, slop)
    ]
    assert_rows_equal(actual.drop("text_key"), expected)


def test_index_is_searchable_after_save_and_load(spark, tmp_path):
    PositionalIndex.build(make_documents(spark, ["a b c", "c b"])).save(
        str(tmp_path / "index")
    )
    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    actual = index.search(
        local_table(spark, [(7, "B, C!")], BENCHMARK_SCHEMA), window=10
    )
    assert_rows_equal(actual.drop("text_key"), [(0, "7", 1, 3)])
    assert index.search(local_table(spark, [], BENCHMARK_SCHEMA), window=10).isEmpty()


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark, odd_corpus):
    documents = read_corpus_table(spark, odd_corpus, "documents")
    clean_ids = {
        row[0] for row in contamination_by_brute_force(odd_corpus) if not row[-1]
    }
    actual = drop_contaminated(
        documents, read_corpus_table(spark, odd_corpus, "benchmark")
    )
    assert_rows_equal(
        actual, [tuple(row) for row in documents.collect() if row.doc_id in clean_ids]
    )
