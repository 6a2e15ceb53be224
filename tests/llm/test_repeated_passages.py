from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import compress, pairwise

import numpy as np
import pytest

from cohortwatch.llm.burrows_wheeler import bounded_common_prefixes, suffix_array
from cohortwatch.llm.queries import repeated_passage_removal
from cohortwatch.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents,
    generate_text,
    read_texts,
)


def remove_by_brute_force(documents, length):
    """Yield each document's ID, byte count, removed spans and remaining bytes."""
    encoded = [(doc_id, text.encode()) for doc_id, text in documents]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in encoded:
        keep_mask = bytearray(b"\x01" * len(data))
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[offset : offset + length]] < doc_id
            ):
                keep_mask[offset : offset + length] = bytes(length)
        removed_spans = tuple(
            match.span() for match in re.finditer(b"\x00+", keep_mask)
        )
        yield doc_id, len(data), removed_spans, bytes(compress(data, keep_mask))


def test_removal_matches_brute_force(spark, corpus):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in remove_by_brute_force(
            read_texts(corpus), 50
        )
    ]
    assert_rows_equal(repeated_passage_removal(spark, corpus), expected)


@pytest.mark.parametrize(("length", "block_bytes"), [(8, 2000), (23, 100), (50, 100)])
@pytest.mark.usefixtures("any_plan")
def test_removal_matches_brute_force_with_small_shards_and_skew(
    spark, length, block_bytes
):
    rng = random.Random(length)
    base_words = generate_text(1, 150).split()
    texts = [
        " ".join(
            word if rng.random() < 0.95 else generate_text(rng.random(), 2)
            for word in base_words
        )
        for _ in range(12)
    ]
    texts += [
        "ab" * 200,
        "ba" * 30,
        generate_text(2, 100),
        generate_text(2, 100)[:length],
        generate_text(2, 100)[:7],
    ]
    actual = remove_repeated_passages(
        make_documents(spark, texts), length, 3000, block_bytes
    )
    rows = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), r.kept)
        for r in actual.collect()
    ]
    assert sorted(rows) == list(remove_by_brute_force(enumerate(texts), length))


@pytest.mark.parametrize("threshold", [1, 5, 20])
@pytest.mark.parametrize(
    "text",
    [
        b"a",
        b"aaaaaaaa",
        b"mississippi",
        b"\x00\xff" * 9 + b"\x00",
        (generate_text(1, 9) * 3).encode()[1:],
    ],
)
def test_backward_search_computes_common_prefix_lengths(text, threshold):
    data = np.frombuffer(text, np.uint8)
    suffix_offsets = suffix_array(data, threshold)
    prefixes = [
        (text * (threshold + 1))[offset : offset + threshold]
        for offset in suffix_offsets
    ]
    assert prefixes == sorted(prefixes)
    expected = [len(os.path.commonprefix(pair)) for pair in pairwise([b"", *prefixes])]
    assert (
        bounded_common_prefixes(data[suffix_offsets - 1], threshold).tolist()
        == expected
    )
