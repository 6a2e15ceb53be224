"""Near-duplicate detection using SimHash fingerprints (Charikar 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from cohortwatch.llm.components import connected_components
from cohortwatch.llm.corpus import (
    DOC_ID,
    N_ROWS,
    ROW,
    ROW_KEY,
    TEXT,
    TEXT_KEY,
    keyed_rows,
    keyed_texts,
    join_one_row_per_key,
    store,
    store_with_size,
)
from cohortwatch.llm.hamming_join import FINGERPRINT, spanning_links
from cohortwatch.operators.groups import lookup_join
from cohortwatch.session import ship_package

COMPONENT_ID = "component_id"

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    votes, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        votes += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * votes > n_shingles).view(np.int64)[0])


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, node_size: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``group`` (its component's min fingerprint)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingles need a word, and the distance must not be negative")
    ship_package(documents.sparkSession)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[TEXT].cast(pa.large_binary())
            values = [fingerprint(text.as_py(), shingle_words) for text in texts]
            yield batch.select(ROW_KEY).append_column(
                FINGERPRINT, pa.array(values, pa.int64())
            )

    schema = f"{DOC_ID} long, {TEXT_KEY} long, {FINGERPRINT} long"
    rows = store(
        keyed_texts(documents).mapInArrow(fingerprint_batches, schema), "fingerprints"
    )
    distinct = store(rows.select(FINGERPRINT).distinct(), "distinct-fingerprints")
    components = connected_components(spanning_links(distinct, max_distance, node_size))
    roots = store_with_size(components.withColumnRenamed("node", FINGERPRINT))
    return lookup_join(rows, roots, [FINGERPRINT], col(DOC_ID)).select(
        *ROW_KEY, FINGERPRINT, coalesce("root", FINGERPRINT).alias("group")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    node_size: int = 32_768,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Text is split on ASCII whitespace and only A-Z is lower-cased. A text shorter than a shingle
    forms a single shingle. Fingerprints within Hamming distance ``max_distance`` are grouped
    transitively.

    Null and blank texts have fingerprint zero and are matched normally. Duplicate rows are
    preserved. Rows with a null id are still matched; a group with only null ids has a null
    ``component_id``.
    """
    rows = _assign_duplicate_groups(documents, shingle_words, max_distance, node_size)
    component_ids = store_with_size(
        rows.groupBy("group").agg(F.min(DOC_ID).alias(COMPONENT_ID))
    )
    labelled = lookup_join(rows, component_ids, ["group"], col(DOC_ID))
    return labelled.select(DOC_ID, FINGERPRINT, COMPONENT_ID)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    node_size: int = 32_768,
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) from each near-duplicate group."""
    rows = _assign_duplicate_groups(documents, shingle_words, max_distance, node_size)
    key_counts = rows.groupBy("group", *ROW_KEY).agg(count("*").alias(N_ROWS))
    min_key = F.min(struct(col(DOC_ID).isNull(), *ROW_KEY, N_ROWS)).alias("first")
    kept_keys = (
        key_counts.groupBy("group")
        .agg(min_key)
        .select("first.*")
        .select(*ROW_KEY, N_ROWS)
    )
    return join_one_row_per_key(keyed_rows(documents), kept_keys, ROW_KEY).select(
        f"{ROW}.*"
    )
