"""A positional inverted index for exact phrase and proximity search over a corpus.

The index is partitioned by document. Each *segment* of a few megabytes has its own posting lists,
which bounds list size even for the most frequent terms. Building the index requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from cohortwatch.llm import arrays
from cohortwatch.llm.corpus import (
    DOC_ID,
    ROW_KEY,
    TEXT,
    TEXT_KEY,
    iter_distinct_blocks,
    keyed_texts,
    store,
    text_or_empty,
)
from cohortwatch.llm.words import encode_words
from cohortwatch.session import ship_package

ITEM_ID = "item_id"

# Each row holds either a term's posting list, as delta-encoded word positions in the segment, or
# one document's offset and length in the segment.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "gaps": pa.list_(pa.int32()),
        **dict.fromkeys([*ROW_KEY, "first_word", "n_words"], pa.int64()),
    }
)
_INDEX_DDL = (
    f"segment long, term binary, gaps array<int>, {DOC_ID} long, {TEXT_KEY} long, "
    "first_word long, n_words long"
)
_MATCHES_DDL = f"{DOC_ID} long, {TEXT_KEY} long, {ITEM_ID} string, start long, end long"
_CANDIDATE_BATCH_SIZE = 500_000


def _index_rows(segment: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    columns["segment"] = np.full(n_rows, segment)
    data = [
        columns.get(field.name, pa.nulls(n_rows, field.type)) for field in _INDEX_SCHEMA
    ]
    return pa.record_batch(data, schema=_INDEX_SCHEMA)


def _build_inverted_index(
    segment: int, texts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    terms, codes, offsets = encode_words(texts[TEXT])
    postings = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    positions = postings.astype(np.int32)
    term_starts = arrays.run_starts(postings >> 32)
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[term_starts] = positions[term_starts]
    if len(terms):
        posting_lists = arrays.list_array(gaps, np.append(term_starts, len(gaps)))
        yield _index_rows(segment, term=terms, gaps=posting_lists)
    keys = {name: texts[name] for name in ROW_KEY}
    yield _index_rows(
        segment, first_word=offsets[:-1], n_words=np.diff(offsets), **keys
    )


@dataclass(frozen=True)
class _Phrases:
    """Query windows for a block of items, each spanning ``length`` term codes from ``first``."""

    terms: pa.Array
    codes: np.ndarray
    first: np.ndarray
    length: np.ndarray
    item: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Phrases:
        terms, codes, offsets = encode_words(items[TEXT])
        n_words = np.diff(offsets)
        n_windows = np.where(n_words > 0, np.maximum(n_words - window + 1, 1), 0)
        item = np.repeat(np.arange(len(n_words)), n_windows)
        first = arrays.concat_ranges(offsets[:-1], n_windows)
        length = np.minimum(n_words, window)[item]
        return cls(terms, codes, first, length, item, items[ITEM_ID].combine_chunks())

    def words(self, batch: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return term codes and offsets per window, padding short windows with their last word."""
        offsets = np.minimum(
            np.arange(self.length[batch].max()), self.length[batch, None] - 1
        )
        return self.codes[self.first[batch, None] + offsets].astype(np.int64), offsets


class _Postings:
    """A segment's posting lists for the query terms, as a sorted array of (term, position) keys."""

    def __init__(self, rows: pa.Table, terms: pa.Array):
        gaps = rows["gaps"].combine_chunks()
        counts = gaps.value_lengths().to_numpy().astype(np.int64)
        codes = (
            pc.index_in(rows["term"].combine_chunks(), terms)
            .to_numpy()
            .astype(np.int64)
        )
        totals = np.append(0, np.cumsum(gaps.flatten().to_numpy(), dtype=np.int64))
        base = (codes << 32) - totals[np.cumsum(counts) - counts]
        self._keys = np.append(
            np.sort(totals[1:] + np.repeat(base, counts)), len(terms) + 1 << 32
        )
        self.counts = np.zeros(len(terms), np.int64)
        self.counts[codes] = counts
        self._first = np.cumsum(self.counts) - self.counts

    def positions(self, terms: np.ndarray) -> np.ndarray:
        return (
            self._keys[arrays.concat_ranges(self._first[terms], self.counts[terms])]
            & 0xFFFFFFFF
        )

    def next_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, the result is greater than any valid word position.
        """
        return self._keys[np.searchsorted(self._keys, terms << 32 | positions)] - (
            terms << 32
        )


def _intersect(
    postings: _Postings, terms: np.ndarray, offsets: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intersect posting lists, rarest term first, and return each match's window, start and end."""
    by_rarity = np.argsort(postings.counts[terms], axis=1, kind="stable")
    rare_terms, rare_offsets = (
        np.take_along_axis(a, by_rarity, 1).T for a in (terms, offsets)
    )
    window = np.repeat(np.arange(len(terms)), postings.counts[rare_terms[0]])
    max_start = postings.positions(rare_terms[0]) - rare_offsets[0][window]
    start = (max_start[:, None] - np.arange(slop + 1)).ravel()
    window = np.repeat(window, slop + 1)[start >= 0]
    start = start[start >= 0]
    for term, offset in zip(rare_terms[1:], rare_offsets[1:], strict=True):
        expected_pos = start + offset[window]
        has_term = postings.next_from(term[window], expected_pos) <= expected_pos + slop
        window, start = window[has_term], start[has_term]

    is_valid_start = postings.next_from(terms[window, 0], start) == start
    window, start, last = (
        window[is_valid_start],
        start[is_valid_start],
        start[is_valid_start],
    )
    for term_index in range(1, terms.shape[1]):
        offset = offsets[window, term_index]
        last = postings.next_from(
            terms[window, term_index], last + (offset == term_index)
        )
        within_slop = last <= start + offset + slop
        window = window[within_slop]
        start = start[within_slop]
        last = last[within_slop]
    return window, start, last + 1


def _search_segment(segment: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    documents = segment.filter(segment["term"].is_null())
    documents = documents.sort_by(
        [("first_word", "ascending"), ("n_words", "ascending")]
    )
    first_word = documents["first_word"].to_numpy()
    n_words = documents["n_words"].to_numpy()
    postings = _Postings(segment.filter(segment["term"].is_valid()), phrases.terms)
    # Pad each document by one position so that spans cannot merge across document boundaries.
    doc_starts = first_word + np.arange(len(first_word))
    spans = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for batch in arrays.chunk_by_cost(phrases.length, _CANDIDATE_BATCH_SIZE):
        terms, offsets = phrases.words(batch)
        n_candidates = postings.counts[terms].min(axis=1) * (slop + 1)
        for chunk in arrays.chunk_by_cost(n_candidates, _CANDIDATE_BATCH_SIZE):
            window, start, end = _intersect(
                postings, terms[chunk], offsets[chunk], slop
            )
            row = np.searchsorted(first_word, start, side="right") - 1
            in_bounds = end <= first_word[row] + n_words[row]
            shift = (phrases.item[batch][chunk][window] << 32) + row
            spans.append(
                arrays.merge_spans((start + shift)[in_bounds], (end + shift)[in_bounds])
            )
    start, end = arrays.merge_spans(*map(np.concatenate, zip(*spans, strict=True)))
    item = start >> 32
    start = start & 0xFFFFFFFF
    end = end & 0xFFFFFFFF
    row = np.searchsorted(doc_starts, start, side="right") - 1
    matches = {name: documents[name].take(row) for name in ROW_KEY}
    matches[ITEM_ID] = phrases.item_ids.take(item)
    return pa.table(
        {**matches, "start": start - doc_starts[row], "end": end - doc_starts[row]}
    )


class PositionalIndex:
    """An inverted index of word positions in a corpus, tokenized as in ``words.tokenize``."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    @classmethod
    def build(
        cls, documents: DataFrame, segment_bytes: int = 4 << 20
    ) -> PositionalIndex:
        """Index every row and materialize the result. Null texts are treated as empty."""
        ship_package(documents.sparkSession)

        def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            segments = arrays.split_batches(batches, TEXT, segment_bytes)
            for segment, texts in enumerate(
                segments, TaskContext.get().partitionId() << 32
            ):
                yield from _build_inverted_index(segment, texts)

        return cls(
            store(
                keyed_texts(documents).mapInArrow(build_index, _INDEX_DDL),
                "phrase-index",
            )
        )

    def save(self, path: str) -> None:
        """Write the index to Parquet so that later applications can check benchmarks against it."""
        self._rows.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.schema(_INDEX_DDL).parquet(path))

    @property
    def documents(self) -> DataFrame:
        """The key and ``n_words`` of every indexed row."""
        return self._rows.filter(col("n_words").isNotNull()).select(*ROW_KEY, "n_words")

    def search(
        self, items: DataFrame, window: int, slop: int = 0, block_bytes: int = 8 << 20
    ) -> DataFrame:
        """Search for every ``window``-word n-gram of the items; shorter items are searched whole.

        A match is the shortest span from its start that has the window's words in order, with at
        most ``slop`` intervening words in total. Overlapping or adjacent matches of an item are
        merged. Each row has the document key, ``item_id`` as a string, and the half-open word span
        ``start`` to ``end``. Items are broadcast in blocks of about ``block_bytes``, with one index
        scan per block.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop must not be negative")
        ship_package(items.sparkSession)
        queries = items.select(col(ITEM_ID).cast("string"), text_or_empty().alias(TEXT))
        block_matches = [
            self._search_block(_Phrases.of(block, window), slop)
            for block in iter_distinct_blocks(queries, block_bytes)
        ]
        return reduce(DataFrame.unionByName, block_matches)

    def _search_block(self, phrases: _Phrases, slop: int) -> DataFrame:
        spark = self._rows.sparkSession
        broadcast_phrases = spark.sparkContext.broadcast(phrases)
        # Include a null term so that the semi join retains each segment's document rows.
        query_terms = pa.concat_arrays([phrases.terms, pa.nulls(1, pa.binary())])
        terms = broadcast(spark.createDataFrame(pa.table({"wanted": query_terms})))

        def search(segment: pa.Table) -> pa.Table:
            return _search_segment(segment, broadcast_phrases.value, slop)

        postings = self._rows.join(
            terms, col("term").eqNullSafe(col("wanted")), "left_semi"
        )
        matches = store(
            postings.groupBy("segment").applyInArrow(search, _MATCHES_DDL), "matches"
        )
        broadcast_phrases.unpersist()
        return matches
