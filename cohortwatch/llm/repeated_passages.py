"""Exact substring deduplication: removes passages that already occur in an earlier document.

Avoids building a suffix array over the whole corpus. ``passage_routing`` routes identical windows
to the same block, identical pieces are deduplicated, and a separate Burrows-Wheeler transform is
computed for each bounded-size block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, inline, lit, struct, when

from cohortwatch.llm import arrays
from cohortwatch.llm.burrows_wheeler import min_owner_per_window
from cohortwatch.llm.corpus import (
    DOC_ID,
    ROW_KEY,
    TEXT,
    hash_bucket,
    keyed_texts,
    required_partitions,
    store,
    store_with_size,
    task_count,
)
from cohortwatch.llm.passage_routing import by_anchor, by_window, routed_pieces
from cohortwatch.operators.groups import join_on_keys, salted_join
from cohortwatch.session import ship_package

_SPANS_DDL = "array<struct<start: long, end: long>>"
_PIECE_KEY = ["route", "piece"]
# A route whose distinct text exceeds this many blocks is considered skewed and is split further.
_SKEW_THRESHOLD_BLOCKS = 6


def _split_skewed_routes(
    pieces: DataFrame,
    max_bytes: int,
    splitters: Sequence[Callable[[DataFrame], DataFrame]],
) -> tuple[DataFrame, DataFrame]:
    """Recursively split skewed routes and return all pieces and the distinct pieces."""
    first_docs = pieces.groupBy(*_PIECE_KEY).agg(F.min(DOC_ID).alias("first_doc"))
    distinct = store(first_docs, "distinct-pieces")
    route_sizes = distinct.groupBy("route").agg(F.sum(F.length("piece")).alias("bytes"))
    skewed = store_with_size(
        route_sizes.filter(col("bytes") > max_bytes).select("route")
    )
    if skewed.is_empty or not splitters:
        return pieces, distinct
    rerouted = store(
        splitters[0](pieces.join(skewed.rows, "route", "left_semi")), "pieces"
    )
    rerouted, rerouted_distinct = _split_skewed_routes(
        rerouted, max_bytes, splitters[1:]
    )
    return (
        pieces.join(skewed.rows, "route", "left_anti").unionByName(rerouted),
        distinct.join(skewed.rows, "route", "left_anti").unionByName(rerouted_distinct),
    )


def _find_repeats_in_block(block: pa.Table, length: int) -> pa.Table:
    """Annotate each piece with the spans that occur in a document before its ``first_doc``."""
    text, offsets = arrays.to_byte_buffer(block["piece"])
    window_counts = np.diff(offsets) - length + 1
    window_starts = arrays.concat_ranges(offsets[:-1], window_counts)
    # Windows that cross a piece boundary get the maximum id, so they never count as earlier.
    owners = np.full(len(text), np.iinfo(np.int64).max)
    owners[window_starts] = np.repeat(block["first_doc"].to_numpy(), window_counts)
    repeats = window_starts[
        (min_owner_per_window(text, owners, length) < owners)[window_starts]
    ]
    run_starts, run_ends = arrays.merge_spans(repeats, repeats + 1)
    piece_starts = offsets[np.searchsorted(offsets, run_starts, side="right") - 1]
    spans = arrays.span_array(
        run_starts - piece_starts, run_ends + length - 1 - piece_starts
    )
    piece_spans = arrays.list_array(spans, np.searchsorted(run_starts, offsets))
    return block.select([*_PIECE_KEY, "first_doc"]).append_column(
        "seen_before", piece_spans
    )


def _repeated_spans(
    texts: DataFrame, length: int, shard_bytes: int, block_bytes: int
) -> DataFrame:
    """Return the ``spans`` to remove for each document with repeats. Spans may overlap."""
    routed = store(routed_pieces(texts, length, shard_bytes), "pieces")
    splitters = [partial(by_anchor, length=length, share=share) for share in (0.5, 0.8)]
    splitters.append(partial(by_window, length=length))
    pieces, distinct = _split_skewed_routes(
        routed, _SKEW_THRESHOLD_BLOCKS * block_bytes, splitters
    )
    total_bytes = distinct.agg(F.sum(F.length("piece"))).first()[0] or 0
    block_id = hash_bucket(required_partitions(total_bytes, block_bytes), "route")

    def find_repeats(block: pa.Table) -> pa.Table:
        return _find_repeats_in_block(block, length)

    repeats = (
        distinct.withColumn("block", block_id)
        .repartition(task_count(texts.sparkSession), "block")
        .groupBy("block")
        .applyInArrow(
            find_repeats,
            f"route long, piece binary, first_doc long, seen_before {_SPANS_DDL}",
        )
    )
    full_span = array(struct(lit(0), F.length("piece"))).cast(_SPANS_DDL)
    spans = when(col(DOC_ID) > col("first_doc"), full_span).otherwise(
        col("seen_before")
    )
    absolute_bounds = [
        (col("offset") + col(name)).alias(name) for name in ("start", "end")
    ]
    return (
        salted_join(pieces, store(repeats, "compared-pieces"), _PIECE_KEY, col(DOC_ID))
        .select(*ROW_KEY, "offset", inline(spans))
        .groupBy(*ROW_KEY)
        .agg(collect_set(struct(*absolute_bounds)).alias("spans"))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, TEXT, 1 << 20):
        text, offsets = arrays.to_byte_buffer(batch[TEXT])
        spans = batch["spans"].flatten()
        span_counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
        # Pad by one byte between documents so that spans never merge across a document boundary.
        padded_offsets = offsets + np.arange(len(offsets))
        base = np.repeat(padded_offsets[:-1], span_counts)
        starts, ends = arrays.merge_spans(
            *(base + bound.to_numpy() for bound in spans.flatten())
        )
        row = np.searchsorted(padded_offsets, starts, side="right") - 1
        span_offsets = np.searchsorted(starts, padded_offsets)
        kept_bytes = np.delete(text, arrays.concat_ranges(starts - row, ends - starts))
        cumulative_removed = np.append(0, np.cumsum(ends - starts))[span_offsets]
        removed_spans = arrays.span_array(
            starts - padded_offsets[row], ends - padded_offsets[row]
        )
        yield pa.record_batch(
            {
                DOC_ID: batch[DOC_ID],
                "n_bytes": np.diff(offsets),
                "removed": arrays.list_array(removed_spans, span_offsets),
                "kept": arrays.binary_array(kept_bytes, offsets - cumulative_removed),
            }
        )


def remove_repeated_passages(
    documents: DataFrame,
    min_length: int = 50,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 1 << 17,
) -> DataFrame:
    """Remove passages of at least ``min_length`` bytes that occur in a document with a smaller id.

    Texts are read as UTF-8 and compared in their original form, before any removal. Each input row
    yields ``doc_id``, ``n_bytes``, ``removed`` (the maximal runs, as half-open byte spans) and
    ``kept`` (the remaining bytes, which may be cut in the middle of a multi-byte character).

    Null text is treated as empty. Repeats within a document are kept, rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    ``shard_bytes`` and ``block_bytes`` control task size and do not affect the result.
    """
    if min_length < 8:
        raise ValueError("passages must be at least 8 bytes long")
    ship_package(documents.sparkSession)
    texts = keyed_texts(documents)
    texts_with_id = texts.filter(col(DOC_ID).isNotNull())
    spans = store(
        _repeated_spans(texts_with_id, min_length, shard_bytes, block_bytes), "repeats"
    )
    return join_on_keys(texts, spans, ROW_KEY, "left").mapInArrow(
        _remove_spans, f"{DOC_ID} long, n_bytes long, removed {_SPANS_DDL}, kept binary"
    )
