"""Co-locates identical byte windows of a corpus without shuffling every window.

A window's *anchor* (its minimizer) is the smallest hash among its shorter substrings, so identical
windows have the same anchor and adjacent windows usually share one. A window whose anchor occurs
in only one document cannot be duplicated in another. Every other anchor is assigned a *route*, or
grouping key: the smallest label among the text segments that contain it. Duplicate passages
therefore keep the same route for hundreds of bytes and are shuffled as one contiguous *piece*.
Hash collisions only produce extra pieces; the actual bytes are compared downstream.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    posexplode,
    sequence,
    substring,
    transform,
    xxhash64,
)

from cohortwatch.llm.arrays import (
    binary_array,
    to_byte_buffer,
    concat_ranges,
    run_starts,
    split_batches,
)
from cohortwatch.llm.corpus import (
    DOC_ID,
    TEXT,
    TEXT_KEY,
    hash_bucket,
    required_partitions,
)

_SEGMENT_BYTES = 1024
_MAX_RUN_LENGTH = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)

# Each entry is packed into 64 bits: the low 32 bits of the anchor (its high bits are the bucket),
# a 31-bit route, and a flag set if the anchor is known to occur in multiple documents.
_ENTRIES_DDL = "bucket long, shard long, entries binary"
_PIECES_DDL = f"route long, piece binary, {DOC_ID} long, {TEXT_KEY} long, offset long"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, starting at offsets ``[start, end)``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def _window_anchors(text: np.ndarray, length: int, share: float) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about ``share * length`` bytes."""
    hashes = words64 = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).copy()
    max_shift = max(0, 8 * int(share * length / 8) - 8)
    for shift in range(8, max_shift + 1, 8):
        hashes = _mix_hash(hashes[:-8]) + words64[shift:]
    hashes *= _HASH_MULTIPLIER
    width, target_width = 1, length - max_shift - 7
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _anchor_runs(
    texts: pa.Array | pa.ChunkedArray, length: int, n_buckets: int, share: float = 0.5
) -> _AnchorRuns:
    data, offsets = to_byte_buffer(texts)
    empty = np.zeros(0, np.int64)
    runs = [(empty, empty, empty, empty.astype(np.uint64))]
    for row in np.flatnonzero(np.diff(offsets) >= length):
        anchors = _window_anchors(data[offsets[row] : offsets[row + 1]], length, share)
        starts = run_starts(anchors)
        ends = np.append(starts[1:], len(anchors))
        runs.append((np.full(len(starts), row), starts, ends, anchors[starts]))
    rows, starts, ends, anchors = map(np.concatenate, zip(*runs, strict=True))
    anchors = _mix_hash(anchors)
    bucket = (anchors >> np.uint64(32)) % np.uint64(n_buckets)
    return _AnchorRuns(
        rows, starts, ends, bucket << np.uint64(32) | anchors & _LOW_32_MASK
    )


def _pack(bucket: np.ndarray, shard: np.ndarray, entries: np.ndarray) -> pa.Table:
    """Pack consecutive entries with the same bucket and shard into one row."""
    starts = run_starts(bucket, shard)
    packed = binary_array(entries, 8 * np.append(starts, len(entries)))
    return pa.table(
        {"bucket": bucket[starts], "shard": shard[starts], "entries": packed}
    )


def _unpack(table: pa.Table, origin: str) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(table["entries"])
    return data.view(np.uint64), np.repeat(
        table[origin].to_numpy(), np.diff(offsets) // 8
    )


def _emit_shard_anchors(shard: pa.Table, length: int, n_buckets: int) -> pa.Table:
    """Emit one entry per distinct anchor in a shard."""
    runs = _anchor_runs(shard[TEXT], length, n_buckets)
    order = np.argsort(runs.anchor)
    anchors = runs.anchor[order]
    doc_ids = shard[DOC_ID].to_numpy()[runs.row[order]]
    segment = (runs.start[order] // _SEGMENT_BYTES).astype(np.uint64)
    labels = _mix_hash(_mix_hash(doc_ids.astype(np.uint64)) + segment) >> np.uint64(33)
    starts = run_starts(anchors)
    is_shared = np.minimum.reduceat(doc_ids, starts) != np.maximum.reduceat(
        doc_ids, starts
    )
    route = np.minimum.reduceat(labels, starts)
    entries = anchors[starts] << np.uint64(32) | route << np.uint64(1) | is_shared
    bucket = (anchors[starts] >> np.uint64(32)).astype(np.int64)
    return _pack(bucket, np.full(len(starts), shard["shard"][0].as_py()), entries)


def _route_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return, for each shard, the routes of its anchors that occur in multiple documents."""
    entries, shards = _unpack(bucket, "shard")
    order = np.argsort(entries)
    entries, shards = entries[order], shards[order]
    starts = run_starts(entries >> np.uint64(32))
    n_shards = np.diff(np.append(starts, len(entries)))
    is_shared = (n_shards > 1) | (entries[starts] & np.uint64(1)).astype(bool)
    starts = starts[is_shared]
    n_shards = n_shards[is_shared]
    shards = shards[concat_ranges(starts, n_shards)]
    entries = np.repeat(entries[starts], n_shards)
    order = np.argsort(shards)
    return _pack(
        np.full(len(order), bucket["bucket"][0].as_py()), shards[order], entries[order]
    )


def _extract_shard_pieces(
    shard: pa.Table, route_table: pa.Table, length: int, n_buckets: int
) -> pa.Table:
    runs = _anchor_runs(shard[TEXT], length, n_buckets)
    entries, bucket = _unpack(route_table, "bucket")
    anchors = bucket.astype(np.uint64) << np.uint64(32) | entries >> np.uint64(32)
    order = np.argsort(anchors)
    anchors = np.append(anchors[order], ~np.uint64(0))
    routes = np.append((entries[order] & _LOW_32_MASK).astype(np.int64) >> 1, -1)
    index = np.searchsorted(anchors, runs.anchor)
    route = np.where(anchors[index] == runs.anchor, routes[index], -1)

    first = run_starts(runs.row, route)
    last = np.append(first, len(route))[1:] - 1
    first, last = first[route[first] >= 0], last[route[first] >= 0]
    merged = _AnchorRuns(
        runs.row[first], runs.start[first], runs.end[last], route[first]
    )
    return _pieces_from_runs(shard, TEXT, merged, length, origin=0)


def _pieces_from_runs(
    table: pa.Table,
    column: str,
    runs: _AnchorRuns,
    length: int,
    origin: np.ndarray | int,
) -> pa.Table:
    """Extract one piece per run of windows, using the run's ``anchor`` as its route."""
    data, offsets = to_byte_buffer(table[column])
    starts = offsets[runs.row] + runs.start
    ends = offsets[runs.row] + runs.end + length - 1
    pieces = [
        data[start:end].tobytes() for start, end in zip(starts, ends, strict=True)
    ]
    return pa.table(
        {
            "route": runs.anchor.astype(np.int64),
            "piece": pa.array(pieces, pa.binary()),
            DOC_ID: table[DOC_ID].take(runs.row),
            TEXT_KEY: table[TEXT_KEY].take(runs.row),
            "offset": origin + runs.start,
        }
    )


def routed_pieces(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return candidate duplicates in keyed ``texts``: ``route``, ``piece``, row key and ``offset``.

    Every occurrence of a ``length``-byte window shared by multiple documents falls in exactly one
    piece, and all those pieces have the same route. A task processes about ``shard_bytes`` of text.
    """
    total_bytes = texts.agg(F.sum(octet_length(TEXT))).first()[0] or 0
    n_partitions = required_partitions(total_bytes, shard_bytes)
    shards = texts.withColumn("shard", hash_bucket(n_partitions, DOC_ID)).repartition(
        "shard"
    )

    def emit_anchors(shard: pa.Table) -> pa.Table:
        return _emit_shard_anchors(shard, length, n_partitions)

    def extract(shard: pa.Table, route_table: pa.Table) -> pa.Table:
        return _extract_shard_pieces(shard, route_table, length, n_partitions)

    anchors = shards.groupBy("shard").applyInArrow(emit_anchors, _ENTRIES_DDL)
    routes = anchors.groupBy("bucket").applyInArrow(_route_shared_anchors, _ENTRIES_DDL)
    return (
        shards.groupBy("shard")
        .cogroup(routes.groupBy("shard"))
        .applyInArrow(extract, _PIECES_DDL)
    )


def _split_long_runs(runs: _AnchorRuns) -> _AnchorRuns:
    """Split runs longer than ``_MAX_RUN_LENGTH`` windows.

    Periodic text has a single anchor throughout. Splitting it yields identical pieces that can be
    deduplicated.
    """
    n_chunks = -((runs.start - runs.end) // _MAX_RUN_LENGTH)
    row, start, end, anchor = (np.repeat(column, n_chunks) for column in runs)
    start += concat_ranges(np.zeros_like(n_chunks), n_chunks) * _MAX_RUN_LENGTH
    return _AnchorRuns(row, start, np.minimum(end, start + _MAX_RUN_LENGTH), anchor)


def by_anchor(pieces: DataFrame, length: int, share: float) -> DataFrame:
    """Split pieces so that each anchor, covering about ``share`` of a window, has its own route.

    Longer anchors produce more pieces, but distinguish the many contexts of a common phrase.
    """

    def split_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "piece", 1 << 20):
            runs = _split_long_runs(
                _anchor_runs(batch["piece"], length, 1 << 31, share)
            )
            origin = batch["offset"].to_numpy()[runs.row]
            yield from _pieces_from_runs(
                pa.table(batch), "piece", runs, length, origin
            ).to_batches()

    return pieces.mapInArrow(split_pieces, _PIECES_DDL)


def by_window(pieces: DataFrame, length: int) -> DataFrame:
    """Explode pieces into individual windows, using each window's hash as its route."""
    shifts = sequence(lit(0), F.length("piece") - length)
    windows = transform(shifts, lambda shift: substring("piece", shift + 1, length))
    return (
        pieces.select(
            DOC_ID, TEXT_KEY, "offset", posexplode(windows).alias("shift", "piece")
        )
        .withColumns(
            {"route": xxhash64("piece"), "offset": col("offset") + col("shift")}
        )
        .drop("shift")
    )
