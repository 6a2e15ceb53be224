"""Exact top-k search by integer inner product, with block-max pruning (Mallia et al. 2024).

Documents are grouped into blocks of adjacent ids. Each block stores the maximum and minimum weight
of each term (vector component), which gives an upper bound on its scores. Each query scans blocks
in descending order of bound and stops when a bound falls below its k-th score. Pruning is
effective for sparse or clustered vectors, but saves little for uniformly distributed dense ones.

Most shards contain none of a query's top results, so their local k-th score would prune little. A
first pass therefore scores only each shard's highest-bound blocks. The k-th best score across
shards becomes the query's ``floor``, the initial pruning threshold for every shard in the second
pass.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwatch.llm.corpus import hash_bucket, required_partitions, store, task_count
from cohortwatch.session import ship_package

VEC_ID = "vec_id"
WEIGHTS = "weights"

_NO_SCORE = -np.iinfo(np.int64).max
# A dot product whose floating-point bound is below this is guaranteed to fit in 64 bits.
_SAFE_MAGNITUDE = 2.0**62
_OVERFLOW_MESSAGE = (
    "a score among the best does not fit in 64 bits; quantize with a smaller scale"
)
_QUERIES_PER_CHUNK = 512
_HITS_SCHEMA = pa.schema(dict.fromkeys(["query_id", VEC_ID, "score"], pa.int64()))


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite.

    Evaluation fails if a weight does not fit in 64 bits.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow = raise_error(
            "a weight does not fit in 64 bits; quantize with a smaller scale"
        )
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return when(in_range, floor(scaled)).otherwise(overflow)

    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(is_finite, transform(vector, quantize_component))


def _to_weight_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten()
    )
    return matrix


class BlockIndex:
    """Forward index for one shard, with per-block minimum and maximum term weights."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_size: int):
        n_blocks = required_partitions(len(ids), block_size)
        slots = np.arange(n_blocks * block_size).reshape(n_blocks, block_size)
        rows = np.argsort(ids)[np.minimum(slots, len(ids) - 1)]
        self._ids = ids[rows]
        self._forward = weights[rows]
        self._filled = slots < len(ids)
        self._largest, self._smallest = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self.blocks_scored = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
        floors: np.ndarray | None = None,
        max_blocks: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores per query, omitting its entry in ``excluded_ids``.

        Skips blocks whose upper bound is below the query's floor and scans at most ``max_blocks``.
        """
        bounds = np.maximum(queries, 0) @ self._largest.T
        bounds += np.minimum(queries, 0) @ self._smallest.T
        top_ids = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), _NO_SCORE)
        active = np.arange(len(queries))
        floors = np.full(len(queries), _NO_SCORE) if floors is None else floors
        for next_block in np.argsort(-bounds, axis=1, kind="stable").T[:max_blocks]:
            bound = bounds[active, next_block[active]]
            kth = top_scores[active, -1]
            # A block that can at best tie needs a smaller id. Equal bounds are scanned in id order.
            wins_tie = (bound == kth) & (
                self._ids[next_block[active], 0] < top_ids[active, -1]
            )
            active = active[((bound > kth) | wins_tie) & (bound >= floors[active])]
            if len(active) == 0:
                break
            block = next_block[active]
            self.blocks_scored += len(block)
            scores = np.einsum("qbt,qt->qb", self._forward[block], queries[active])
            scores[~self._filled[block]] = _NO_SCORE
            if excluded_ids is not None:
                scores[self._ids[block] == excluded_ids[active, None]] = _NO_SCORE
            has_candidate = scores.max(axis=1) >= top_scores[active, -1]
            rows = active[has_candidate]
            ids = np.hstack([top_ids[rows], self._ids[block[has_candidate]]])
            scores = np.hstack([top_scores[rows], scores[has_candidate]])
            top = np.lexsort((ids, -scores))[:, :k]
            top_ids[rows], top_scores[rows] = (
                np.take_along_axis(a, top, 1) for a in (ids, scores)
            )
        return top_ids, top_scores


def _prepare_vectors(vectors: DataFrame, label: str) -> DataFrame:
    rows = vectors.select(
        col(VEC_ID).cast("long"), col(WEIGHTS).cast("array<long>")
    ).dropna()
    valid_rows = rows.where(forall(WEIGHTS, lambda weight: weight.isNotNull()))
    return store(valid_rows.groupBy(VEC_ID).agg(F.min(WEIGHTS).alias(WEIGHTS)), label)


def _top_k_without_overflow(
    query_id: int, query: np.ndarray, ids: np.ndarray, weights: np.ndarray, k: int
) -> pa.Table:
    """Compute one query's top ``k`` using arbitrary-precision integers.

    Scores below the int64 range become null; scores above it raise ``OverflowError``.
    """
    scores = weights.astype(object) @ query.astype(object)
    hits = sorted(
        zip(scores, ids.tolist(), strict=True), key=lambda hit: (-hit[0], hit[1])
    )[:k]
    if hits and hits[0][0] >= 2**63:
        raise OverflowError(_OVERFLOW_MESSAGE)
    rows = [
        (query_id, vec_id, score if score >= -(2**63) else None)
        for score, vec_id in hits
    ]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_HITS_SCHEMA)))


def _search_shard(
    shard: pa.Table,
    batch: pa.Table,
    k: int,
    exclude_own_id: bool,
    block_size: int,
    max_blocks: int | None,
) -> pa.Table:
    """Return each query's top ``k`` hits in the shard, pruned by its ``floor`` score."""
    if not (len(shard) and len(batch)):
        return _HITS_SCHEMA.empty_table()
    lengths = [
        table[WEIGHTS].combine_chunks().value_lengths() for table in (shard, batch)
    ]
    width = np.concatenate(lengths).max()
    doc_ids = shard[VEC_ID].to_numpy()
    weights = _to_weight_matrix(shard[WEIGHTS], width)
    index = BlockIndex(doc_ids, weights, block_size)
    max_abs_weights = np.abs(weights.astype(float)).max(axis=0)
    hits = []
    for start in range(0, len(batch), _QUERIES_PER_CHUNK):
        chunk = batch.slice(start, _QUERIES_PER_CHUNK)
        queries = _to_weight_matrix(chunk[WEIGHTS], width)
        safe = np.abs(queries.astype(float)) @ max_abs_weights < _SAFE_MAGNITUDE
        for query_id, query in zip(
            chunk[VEC_ID].to_numpy()[~safe], queries[~safe], strict=True
        ):
            mask = (doc_ids != query_id) | (not exclude_own_id)
            hits.append(
                _top_k_without_overflow(
                    query_id, query, doc_ids[mask], weights[mask], k
                )
            )
        chunk, queries = chunk.filter(safe), queries[safe]
        query_ids = chunk[VEC_ID].to_numpy()
        floors = chunk["floor"].fill_null(_NO_SCORE).to_numpy()
        excluded_ids = query_ids if exclude_own_id else None
        ids, scores = index.search(queries, k, excluded_ids, floors, max_blocks)
        valid = np.nonzero((scores != _NO_SCORE) & (scores >= floors[:, None]))
        hits.append(
            pa.table(
                [query_ids[valid[0]], ids[valid], scores[valid]], schema=_HITS_SCHEMA
            )
        )
    return pa.concat_tables(hits)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def top_k_search(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    block_size: int = 16,
    shard_rows: int = 16_384,
    batch_queries: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and integer ``weights``, as produced by ``quantize``. Ties are
    broken by smallest id, and a query with fewer than ``k`` candidates returns them all. Rows with
    a null id or any null weight are dropped. Duplicate ids keep only their smallest vector. Shorter
    vectors are zero-padded. An output score that does not fit in 64 bits raises an error.

    Each task searches one shard of up to about ``shard_rows`` documents for about ``batch_queries``
    queries. Each shard is replicated per batch and each batch per shard, so equal sizes minimise
    shuffle volume.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = documents.sparkSession
    ship_package(spark)
    documents, queries = _prepare_vectors(
        documents, "search-documents"
    ), _prepare_vectors(queries, "search-queries")
    n_batches = required_partitions(queries.count(), batch_queries)
    min_shards = required_partitions(spark.sparkContext.defaultParallelism, n_batches)
    n_shards = max(required_partitions(documents.count(), shard_rows), min_shards)
    search = partial(
        _search_shard, k=k, exclude_own_id=exclude_own_id, block_size=block_size
    )

    def group_by_task(df: DataFrame, shard: Column, batch: Column) -> GroupedData:
        assigned = df.withColumn("shard", shard).withColumn("batch", batch)
        return assigned.repartition(task_count(spark), "shard", "batch").groupBy(
            "shard", "batch"
        )

    def find_top_k(query_df: DataFrame, max_blocks: int | None) -> DataFrame:
        def search_cogroup(shard: pa.Table, batch: pa.Table) -> pa.Table:
            return search(shard, batch, max_blocks=max_blocks)

        block_id = expr(f"{VEC_ID} div {block_size}")
        hits = (
            group_by_task(
                documents, hash_bucket(n_shards, block_id), _explode_range(n_batches)
            )
            .cogroup(
                group_by_task(
                    query_df, _explode_range(n_shards), hash_bucket(n_batches, VEC_ID)
                )
            )
            .applyInArrow(search_cogroup, from_arrow_schema(_HITS_SCHEMA))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), VEC_ID)
        )
        ranked = hits.select("query_id", rank.alias("rank"), VEC_ID, "score")
        return ranked.where(col("rank") <= k)

    initial_queries = queries.withColumn("floor", lit(None).cast("long"))
    kth_hits = find_top_k(
        initial_queries, max_blocks=required_partitions(k + 1, block_size)
    ).where(col("rank") == k)
    floors = store(
        kth_hits.select("query_id", "score").toDF(VEC_ID, "floor"), "search-floors"
    )
    results = find_top_k(queries.join(floors, VEC_ID, "left"), max_blocks=None)
    return results.withColumn(
        "score", coalesce("score", raise_error(_OVERFLOW_MESSAGE))
    )
