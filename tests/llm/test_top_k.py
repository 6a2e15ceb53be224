from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cohortwatch.llm.queries import nearest_embeddings
from cohortwatch.llm.top_k import BlockIndex, quantize, top_k_search
from cohortwatch.operators.small_tables import local_table
from tests.llm.corpora import assert_rows_equal, read_rows


def top_k_by_brute_force(vectors, query_ids, k, exclude_own_id):
    for query_id in query_ids:
        candidates = [
            (
                -sum(a * b for a, b in zip(vectors[query_id], vector, strict=False)),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id or not exclude_own_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_nearest_embeddings_match_brute_force(spark, corpus):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in read_rows(corpus, "embeddings", "vec_id", "embedding")
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    expected = top_k_by_brute_force(
        vectors, [v for v in vectors if v % 50 == 0], 5, True
    )
    assert_rows_equal(nearest_embeddings(spark, corpus), expected)


def test_tie_breaking_is_exact_across_shards_and_batches(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-1, 2, (150, 4)).tolist())
    )
    df = local_table(spark, vectors.items(), "vec_id long, weights array<long>")
    actual = top_k_search(
        df, df.filter("vec_id < 20"), 7, block_size=4, shard_rows=40, batch_queries=8
    )
    assert_rows_equal(actual, top_k_by_brute_force(vectors, range(20), 7, False))


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = local_table(spark, [(1, [2]), (2, [-3])], "vec_id long, weights array<long>")
    assert_rows_equal(
        top_k_search(df, df, 5, exclude_own_id=True), [(1, 1, 2, -6), (2, 1, 1, -6)]
    )


def test_score_bounds_prune_most_blocks_when_clustered_by_topic():
    rng = np.random.default_rng(2)
    weights = np.zeros((4000, 100), np.int64)
    weights[np.arange(4000), np.arange(4000) // 40] = rng.integers(1, 100, 4000)
    index = BlockIndex(np.arange(4000), weights, block_size=16)
    _, scores = index.search(weights[::400], k=5)
    np.testing.assert_array_equal(scores, -np.sort(-weights[::400] @ weights.T)[:, :5])
    assert index.blocks_scored <= 10 * 4


def test_threshold_from_other_shards_prunes_low_scoring_shard():
    weights = np.random.default_rng(3).integers(0, 10, (1600, 8))
    baseline, with_threshold = (
        BlockIndex(np.arange(1600), weights, block_size=16) for _ in range(2)
    )
    query = np.ones((1, 8), np.int64)
    baseline.search(query, k=5)
    with_threshold.search(query, k=5, floors=np.array([100]))
    assert (baseline.blocks_scored, with_threshold.blocks_scored) == (100, 0)


def test_prunes_blocks_that_can_only_tie_with_larger_ids():
    index = BlockIndex(
        np.arange(1600)[::-1], np.zeros((1600, 2), np.int64), block_size=16
    )
    ids, _ = index.search(np.ones((1, 2), np.int64), k=5)
    assert ids.tolist() == [[0, 1, 2, 3, 4]] and index.blocks_scored == 1


def test_handles_more_queries_than_task_batch_size(spark):
    vectors = dict(
        enumerate(np.random.default_rng(4).integers(-9, 10, (600, 3)).tolist())
    )
    df = local_table(spark, vectors.items(), "vec_id long, weights array<long>")
    actual = top_k_search(df, df, 3, exclude_own_id=True)
    assert_rows_equal(actual, top_k_by_brute_force(vectors, vectors, 3, True))


def test_large_magnitude_vectors_are_scored_exactly_as_queries_and_candidates(spark):
    embeddings = [
        [2e7, 0.0],
        [-2e7, 1.0],
        [0.5, 1e14],
        [-0.001, 0.5],
        [0.25, -1.0],
        [1.0, 1.0],
    ]
    df = local_table(spark, enumerate(embeddings), "vec_id long, x array<double>")
    df = df.withColumn("weights", quantize(col("x"), 256))
    vectors = {
        n: [math.floor(256 * x) for x in vector] for n, vector in enumerate(embeddings)
    }
    actual = top_k_search(df, df, 2, exclude_own_id=True)
    assert_rows_equal(actual, top_k_by_brute_force(vectors, vectors, 2, True))


@pytest.mark.parametrize("sign", [1, -1])
def test_raises_when_result_score_overflows_int64(spark, sign):
    rows = [(1, [2**40]), (2, [sign * 2**40])]
    df = local_table(spark, rows, "vec_id long, weights array<long>")
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        top_k_search(df, df, 1, exclude_own_id=True).collect()


def test_raises_when_quantized_weight_overflows_int64(spark):
    def quantize_vector(vector):
        return spark.range(1).select(quantize(lit(vector), 256)).first()[0]

    assert (
        quantize_vector([-0.001, 0.5]) == [-1, 128]
        and quantize_vector([1e30, math.nan]) is None
    )
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        quantize_vector([1e30])
