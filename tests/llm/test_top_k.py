"""Tests comparing ball-tree top-k search with brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicprep.llm.ball_tree import NO_SCORE, search_top_k
from civicprep.llm.top_k import top_inner_products
from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize("largest", [1, 100, 2**29])
def test_shard_search_returns_top_scores_and_breaks_ties_by_index(largest):
    vectors = np.random.default_rng(0).integers(-largest, largest + 1, (1500, 6))
    self_indices = np.arange(0, 1500, 30)
    result = search_top_k(
        vectors,
        vectors[self_indices],
        7,
        np.full(len(self_indices), NO_SCORE),
        self_indices,
    )
    for query_index, self_index in enumerate(self_indices):
        ranked = sorted(
            (-score, i)
            for i, score in enumerate((vectors @ vectors[self_index]).tolist())
            if i != self_index
        )
        assert (
            list(
                zip(
                    (-result.scores[query_index]).tolist(),
                    result.places[query_index].tolist(),
                )
            )
            == ranked[:7]
        )


def test_bounds_prune_most_pairs_and_score_threshold_prunes_more():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-200, 200, (32, 16)).repeat(128, axis=0) + rng.integers(
        -5, 5, (4096, 16)
    )
    queries = vectors[::100]
    no_exclusions = np.full(41, -1)
    baseline = search_top_k(vectors, queries, 5, np.full(41, NO_SCORE), no_exclusions)
    with_threshold = search_top_k(
        vectors, queries, 5, baseline.scores[:, -1], no_exclusions
    )
    assert with_threshold.scored < baseline.scored < 0.5 * len(vectors) * len(queries)
    assert (with_threshold.places == baseline.places).all()


def test_sharded_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    valid_rows = [
        (3 * i - 60, vector.tolist())
        for i, vector in enumerate(rng.integers(-3, 4, (300, 4)) / 300)
    ]
    valid_rows += [
        valid_rows[0],
        (1000, [0.0] * 4),
        (1010, [0.5]),
        (1020, []),
        *((2000 + i, [0.01] * 4) for i in range(100)),
    ]
    invalid_rows = [
        (None, [1.0] * 4),
        (3000, None),
        *((3010, [1.0, value]) for value in (None, math.nan, -math.inf, 1e30)),
    ]
    quantized = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in valid_rows
    ]
    expected = []
    for i, (query_id, query) in enumerate(quantized):
        scores = [
            (-sum(map(math.prod, zip(query, candidate))), vec_id)
            for vec_id, candidate in quantized[:i] + quantized[i + 1 :]
        ]
        top_scores = sorted(scores)[:5] if query_id % 10 == 0 else []
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_scores, 1)
        ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, SCHEMA)
    )
    assert_rows_equal(
        top_inner_products(
            vectors_df, F.col("vec_id") % 10 == 0, 5, shard_rows=30, block_queries=16
        ),
        expected,
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = spark.createDataFrame([(0, [1.0]), (1, [-0.001]), (2, [0.5])], SCHEMA)
    assert_rows_equal(
        top_inner_products(vectors_df, F.col("vec_id") == 0, 5),
        [(0, 1, 2, 256 * 128), (0, 2, 1, -256)],
    )
