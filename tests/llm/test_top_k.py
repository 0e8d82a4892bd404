"""Test the top-k threshold algorithm against brute-force scoring."""

import numpy as np
import pytest

from nearpass.llm.top_k import SortedLists, top_inner_products
from tests.tables import make_df, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in candidates
            if n != query_id
        ]
        clipped = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), n) for score, n in scores
        )
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(clipped[:k], start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize("seed", range(40))
def test_single_block_matches_brute_force_with_ties(seed):
    rng = np.random.default_rng(seed)
    num_vectors = rng.integers(1, 200)
    dim = rng.integers(1, 6)
    k = rng.integers(1, 8)
    value_bound = 2 + seed**2 % 17
    vectors = rng.integers(-value_bound, value_bound, (num_vectors, dim))
    query = rng.integers(-3, 4, (1, dim))
    _, ids, scores = SortedLists(np.arange(num_vectors), vectors).search(
        np.array([seed]), query, int(k)
    )
    expected = brute_force_top_k(
        [(seed, query[0].tolist())], list(enumerate(vectors.tolist())), k
    )
    assert sorted(zip(-scores, ids)) == [(-score, n) for *_, n, score in expected]


def test_upper_bound_terminates_search_early():
    rng = np.random.default_rng(1)
    index = SortedLists(
        np.arange(20_000), (100 * rng.standard_normal((20_000, 2))).astype(np.int64)
    )
    index.search(np.array([-1]), np.array([[3, -2]]), 5)
    assert index.scores_computed < 2000


def test_merged_block_results_match_brute_force(spark):
    rows = (
        list(enumerate(np.random.default_rng(2).integers(-4, 5, (300, 6)).tolist()))
        + [(7, [4] * 6)] * 150
    )
    queries = rows[:300:10]
    result_df = top_inner_products(
        make_df(spark, VECTORS_SCHEMA, queries),
        make_df(spark, VECTORS_SCHEMA, rows),
        5,
        64,
        8,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(queries, rows, 5)


def test_ragged_and_large_magnitude_vectors_are_scored_exactly(spark):
    rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 - 1]),
        (3, []),
        (4, [2**62, 0, 5]),
        (5, [-(2**62)]),
    ]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [*rows, (6, None), (7, [None]), (None, [1])]
    )
    assert collect_sorted_tuples(
        top_inner_products(vectors_df, vectors_df, 9)
    ) == brute_force_top_k(rows, rows, 9)
