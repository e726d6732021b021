import math
import random
from collections import Counter

import numpy as np
import pytest

from feedsieve.llm.top_k import SortedLists, top_k_search
from feedsieve.operators.summary import create_small_dataframe
from tests.support import to_multiset

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(queries, candidates, k):
    hits = []
    for query_id, query in queries:
        scores = sorted(
            (
                -sum(
                    math.floor(1024 * x) * math.floor(1024 * y)
                    for x, y in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return Counter(hits)


@pytest.mark.parametrize("block_values", [300, 10**6])
@pytest.mark.parametrize("size", [0.002, 1, 1e5])
def test_search_matches_brute_force(spark, block_values, size):
    rng = random.Random(2)
    vectors = [
        [rng.gauss(0, size) for _ in range(rng.choice([5, 8, 8]))] for _ in range(400)
    ]
    vectors += [vectors[0]] * 200 + [[0.0] * 8, []] * 5
    rng.shuffle(vectors)
    rows = list(enumerate(vectors))
    queries_df, candidates_df = (
        create_small_dataframe(spark, data, VECTORS_SCHEMA)
        for data in (rows[::9], rows)
    )
    top_k_df = top_k_search(queries_df, candidates_df, 10, block_values=block_values)
    assert to_multiset(top_k_df) == brute_force(rows[::9], rows, 10)


def test_scan_stops_early_when_no_unseen_vector_can_reach_top_k():
    vectors = np.random.default_rng(0).integers(-5, 6, (3000, 4))
    vectors[[10, 20, 30]] = 1000
    sorted_lists = SortedLists(np.arange(3000), vectors)
    candidate_mask, depth = sorted_lists.contenders(
        np.array([-1]), np.array([[1, 2, 3, 4]]), 3
    )
    assert np.flatnonzero(candidate_mask[0]).tolist() == [10, 20, 30]
    assert 2 * depth < len(vectors)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1e30, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(invalid_vectors, 10)
    conflicting_columns = ", row string, column string, vector string, score string"
    vectors_df = create_small_dataframe(
        spark, [(*row, *"abcd") for row in rows], VECTORS_SCHEMA + conflicting_columns
    )
    half_score = 512 * 1024
    assert sorted(
        map(tuple, top_k_search(vectors_df.filter("vec_id <> 3"), vectors_df).collect())
    ) == [
        (1, 1, 2, half_score),
        (1, 2, 2, half_score),
        (1, 3, 3, -2 * half_score),
        (2, 1, 1, half_score),
        (2, 2, 3, -half_score),
    ]


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    single_row_df, empty_df = (
        create_small_dataframe(spark, rows, VECTORS_SCHEMA)
        for rows in ([(1, [1.0])], [])
    )
    for inputs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_search(*inputs).collect() == []
