"""Test nearest-neighbour search against a brute-force inner product search."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from showledger.llm import queries
from showledger.llm.dimension_scan import TopKCandidates, Vectors, prune_candidates
from showledger.llm.neighbours import (
    build_index,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from tests.llm.corpora import get_data_folder, read_test_table, with_conflicting_columns
from tests.support import assert_same_rows, make_df


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<float>")
    )


def brute_force_neighbours(rows, query_stride, k):
    ids = np.array([i for i, _ in rows])
    matrix = np.array([v for _, v in rows], np.float64)
    for query_id, query in zip(ids.tolist(), matrix):
        if query_id % query_stride == 0:
            scores = (matrix * query).sum(axis=1)
            order = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id]
            for rank, idx in enumerate(order[:k], 1):
                yield query_id, rank, int(ids[idx]), float(scores[idx])


def assert_close_to_brute_force(actual, rows, query_stride, k):
    expected = list(brute_force_neighbours(rows, query_stride, k))
    by_id = dict(rows)
    by_query = defaultdict(list)
    actual = sorted(actual.collect())
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(np.dot(by_id[query_id], by_id[vec_id]), abs=1e-12)
        by_query[query_id].append((-score, vec_id))
    assert all(
        neighbours == sorted(set(neighbours)) for neighbours in by_query.values()
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.93 * len(expected)


def test_recall_with_varied_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 40))[rng.integers(30, size=3000)] + rng.normal(
        size=(3000, 40)
    )
    matrix = (matrix * rng.lognormal(0, 0.5, (3000, 1))).astype(np.float32)
    matrix[::3] = 9 * matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    index = build_index(vectors_df, 40_000, shard_rows=400)
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    shard_sizes = [size for _, size in index.rows.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 500

    result_df = nearest_neighbours(index, queries_df, k=10, query_block_rows=200)
    assert_close_to_brute_force(result_df, rows, 7, 10)
    exact_df = exact_neighbours(index, queries_df, 10, sample_queries=1000)
    assert_same_rows(exact_df, brute_force_neighbours(rows, 7, 10))
    assert 0.93 <= recall(result_df, exact_df) <= 1


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [(0, [1.0, 0.0]), (5, [2.0, 1.0]), (3, [2.0, -1.0]), (4, [-1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    df = make_vectors_df(
        spark,
        [
            *valid_rows,
            valid_rows[1],
            (None, [5.0, 5.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert_same_rows(
        nearest_neighbours(build_index(df), df, 20),
        brute_force_neighbours(valid_rows, 1, 20),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert nearest_neighbours(build_index(vectors_df), vectors_df, 3).collect() == []


def test_prunes_distant_candidates_after_first_block():
    rng = np.random.default_rng(1)
    matrix, (rotation, _) = rng.normal(size=(1000, 128)), np.linalg.qr(
        rng.normal(size=(128, 128))
    )
    matrix[:20] = matrix[0] + 0.2 * matrix[20:40]
    table = pa.table({"vec_id": range(1000), "embedding": matrix.tolist()})
    top_k = TopKCandidates(Vectors.of(table[:1], rotation), 19)
    candidates = Vectors.of(table, rotation)
    top_k.compare_all(candidates)
    del candidates.blocks[1:]
    _, remaining = prune_candidates(top_k, np.array([0]), candidates, np.arange(1000))
    assert (
        remaining[:20].tolist() == list(range(20)) and len(remaining[20:]) < 0.01 * 980
    )


def test_query_on_stored_vectors(spark):
    result_df = queries.nearest_embeddings(spark, str(get_data_folder("sf0.1")))
    rows = read_test_table("embeddings", "vec_id", "embedding", scale="sf0.1")
    assert_close_to_brute_force(result_df, rows, 20, 20)
