"""Tests for approximate nearest neighbour search against brute force."""

import math
from functools import reduce

import numpy as np
import pytest

from spendlake.llm import queries
from spendlake.llm.neighbours import (
    CrossPolytopeLSH,
    hadamard_transform,
    find_nearest_neighbours,
)
from spendlake.metrics.event_log import logging_events, read_tasks
from tests.llm.corpus import read_table_rows
from tests.support import assert_rows, make_df, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string, cell string"


def compute_recall(rows: list[tuple], vectors: dict[int, list[float]], k: int) -> float:
    """Check neighbour ranks and scores for every twentieth vector, and return the mean recall@k."""
    recalls = []
    for query_id in [vec_id for vec_id in vectors if vec_id % 20 == 0]:
        scores = {
            vec_id: float(np.dot(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        neighbours = [row[1:] for row in rows if row[0] == query_id]
        assert [rank for rank, _, _ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert all(
            score == pytest.approx(scores[vec_id], rel=1e-12)
            for _, vec_id, score in neighbours
        )
        exact_top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        recalls.append(
            len({vec_id for _, vec_id, _ in neighbours} & set(exact_top_k)) / k
        )
    return float(np.mean(recalls))


def test_fast_transform_matches_hadamard_matrix():
    assert np.array_equal(
        hadamard_transform(np.eye(16)),
        reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4),
    )


def test_pseudo_rotations_preserve_angles():
    vectors = np.random.default_rng(0).normal(size=(10, 50))
    rotated = CrossPolytopeLSH.draw(50, 1, seed=0).closeness(vectors, 0)[:, ::2]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.allclose(rotated @ rotated.T, unit_vectors @ unit_vectors.T, atol=1e-5)


def test_recall_on_sample_data(spark, sample_dir):
    vectors = dict(read_table_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    assert (
        compute_recall(
            collect_rows(queries.nearest_embeddings(spark, sample_dir)), vectors, 20
        )
        >= 0.9
    )


def test_concatenated_hash_probes_are_sorted_by_total_closeness():
    vectors = np.random.default_rng(2).normal(size=(3, 20))
    lsh = CrossPolytopeLSH.draw(20, 1, 0, min_buckets=513)
    sums = (
        lsh.closeness(vectors, 0, 0)[:, :, None] + lsh.closeness(vectors, 0, 1)[:, None]
    ).reshape(3, -1)
    assert np.array_equal(
        np.take_along_axis(sums, lsh.probes(vectors, 700)[:, 0], 1),
        -np.sort(-sums)[:, :700],
    )


def test_shuffle_bytes_per_vector_are_stable_as_vectors_and_queries_grow(
    spark, tmp_path
):
    bytes_per_vector = []
    for n_rows in (4000, 16_000):
        rng = np.random.default_rng(3)
        log_dir = tmp_path / str(n_rows)
        matrix = rng.normal(size=(n_rows // 40, 16)).repeat(40, axis=0) + rng.normal(
            0, 0.2, (n_rows, 16)
        )
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        vectors = make_df(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
        log_dir.mkdir()
        with logging_events(spark, str(log_dir)):
            neighbours_df = find_nearest_neighbours(
                vectors, vectors.filter("vec_id % 20 = 0"), cell_rows=200
            )
        exact_top_k = np.argsort(-matrix[::20] @ matrix.T)[:, :21]
        assert (
            sum(
                vec_id in exact_top_k[query_id // 20]
                for query_id, _, vec_id, _ in collect_rows(neighbours_df)
            )
            >= 0.9 * n_rows
        )
        bytes_per_vector.append(
            read_tasks(spark, str(log_dir)).groupBy().sum("shuffle_bytes").first()[0]
            / n_rows
        )
    assert bytes_per_vector[1] < 1.15 * bytes_per_vector[0]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("bucket_rows", [1000, 2])
def test_recall_with_varying_norms_skewed_vectors_and_unsampled_queries(
    spark, bucket_rows
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    matrix[::3], matrix[1::3] = matrix[0], matrix[1] + matrix[1::3] / 100
    vectors = make_df(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    neighbours_df = find_nearest_neighbours(
        vectors,
        vectors.filter("vec_id % 20 = 0"),
        sample_queries=60,
        bucket_rows=bucket_rows,
        cell_rows=300,
    )
    assert (
        compute_recall(collect_rows(neighbours_df), dict(enumerate(matrix)), 20) >= 0.9
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = make_df(
        spark, VECTORS_SCHEMA, rows + list(enumerate(invalid_embeddings, 10))
    )
    neighbours_df = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_rows(neighbours_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])
    assert_rows(find_nearest_neighbours(vectors.limit(0), vectors), [])
    assert_rows(find_nearest_neighbours(vectors, vectors.limit(0)), [])
