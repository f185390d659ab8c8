"""Tests for product quantisation against brute-force k-means over every subvector and centroid."""

import hashlib
import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from spendlake.llm import queries
from spendlake.llm.hilbert import hilbert_keys
from spendlake.llm.vector_codes import compress, find_candidate_entries
from tests.llm.corpus import read_table_rows
from tests.support import assert_rows, make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>, code int, error string, row int, part int, _found int"


def reference_codes(
    vectors, n_subvectors: int, n_centroids: int
) -> tuple[list[bytes], list[int], np.ndarray]:
    """Return the expected codes, quantisation errors and codebooks. The vectors must be sorted by ID."""
    codes, errors, codebooks = [], 0, []
    for points in np.split(
        np.floor(1024 * np.array(vectors, float)).astype(int), n_subvectors, axis=1
    ):
        centroids = points[:n_centroids].copy()
        for remaining_iterations in range(4, -1, -1):
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for cluster_id in set(nearest) if remaining_iterations else ():
                centroids[cluster_id] = (
                    points[nearest == cluster_id].sum(axis=0)
                    // (nearest == cluster_id).sum()
                )
        codes = [*codes, nearest.tolist()]
        errors = errors + distances.min(axis=1)
        codebooks = [*codebooks, centroids]
    return list(map(bytes, zip(*codes))), errors.tolist(), np.stack(codebooks)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 8), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_candidate_set_is_small_and_includes_all_nearest_centroids():
    rng, sizes = np.random.default_rng(0), []
    for low in rng.integers(-20, 20, (200, 2)):
        centroids = rng.integers(-20, 20, (64, 2))
        box_points = low + np.array(list(product(range(3), repeat=2)))
        distances = np.square(box_points[:, None] - centroids).sum(axis=2)
        candidates = find_candidate_entries(low, low + 2, centroids)
        assert set(
            np.nonzero(distances == distances.min(axis=1, keepdims=True))[1]
        ) <= set(candidates)
        sizes.append(len(candidates))
    assert min(sizes) == 1 and np.mean(sizes) < 8


def test_sample_matches_brute_force_k_means(spark, sample_dir):
    ids, vectors, labels = zip(
        *sorted(
            read_table_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
        )
    )
    codes, errors, codebooks = reference_codes(vectors, 4, 256)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    expected = [
        (vec_id, code.hex(), error, error_by_label[vec_label], digest)
        for vec_id, code, error, vec_label in zip(ids, codes, errors, labels)
    ]
    assert_rows(queries.compressed_embeddings(spark, sample_dir), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_tight_clusters_ties_and_skew(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.integers(-3, 3, (3000, 4)) * 40 + rng.integers(-2, 3, (3000, 4))
    ) / 1024
    matrix[::3] = matrix[3]
    codes, errors, expected_codebooks = reference_codes(matrix, 2, 30)
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist()))
    ).repartition(3)
    compressed_df, codebooks = compress(
        vectors_df, n_parts=2, n_entries=30, block_points=16
    )
    assert_rows(
        compressed_df.select("vec_id", "code", "error"), zip(range(3000), codes, errors)
    )
    assert np.array_equal(codebooks.entries, expected_codebooks)
    assert np.square(1024 * (codebooks.decode(codes[7]) - matrix[7])).sum() == errors[7]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0.5, -0.0001, 2.0]),
        (1, [0.5, -0.0001, 2.0]),
        (2, []),
        (2, [7.0]),
        (None, [-9.0, 1.0, 1.0]),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan] * 9, [-math.inf]]
    codes, errors, expected_codebooks = reference_codes(
        [vector + [0] * (4 - len(vector)) for _, vector in valid_rows], 2, 3
    )
    compressed_df, codebooks = compress(
        make_df(
            spark, VECTORS_SCHEMA, [*enumerate(invalid_vectors), *reversed(valid_rows)]
        ),
        2,
        3,
    )
    assert compressed_df.columns == ["vec_id", "row", "part", "_found", "code", "error"]
    assert_rows(
        compressed_df.select("vec_id", "code", "error"),
        zip([row[0] for row in valid_rows], codes, errors),
    )
    assert np.array_equal(codebooks.entries, expected_codebooks)


def test_no_vectors_yield_empty_codebooks_and_out_of_range_values_raise(spark):
    compressed_df, codebooks = compress(make_df(spark, VECTORS_SCHEMA, [(1, None)]))
    assert compressed_df.count() == codebooks.entries.size == 0
    with pytest.raises(ValueError, match="scale"):
        compress(make_df(spark, VECTORS_SCHEMA, [(1, [1e30])]))
