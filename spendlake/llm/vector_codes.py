"""Compress vectors to a few bytes with product quantization, using exact integer arithmetic.

Each vector is split into subvectors (parts), and each is replaced by the index of its nearest centroid (entry) in a
codebook trained with k-means on all vectors. Subvectors are sorted along the Hilbert curve once and stored in flat
blocks, each with its bounding box and sum. Each iteration prunes centroids whose minimum distance to a block's box
exceeds another centroid's maximum distance. A block with one candidate left contributes its precomputed sum without
a scan; other blocks compare their points with their candidates. An iteration shuffles only the per-centroid sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    binary_to_matrix,
    from_binary_array,
    from_list_array,
    matrix_to_binary,
    run_offsets,
    to_binary_array,
    to_list_array,
)
from spendlake.llm.frames import Columns, Shipped, map_batches, unique_column_name
from spendlake.llm.hilbert import hilbert_keys
from spendlake.runtime import materialize, materialize_with_metric

MAX_ENTRIES = 256
GRID_CELLS = 256


@dataclass(frozen=True)
class Codebooks:
    """Trained codebooks. ``entries[part, index]`` is a centroid with integer components in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate vector from its code."""
        return self.entries[np.arange(len(code)), list(code)].ravel() / self.scale


def compress(
    vectors: DataFrame,
    n_parts: int = 4,
    n_entries: int = MAX_ENTRIES,
    iterations: int = 4,
    scale: int = 1024,
    block_points: int = 128,
) -> tuple[DataFrame, Codebooks]:
    """Replace each row's ``embedding`` with its ``code`` (one byte per subvector) and squared ``error`` in integer units.

    A component ``x`` is quantized to ``floor(scale * x)``. Codebooks are initialized from the ``n_entries`` vectors with
    the smallest ``vec_id``, or all vectors if there are fewer. Each iteration assigns subvectors to their nearest
    centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to the floor of its mean.
    A final assignment produces the codes.

    Rows whose vector is null or has a null or non-finite component are dropped. Vectors are zero-padded to a common
    length divisible by ``n_parts``. Duplicate rows all count; null ids sort last, and equal ids are ordered by vector.
    Other columns are preserved, except an existing ``code`` or ``error``. Empty input returns no codes and empty codebooks.
    Raises ``ValueError`` if components are so large that an error could exceed 63 bits.
    """
    if not 0 < n_entries <= MAX_ENTRIES:
        raise ValueError(f"a code byte tells apart 1 to {MAX_ENTRIES} entries")
    spark = vectors.sparkSession
    row_id_col = unique_column_name(vectors)
    embedding = F.col("embedding")
    valid_vectors = vectors.drop("code", "error").filter(
        F.forall(embedding, lambda value: F.abs(value) < math.inf)
    )
    aggregates = (
        F.max(F.size(embedding)),
        F.min(F.array_min(embedding)),
        F.max(F.array_max(embedding)),
    )
    stats = F.array(
        *[F.coalesce(value.cast("double"), F.lit(0.0)) for value in aggregates]
    )
    indexed_vectors = valid_vectors.withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    valid_vectors, (max_length, min_value, max_value) = materialize_with_metric(
        indexed_vectors, "vectors", stats
    )
    grid = _QuantizationGrid(
        n_parts,
        max(math.ceil(max_length / n_parts), 1),
        scale,
        min(min_value, 0),
        max(max_value, 0),
    )

    seeds = (
        valid_vectors.orderBy(F.asc_nulls_last("vec_id"), embedding)
        .limit(n_entries)
        .select(embedding)
        .toArrow()
    )
    centroids = grid.parts(seeds["embedding"]).transpose(1, 0, 2).copy()
    blocks = materialize(
        _build_blocks(
            valid_vectors.select(F.col(row_id_col).alias("row"), embedding),
            grid,
            block_points,
        ),
        "blocks",
    )
    for _ in range(iterations):
        centroids = _update_centroids(blocks, Shipped(spark, centroids))
    codes = _codes(blocks, Shipped(spark, centroids), n_parts).withColumnRenamed(
        "row", row_id_col
    )
    return valid_vectors.drop("embedding").join(codes, row_id_col).drop(
        row_id_col
    ), Codebooks(centroids, scale)


def find_candidate_entries(
    low: np.ndarray, high: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the indices of all centroids that could be nearest, including ties, to a point in the bounding box."""
    below, above = low - centroids, centroids - high
    nearest = np.maximum(np.maximum(below, above), 0)
    farthest = np.minimum(below, above)
    return np.flatnonzero(_squared_norms(nearest) <= _squared_norms(farthest).min())


@dataclass(frozen=True)
class _QuantizationGrid:
    """Quantizes vectors with components between ``least`` and ``most`` into integer subvectors of length ``width``."""

    n_parts: int
    width: int
    scale: int
    least: float
    most: float

    def __post_init__(self) -> None:
        if ((self.most - self.least) * self.scale + 1) * math.sqrt(
            self.n_parts * self.width
        ) >= 1 << 31:
            raise ValueError(
                f"components from {self.least} to {self.most} need a scale below {self.scale}"
            )

    def parts(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the quantized subvectors with shape ``(n_vectors, n_parts, width)``."""
        values, offsets = from_list_array(embeddings)
        padded = np.zeros((len(embeddings), self.n_parts * self.width), np.int64)
        padded[np.arange(padded.shape[1]) < np.diff(offsets)[:, None]] = np.floor(
            values.astype(float) * self.scale
        )
        return padded.reshape(-1, self.n_parts, self.width)

    def keys(self, points: np.ndarray) -> np.ndarray:
        low = math.floor(self.least * self.scale)
        high = math.floor(self.most * self.scale)
        return hilbert_keys((points - low) * GRID_CELLS // (high - low + 1))


def _build_blocks(
    vectors: DataFrame, grid: _QuantizationGrid, block_points: int
) -> DataFrame:
    """Group subvectors into blocks in Hilbert order. The row id is the last sort key, to avoid skew from duplicate vectors."""

    def split_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for part, points in enumerate(
                grid.parts(batch["embedding"]).transpose(1, 0, 2)
            ):
                blobs = matrix_to_binary(grid.keys(points)), matrix_to_binary(
                    points.astype(np.int32)
                )
                yield np.full(len(batch), part, np.int32), batch["row"], *blobs

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            runs, points = run_offsets(batch["part"].to_numpy()), binary_to_matrix(
                batch["point"], np.int32
            )
            block_starts = np.concatenate(
                [
                    np.arange(start, end, block_points)
                    for start, end in zip(runs[:-1], runs[1:])
                ]
            )
            offsets, reducers = np.append(block_starts, len(batch)), (
                np.minimum,
                np.maximum,
                np.add,
            )
            summaries = np.hstack(
                [
                    reducer.reduceat(points, block_starts, dtype=np.int64)
                    for reducer in reducers
                ]
            )
            contents = to_binary_array(
                points.ravel(), offsets * grid.width
            ), to_binary_array(batch["row"].to_numpy(), offsets)
            yield batch["part"].take(block_starts), matrix_to_binary(
                summaries
            ), *contents

    sort_keys = ["part", "key", "row"]
    subvectors = map_batches(
        vectors, split_vectors, "part int, row long, key binary, point binary"
    )
    sorted_subvectors = (
        subvectors.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("key")
    )
    return map_batches(
        sorted_subvectors,
        pack_blocks,
        "part int, summary binary, points binary, rows binary",
    )


def _iter_block_candidates(
    batch: pa.RecordBatch, centroids: np.ndarray
) -> Iterator[tuple]:
    """Yield each block's part index, points, sum and candidate centroid indices."""
    width = centroids.shape[2]
    values, offsets = from_binary_array(batch["points"], np.int32)
    summaries = binary_to_matrix(batch["summary"], np.int64).reshape(-1, 3, width)
    for part, (low, high, block_sum), points in zip(
        batch["part"].tolist(), summaries, np.split(values, offsets[1:-1])
    ):
        yield part, points.reshape(-1, width), block_sum, find_candidate_entries(
            low, high, centroids[part]
        )


def _find_nearest_entries(
    points: np.ndarray, centroids: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return each point's nearest candidate index. A point's squared norm is constant across candidates, so it is omitted."""
    candidate_centroids = centroids[candidates]
    return candidates[
        (
            _squared_norms(candidate_centroids) - 2 * (points @ candidate_centroids.T)
        ).argmin(axis=1)
    ]


def _update_centroids(
    blocks: DataFrame, broadcast_centroids: Shipped[np.ndarray]
) -> np.ndarray:
    """Run one k-means iteration. Only codebook-sized aggregates are collected to the driver."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        centroids = broadcast_centroids.value
        sums = np.zeros_like(centroids)
        counts = np.zeros(centroids.shape[:2], np.int64)
        for batch in batches:
            for part, points, block_sum, candidates in _iter_block_candidates(
                batch, centroids
            ):
                if len(candidates) == 1:
                    sums[part, candidates] += block_sum
                    counts[part, candidates] += len(points)
                else:
                    assignments = _find_nearest_entries(
                        points, centroids[part], candidates
                    )
                    np.add.at(sums[part], assignments, points.astype(np.int64))
                    np.add.at(counts[part], assignments, 1)
        nonempty = np.nonzero(counts)
        cluster_stats = np.column_stack([counts[nonempty], sums[nonempty]])
        yield *nonempty, to_list_array(
            cluster_stats.ravel(),
            np.arange(len(cluster_stats) + 1) * cluster_stats.shape[1],
        )

    partial_sums = map_batches(
        blocks.drop("rows"),
        compute_partial_sums,
        "part long, number long, tallies array<long>",
    )
    totals = (
        partial_sums.select("part", "number", F.posexplode("tallies"))
        .groupBy("part", "number", "pos")
        .sum("col")
    )
    *indices, values = (column.to_numpy() for column in totals.toArrow().columns)
    centroids = broadcast_centroids.value
    cluster_stats = np.zeros(np.add(centroids.shape, (0, 0, 1)), np.int64)
    cluster_stats[tuple(indices)] = values
    counts, sums = np.split(cluster_stats, [1], axis=2)
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def _codes(
    blocks: DataFrame, broadcast_centroids: Shipped[np.ndarray], n_parts: int
) -> DataFrame:
    """Compute the ``code`` and squared quantization ``error`` of each ``row``."""

    def assign_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        centroids = broadcast_centroids.value
        for batch in batches:
            block_results: list[Sequence[np.ndarray]] = []
            for part, points, _, candidates in _iter_block_candidates(batch, centroids):
                assignments = _find_nearest_entries(points, centroids[part], candidates)
                block_results.append(
                    [
                        np.full(len(points), part),
                        assignments,
                        _squared_norms(points - centroids[part, assignments]),
                    ]
                )
            yield from_binary_array(batch["rows"], np.int64)[0], *np.concatenate(
                block_results, axis=1
            )

    centroid_indices = [
        F.max(F.when(F.col("part") == part, F.col("number"))) for part in range(n_parts)
    ]
    code = F.unhex(
        F.concat(*[F.lpad(F.hex(index), 2, "0") for index in centroid_indices])
    )
    assigned = map_batches(
        blocks, assign_centroids, "row long, part long, number long, error long"
    )
    return assigned.groupBy("row").agg(
        code.alias("code"), F.sum("error").alias("error")
    )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
