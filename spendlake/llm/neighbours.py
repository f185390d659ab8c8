"""Approximate maximum inner product search using cross-polytope LSH.

Each hash table rotates a unit vector with three rounds of random sign flips and the fast Hadamard transform, then
hashes it to the nearest signed axis (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015). A query
probes its nearest axes, and the candidates are reranked by exact score. The number of probes needed for the
target recall is estimated on a sample of the queries, using brute force as ground truth.

Buckets are hash-partitioned into cells of similar size, and a query is sent only to the cells it probes.
Each vector is shuffled once per table, regardless of the number of queries. For larger datasets, each table
concatenates more hashes to keep buckets small. Skewed cells are split into tiles, so they never need a size cap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    find_sorted,
    from_list_array,
    mix,
    offsets_to_row_indices,
    ranges,
    run_offsets,
    to_list_array,
)
from spendlake.llm.frames import (
    Columns,
    bounded_sample,
    map_batches,
    settled,
    repartition_for_compute,
)
from spendlake.operators.joins import lookup
from spendlake.operators.ranking import top_n_per_key
from spendlake.runtime import materialize, materialize_with_metric

MIN_AXES = 256
STEP_VALUES = 1 << 17
STEP_PROBES = 1 << 16
MAX_PENDING_PAIRS = 1 << 18
SCORE_TOLERANCE = 1e-12
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Cross-polytope hash functions, defined by random signs indexed by table, hash, rotation round and axis.

    Vertex ``2 * axis`` is the positive direction of an axis, and ``2 * axis + 1`` the negative. A bucket id is a
    single integer whose digits are the table index and one vertex for each of the table's hashes.
    """

    signs: np.ndarray
    dimensions: int

    @classmethod
    def draw(
        cls, dimensions: int, n_tables: int, seed: int, min_buckets: float = 1
    ) -> CrossPolytopeLSH:
        n_axes = max(1 << (dimensions - 1).bit_length(), MIN_AXES)
        shape = (
            n_tables,
            math.ceil(math.log(max(min_buckets, 2), 2 * n_axes)),
            3,
            n_axes,
        )
        return cls(
            np.random.default_rng(seed).choice(np.float32([-1, 1]), shape), dimensions
        )

    def closeness(
        self, vectors: np.ndarray, table: int, hash_idx: int = 0
    ) -> np.ndarray:
        """Return each vector's cosine similarity to every signed axis, for one hash of a table."""
        n_axes = self.signs.shape[-1]
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        rotated = np.zeros((n_axes, len(vectors)), np.float32)
        rotated[: self.dimensions] = scaled.T / np.linalg.norm(scaled, axis=1)
        for signs in self.signs[table, hash_idx]:
            rotated = hadamard_transform(rotated * (signs[:, None] / math.sqrt(n_axes)))
        return np.stack([rotated, -rotated], axis=1).reshape(2 * n_axes, -1).T

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the top ``count`` buckets per vector and table by summed vertex similarity, own bucket first."""
        tables = []
        for table, hashes in enumerate(self.signs):
            buckets = np.full((len(vectors), 1), table)
            bucket_scores = np.zeros((len(vectors), 1), np.float32)
            for hash_idx in range(len(hashes)):
                similarities = self.closeness(vectors, table, hash_idx)
                vertices, vertex_scores = _top_k_per_row(similarities, count)
                # The pair of the i-th best bucket so far and the j-th best vertex is dominated by i * j - 1 other pairs.
                widths = np.minimum(
                    count // np.arange(1, buckets.shape[1] + 1), vertices.shape[1]
                )
                bucket_idx = np.repeat(np.arange(len(widths)), widths)
                vertex_idx = ranges(np.zeros_like(widths), widths)
                top_idx, bucket_scores = _top_k_per_row(
                    bucket_scores[:, bucket_idx] + vertex_scores[:, vertex_idx], count
                )
                buckets = np.take_along_axis(
                    buckets[:, bucket_idx] * similarities.shape[1]
                    + vertices[:, vertex_idx],
                    top_idx,
                    1,
                )
            tables.append(buckets)
        return np.stack(tables, axis=1)

    def matrix(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        values, offsets = from_list_array(embeddings)
        matrix = np.zeros((len(offsets) - 1, self.dimensions))
        matrix[np.arange(self.dimensions) < np.diff(offsets)[:, None]] = values
        return matrix


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the unnormalised Walsh-Hadamard transform of each column. The length must be a power of two."""
    half = len(columns) // 2
    buffer = np.empty_like(columns)
    columns = columns.copy()
    for _ in range(half.bit_length()):
        np.add(columns[:half], columns[half:], out=buffer[0::2])
        np.subtract(columns[:half], columns[half:], out=buffer[1::2])
        columns, buffer = buffer, columns
    return columns


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    n_tables: int = 6,
    sample_queries: int = 200,
    bucket_rows: int = 1 << 12,
    cell_rows: int = 1 << 14,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` vectors per query: ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id, and ties go to the smaller
    id. Rows with a null id are excluded, as are vectors that are null, zero or contain a null or non-finite
    component. Shorter vectors are zero-padded; for duplicate ids, the greatest vector is used.
    Other columns are ignored, and the result is empty if either input is empty.

    ``recall`` is met on a sample of at most ``sample_queries`` queries, and approximately on the rest. A query whose
    probes return fewer than ``k`` vectors falls back to brute force.
    """

    def build() -> DataFrame:
        shape_metric = F.array(
            F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
        )
        # Ties go to the smaller id, so only the first k + 1 duplicates of a vector can be in any query's top k.
        candidates = top_n_per_key(
            _prepare_vectors(vectors), ["embedding"], ["vec_id"], k + 1
        ).drop("position")
        candidates, (n_vectors, vector_dim) = materialize_with_metric(
            candidates, "vectors", shape_metric
        )
        valid_queries, (n_queries, query_dim) = materialize_with_metric(
            _prepare_vectors(queries), "queries", shape_metric
        )
        lsh = CrossPolytopeLSH.draw(
            max(vector_dim, query_dim), n_tables, seed, n_vectors / bucket_rows
        )
        sample = bounded_sample(
            valid_queries, "vec_id", n_queries, sample_queries
        ).toArrow()
        n_probes = _estimate_probe_count(candidates, sample, lsh, k, recall)
        n_cells = n_tables * n_vectors // cell_rows + 1

        indexed = replicate_to_cells(candidates, lsh, 1, n_cells)
        skewed_counts = (
            indexed.groupBy("cell").count().filter(F.col("count") > 2 * cell_rows)
        )
        skewed_cells = materialize(
            skewed_counts.select(
                "cell", F.ceil(F.col("count") / cell_rows).alias("n_tiles")
            ),
            "crowded",
        )
        neighbours = materialize(
            _search_cells(
                indexed,
                replicate_to_cells(valid_queries, lsh, n_probes, n_cells),
                skewed_cells,
                lsh,
                k,
            ),
            "found",
        )
        complete_ids = neighbours.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id")
        )
        incomplete, n_incomplete = materialize_with_metric(
            valid_queries.join(complete_ids, "vec_id", "left_anti"),
            "starved",
            F.count("*"),
        )
        if not n_incomplete:
            return neighbours
        fallback_queries = incomplete.withColumn(
            "cell", F.explode(F.sequence(F.lit(0), F.lit(n_cells - 1)))
        )
        neighbours = neighbours.join(
            complete_ids.toDF("query_id"), "query_id", "left_semi"
        )
        return neighbours.union(
            _search_cells(indexed, fallback_queries, skewed_cells, lsh, k)
        )

    return settled(vectors.sparkSession, build)


def replicate_to_cells(
    vectors: DataFrame, lsh: CrossPolytopeLSH, n_probes: int, n_cells: int
) -> DataFrame:
    """Replicate each vector to every ``cell`` containing any of its nearest buckets, listed in ``buckets``."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_batches(batches, _rows_per_step(lsh, n_probes)):
            buckets = lsh.probes(lsh.matrix(batch["embedding"]), n_probes).reshape(
                len(batch), -1
            )
            row_cell_keys = np.arange(len(batch))[:, None] * n_cells + (
                mix(buckets.view(np.uint64)) % n_cells
            ).view(np.int64)
            order = np.argsort(row_cell_keys, axis=None)
            offsets = run_offsets(row_cell_keys.take(order))
            row_idx, cells = np.divmod(row_cell_keys.take(order[offsets[:-1]]), n_cells)
            yield *batch.take(row_idx).columns, cells, to_list_array(
                buckets.take(order), offsets
            )

    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    return map_batches(
        vectors,
        replicate,
        f"vec_id long, embedding {embedding_type}, cell long, buckets array<long>",
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_float32 = df.schema["embedding"].dataType.simpleString() == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    return df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(embedding).alias("embedding")
    )


def _estimate_probe_count(
    vectors: DataFrame, sample: pa.Table, lsh: CrossPolytopeLSH, k: int, recall: float
) -> int:
    """Return the minimum number of probes per table that achieves ``recall`` on the sampled queries."""
    if not len(sample):
        return 1
    query_ids = sample["vec_id"].to_numpy()
    queries = lsh.matrix(sample["embedding"])

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_batches(batches, 8 * MAX_PENDING_PAIRS // len(queries) + 1):
            batch = batch.sort_by("vec_id")
            ids = batch["vec_id"].to_numpy()
            scores = queries @ lsh.matrix(batch["embedding"]).T
            vector_idx = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            query_idx = np.repeat(np.arange(len(queries)), vector_idx.shape[1])
            vector_idx = vector_idx.ravel()
            yield query_ids[query_idx], ids[vector_idx], scores[
                query_idx, vector_idx
            ], query_idx, batch["embedding"].take(vector_idx)

    pairs = map_batches(
        vectors,
        brute_force,
        f"{_NEIGHBOURS_SCHEMA}, asking int, embedding array<double>",
    )
    ground_truth = _select_top_k(
        pairs.filter(F.col("query_id") != F.col("vec_id")), k
    ).toArrow()
    if not len(ground_truth):
        return 1
    true_buckets = lsh.probes(lsh.matrix(ground_truth["embedding"]), 1)
    query_idx = ground_truth["asking"].to_numpy()
    probe_depths = np.full(len(ground_truth), np.inf)
    n_probes = 16
    while np.isinf(
        required_probes := np.quantile(probe_depths, recall, method="higher")
    ):
        n_probes *= 4
        for start in range(0, len(queries), step := _rows_per_step(lsh, n_probes)):
            for i, probed_buckets in enumerate(
                lsh.probes(queries[start : start + step], n_probes), start
            ):
                is_hit = (probed_buckets == true_buckets[query_idx == i]).any(axis=1)
                probe_depths[query_idx == i] = np.where(
                    is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, np.inf
                )
    return int(required_probes)


def _search_cells(
    cell_vectors: DataFrame,
    cell_queries: DataFrame,
    skewed_cells: DataFrame,
    lsh: CrossPolytopeLSH,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` across its cells. A task buffers one tile of vectors and streams its queries."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_tile, vector_batches = None, []
        for batch in batches:
            sort_keys = batch["run"].to_numpy()
            offsets = run_offsets(sort_keys).tolist()
            for start, end in zip(offsets, offsets[1:]):
                tile, is_query = divmod(sort_keys[start], 2)
                if tile != current_tile:
                    current_tile, vector_batches = tile, []
                if not is_query:
                    vector_batches.append(batch[start:end])
                elif vector_batches:
                    yield _search_tile(
                        batch[start:end], pa.Table.from_batches(vector_batches), lsh, k
                    )

    n_tiles = F.coalesce("n_tiles", F.lit(1))
    tiles = F.pmod(F.xxhash64("vec_id"), n_tiles), F.explode(
        F.sequence(F.lit(0), n_tiles - 1)
    )
    vectors, queries = (
        lookup(df, skewed_cells, ["cell"])
        .withColumn("tile", tile)
        .withColumn("is_query", F.lit(is_query))
        for is_query, (df, tile) in enumerate(zip((cell_vectors, cell_queries), tiles))
    )
    sort_key = (F.shiftleft("cell", 32) + 2 * F.col("tile") + F.col("is_query")).alias(
        "run"
    )
    partitioned = repartition_for_compute(
        vectors.unionByName(queries, allowMissingColumns=True), "cell", "tile"
    )
    ordered = partitioned.select(
        "vec_id", "embedding", "buckets", sort_key
    ).sortWithinPartitions("run")
    return (
        _select_top_k(map_batches(ordered, search_partition, _NEIGHBOURS_SCHEMA), k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )


def _search_tile(
    query_batch: pa.RecordBatch, tile: pa.Table, lsh: CrossPolytopeLSH, k: int
) -> Columns:
    """Return each query's top ``k`` within its ``buckets`` of one tile, or the whole tile if ``buckets`` is null."""
    tile = tile.sort_by("vec_id")
    query_ids = query_batch["vec_id"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    queries = lsh.matrix(query_batch["embedding"])
    vectors = lsh.matrix(tile["embedding"])
    top_k = _TopKBuffer(queries, vectors, k + 1)
    top_k.offer(np.flatnonzero(query_batch["buckets"].is_null()), np.arange(len(ids)))
    (tile_buckets, vector_groups), (probed_buckets, query_groups) = (
        _group_rows_by_bucket(tile["buckets"]),
        _group_rows_by_bucket(query_batch["buckets"].fill_null([])),
    )
    for bucket_idx, query_group in zip(
        find_sorted(tile_buckets, probed_buckets), query_groups
    ):
        if bucket_idx >= 0:
            top_k.offer(query_group, vector_groups[bucket_idx])

    query_idx, vector_idx = top_k.prune()
    query_idx, vector_idx = (
        indices[query_ids[query_idx] != ids[vector_idx]]
        for indices in (query_idx, vector_idx)
    )
    scores = np.zeros(len(query_idx))
    for axis in range(lsh.dimensions):
        scores += queries[query_idx, axis] * vectors[vector_idx, axis]
    order = np.lexsort((vector_idx, -scores, query_idx))
    order = order[_positions_within_runs(query_idx[order]) < k]
    return query_ids[query_idx[order]], ids[vector_idx[order]], scores[order]


class _TopKBuffer:
    """Track the top ``count`` vectors seen so far for each query, plus any within rounding error of the cutoff."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, count: int):
        self.queries = queries
        self.vectors = vectors
        self.count = count
        self.floors = np.full(len(queries), -np.inf)
        self._margins = (
            SCORE_TOLERANCE * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        )
        self._pairs = [np.zeros(0, np.int64)]
        self._scores = [np.zeros(0)]
        self._n_pending = 0

    def offer(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> None:
        step = MAX_PENDING_PAIRS // len(vector_idx) + 1
        for start in range(0, len(query_idx), step):
            chunk = query_idx[start : start + step]
            scores = self.queries[chunk] @ self.vectors[vector_idx].T
            rows, columns = np.nonzero(scores >= self.floors[chunk, None])
            self._pairs.append(chunk[rows] * len(self.vectors) + vector_idx[columns])
            self._scores.append(scores[rows, columns])
            self._n_pending += len(rows)
            if self._n_pending > MAX_PENDING_PAIRS:
                self.prune()

    def prune(self) -> tuple[np.ndarray, np.ndarray]:
        pairs, unique_idx = np.unique(np.concatenate(self._pairs), return_index=True)
        query_idx = pairs // len(self.vectors)
        scores = np.concatenate(self._scores)[unique_idx]
        cutoff_idx = np.lexsort((-scores, query_idx))[
            _positions_within_runs(query_idx) == self.count - 1
        ]
        self.floors[query_idx[cutoff_idx]] = (
            scores[cutoff_idx] - self._margins[query_idx[cutoff_idx]]
        )
        keep_mask = scores >= self.floors[query_idx]
        self._pairs, self._scores, self._n_pending = (
            [pairs[keep_mask]],
            [scores[keep_mask]],
            0,
        )
        return np.divmod(pairs[keep_mask], len(self.vectors))


def _positions_within_runs(groups: np.ndarray) -> np.ndarray:
    """Return each element's index within its run of equal values."""
    counts = np.diff(run_offsets(groups))
    return ranges(np.zeros_like(counts), counts)


def _split_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + n_rows]
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` ranks per query. Duplicates share a rank, since several tables may return the same pair."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k)


def _group_rows_by_bucket(
    bucket_lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct bucket ids in ascending order, and the row indices for each bucket."""
    buckets, offsets = from_list_array(bucket_lists)
    order = np.argsort(buckets, kind="stable")
    run_starts = run_offsets(buckets[order])[:-1]
    return buckets[order[run_starts]], np.split(
        offsets_to_row_indices(offsets)[order], run_starts[1:]
    )


def _top_k_per_row(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of the ``count`` largest entries per row, in descending order."""
    columns = (
        values.argmax(axis=1)[:, None]
        if count == 1
        else np.argsort(-values, axis=1, kind="stable")[:, :count]
    )
    return columns, np.take_along_axis(values, columns, 1)


def _rows_per_step(lsh: CrossPolytopeLSH, n_probes: int) -> int:
    return (
        min(
            STEP_VALUES // lsh.signs.shape[-1],
            STEP_PROBES // (n_probes * len(lsh.signs)),
        )
        + 1
    )
