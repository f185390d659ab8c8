"""Cluster all lines whose edit similarity reaches a threshold, regardless of where the edits occur.

Lines are partitioned into tiles by length, and all tiles with compatible lengths are compared. Two lower bounds on
the distance, from shared trigrams and from the best alignment of each chunk, prune most pairs; the rest are verified
exactly. No step produces false negatives, but the cost is quadratic in the number of similar-length lines.
This join therefore serves as the baseline for the fingerprint join, which reuses only ``link_pairs``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    counts_to_offsets,
    mix,
    offsets_to_row_indices,
    ranges,
    run_offsets,
    slice_by_weight,
)
from spendlake.llm.clustering import components, union_pairs
from spendlake.llm.edit_distance import distance_upper_bound, batch_within_distance
from spendlake.llm.frames import repartition_for_compute
from spendlake.runtime import materialize

NGRAM_SIZE = 3
NGRAM_BITS = 20
MAX_COLUMNS = 1 << 13
BLOCK_LINES = 1024
CHUNK_SIZE = 64
N_SYMBOLS = 64
LANES = 1 << 13
MAX_BUFFERED_PAIRS = 1 << 18
LONG_LINE_LENGTH = 1 << 12
VERIFY_BATCH_CHARACTERS = 1 << 16
STEPS_PER_READING = 3


def find_similar_components(
    lines: DataFrame, percent: int, tile_characters: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` whose ``text`` (length ``size``) is ``percent`` similar to another."""
    lines = materialize(lines, "members")
    # Lines totaling n characters have fewer than sqrt(2 * n) distinct sizes, so a single-partition window is safe.
    size_stats = lines.groupBy("size").agg(
        F.sum(F.greatest("size", F.lit(CHUNK_SIZE))).alias("load")
    )
    size_stats = size_stats.withColumn(
        "before", F.sum("load").over(Window.orderBy("size")) - F.col("load")
    )
    tile = F.floor((F.col("before") + F.pmod("node", "load")) / tile_characters).alias(
        "tile"
    )
    tiled_lines = lines.join(F.broadcast(size_stats), "size").select(
        "node", "text", "size", tile
    )

    tiles = materialize(
        tiled_lines.groupBy("tile").agg(
            F.min("size").alias("least"), F.max("size").alias("most")
        ),
        "tiles",
    )
    is_compatible = (F.col("lower") <= F.col("upper")) & (
        100 * F.col("most") >= percent * F.col("least")
    )
    tile_pairs = tiles.selectExpr("tile AS lower", "most").join(
        tiles.selectExpr("tile AS upper", "least"), is_compatible
    )
    pair_key = ["lower", "upper"]
    exploded_pairs = tile_pairs.select(
        *pair_key, F.explode(F.array_distinct(F.array(*pair_key))).alias("tile")
    )
    grouped = repartition_for_compute(
        tiled_lines.join(exploded_pairs, "tile"), *pair_key
    ).groupBy(*pair_key)
    return components(
        grouped.applyInArrow(
            lambda group: _build_spanning_forest(group, percent), "a long, b long"
        )
    )


def judge_pairs(
    texts: list[str], pairs: np.ndarray, labels: np.ndarray, percent: int
) -> None:
    """Verify pairs in batches and union the labels of similar ones, skipping pairs that are already connected."""
    sizes = np.array([len(text) for text in texts])[pairs].max(axis=0)
    pairs_with_limits = np.vstack([pairs, sizes * (100 - percent) // 100])
    for batch in slice_by_weight(sizes, VERIFY_BATCH_CHARACTERS):
        unconnected = pairs_with_limits[:, batch][
            :, np.not_equal(*labels[pairs[:, batch]])
        ]
        is_similar = batch_within_distance(
            [
                (texts[left], texts[right], limit)
                for left, right, limit in unconnected.T.tolist()
            ]
        )
        union_pairs(labels, *unconnected[:2, is_similar])


def link_pairs(
    texts: list[str], pairs: np.ndarray, labels: np.ndarray, percent: int
) -> None:
    """Union the labels of similar line pairs, pruning most candidates with a vectorized lower bound."""
    lines = _SortedLines(texts, percent)
    pairs = np.where(lines.sizes[pairs[0]] >= lines.sizes[pairs[1]], pairs, pairs[::-1])
    # Sort by length, since every pair in a batch takes as many steps as the longest one.
    pairs = pairs[:, np.argsort(lines.sizes[pairs[0]], kind="stable")]
    for start in range(0, pairs.shape[1], LANES):
        lines.link(pairs[:, start : start + LANES], labels)


def _build_spanning_forest(group: pa.Table, percent: int) -> pa.Table:
    """Build a spanning forest of the similar pairs between two tiles, or within a single tile."""
    group = group.sort_by([("tile", "ascending"), ("size", "ascending")])
    tiles = group["tile"].to_numpy()
    nodes = group["node"].to_numpy()
    lines = _SortedLines(group["text"].to_pylist(), percent)
    labels = np.arange(len(group))
    for pairs in lines.candidates(
        np.searchsorted(tiles, tiles[0], "right"), np.searchsorted(tiles, tiles[-1])
    ):
        # Sample pairs with a stride so the first few batches connect a whole cluster of near-duplicates.
        while (pairs := pairs[:, labels[pairs[0]] != labels[pairs[1]]]).size:
            sample = slice(None, None, pairs.shape[1] // LANES + 1)
            lines.link(pairs[:, sample], labels)
            pairs = np.delete(pairs, sample, axis=1)
    is_non_root = nodes != nodes[labels]
    return pa.table({"a": nodes[is_non_root], "b": nodes[labels[is_non_root]]})


class _SortedLines:
    """Lines sorted by length. Pairs are (longer, shorter); the longer line's ``limits`` entry caps their distance."""

    def __init__(self, texts: list[str], percent: int):
        self.texts = texts
        self.percent = percent
        self.sizes = np.array([len(text) for text in texts])
        self.limits = self.sizes * (100 - percent) // 100
        codes = np.frombuffer(
            ("\n" * (NGRAM_SIZE - 1)).join(["", *texts, ""]).encode("utf-32-le"),
            np.uint32,
        )
        self.bounds = counts_to_offsets(self.sizes + NGRAM_SIZE - 1)
        self.starts = self.bounds[:-1] + NGRAM_SIZE - 1
        self.codes = codes

        # Characters mapped to the same symbol compare equal, which can only lower the distance.
        self.symbols = (np.cumsum(np.bincount(codes) > 0) % N_SYMBOLS).astype(np.uint8)[
            codes
        ]
        self.chunks = counts_to_offsets(-(-self.sizes // CHUNK_SIZE))
        positions = ranges(np.zeros_like(self.sizes), np.diff(self.chunks)) * CHUNK_SIZE
        line_ids = offsets_to_row_indices(self.chunks)
        chunk_starts = self.starts[line_ids] + positions
        remaining = self.sizes[line_ids] - positions
        self.masks = np.zeros((len(line_ids), N_SYMBOLS), np.uint64)
        padding = np.zeros(len(line_ids), np.uint64)
        for bit in range(CHUNK_SIZE):
            active = np.flatnonzero(remaining > bit)
            self.masks[active, self.symbols[chunk_starts[active] + bit]] |= np.uint64(
                1 << bit
            )
            padding[remaining <= bit] |= np.uint64(1 << bit)
        self.masks |= padding[:, None]

    @cached_property
    def ranks(self) -> np.ndarray:
        return _rank_ngrams(self.codes, self.bounds)

    def candidates(self, n_shorter: int, longer_start: int) -> Iterator[np.ndarray]:
        """Yield batches of pairs with enough shared n-grams: an edit changes at most ``NGRAM_SIZE`` in the longer line."""
        min_shared = np.diff(self.bounds) - NGRAM_SIZE * self.limits
        min_sizes = self.sizes - self.limits
        buffer = []
        for start in range(longer_start, len(self.sizes), BLOCK_LINES):
            end = min(start + BLOCK_LINES, len(self.sizes))
            count_ngrams = partial(
                self._gram_counts,
                width=min(8 * int(self.sizes[end - 1]) + 64, MAX_COLUMNS),
            )
            longer_counts = count_ngrams(start, end)
            shorter_end = min(end, n_shorter)
            for shorter_start in range(
                np.searchsorted(self.sizes, min_sizes[start]), shorter_end, BLOCK_LINES
            ):
                n_shared = (
                    longer_counts
                    @ np.minimum(
                        count_ngrams(
                            shorter_start, min(shorter_start + BLOCK_LINES, shorter_end)
                        ),
                        1,
                    ).T
                )
                selected = np.flatnonzero(
                    n_shared >= min_shared[start:end, None].astype(np.float32)
                )
                pairs = np.stack(np.divmod(selected, n_shared.shape[1])) + [
                    [start],
                    [shorter_start],
                ]
                buffer.append(
                    pairs[
                        :,
                        (pairs[1] < pairs[0])
                        & (self.sizes[pairs[1]] >= min_sizes[pairs[0]]),
                    ]
                )
                if sum(batch.shape[1] for batch in buffer) >= MAX_BUFFERED_PAIRS:
                    yield np.concatenate(buffer, axis=1)
                    buffer = []
        if buffer:
            yield np.concatenate(buffer, axis=1)

    def link(self, pairs: np.ndarray, labels: np.ndarray) -> None:
        """Union the labels of pairs that reach the similarity threshold."""
        for longer, shorter in pairs[
            :, self.sizes[pairs[0]] > LONG_LINE_LENGTH
        ].T.tolist():
            if labels[longer] != labels[shorter]:
                if (
                    distance_upper_bound(self.texts[longer], self.texts[shorter])
                    <= self.limits[longer]
                ):
                    union_pairs(labels, longer, shorter)
        pairs = pairs[:, labels[pairs[0]] != labels[pairs[1]]]
        magnitudes = np.log2(CHUNK_SIZE + self.limits[pairs[0]]).astype(int)
        for magnitude in np.unique(magnitudes):
            judge_pairs(
                self.texts,
                self._plausible(pairs[:, magnitudes == magnitude]),
                labels,
                self.percent,
            )

    def _gram_counts(self, start: int, end: int, width: int) -> np.ndarray:
        """Count n-grams per line. Frequent ones get their own columns; the rest collide, which can only add matches."""
        ranks = self.ranks[self.bounds[start] : self.bounds[end]]
        half_width = width // 2
        flat_indices = offsets_to_row_indices(
            self.bounds[start : end + 1]
        ) * width + np.minimum(ranks, half_width + ranks % half_width)
        counts = np.zeros((end - start) * width, np.float32)
        np.add.at(counts, flat_indices, np.float32(1))
        return counts.reshape(-1, width)

    def _plausible(self, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs that are within their limit when each chunk of the longer line is aligned independently."""
        longer, shorter = pairs
        limits = self.limits[longer]
        n_chunks = np.diff(self.chunks)[longer]
        # An alignment that lags by more than this cannot finish within the limit.
        max_lags = (limits + self.sizes[longer] - self.sizes[shorter]) // 2
        total_costs = np.zeros(len(longer))
        active = np.arange(len(longer))
        n_processed = 0
        while len(active):
            step = max(LANES // len(active), 1)
            counts = np.minimum(n_chunks[active] - n_processed, step)
            pair_ids = np.repeat(active, counts)
            chunk_indices = ranges(np.full(len(active), n_processed), counts)
            positions = self.starts[shorter[pair_ids]] + np.maximum(
                chunk_indices * CHUNK_SIZE - max_lags[pair_ids], 0
            )
            costs = self._chunk_costs(
                self.chunks[longer[pair_ids]] + chunk_indices,
                positions,
                CHUNK_SIZE + limits[active].max(),
            )
            total_costs += np.bincount(pair_ids, costs, len(total_costs))
            n_processed += step
            active = active[
                (total_costs[active] <= limits[active])
                & (n_chunks[active] > n_processed)
            ]
        return pairs[:, total_costs <= limits]

    def _chunk_costs(
        self, chunks: np.ndarray, positions: np.ndarray, width: int
    ) -> np.ndarray:
        """Lower-bound each chunk's distance to any substring of the ``width`` characters at its position (Myers, 1999).

        Each step changes the distance by at most one, so it is sampled periodically and reduced to cover skipped steps.
        """
        mask_offsets = chunks * N_SYMBOLS
        masks = self.masks.ravel()
        n_steps = width + -width % STEPS_PER_READING
        padded = np.append(self.symbols, np.zeros(n_steps, np.uint8))
        windows = sliding_window_view(padded, n_steps)[
            np.minimum(positions, len(self.symbols))
        ]
        vert_neg, diag_zero, horiz_pos = np.zeros((3, len(chunks)), np.uint64)
        vert_pos = ~vert_neg
        min_costs = np.full(len(chunks), CHUNK_SIZE, np.uint8)
        for step, symbols in enumerate(windows.T.copy(), 1):
            matches = masks.take(mask_offsets + symbols, mode="clip")
            np.bitwise_and(matches, vert_pos, out=diag_zero)
            diag_zero += vert_pos
            diag_zero ^= vert_pos
            diag_zero |= matches
            diag_zero |= vert_neg
            np.invert(np.bitwise_or(diag_zero, vert_pos, out=horiz_pos), out=horiz_pos)
            horiz_pos |= vert_neg
            horiz_pos += horiz_pos
            vert_pos &= diag_zero
            vert_pos += vert_pos
            np.bitwise_and(horiz_pos, diag_zero, out=vert_neg)
            diag_zero |= horiz_pos
            vert_pos |= np.invert(diag_zero, out=diag_zero)
            if step % STEPS_PER_READING == 0:
                np.minimum(
                    min_costs,
                    np.bitwise_count(vert_pos) - np.bitwise_count(vert_neg),
                    out=min_costs,
                )
        return np.maximum(min_costs.astype(np.int64) - STEPS_PER_READING // 2, 0)


def _rank_ngrams(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rank each line's n-grams by descending overall frequency. Each repeat within a line is a distinct n-gram."""
    ngrams = np.zeros(offsets[-1], np.uint64)
    for step in range(NGRAM_SIZE):
        ngrams = mix(ngrams + codes[step : step + len(ngrams)])
    ngrams = np.sort(
        offsets_to_row_indices(offsets).view(np.uint64) << 32 | ngrams >> 32
    )
    run_lengths = np.diff(run_offsets(ngrams))
    keys = (
        mix(
            ngrams << 32
            | ranges(np.zeros_like(run_lengths), run_lengths).view(np.uint64)
        )
        >> 64 - NGRAM_BITS
    ).view(np.int64)
    counts = np.bincount(keys)
    distinct_keys = np.flatnonzero(counts)
    ranks = np.zeros(len(counts), np.int32)
    ranks[distinct_keys[np.argsort(-counts[distinct_keys])]] = np.arange(
        len(distinct_keys)
    )
    return ranks[keys]
