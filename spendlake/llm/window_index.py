"""Multi-index hashing for the SimHash fingerprints of sliding word windows.

Each fingerprint is split into four blocks. If two fingerprints are within a given Hamming radius, at least one of
their blocks differs by at most a quarter of that radius. Indexing each fingerprint under all block values within that
distance therefore finds every match (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from spendlake.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    ranges,
    slice_by_weight,
)
from spendlake.llm.simhash import MAX_VOTES, window_fingerprints

N_BLOCKS = 4
BLOCK_BITS = 16
WHOLE_WORDS = 5
STRIDE_WORDS = 1 << 16
MAX_PAIRS = 1 << 20


def window_size(n_words: int, fraction: float) -> int:
    """Choose a window size such that a quotation covering ``fraction`` of the passage contains a full window.

    Sizes are rounded down by up to a third to limit the number of distinct sizes. A very short passage is
    treated as a single window.
    """
    size = min(n_words, WHOLE_WORDS)
    while size < (next_size := size * 3 // 2) <= min(fraction * n_words, MAX_VOTES):
        size = next_size
    return size


def text_windows(
    words: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (window size, chunk start offset, window fingerprints) for each chunk of words and each window size."""
    for start in range(0, len(words), STRIDE_WORDS):
        for size, hashes in zip(
            sizes,
            window_fingerprints(words[start : start + STRIDE_WORDS + MAX_VOTES], sizes),
        ):
            yield size, start, hashes[:STRIDE_WORDS]


def block_keys(fingerprints: np.ndarray, radius: int = 0) -> np.ndarray:
    """Return one column of bucket keys per fingerprint.

    Each key is a block index followed by a value within ``radius // N_BLOCKS`` bits of that block's value.
    """
    bits = [1 << bit for bit in range(BLOCK_BITS)]
    masks = np.array(
        [
            sum(subset)
            for count in range(radius // N_BLOCKS + 1)
            for subset in combinations(bits, count)
        ]
    )
    blocks = fingerprints.view(np.uint16).reshape(-1, N_BLOCKS).T
    return np.concatenate(
        [
            block ^ (masks[:, None] | index << BLOCK_BITS)
            for index, block in enumerate(blocks)
        ]
    )


class HammingIndex:
    """Index for finding all fingerprints with the same window size as a query and within ``radius`` bits of it."""

    def __init__(self, sizes: np.ndarray, fingerprints: np.ndarray, radius: int):
        self.sizes = np.unique(sizes).tolist()
        self.radius = radius
        self._tables = {}
        for size in self.sizes:
            ids = np.flatnonzero(sizes == size)
            keys = block_keys(fingerprints[ids], radius).ravel()
            counts = np.bincount(keys, minlength=N_BLOCKS << BLOCK_BITS)
            entries = ids[np.argsort(keys) % len(ids)]
            self._tables[size] = (
                counts > 0,
                counts_to_offsets(counts).astype(np.int32),
                entries,
                fingerprints[entries],
            )

    def near(
        self, size: int, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching (query index, entry index) pairs. A pair may appear once per block."""
        occupied, offsets, entries, hashes = self._tables[size]
        for keys in block_keys(queries):
            hits = np.flatnonzero(occupied.take(keys))
            keys = keys.take(hits)
            starts = offsets.take(keys)
            counts = offsets[1:].take(keys) - starts
            for batch in (
                slice_by_weight(counts, MAX_PAIRS)
                if counts.sum() > MAX_PAIRS
                else [slice(None)]
            ):
                query_ids = np.repeat(hits[batch], counts[batch])
                slots = ranges(starts[batch], counts[batch])
                matches = np.flatnonzero(
                    np.bitwise_count(queries.take(query_ids) ^ hashes.take(slots))
                    <= self.radius
                )
                if len(matches):
                    yield query_ids[matches], entries[slots[matches]]

    def near_windows(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (text index, entry index) matches over all windows of the texts delimited by ``offsets``."""
        rows = offsets_to_row_indices(offsets)
        for size, start, queries in text_windows(words, self.sizes):
            for query_ids, entry_ids in self.near(size, queries):
                within_text = (
                    rows[start + query_ids] == rows[start + query_ids + size - 1]
                )
                yield rows[start + query_ids[within_text]], entry_ids[within_text]
