"""SimHash fingerprints (Charikar, 2002): each bit is set by majority vote over a text's feature hashes.

Votes accumulate in 8-bit counters, so each counter supports a total weight of at most 255.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from spendlake.llm.arrays import counts_to_offsets, mix, offsets_to_row_indices, ranges

MAX_VOTES = 255
PART_FEATURES = 16
MAX_WEIGHT = MAX_VOTES // PART_FEATURES
CACHE_FEATURES = 1920


def expand_hashes(hashes: np.ndarray, n_lanes: int) -> np.ndarray:
    """Expand each hash into a row of ``n_lanes`` uncorrelated hashes."""
    lanes = np.outer(mix(np.arange(1, n_lanes + 1, dtype=np.uint64)) | 1, mix(hashes))
    lanes ^= lanes >> 32
    return lanes.T


def row_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_lanes: int
) -> np.ndarray:
    """Compute a fingerprint of ``n_lanes * 64`` bits for each row of features.

    Rows must be non-empty, and feature weights must not exceed ``MAX_WEIGHT``.
    """
    chunk_offsets = counts_to_offsets(-(-np.diff(offsets) // PART_FEATURES))
    rows = offsets_to_row_indices(chunk_offsets)
    chunk_indices = ranges(
        np.zeros(len(chunk_offsets) - 1, np.int64), np.diff(chunk_offsets)
    )
    positions = (
        offsets[rows]
        + chunk_indices * PART_FEATURES
        + np.arange(PART_FEATURES)[:, None]
    )
    votes = weights.astype(np.uint8).take(positions, mode="clip") * (
        positions < offsets[rows + 1]
    )
    weight_masks = [
        -(votes >> bit & 1).astype(np.uint64)
        for bit in range(int(votes.max(initial=1)).bit_length())
    ]
    counts = np.hstack(
        [
            _count_votes(lane.take(positions, mode="clip"), weight_masks)
            for lane in expand_hashes(hashes, n_lanes).T
        ]
    )

    total_votes = np.add.reduceat(votes.sum(axis=0), chunk_offsets[:-1])
    counts = counts.astype(np.min_scalar_type(total_votes.max(initial=0)))
    stride = 1
    # Tree reduction: sum each row's chunks pairwise until its first chunk holds the total.
    while len(right_chunks := np.flatnonzero(chunk_indices % (2 * stride) == stride)):
        counts[right_chunks - stride] += counts[right_chunks]
        stride *= 2
    is_set = (
        counts[chunk_offsets[:-1]] > (total_votes // 2).astype(counts.dtype)[:, None]
    )
    return np.packbits(is_set).view(np.uint64).reshape(-1, n_lanes)


def window_fingerprints(
    hashes: np.ndarray, window_sizes: Sequence[int]
) -> list[np.ndarray]:
    """For each window size, compute the 64-bit fingerprint of every sliding window of unit-weight features."""
    fingerprints = [
        np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in window_sizes
    ]
    prefix_sums = np.zeros(
        (min(CACHE_FEATURES, len(hashes) + 1) + max(window_sizes, default=0), 8),
        np.uint64,
    )
    for start in range(0, len(hashes), CACHE_FEATURES):
        votes = (
            np.unpackbits(hashes[start : start + len(prefix_sums) - 1].view(np.uint8))
            .view(np.uint64)
            .reshape(-1, 8)
        )
        # The prefix sum counters overflow, but their differences over a window are still exact.
        np.cumsum(votes, axis=0, out=prefix_sums[1 : len(votes) + 1])
        for size, output in zip(window_sizes, fingerprints):
            output = output[start : start + CACHE_FEATURES]
            counts = prefix_sums[size : size + len(output)] - prefix_sums[: len(output)]
            output[:] = np.packbits(counts.view(np.uint8) > size // 2).view(np.uint64)
    return fingerprints


def _count_votes(features: np.ndarray, weight_masks: list[np.ndarray]) -> np.ndarray:
    """For each column and each of the 64 bit positions, sum the weights of the features with that bit set.

    ``weight_masks[i]`` selects the features whose weight has bit ``i`` set. The sums are also bit-sliced, with one
    word per bit plane, so a single bitwise operation updates 64 counters and only the final sums are unpacked.
    """
    bit_planes = [features & mask for mask in weight_masks]
    while half := len(bit_planes[0]) // 2:
        bit_planes = _add_bit_sliced(
            [plane[:half] for plane in bit_planes],
            [plane[half:] for plane in bit_planes],
        )
    counts = np.unpackbits(bit_planes.pop().view(np.uint8))
    for plane in reversed(bit_planes):
        counts += counts
        counts += np.unpackbits(plane.view(np.uint8))
    return counts.reshape(-1, 64)


def _add_bit_sliced(
    left: list[np.ndarray], right: list[np.ndarray]
) -> list[np.ndarray]:
    """Add bit-sliced integers given as lists of bit planes, least significant first."""
    total = [left[0] ^ right[0]]
    carry = left[0] & right[0]
    for left_plane, right_plane in zip(left[1:], right[1:]):
        partial_sum = left_plane ^ right_plane
        total.append(partial_sum ^ carry)
        carry &= partial_sum
        carry |= np.bitwise_and(left_plane, right_plane, out=partial_sum)
    return [*total, carry]
