"""Tests for SimHash fingerprints and the blocked Hamming join against brute-force references."""

from itertools import combinations

import numpy as np
import pytest

from spendlake.llm.arrays import counts_to_offsets
from spendlake.llm.hamming_join import BITS, BlockingScheme, find_hamming_edges
from spendlake.llm.simhash import (
    MAX_WEIGHT,
    row_fingerprints,
    expand_hashes,
    window_fingerprints,
)
from tests.llm.brute_force import connected_components
from tests.support import make_df, collect_rows


def majority(hashes: np.ndarray, weights: np.ndarray) -> int:
    pairs = list(zip(hashes.tolist(), weights.tolist()))
    return sum(
        1 << bit
        for bit in range(64)
        if sum(weight if hashed >> bit & 1 else -weight for hashed, weight in pairs) > 0
    )


def flip_random_bits(
    rng: np.random.Generator, fingerprint: np.ndarray, n_bits: int
) -> np.ndarray:
    return fingerprint ^ np.packbits(rng.permutation(BITS) < n_bits).view(np.uint64)


def is_candidate_pair(scheme: BlockingScheme, diff_bits: np.ndarray) -> bool:
    def block_matches(block: tuple) -> bool:
        return not diff_bits[block[0]] & block[1]

    return any(
        block_matches(lead) and any(map(block_matches, secondary))
        for lead, secondary in zip(scheme.leads, scheme.seconds)
    )


def test_row_fingerprints_match_weighted_bitwise_majority():
    rng = np.random.default_rng(0)
    offsets = counts_to_offsets(np.array([1, 2, 15, 16, 17, 700]))
    hashes = rng.integers(0, 1 << 64, offsets[-1], np.uint64)
    weights = rng.integers(1, MAX_WEIGHT + 1, offsets[-1])
    lanes = expand_hashes(hashes, 2).T
    row_slices = map(slice, offsets[:-1], offsets[1:])
    expected = [
        [majority(lane[row_slice], weights[row_slice]) for lane in lanes]
        for row_slice in row_slices
    ]
    assert row_fingerprints(hashes, weights, offsets, 2).tolist() == expected


def test_window_fingerprints_match_bitwise_majority():
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 4100, np.uint64)
    sizes = [1, 8, 255]
    for size, fingerprints in zip(sizes, window_fingerprints(hashes, sizes)):
        assert len(fingerprints) == len(hashes) - size + 1
        for start in (0, 1919, 1920, 3000, len(fingerprints) - 1):
            assert fingerprints[start] == majority(
                hashes[start : start + size], np.ones(size, int)
            )


@pytest.mark.parametrize("n_members", [0, 10**4, 10**7, 10**10])
def test_blocking_recall_holds_across_dataset_sizes(n_members):
    rng = np.random.default_rng(2)
    scheme = BlockingScheme.choose(n_members, 42, 0.95)
    origin = np.zeros(4, np.uint64)
    assert (
        np.mean(
            [
                is_candidate_pair(scheme, flip_random_bits(rng, origin, 42))
                for _ in range(400)
            ]
        )
        >= 0.9
    )
    assert all(
        is_candidate_pair(scheme, flip_random_bits(rng, origin, scheme.sure_radius))
        for _ in range(400)
    )


@pytest.mark.parametrize("task_members", [10_000, 100])
def test_join_connects_all_candidates_within_radius_and_none_beyond(
    spark, task_members
):
    rng = np.random.default_rng(3)
    scheme = BlockingScheme.choose(10**6, 42, 0.95)
    radius = 60
    bases = rng.integers(0, 1 << 64, (80, 4), np.uint64)
    fingerprints = [
        *bases,
        *(flip_random_bits(rng, base, n_bits) for n_bits, base in enumerate(bases)),
    ]
    fingerprints += [flip_random_bits(rng, bases[0], 12) for _ in range(150)]
    # Worst case for the recall guarantee: each flipped bit falls in a different lead block.
    worst_case_mask = np.zeros(4, np.uint64)
    for lane, mask in scheme.leads[: scheme.sure_radius]:
        worst_case_mask[lane] |= np.uint64(int(mask) & -int(mask))
    fingerprints += list(bases ^ worst_case_mask)
    rows = [
        (node, fingerprint.tobytes(), bytes(8))
        for node, fingerprint in enumerate(fingerprints)
    ]
    members_df = make_df(
        spark, "node long, fingerprint binary, payload binary", rows
    ).repartition(3)

    edges_df = find_hamming_edges(
        members_df,
        len(rows),
        scheme,
        radius,
        lambda left, _: np.ones(len(left), bool),
        task_members,
    )
    nodes = range(len(fingerprints))
    near_pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if np.bitwise_count(fingerprints[a] ^ fingerprints[b]).sum() <= radius
    ]
    components = connected_components(nodes, collect_rows(edges_df))
    exact_components = connected_components(nodes, near_pairs)
    assert all(
        components[a] == components[b]
        for a, b in near_pairs
        if is_candidate_pair(scheme, fingerprints[a] ^ fingerprints[b])
    )
    assert all(
        components[node] == components[node + len(fingerprints) - len(bases)]
        for node in range(len(bases))
    )
    assert all(
        exact_components[node] == exact_components[components[node]] for node in nodes
    )
