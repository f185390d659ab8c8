"""Tests for batched edit distance checks against the full dynamic programming table. All strings are synthetic."""

from random import Random

import pytest

from spendlake.llm.edit_distance import BANDED_LENGTH, batch_within_distance
from tests.llm import brute_force


@pytest.mark.parametrize("alphabet", ["ab", "abcdefg  ", "é漢😀\0 "])
def test_batch_within_distance_is_exact_at_threshold(alphabet):
    rng, cases, expected = Random(alphabet), [], []
    for _ in range(150):
        left = right = "".join(rng.choices(alphabet, k=rng.randint(0, 120)))
        for _ in range(rng.randint(0, 12)):
            position = rng.randint(0, len(right))
            inserted = rng.choices(alphabet, k=rng.randint(0, 9))
            right = (
                right[:position]
                + "".join(inserted)
                + right[position + rng.randint(0, 9) :]
            )
        distance = brute_force.edit_distance(left, right)
        for limit in {0, distance // 2, max(distance - 1, 0), distance, distance + 1}:
            cases.append((left, right, limit))
            expected.append(distance <= limit)
    assert batch_within_distance(cases).tolist() == expected


@pytest.mark.parametrize("length", [BANDED_LENGTH - 9, BANDED_LENGTH])
def test_finds_alignments_on_either_band_boundary(length):
    shared = "".join(Random(0).choices("abcdefgh", k=length))
    pair = "x" * 9 + shared, shared + "y" * 9
    cases = [(*strings, limit) for strings in (pair, pair[::-1]) for limit in (17, 18)]
    assert batch_within_distance(cases).tolist() == [False, True, False, True]


def test_handles_empty_batch():
    assert batch_within_distance([]).tolist() == []
