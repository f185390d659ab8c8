"""Levenshtein distance between two lines."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate, count

import numpy as np

SHORT_LENGTH = 32
ANCHOR_WORDS = 2
LONG_LENGTH = 1024
LIMIT_CHECK_INTERVAL = 16
BANDED_LENGTH = 4096
BANDED_PAIRS = 64
COUNTER_BITS = BANDED_LENGTH.bit_length()

DistanceQuery = tuple[str, str, int]
"""Two strings and the maximum edit distance allowed between them."""


def within_distance(left: str, right: str, limit: int) -> bool:
    """Return whether at most ``limit`` insertions, deletions and substitutions turn one string into the other."""
    if abs(len(left) - len(right)) > limit:
        return False
    segments = _find_differing_segments(left, right)
    if sum(max(map(len, segment)) for segment in segments) <= limit:
        return True
    if len(left) > LONG_LENGTH:
        if sum(edit_distance(*segment, limit) for segment in segments) <= limit:
            return True
        left, right = _strip_common_affixes(left, right)
    return edit_distance(left, right, limit) <= limit


def batch_within_distance(queries: Sequence[DistanceQuery]) -> np.ndarray:
    """Evaluate ``within_distance`` for many pairs, batching those that the cheap upper bound does not resolve."""
    results = np.zeros(len(queries), bool)
    pending = []
    for index, (left, right, limit) in enumerate(queries):
        if (
            max(len(left), len(right)) > BANDED_LENGTH
            or abs(len(left) - len(right)) > limit
        ):
            results[index] = within_distance(left, right, limit)
        elif distance_upper_bound(left, right) <= limit:
            results[index] = True
        else:
            pending.append((index, (*sorted([left, right], key=len), limit)))
    pending.sort(key=lambda entry: -len(entry[1][0]))
    for start in range(0, len(pending), BANDED_PAIRS):
        indices, batch = zip(*pending[start : start + BANDED_PAIRS])
        results[list(indices)] = _banded_within_distance(batch)
    return results


def edit_distance(left: str, right: str, limit: int | None = None) -> int:
    """Compute the exact edit distance with Myers' bit-vector algorithm (1999) on arbitrary-precision integers.

    If the distance exceeds ``limit``, the result is only guaranteed to exceed it too: rows are added only once they
    are within ``limit`` of the diagonal, and the loop exits early when the diagonal of the final cell exceeds it.
    """
    limit = len(left) + len(right) if limit is None else limit
    char_masks: dict[str, int] = {}
    vert_pos = 0
    vert_neg = 0
    column_mask = 0
    distance = len(left)
    for start in range(0, len(right), LIMIT_CHECK_INTERVAL):
        end = min(start + LIMIT_CHECK_INTERVAL, len(right))
        prev_mask = column_mask
        bit = prev_mask + 1
        for character in left[prev_mask.bit_length() : end + limit]:
            char_masks[character] = char_masks.get(character, 0) | bit
            bit <<= 1
        column_mask = bit - 1
        vert_pos |= column_mask ^ prev_mask
        for character in right[start:end]:
            matches = char_masks.get(character, 0)
            diag_zero = (
                ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
            )
            horiz_pos = (vert_neg | column_mask ^ (diag_zero | vert_pos)) << 1 | 1
            vert_pos = (
                (vert_pos & diag_zero) << 1 | column_mask ^ (diag_zero | horiz_pos)
            ) & column_mask
            vert_neg = horiz_pos & diag_zero & column_mask
        if (row := len(left) - len(right) + end) >= 0:
            prefix_mask = (1 << row) - 1
            distance = (
                end
                + ((vert_pos | ~column_mask) & prefix_mask).bit_count()
                - (vert_neg & prefix_mask).bit_count()
            )
            if distance > limit:
                break
    return distance


def batch_short_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact distances for a batch of pairs. Each string is a zero-padded row of ``SHORT_LENGTH`` codes."""
    column_mask = np.packbits(left != 0, bitorder="little").view("<u4")
    vert_pos = column_mask.copy()
    vert_neg = np.zeros_like(column_mask)
    for characters in right.T[right.any(axis=0)]:
        matches = np.packbits(left == characters[:, None], bitorder="little").view(
            "<u4"
        )
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        active = characters != 0
        vert_pos = np.where(
            active,
            ((vert_pos & diag_zero) << 1 | ~(diag_zero | horiz_pos)) & column_mask,
            vert_pos,
        )
        vert_neg = np.where(active, horiz_pos & diag_zero & column_mask, vert_neg)
    return (
        np.count_nonzero(right, axis=1)
        + np.bitwise_count(vert_pos)
        - np.bitwise_count(vert_neg)
    )


def _banded_within_distance(queries: Sequence[DistanceQuery]) -> list[bool]:
    """Check each pair with Hyyrö's banded bit-vector algorithm (2003), packing all bands into one integer.

    An alignment within the limit stays on ``limit + 1`` diagonals, one bit each. A guard bit after each band stops
    carry propagation. Each pair must list its shorter string first, and pairs must be sorted by its length, descending.
    """
    target_diags = [
        (limit + len(longer) - len(shorter)) // 2 for shorter, longer, limit in queries
    ]
    widths = [
        max(limit + 1, target_diag + COUNTER_BITS) // 8 * 8 + 8
        for (*_, limit), target_diag in zip(queries, target_diags)
    ]
    bands = list(zip(queries, target_diags, widths, accumulate(widths, initial=0)))
    match_table = np.zeros((len(queries[0][0]), sum(widths) // 8), np.uint8)
    band_mask = vert_neg = target_mask = zero_cost_steps = n_processed = 0
    for (shorter, longer, _), target_diag, width, offset in bands:
        padding = target_diag - len(longer) + len(shorter)
        padded = np.full(padding + len(longer) + width, -1, np.int32)
        padded[padding : padding + len(longer)] = _code_points(longer)
        is_match = (
            np.ndarray((len(shorter), width), np.int32, padded, strides=(4, 4))
            == _code_points(shorter)[:, None]
        )
        match_table[: len(shorter), offset // 8 : (offset + width) // 8] = np.packbits(
            is_match, axis=1, bitorder="little"
        )
        band_mask |= (1 << width - 1) - 1 << offset
        vert_neg |= (1 << padding) - 1 << offset
        target_mask |= 1 << offset + target_diag

    vert_pos, results = band_mask ^ vert_neg, []
    for (shorter, longer, limit), target_diag, width, offset in reversed(bands):
        for column in match_table[n_processed : len(shorter), : (offset + width) // 8]:
            matches = int.from_bytes(column.tobytes(), "little")
            diag_zero = (
                ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
            ) & band_mask
            horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
            shifted_diag = diag_zero >> 1 & band_mask
            vert_pos, vert_neg = (
                vert_pos & diag_zero | band_mask ^ (shifted_diag | horiz_pos),
                shifted_diag & horiz_pos,
            )
            zero_cost_steps += diag_zero & target_mask
        results.append(len(longer) - (zero_cost_steps >> offset + target_diag) <= limit)
        n_processed = len(shorter)
        band_mask, vert_pos, vert_neg, zero_cost_steps = (
            bits & (1 << offset) - 1
            for bits in (band_mask, vert_pos, vert_neg, zero_cost_steps)
        )
    return results[::-1]


def _code_points(line: str) -> np.ndarray:
    return np.frombuffer(line.encode("utf-32-le"), np.int32)


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Remove the common prefix and suffix from both strings."""
    for _ in range(2):
        prefix_len = bisect_left(
            range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
        )
        left, right = left[prefix_len:][::-1], right[prefix_len:][::-1]
    return left, right


def distance_upper_bound(left: str, right: str) -> int:
    """Compute an upper bound on the edit distance in linear time by aligning on shared words."""
    return sum(
        max(map(len, segment)) for segment in _find_differing_segments(left, right)
    )


def _find_differing_segments(left: str, right: str) -> list[tuple[str, str]]:
    """Return the segments where two strings differ, each ending at the nearest run of shared words."""
    left_words, right_words = (
        line.split(" ") + [None] * ANCHOR_WORDS for line in (left, right)
    )
    left_pos, right_pos, segments = 0, 0, []
    while True:
        while left_words[left_pos] == right_words[right_pos]:
            if left_words[left_pos] is None:
                return segments
            left_pos, right_pos = left_pos + 1, right_pos + 1
        left_offsets, right_offsets = {}, {}
        for step in count():
            left_ngram = tuple(
                left_words[left_pos + step : left_pos + step + ANCHOR_WORDS]
            )
            right_ngram = tuple(
                right_words[right_pos + step : right_pos + step + ANCHOR_WORDS]
            )
            left_offsets.setdefault(left_ngram, left_pos + step)
            right_offsets.setdefault(right_ngram, right_pos + step)
            if left_ngram in right_offsets or right_ngram in left_offsets:
                break
        anchor = left_ngram if left_ngram in right_offsets else right_ngram
        skipped = (
            left_words[left_pos : left_offsets[anchor]],
            right_words[right_pos : right_offsets[anchor]],
        )
        segments.append(tuple(" ".join([*words, ""]) for words in skipped))
        left_pos = left_offsets[anchor]
        right_pos = right_offsets[anchor]
