"""A signature tree for finding candidate pairs of token sets that may meet a Jaccard similarity threshold.

Each node stores the bitwise OR of the token bitmaps in its subtree and the range of their set sizes. A dual-tree
traversal visits node pairs from the root and prunes a pair as soon as the upper bound on its overlap falls
below the minimum overlap required by the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from spendlake.llm.arrays import offsets_to_row_indices

BITS_PER_TOKEN = 8
WORDS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class Level:
    """The nodes at one tree level. ``hidden`` is the maximum number of tokens a descendant set lost to collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> Level:
        left_children = np.arange(0, len(self.bitmaps), 2)
        right_children = np.minimum(left_children + 1, len(self.bitmaps) - 1)
        return Level(
            self.bitmaps[left_children] | self.bitmaps[right_children],
            np.minimum.reduceat(self.smallest, left_children),
            np.maximum.reduceat(self.largest, left_children),
            np.maximum.reduceat(self.hidden, left_children),
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        shared_bits = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = shared_bits + np.minimum(self.hidden[left], self.hidden[right])
        max_overlap = np.minimum(
            max_overlap, np.minimum(self.largest[left], self.largest[right])
        )
        left_min = self.smallest[left]
        right_min = self.smallest[right]
        return 100 * max_overlap >= threshold_pct * np.maximum(
            left_min + right_min - max_overlap, np.maximum(left_min, right_min)
        )


class SignatureTree:
    """A binary tree over non-empty sorted sets of token hashes. Sets with the same first token are adjacent."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        sizes = np.diff(offsets)
        self.order = np.lexsort((sizes, tokens[offsets[1:] - 1], tokens[offsets[:-1]]))
        n_bits = 64 * -(-BITS_PER_TOKEN * len(tokens) // (64 * len(sizes)))
        bits = np.zeros((len(sizes), n_bits), bool)
        bits[offsets_to_row_indices(offsets), tokens % n_bits] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)[self.order]
        sizes = sizes[self.order]
        self.levels = [
            Level(
                bitmaps,
                sizes,
                sizes,
                sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64),
            )
        ]
        while len(self.levels[-1].bitmaps) > 1:
            self.levels.append(self.levels[-1].parents())

    def candidates(
        self, threshold_pct: int, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the pairs of set indices that remain after pruning.

        The caller may merge ``labels`` during iteration. Node pairs whose sets all share a label are skipped.
        """
        batch_size = max(WORDS_PER_CHUNK // self.levels[0].bitmaps.shape[1], 1)
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            height, left, right = stack.pop()
            leaf_labels = labels[self.order]
            starts = np.arange(0, len(labels), 1 << height)
            min_label = np.minimum.reduceat(leaf_labels, starts)
            max_label = np.maximum.reduceat(leaf_labels, starts)
            unmerged = np.flatnonzero(
                (min_label[left] != max_label[right])
                | (max_label[left] != min_label[right])
            )
            unpruned = unmerged[
                self.levels[height].may_link(
                    left[unmerged], right[unmerged], threshold_pct
                )
            ]
            if height == 0:
                yield from zip(
                    self.order[left[unpruned]].tolist(),
                    self.order[right[unpruned]].tolist(),
                )
                continue
            left, right = (2 * left[unpruned, None] + [0, 0, 1, 1]).ravel(), (
                2 * right[unpruned, None] + [0, 1, 0, 1]
            ).ravel()
            is_valid = (left + (height == 1) <= right) & (
                right < len(self.levels[height - 1].bitmaps)
            )
            left, right = left[is_valid], right[is_valid]
            stack += [
                (height - 1, left[i : i + batch_size], right[i : i + batch_size])
                for i in range(0, len(left), batch_size)
            ]
