"""A Hamming-distance self-join of 256-bit fingerprints on bit blocks, returning a spanning forest instead of pairs.

Two members are a candidate pair if they match on a primary block and on one of its secondary blocks. The shuffle
key is the primary block, and each task iterates over the secondary blocks, so a few replicas of a fingerprint replace
hundreds of hash tables. By the pigeonhole principle, every pair that differs in fewer bits than there are disjoint
blocks is a candidate. More distant pairs are candidates with a probability determined by the number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    GOLDEN,
    binary_to_matrix,
    find_sorted,
    from_binary_array,
    matrix_to_binary,
    mix,
    ranges,
    run_offsets,
    to_binary_array,
)
from spendlake.llm.clustering import union_pairs
from spendlake.llm.exchange import map_buckets, pack_buckets
from spendlake.llm.frames import Columns, map_batches

LANES = 4
BITS = 64 * LANES
MIN_BLOCK_BITS = 5
CACHE_MEMBERS = 1 << 15
TASK_MEMBERS = 1 << 20
MAX_PENDING_PAIRS = 1 << 14
SMALL_GROUP_SIZE = 32
CANDIDATE_BATCH_ROWS = 1 << 13

Block = tuple[int, np.uint64]
"""The index of a 64-bit fingerprint lane, and a mask selecting some of its bits."""

PairVerifier = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Takes the left and right payloads, one row per candidate pair, and returns a mask of the pairs that match."""


@dataclass(frozen=True)
class BlockingScheme:
    """The bit blocks used as join keys. Each primary block has its own secondary blocks, so none is redundant."""

    leads: list[Block]
    seconds: list[list[Block]]

    @classmethod
    def choose(
        cls,
        n_members: int,
        distance: int,
        recall: float,
        task_members: int = TASK_MEMBERS,
    ) -> BlockingScheme:
        """Choose blocks that give approximately the target ``recall`` for pairs that are ``distance`` bits apart.

        Blocks widen with the number of members, so each member averages less than one random collision per hash
        table at any scale. The number of blocks grows to maintain recall.
        """
        primary_bits = max((n_members // task_members).bit_length(), MIN_BLOCK_BITS)
        secondary_bits = max(n_members.bit_length() + 1 - primary_bits, MIN_BLOCK_BITS)

        def miss_probability(width: int) -> float:
            return 1 - math.comb(BITS - distance, width) / math.comb(BITS, width)

        n_primary = math.ceil(
            math.log((1 - recall) / 2, miss_probability(primary_bits))
        )
        secondary_recall = (1 - (1 - recall) ** (1 / n_primary)) / (
            1 - miss_probability(primary_bits)
        )
        n_secondary = max(
            math.ceil(math.log(1 - secondary_recall, miss_probability(secondary_bits))),
            n_primary,
        )
        secondary_blocks = [
            _generate_blocks(secondary_bits, n_secondary, seed=i + 2)
            for i in range(n_primary)
        ]
        return cls(_generate_blocks(primary_bits, n_primary, seed=1), secondary_blocks)

    @property
    def sure_radius(self) -> int:
        """The Hamming distance up to which every pair is guaranteed to be a candidate."""
        block_lists = (self.leads, *self.seconds)
        return (
            min(
                min(len(blocks), LANES * (64 // _block_width(blocks[0])))
                for blocks in block_lists
            )
            - 1
        )


def find_hamming_edges(
    members: DataFrame,
    n_members: int,
    scheme: BlockingScheme,
    radius: int,
    verifier: PairVerifier,
    task_members: int = TASK_MEMBERS,
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all candidate pairs that are within ``radius`` bits and pass ``verifier``.

    ``members`` has a unique ``node``, its ``fingerprint`` and a ``payload`` of a fixed number of 64-bit values.
    Members are partitioned into cells by primary block. A skewed cell that far exceeds ``task_members`` is split
    into tiles, and every pair of tiles shares a task, so no candidate is lost. Only skewed cells' sizes are collected.
    """
    cell_bits = min(
        (n_members // CACHE_MEMBERS).bit_length(), _block_width(scheme.leads[0])
    )

    def compute_cell_ids(fingerprints: np.ndarray) -> np.ndarray:
        """Return the cell ids for each primary block in turn: the block index followed by the block's first bits."""
        cells = np.repeat(
            np.arange(len(scheme.leads), dtype=np.uint64)[:, None],
            len(fingerprints),
            axis=1,
        )
        for block_cells, (lane, mask) in zip(cells, scheme.leads):
            for bit in [bit for bit in range(64) if mask >> bit & 1][:cell_bits]:
                block_cells[:] = block_cells << 1 | fingerprints[:, lane] >> bit & 1
        return cells.view(np.int64).ravel()

    def count_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield np.unique(
                compute_cell_ids(binary_to_matrix(batch["fingerprint"], np.uint64)),
                return_counts=True,
            )

    sizes = (
        map_batches(
            members.select("fingerprint"), count_by_cell, "cell long, size long"
        )
        .groupBy("cell")
        .sum("size")
    )
    skewed = (
        sizes.filter(F.col("sum(size)") > 2 * task_members).collect()
        if n_members > 2 * task_members
        else []
    )
    skewed_cells, skewed_sizes = np.array(sorted(skewed), np.int64).reshape(-1, 2).T
    tile_counts = np.append(-(-skewed_sizes // task_members), 1)
    max_tiles = int(tile_counts.max())

    def partition_members(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            nodes = batch["node"].to_numpy().view(np.uint64)
            fingerprints = binary_to_matrix(batch["fingerprint"], np.uint64)
            shuffle_keys = compute_cell_ids(fingerprints)
            rows = np.tile(np.arange(len(nodes)), len(scheme.leads))
            if len(skewed_cells):
                n_tiles = tile_counts[find_sorted(skewed_cells, shuffle_keys)]
                tiles = np.repeat(mix(nodes[rows]).view(np.int64) % n_tiles, n_tiles)
                other_tiles = ranges(np.zeros_like(n_tiles), n_tiles)
                rows = np.repeat(rows, n_tiles)
                tile_pairs = np.minimum(tiles, other_tiles) * max_tiles + np.maximum(
                    tiles, other_tiles
                )
                shuffle_keys = (
                    np.repeat(shuffle_keys, n_tiles) * max_tiles**2 + tile_pairs
                )
            records = np.column_stack(
                [nodes, fingerprints, binary_to_matrix(batch["payload"], np.uint64)]
            )
            buckets, packed_rows = pack_buckets(shuffle_keys, rows)
            rows, offsets = from_binary_array(packed_rows, np.int64)
            headers = matrix_to_binary(
                np.column_stack(
                    [buckets // max_tiles**2 >> cell_bits, np.diff(offsets)]
                )
            )
            yield buckets, headers, to_binary_array(
                records.take(rows, axis=0).ravel(), offsets * records.shape[1]
            )

    def search_bucket(headers: np.ndarray, records: np.ndarray) -> Columns:
        primary_indices, counts = headers.reshape(-1, 2).T
        nodes, fingerprints, payloads = np.split(
            records.reshape(counts.sum(), -1), [1, 1 + LANES], axis=1
        )
        nodes = nodes.ravel().view(np.int64)
        partition = _SearchPartition(fingerprints.copy(), payloads, radius, verifier)
        roots = nodes[
            partition.connect(
                scheme.leads[primary_indices[0]], scheme.seconds[primary_indices[0]]
            )
        ]
        return nodes[nodes != roots], roots[nodes != roots]

    packed = map_batches(
        members, partition_members, "bucket long, headers binary, records binary"
    )
    return map_buckets(
        packed, [np.int64, np.uint64], search_bucket, "a long, b long"
    ).distinct()


class _SearchPartition:
    """The members that one task searches, with their current connected component labels."""

    def __init__(
        self,
        fingerprints: np.ndarray,
        payloads: np.ndarray,
        radius: int,
        verifier: PairVerifier,
    ):
        self.prints = fingerprints
        self.payloads = payloads
        self.radius = radius
        self.judge = verifier
        self.labels = np.arange(len(fingerprints))
        self._pending, self._n_pending = [], 0

    def connect(
        self, primary_block: Block, secondary_blocks: list[Block]
    ) -> np.ndarray:
        """Compare members that match on the primary block and a secondary block, and return the component labels."""
        lanes = self.prints.T.copy()
        rows = np.arange(len(self.prints), dtype=np.uint64)
        salts = mix(lanes[primary_block[0]] & primary_block[1])
        row_mask = np.uint64((1 << len(rows).bit_length()) - 1)
        for lane, mask in secondary_blocks:
            # Pack the row index into each key's low bits, because sort is much faster than argsort.
            keys = lanes[lane] & mask
            keys += salts
            keys ^= keys >> 32
            keys *= GOLDEN
            keys &= ~row_mask
            keys |= rows
            keys.sort()
            self._meet(
                (keys & row_mask).view(np.int64),
                np.flatnonzero(keys[1:] ^ keys[:-1] <= row_mask),
            )
        self._settle()
        return self.labels

    def _meet(self, rows: np.ndarray, collisions: np.ndarray) -> None:
        """Generate candidate pairs from key-sorted ``rows``. ``collisions`` indexes those whose key equals the next."""
        offsets = run_offsets(collisions - np.arange(len(collisions)))
        n_collisions = np.diff(offsets)
        is_large = n_collisions >= SMALL_GROUP_SIZE
        counts = np.maximum(
            np.repeat(offsets[1:] * ~is_large, n_collisions)
            - np.arange(len(collisions)),
            0,
        )
        for start in range(0, len(collisions), CANDIDATE_BATCH_ROWS):
            positions = collisions[start : start + CANDIDATE_BATCH_ROWS]
            n_pairs = counts[start : start + CANDIDATE_BATCH_ROWS]
            self._offer(
                np.repeat(rows[positions], n_pairs),
                rows[ranges(positions + 1, n_pairs)],
            )
        if is_large.any():
            run_lengths = n_collisions[is_large] + 1
            self._meet_crowds(
                rows[ranges(collisions[offsets[:-1][is_large]], run_lengths)],
                run_lengths,
            )

    def _meet_crowds(self, rows: np.ndarray, run_lengths: np.ndarray) -> None:
        """Generate candidate pairs within large runs of equal keys, skipping pairs already in the same component.

        Each iteration compares a pivot, the last member of each run, with the rest. A run is done when all are in the
        pivot's component. Members of other components move to the end, so near-duplicate clusters converge quickly.
        """
        run_ids = np.repeat(np.arange(len(run_lengths)), run_lengths)
        pivots = np.empty_like(run_lengths)
        while len(rows):
            pivots[run_ids] = rows
            non_pivots = np.flatnonzero(pivots[run_ids] != rows)
            rows = rows[non_pivots]
            run_ids = run_ids[non_pivots]
            is_separate = self.labels[rows] != self.labels[pivots[run_ids]]
            self._offer(rows[is_separate], pivots[run_ids[is_separate]])
            pivots[run_ids[is_separate]] = -1
            remaining = np.append(
                np.flatnonzero(~is_separate & (pivots[run_ids] < 0)),
                np.flatnonzero(is_separate),
            )
            rows = rows[remaining]
            run_ids = run_ids[remaining]

    def _offer(self, left: np.ndarray, right: np.ndarray) -> None:
        differences = self.prints.take(left, axis=0)
        differences ^= self.prints.take(right, axis=0)
        # The multiplication sums the four one-byte popcounts into the top byte.
        distances = (
            np.bitwise_count(differences).view(np.uint32).ravel() * 0x01010101 >> 24
        )
        in_radius = np.flatnonzero(distances <= self.radius)
        if len(
            in_radius := in_radius[
                self.labels[left[in_radius]] != self.labels[right[in_radius]]
            ]
        ):
            self._pending.append(
                left[in_radius].astype(np.int64) << 32 | right[in_radius]
            )
            self._n_pending += len(in_radius)
            if self._n_pending >= MAX_PENDING_PAIRS:
                self._settle()

    def _settle(self) -> None:
        if self._pending:
            left, right = np.divmod(np.unique(np.concatenate(self._pending)), 1 << 32)
            is_match = self.judge(self.payloads[left], self.payloads[right])
            union_pairs(self.labels, left[is_match], right[is_match])
        self._pending, self._n_pending = [], 0


def _generate_blocks(width: int, n_blocks: int, seed: int) -> list[Block]:
    """Generate blocks of ``width`` bits by randomly splitting the lanes into disjoint blocks, repeating as needed."""
    rng, blocks = np.random.default_rng(seed), []
    while len(blocks) < n_blocks:
        bits = np.uint64(1) << rng.permutation(64).astype(np.uint64)
        masks = bits[: 64 // width * width].reshape(-1, width).sum(axis=1)
        blocks += [(lane, mask) for mask in masks for lane in range(LANES)]
    return blocks[:n_blocks]


def _block_width(block: Block) -> int:
    return int(block[1]).bit_count()
