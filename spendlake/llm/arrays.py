"""NumPy helpers for ragged arrays: variable-length rows stored as one flat array plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _SCRAMBLE_1, _SCRAMBLE_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer, so every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _SCRAMBLE_1
    values ^= values >> 27
    values *= _SCRAMBLE_2
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row independently of the others. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the elements that start a run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total weight, excluding the last row, is below ``limit``."""
    offsets = run_offsets(counts_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row's raw bytes into one binary value, so Spark can transfer it without per-element overhead."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary or string column without nulls."""
    blobs = blobs.cast(pa.large_binary())
    blobs = blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
    _, offset_buffer, data = blobs.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def matrix_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each row of a matrix into one binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack one or more equal-length binary values into the rows of a matrix."""
    return from_binary_array(blobs, dtype)[0].reshape(len(blobs), -1)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a list column without nulls."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().to_numpy()
    )
