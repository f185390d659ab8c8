"""Shuffle large volumes of small numeric values as packed arrays, with one row per sender and bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlake.llm.arrays import from_binary_array, run_offsets, to_binary_array
from spendlake.llm.frames import (
    Columns,
    map_batches,
    repartition_for_compute,
    rebatch_by_key,
)


def pack_buckets(buckets: np.ndarray, *columns: np.ndarray) -> Columns:
    """Return one row per non-empty bucket, with the bucket ID and its values from each column packed as binary."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    return buckets[order[offsets[:-1]]], *(
        to_binary_array(column[order], offsets) for column in columns
    )


def map_buckets(
    packed: DataFrame, dtypes: Sequence[type], func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Group packed rows by ``bucket`` and call ``func`` on the unpacked arrays. Each bucket must fit in one task."""

    def process_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "bucket"):
            offsets = run_offsets(batch["bucket"].to_numpy()).tolist()
            for rows in map(slice, offsets[:-1], offsets[1:]):
                yield func(
                    *(
                        from_binary_array(blobs[rows], dtype)[0]
                        for blobs, dtype in zip(batch.columns[1:], dtypes)
                    )
                )

    return map_batches(
        repartition_for_compute(packed, "bucket").sortWithinPartitions("bucket"),
        process_buckets,
        schema,
    )
