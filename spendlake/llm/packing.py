"""Pack document pieces into sequences of bounded length, using best-fit bin packing in bulk-synchronous rounds.

Each round range-sorts the pending pieces together with the gaps (remaining capacity) of the open sequences,
largest first. In that order, gaps act as opening brackets and pieces as closing brackets, so bracket matching
assigns each piece the smallest gap that fits it and is not taken by a higher-ranked piece. The gaps are then
updated. Each task processes only a range of the rows, and only a size histogram is collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.frames import settled, unique_column_name
from spendlake.operators.ordering import with_running_sum
from spendlake.runtime import materialize, materialize_with_metric

URGENT_SHARE = 2 / 3


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within the sequence, contiguous from 0.

    Duplicate rows are separate pieces. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.
    The number of sequences depends only on the lengths; pieces of equal length are interchangeable.
    Existing ``sequence_id`` and ``offset`` columns are replaced. Empty input returns an empty DataFrame.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces)
    length = F.col("length")
    invalid_metric = F.count_if(length.isNull() | ~length.between(1, capacity))
    indexed = pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    indexed, n_invalid = materialize_with_metric(indexed, "pieces", invalid_metric)
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")
    sizes = indexed.select(
        F.col(row_id_col).alias("row"), length.cast("int").alias("size")
    )
    assignments = settled(pieces.sparkSession, lambda: _pack_pieces(sizes, capacity))
    return indexed.join(
        assignments.withColumnRenamed("row", row_id_col), row_id_col
    ).drop(row_id_col)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token ``ids`` and ``pieces`` metadata in offset order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    return placed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("ids"),
        F.transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "pieces"
        ),
    )


def _pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    size = F.col("size")
    is_gap = F.col("row").isNull()
    in_sequence = F.col("sequence_id").isNotNull()
    # Pieces over half the capacity each need a separate sequence. These get even ids; later sequences get odd ids.
    placed = pieces.filter(2 * size > capacity).withColumn(
        "sequence_id", 2 * F.col("row")
    )
    gaps = placed.select("sequence_id", (capacity - size).alias("size"))
    pending = pieces.filter(2 * size <= capacity)
    n_opened = 0
    while True:
        pending_counts, gap_counts = _size_histograms(pending, gaps, capacity)
        if not pending_counts.any():
            break
        min_size, max_size = np.flatnonzero(pending_counts)[[0, -1]].tolist()
        n_new = _min_new_sequences(pending_counts, gap_counts, max_size)
        new_gaps = pieces.sparkSession.range(n_opened, n_opened + n_new).select(
            2 * F.col("id") + 1, F.lit(capacity)
        )
        n_opened += n_new
        gap_counts[capacity] += n_new
        slots = _expand_gaps_to_slots(
            gaps.filter(size >= min_size).union(new_gaps),
            gap_counts,
            int(pending_counts.sum()),
            max_size,
        )

        round_result = materialize(_match_pieces_to_slots(pending, slots), "sweep")
        pending = round_result.filter(~in_sequence).select("row", "size")
        placed = placed.unionByName(round_result.filter(in_sequence & ~is_gap))
        remaining_capacity = F.sum(F.when(is_gap, size).otherwise(-size)).cast("int")
        gaps = (
            round_result.filter(in_sequence)
            .groupBy("sequence_id")
            .agg(remaining_capacity.alias("size"))
        )
    sequence_window = Window.partitionBy("sequence_id").orderBy(size.desc(), "row")
    return placed.select(
        "row", "sequence_id", (F.sum(size).over(sequence_window) - size).alias("offset")
    )


def _size_histograms(pending: DataFrame, gaps: DataFrame, capacity: int) -> np.ndarray:
    """Count the pending pieces and the gaps of each size."""
    counts = np.zeros((2, capacity + 1), np.int64)
    sizes = pending.select(F.lit(0).alias("kind"), "size").union(
        gaps.select(F.lit(1), "size")
    )
    for kind, size, count in sizes.groupBy("kind", "size").count().collect():
        counts[kind, size] = count
    return counts


def _min_new_sequences(
    pending_counts: np.ndarray, gap_counts: np.ndarray, max_size: int
) -> int:
    """Return a lower bound on the new sequences needed for the longest pending pieces, by piece and token count."""
    sizes = np.arange(len(gap_counts))
    capacity = len(gap_counts) - 1
    lower_bound = 0
    for min_size in range(int(max_size * URGENT_SHARE) + 1, max_size + 1):
        surplus_pieces = pending_counts[min_size:].sum() - gap_counts @ (
            sizes // min_size
        )
        surplus_tokens = (pending_counts - gap_counts)[min_size:] @ sizes[min_size:]
        lower_bound = max(
            lower_bound,
            -(-surplus_pieces // (capacity // min_size)),
            -(-surplus_tokens // capacity),
        )
    return int(lower_bound)


def _expand_gaps_to_slots(
    gaps: DataFrame, gap_counts: np.ndarray, n_pieces: int, max_size: int
) -> DataFrame:
    """Explode each gap into one slot per ``max_size`` piece that fits (at least one), capped at what ``n_pieces`` needs."""
    slots_by_size = np.arange(len(gap_counts)) // max_size
    max_slots = 1
    while (
        max_slots < slots_by_size[-1]
        and gap_counts @ np.minimum(slots_by_size, max_slots) < n_pieces
    ):
        max_slots += 1
    n_slots = F.greatest(
        F.least(F.floor(F.col("size") / max_size), F.lit(max_slots)), F.lit(1)
    )
    return gaps.withColumn("slot", F.explode(F.sequence(F.lit(1), n_slots.cast("int"))))


def _match_pieces_to_slots(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Return each gap unchanged, and each piece with its assigned ``sequence_id`` (null if unmatched)."""
    is_gap = F.col("row").isNull()
    order = [
        F.col("size").desc(),
        F.col("row").asc_nulls_first(),
        "sequence_id",
        "slot",
    ]
    events = pending.unionByName(slots, allowMissingColumns=True)
    events = with_running_sum(
        events, [], order, F.when(is_gap, 1).otherwise(-1), "depth"
    )
    # Rows of one size cross each depth at most once per direction, so a window partition has at most 2 * capacity rows.
    depth_window = Window.partitionBy(F.col("depth") - is_gap.cast("long")).orderBy(
        *order
    )
    sequence_id = F.coalesce("sequence_id", F.lag("sequence_id").over(depth_window))
    return (
        events.withColumn("sequence_id", sequence_id)
        .filter(~is_gap | (F.col("slot") == 1))
        .drop("slot", "depth")
    )
