"""Running sums and lagged values over arbitrarily large groups.

A standard window processes each group in a single task. These operators instead range-partition the
rows into evenly sized blocks, evaluate the window within each block, and then carry over state from
the preceding blocks. At most one group spans each block boundary, so the carry-over has at most one
row per shuffle partition and can be broadcast.

``order`` must uniquely identify each row within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendlake.operators.joins import lookup
from spendlake.runtime import materialize

Order = Sequence[Column | str]


def with_running_sum(
    df: DataFrame, group: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    """Add a running sum of the non-null ``value`` within each group, including the current row."""
    blocks = _apply_window_per_block(
        df,
        group,
        order,
        lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    carry_over = F.sum("_local").over(
        _preceding_blocks_window(group, Window.unboundedPreceding)
    )
    running_sum = F.col("_local") + F.coalesce("_carried", F.lit(0))
    return _with_carry_over(blocks, group, carry_over).select(
        *df.columns, running_sum.alias(name)
    )


def with_row_number(
    df: DataFrame, group: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_sum(df, group, order, F.lit(1), name)


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    value: Column,
    name: str,
    count: int = 1,
) -> DataFrame:
    """Add an array of the non-null ``value`` from up to ``count`` preceding rows in the group, oldest first."""
    blocks = _apply_window_per_block(
        df,
        group,
        order,
        lambda window: F.collect_list(value).over(window.rowsBetween(-count, -1)),
    )
    block_tail = F.concat("_local", F.array(value))
    carry_over = _take_last(
        F.flatten(
            F.collect_list(block_tail).over(_preceding_blocks_window(group, -count))
        ),
        count,
    )
    previous_values = F.coalesce(
        _take_last(F.concat("_carried", "_local"), count), "_local"
    )
    return _with_carry_over(blocks, group, carry_over).select(
        *df.columns, previous_values.alias(name)
    )


def _apply_window_per_block(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    window_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Evaluate a window per block. Range bounds are sampled, so blocks are materialized to keep them stable."""
    blocks = df.repartitionByRange(*group, *order).withColumn(
        "_block", F.spark_partition_id()
    )
    window = Window.partitionBy("_block", *group).orderBy(*order)
    is_last_row = F.lead("_block").over(window).isNull()
    return materialize(
        blocks.withColumns({"_local": window_fn(window), "_ends_group": is_last_row}),
        "blocks",
    )


def _preceding_blocks_window(group: Sequence[str], start: int) -> WindowSpec:
    return Window.partitionBy(*group).orderBy("_block").rowsBetween(start, -1)


def _with_carry_over(
    blocks: DataFrame, group: Sequence[str], carry_over: Column
) -> DataFrame:
    """Add ``_carried``, computed over each group's last row per block. It is null in the group's first block."""
    has_previous_block = F.count("*").over(_preceding_blocks_window(group, -1)) > 0
    carry_over_df = (
        blocks.filter("_ends_group")
        .select(
            "_block",
            *group,
            carry_over.alias("_carried"),
            has_previous_block.alias("_continued"),
        )
        .filter("_continued")
    )
    return lookup(blocks, F.broadcast(carry_over_df), ["_block", *group])


def _take_last(values: Column, count: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)
