"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.keys import all_not_null
from spendlake.layouts import AMOUNT
from spendlake.operators.totals import with_grand_total

# 2^14 HyperLogLog registers: 16 KiB per sketch and a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a normalised rank error below 0.04%.
KLL_SIZE = 16_384


def build_distinct_sketches(
    df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Compute the exact ``n_rows`` and a HyperLogLog ``sketch`` per group, ignoring null group keys and values."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketch = F.hll_sketch_agg(F.xxhash64(column), HLL_LOG_REGISTERS)
    non_null_df = df.filter(all_not_null([*group_cols, column]))
    return non_null_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), sketch.alias("sketch")
    )


def roll_up_distinct(
    sketches_df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Estimate distinct counts per group (``level`` 0) and at each rollup level, using only the sketches."""
    measures = [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(output_col),
    ]
    return with_grand_total(sketches_df, group_cols, measures)


def amount_quantiles(
    df: DataFrame, group_cols: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``count`` of non-null amounts and one column per estimated percentile, such as ``p90``.

    The sketch stores integer cents, so every estimate is an actual input value, even for large amounts.
    """
    sketch = F.kll_sketch_agg_bigint((F.col(column) * 100).cast("long"), KLL_SIZE)
    cents = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([percentile / 100 for percentile in percentiles])
    )
    estimates = [
        (F.col("cents")[index] * F.lit(Decimal("0.01")))
        .cast(AMOUNT)
        .alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("count"), cents.alias("cents"))
        .select(*group_cols, "count", *estimates)
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find all values in each column with a frequency of at least ``min_share``, and none below half of that.

    A single scan builds a frequent-items sketch per column without shuffling keys. The error in ``n_rows`` is
    below ``0.1 * min_share`` of the total row count, so a cutoff of ``0.75 * min_share`` meets both guarantees.
    """
    k = math.ceil(2 / min_share) + 1
    max_tracked = math.ceil(40 / min_share)
    top_k_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function(
                "approx_top_k", F.col(name).cast("string"), F.lit(k), F.lit(max_tracked)
            ).alias("top"),
        )
        for name in columns
    ]
    return (
        df.agg(F.count("*").alias("n_all"), F.array(*top_k_structs).alias("tops"))
        .select("n_all", F.inline("tops"))
        .select("n_all", "column_name", F.inline("top"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.75 * min_share * F.col("n_all"))
        )
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("n_rows"),
        )
    )
