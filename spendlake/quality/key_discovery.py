"""Candidate key discovery: find column combinations that uniquely identify a record."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.operators.sets import union_by_name

MAX_PACKED_COMBINATIONS = 100_000
# Dictionary encoding does a linear search per row, so grouping is cheaper above this cardinality.
MAX_PACKED_VALUES = 500


def discover_keys(
    df: DataFrame, columns: Sequence[str], min_percent: int = 95
) -> DataFrame:
    """Count the distinct values of every combination of ``columns``, treating null as a value.

    A combination is a ``near_key`` if its distinct count is at least ``min_percent`` percent of the record
    count. A near key is ``minimal`` if none of its proper subsets is also a near key.
    """
    record_count_df = df.agg(
        F.lit(0).alias("mask"), F.count_distinct("id_registro").alias("count")
    )
    counts_df = union_by_name([_distinct_counts(df, columns), record_count_df])
    # All counts fit in one small map keyed by column set bitmask. Mask 0 holds the record count.
    count_map_df = counts_df.agg(
        F.map_from_entries(F.collect_list(F.struct("mask", "count"))).alias("counts")
    )
    mask = F.col("mask")
    masks = F.sequence(F.lit(1), F.lit(2 ** len(columns) - 1))

    def get_distinct_count(bitmask: Column) -> Column:
        return F.coalesce(F.try_element_at("counts", bitmask), F.lit(0))

    def is_near_key(bitmask: Column) -> Column:
        return (
            get_distinct_count(bitmask) * 100
            >= get_distinct_count(F.lit(0)) * min_percent
        )

    has_subset_key = F.exists(
        masks, lambda x: (x < mask) & (x.bitwiseAND(mask) == x) & is_near_key(x)
    )
    names = [
        F.when(mask.bitwiseAND(1 << bit) != 0, name) for bit, name in enumerate(columns)
    ]
    return count_map_df.withColumn("mask", F.explode(masks)).select(
        F.concat_ws("+", *names).alias("column_set"),
        get_distinct_count(mask).alias("n_distinct"),
        is_near_key(mask).alias("near_key"),
        (is_near_key(mask) & ~has_subset_key).alias("minimal"),
    )


def _distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct ``count`` of each non-empty column subset, identified by its ``mask``.

    Only high-cardinality columns are expanded into grouping sets. Low-cardinality columns are bit-packed
    into one integer per row, and their combinations are counted within each group's bounded set of packed
    values. Each packed column halves the number of rows to shuffle.
    """
    packed, field_masks = _pack_codes(_collect_low_cardinality_values(df, columns))
    group_cols = [name for name in columns if name not in field_masks]
    column_bits = {name: 1 << bit for bit, name in enumerate(columns)}

    def count_subset(subset: Sequence[str]) -> Column:
        masked_codes = F.transform(
            "codes",
            lambda code: code.bitwiseAND(sum(field_masks[name] for name in subset)),
        )
        count = F.when(F.size("codes") == 1, 1).otherwise(
            F.size(F.array_distinct(masked_codes))
        )
        mask = F.col("grouped_mask") + sum(column_bits[name] for name in subset)
        return F.struct(mask.alias("mask"), F.sum(count).alias("count"))

    grouped_mask = sum(
        (1 - F.grouping(name)) * column_bits[name] for name in group_cols
    )
    return (
        df.select(*group_cols, packed.alias("code"))
        .distinct()
        .groupingSets(_subsets(group_cols), *group_cols)
        .agg(grouped_mask.alias("grouped_mask"), F.collect_set("code").alias("codes"))
        .groupBy("grouped_mask")
        .agg(F.array(*map(count_subset, _subsets(list(field_masks)))).alias("tallies"))
        .select(F.inline("tallies"))
        .filter(F.col("mask") > 0)
    )


def _pack_codes(
    values_by_column: Mapping[str, list[str]],
) -> tuple[Column, dict[str, int]]:
    """Dictionary-encode the columns (0 for null) and return the bit-packed long and each column's bitmask."""
    packed = F.lit(0).cast("long")
    field_masks = {}
    shift = 0
    for name, values in values_by_column.items():
        position = F.array_position(
            F.lit(values).cast("array<string>"), F.col(name).cast("string")
        )
        bit_width = len(values).bit_length()
        packed += F.shiftleft(F.coalesce(position, F.lit(0)), shift)
        field_masks[name] = (2**bit_width - 1) << shift
        shift += bit_width
    return packed, field_masks


def _collect_low_cardinality_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect the distinct values of the lowest-cardinality columns.

    Select as many columns as fit within ``MAX_PACKED_COMBINATIONS``, always leaving at least one to group by.
    """
    counts = df.agg(
        *[F.approx_count_distinct(name, 0.2).alias(name) for name in columns]
    ).first()
    candidates = [
        name
        for name in sorted(columns, key=counts.asDict().get)[:-1]
        if counts[name] <= MAX_PACKED_VALUES
    ]
    combination_counts = accumulate(
        (counts[name] + 1 for name in candidates), operator.mul
    )
    selected = [
        name
        for name, count in zip(candidates, combination_counts)
        if count <= MAX_PACKED_COMBINATIONS
    ]
    if not selected:
        return {}
    return (
        df.agg(
            *[
                F.collect_set(F.col(name).cast("string")).alias(name)
                for name in selected
            ]
        )
        .first()
        .asDict()
    )


def _subsets(names: Sequence[str]) -> list[list[str]]:
    return [
        list(subset)
        for size in range(len(names) + 1)
        for subset in combinations(names, size)
    ]
