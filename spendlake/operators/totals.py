"""Hierarchical subtotals and grand totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.operators.sets import union_by_name


def subtotals(
    df: DataFrame, hierarchy: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate by every non-empty prefix of ``hierarchy``. ``level`` is the number of rolled-up columns."""
    grouping_sets = [hierarchy[:length] for length in range(1, len(hierarchy) + 1)]
    level = F.bit_count(F.grouping_id()).alias("level")
    totals = df.groupingSets(grouping_sets, *hierarchy).agg(level, *measures)
    return totals.select("level", *totals.drop("level").columns)


def with_grand_total(
    df: DataFrame, hierarchy: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Return the subtotals and a grand total row. Unlike ``rollup``, this emits the row even for empty input."""
    grand_total = df.agg(F.lit(len(hierarchy)).alias("level"), *measures)
    return union_by_name([subtotals(df, hierarchy, measures), grand_total])
