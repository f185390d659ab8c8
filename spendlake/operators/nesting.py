"""Operators that embed parent rows as structs and nest child rows as arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.errors import OversizedDocumentError
from spendlake.functions.keys import all_not_null
from spendlake.operators.joins import lookup, lookup_optional
from spendlake.operators.ordering import with_row_number
from spendlake.runtime import materialize


def embed_parent(
    child: DataFrame,
    parent: DataFrame,
    key: Sequence[str],
    name: str,
    fields: Sequence[str],
    optional: bool = False,
) -> DataFrame:
    """Add the parent's ``fields`` as a struct column. Unmatched rows get null, not a struct of nulls.

    If the parent is ``optional``, child rows with a null in the foreign key bypass the join.
    """
    parent_structs = parent.filter(all_not_null(key)).select(
        *key, F.struct(*fields).alias(name)
    )
    return (lookup_optional if optional else lookup)(child, parent_structs, key)


def nest_children(
    parent: DataFrame,
    child: DataFrame,
    key: Sequence[str],
    name: str,
    fields: Sequence[str],
    limit: int,
) -> DataFrame:
    """Add the children's ``fields`` as an array sorted by those fields, or an empty array if there are none.

    Children are counted before they are collected, so no task holds more than ``limit`` for one key.
    A parent over the limit raises ``OversizedDocumentError``; arrays are never truncated.
    """
    child = materialize(
        child.filter(all_not_null(key)).select(*key, *fields), "children"
    )
    oversized = child.groupBy(*key).count().filter(F.col("count") > limit)
    if not oversized.isEmpty():
        for row in oversized.join(parent, list(key), "left_semi").orderBy(*key).take(1):
            parent_key = ", ".join(f"{column}={row[column]}" for column in key)
            raise OversizedDocumentError(
                f"{parent_key} has {row['count']} {name}; the limit is {limit}"
            )
        # The remaining oversized groups are orphans, so dropping them does not affect any document.
        child = lookup(child, oversized, key, "left_anti")
    child_arrays = child.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(name)
    )
    return parent.join(child_arrays, list(key), "left").withColumn(
        name, F.coalesce(name, F.array())
    )


def with_page(
    df: DataFrame, key: Sequence[str], order: Sequence[str], page_size: int
) -> DataFrame:
    """Add a 1-based ``page`` number within each key, with up to ``page_size`` consecutive rows per page."""
    if page_size < 1:
        raise ValueError("a page holds at least one row")
    numbered = with_row_number(df, key, order, "_number")
    return numbered.select(
        *df.columns, F.expr(f"int((_number - 1) div {page_size} + 1)").alias("page")
    )
