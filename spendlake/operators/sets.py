"""Unions and multiset comparison of DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a ``label_col`` column with each DataFrame's name."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_placeholder_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame of literals to union with the data, so that empty groups appear in a report."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the rows that ``target`` has ``lost`` or ``gained`` relative to ``source``, with their counts.

    The comparison uses the source's columns, is null-safe and counts duplicates. Signed counts give both
    directions in a single shuffle with partial aggregation.
    """
    columns = source.columns
    signed_rows = source.withColumn("_sign", F.lit(1)).unionByName(
        target.select(*columns, F.lit(-1).alias("_sign"))
    )
    count_diff = F.col("_surplus")
    return (
        signed_rows.groupBy(*columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .filter(count_diff != 0)
        .select(
            *columns,
            F.when(count_diff > 0, "lost").otherwise("gained").alias("side"),
            F.abs(count_diff).alias("n_rows"),
        )
    )
