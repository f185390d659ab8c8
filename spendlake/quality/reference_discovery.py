"""Foreign key discovery based on inclusion dependencies between columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.operators.sets import union_by_name

DIGEST_BYTES = 32


def discover_references(
    tables: Mapping[str, DataFrame], unit_col: str = "cod_ug", min_share: float = 0.5
) -> DataFrame:
    """Find same-type column pairs where the parent contains at least ``min_share`` of the child's distinct values.

    Values are compared across all rows (scope ``global``) and per ``unit_col`` value (scope ``unit``); nulls
    are ignored. An inverted index from values to columns evaluates all pairs in one pass, avoiding pairwise
    joins. ``n_orphans`` counts the child rows whose value is missing from the parent.
    """
    column_types = {
        f"{table}.{name}": dtype
        for table, df in tables.items()
        for name, dtype in df.dtypes
    }
    names = list(column_types)
    dtypes = list(column_types.values())
    values_df = union_by_name(
        _unpivot_values(table, df, unit_col, names) for table, df in tables.items()
    )
    # Pre-aggregation leaves one row per value, unit and column, so even a hot value fits in a single task.
    counts_df = (
        values_df.groupBy("unit", "value", "child")
        .agg(F.count("*").alias("n_rows"))
        .repartition("value")
    )
    index_df = _with_candidate_parents(
        counts_df.withColumn(
            "type", F.lit([dtypes.index(t) for t in dtypes])[F.col("child")]
        )
    )
    pairs_df = (
        index_df.withColumn("parent", F.explode("parents"))
        .groupBy("scope", "child", "parent")
        .agg(F.count_if("is_new").alias("n_shared"), F.sum("n_rows").alias("n_rows"))
    )
    # A column's largest overlap is with itself, so the window maximum is that column's total.
    child_window = Window.partitionBy("scope", "child")
    parent_window = Window.partitionBy("scope", "parent")
    return pairs_df.select(
        "scope",
        F.lit(names)[F.col("child")].alias("child"),
        F.lit(names)[F.col("parent")].alias("parent"),
        F.max("n_shared").over(child_window).alias("n_child_values"),
        F.max("n_shared").over(parent_window).alias("n_parent_values"),
        "n_shared",
        (F.col("n_shared") / F.max("n_shared").over(child_window)).alias("containment"),
        (F.max("n_rows").over(child_window) - F.col("n_rows")).alias("n_orphans"),
    ).filter((F.col("child") != F.col("parent")) & (F.col("containment") >= min_share))


def _unpivot_values(
    table: str, df: DataFrame, unit_col: str, names: list[str]
) -> DataFrame:
    """Unpivot non-null values with their column's index in ``names``, replacing long values with a SHA-256 digest."""
    value_structs = [
        F.struct(
            F.lit(names.index(f"{table}.{name}")).alias("child"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in df.columns
    ]
    value = F.col("value")
    return (
        df.select(F.col(unit_col).alias("unit"), F.inline(F.array(*value_structs)))
        .filter(value.isNotNull())
        .withColumn(
            "value",
            F.when(F.octet_length(value) < DIGEST_BYTES, value).otherwise(
                F.unhex(F.sha2(value, 256))
            ),
        )
    )


def _with_candidate_parents(counts_df: DataFrame) -> DataFrame:
    """Emit each count once per ``scope``, with the columns that contain its value in that scope as ``parents``.

    Both scopes share one sort. ``is_new`` is always true in the unit scope. In the global scope it is true
    only for the first unit in which the child column contains the value.
    """
    global_window = Window.partitionBy("value", "type")
    unit_window = Window.partitionBy("value", "type", "unit")
    preceding_window = global_window.orderBy("unit").rowsBetween(
        Window.unboundedPreceding, -1
    )
    column_ids = F.collect_set("child")
    candidates_df = counts_df.withColumns(
        {
            "is_first": ~F.array_contains(
                column_ids.over(preceding_window), F.col("child")
            ),
            "anywhere": column_ids.over(global_window),
            "in_unit": F.when(F.col("unit").isNotNull(), column_ids.over(unit_window)),
        }
    )
    stack_expr = "stack(2, 'global', anywhere, is_first, 'unit', in_unit, true) AS (scope, parents, is_new)"
    return candidates_df.selectExpr("child", "n_rows", stack_expr)
