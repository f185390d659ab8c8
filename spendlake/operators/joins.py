"""Join operators that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.keys import all_not_null

MAX_LISTED_VALUES = 1000
TILE_ROWS = 1000


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions at run time.
    This skew join optimization needs a shuffle directly under each side, and is silently skipped when a
    side reuses the partitioning of an upstream aggregate. Null-safe keys are hashed differently from
    grouping keys, so this join always gets its own shuffles and remains eligible.
    """
    aliases = {name: f"_lookup_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def lookup_optional(rows: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run a left ``lookup`` on a frequently null key. Rows with any null key column bypass the join, unmatched."""
    has_key = all_not_null(key)
    return lookup(rows.filter(has_key), table, key).unionByName(
        rows.filter(~has_key), allowMissingColumns=True
    )


def filter_by_values(
    rows: DataFrame, reference_df: DataFrame, column: str, present: bool = True
) -> DataFrame:
    """Keep rows whose ``column`` matches a non-null value in ``reference_df``, or the rest if ``present`` is false.

    A small set of values, such as years, becomes a filter pushed down to the scan. Larger sets use a join.
    """
    values_df = reference_df.select(column).dropna().distinct()
    values = [row[column] for row in values_df.take(MAX_LISTED_VALUES + 1)]
    if len(values) > MAX_LISTED_VALUES:
        return lookup(
            rows, values_df, [column], "left_semi" if present else "left_anti"
        )
    is_match = F.col(column).isin(values)
    return rows.filter(is_match if present else ~is_match | F.col(column).isNull())


def tiled_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to distribute each key's output across tasks.

    Adaptive query execution balances joins by input size, which does not account for quadratic output.
    Here each side of a key is hashed into salt buckets of about ``tile_rows`` rows, and each pair of
    left and right buckets (a tile) is joined exactly once. The sides may share only the ``key`` columns.
    """
    tagged_keys = left.select(*key, F.lit(True).alias("_left")).unionByName(
        right.select(*key, F.lit(False).alias("_left"))
    )
    salt_counts = (
        tagged_keys.groupBy(*key)
        .agg(
            F.ceil(F.count_if("_left") / tile_rows).alias("_rows"),
            F.ceil(F.count_if(~F.col("_left")) / tile_rows).alias("_columns"),
        )
        .filter(F.col("_rows") * F.col("_columns") > 1)
    )
    salted_key = [*key, "_row", "_column"]
    # An explicit partition count stops Spark from coalescing tiles with small inputs into one task.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_salt_counts = lookup(df, salt_counts, key).fillna(1, ["_rows", "_columns"])
        return with_salt_counts.select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.col(f"{salt_col}s")).alias(salt_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)).alias(
                replica_col
            ),
        ).repartition(num_partitions, *salted_key)

    joined = add_salt(left, "_row", "_column").join(
        add_salt(right, "_column", "_row").hint("merge"), salted_key
    )
    return joined.drop("_row", "_column")
