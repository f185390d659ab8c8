"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.runtime import materialize_with_metric

MAX_BROADCAST_KEYS = 2_000_000


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in ``position``.

    Spark also applies the ``row_number`` filter on the map side, so a hot key shuffles at most ``count``
    rows per input partition.
    """
    position = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= count)


def deduplicate_by_max(
    df: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row when sorted by the ``by`` columns descending, nulls last."""
    return top_n_per_key(df, key, [F.desc_nulls_last(name) for name in by], 1).drop(
        "position"
    )


def deduplicate_sparse_by_max(
    df: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Apply ``deduplicate_by_max`` to a wide stored table with few duplicate keys. Scans the table three times.

    Key hashes are counted first. If the duplicate hashes are few enough to broadcast, only their rows are shuffled.
    """
    key_hash = F.xxhash64(*key)
    dup_hashes = (
        df.groupBy(key_hash.alias("_repeated"))
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    dup_hashes, n_dup_hashes = materialize_with_metric(
        dup_hashes, "repeated", F.count("*")
    )
    if n_dup_hashes > MAX_BROADCAST_KEYS:
        return deduplicate_by_max(df, key, by)
    unique, dups = (
        df.join(F.broadcast(dup_hashes), key_hash == F.col("_repeated"), how)
        for how in ("anti", "semi")
    )
    return unique.unionByName(deduplicate_by_max(dups, key, by))
