"""Set-similarity joins that use locality-sensitive hashing (LSH) to avoid all-pairs comparison."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.joins import lookup, tiled_join
from spendlake.runtime import materialize

MISS_RATE = 0.001
BAND_HIT_RATE = 0.15


def choose_lsh_params(
    threshold: float, miss_rate: float = MISS_RATE
) -> tuple[int, int]:
    """Return (bands, hashes per band) for a MinHash false negative rate of at most ``miss_rate`` at ``threshold``."""
    if not 0 < threshold < 1:
        raise ValueError("the similarity threshold must lie between 0 and 1")
    hashes_per_band = max(1, int(math.log(BAND_HIT_RATE, threshold)))
    return (
        math.ceil(math.log(miss_rate, 1 - threshold**hashes_per_band)),
        hashes_per_band,
    )


def find_similar_pairs(
    sets: DataFrame, threshold: float, miss_rate: float = MISS_RATE
) -> DataFrame:
    """Find pairs ``a < b`` of ``(id, items)`` rows whose Jaccard ``similarity`` is at least ``threshold``.

    Candidates from MinHash LSH are verified exactly, so there are no false positives. A pair at the
    threshold is missed with probability ``miss_rate``, and more similar pairs far less often. Large buckets
    are salted rather than truncated. ``sets`` is read several times and should be materialized.
    """
    buckets = materialize(
        _band_buckets(sets, *choose_lsh_params(threshold, miss_rate)), "buckets"
    )
    shared_buckets = buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    buckets = materialize(
        lookup(buckets, shared_buckets, ["bucket"], "left_semi"), "buckets"
    )
    candidates = (
        tiled_join(
            buckets.withColumnRenamed("id", "a"),
            buckets.withColumnRenamed("id", "b"),
            ["bucket"],
        )
        .filter(F.col("a") < F.col("b"))
        .select("a", "b")
        .distinct()
    )
    for side in ("a", "b"):
        candidates = lookup(
            candidates, sets.select("id", "items").toDF(side, f"items_{side}"), [side]
        )
    intersection_size = F.size(F.array_intersect("items_a", "items_b"))
    similarity = intersection_size / (
        F.size("items_a") + F.size("items_b") - intersection_size
    )
    return candidates.select("a", "b", similarity.alias("similarity")).filter(
        F.col("similarity") >= threshold
    )


def _band_buckets(sets: DataFrame, num_bands: int, hashes_per_band: int) -> DataFrame:
    """Compute one LSH ``bucket`` per set and band. MinHash values use aggregates so that codegen applies."""
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_hashes = [
        F.min(F.xxhash64("item", F.col("band") * hashes_per_band + i))
        for i in range(hashes_per_band)
    ]
    return (
        sets.repartition(num_partitions, "id")
        .select("id", F.explode("items").alias("item"))
        .withColumn("item", F.xxhash64("item"))
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))))
        .groupBy("id", "band")
        .agg(F.xxhash64("band", *min_hashes).alias("bucket"))
        .drop("band")
    )
