"""Managing units with a similar mix of spending."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.learning.vectors import sparse_vector
from spendlake.operators.joins import lookup
from spendlake.operators.ordering import with_row_number
from spendlake.runtime import materialize, materialize_with_metric

UNITS_PER_PARTITION = 100_000


def assign_peer_groups(
    commitments: DataFrame, clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster units by their shares of commitments per expense nature, with k-means.

    ``distance`` is from a unit's profile to the plain mean of its cluster's. The profiles are laid out by
    their key alone before training, so the same input gives the same grouping on any cluster.
    """
    counts = materialize(
        commitments.filter(F.col("natureza").isNotNull())
        .groupBy("cod_ug", "natureza")
        .count(),
        "mix",
    )
    profiles, n_units = materialize_with_metric(
        _build_profile_vectors(counts), "profiles", F.count("*")
    )
    assigned = _run_kmeans(profiles, n_units, clusters, seed).drop("profile")
    share = F.col("count") / F.col("n_empenhos")
    shares = materialize(
        lookup(counts, assigned, ["cod_ug"]).withColumn("share", share), "shares"
    )

    sizes = shares.groupBy("cluster").agg(F.count_distinct("cod_ug").alias("n_units"))
    sums = shares.groupBy("cluster", "natureza").agg(F.sum("share").alias("sum"))
    means = lookup(sums, sizes, ["cluster"]).withColumn(
        "mean", F.col("sum") / F.col("n_units")
    )
    # A nature that a unit lacks adds its squared mean. Decimals make that sum, found by subtraction, exact.
    square = (F.col("mean") ** 2).cast("decimal(26,24)")
    norms = means.groupBy("cluster").agg(F.sum(square).alias("norm"))
    lacking = (F.max("norm") - F.sum(square)).cast("double")
    distance = F.round(
        F.sqrt(F.sum((F.col("share") - F.col("mean")) ** 2) + lacking), 9
    )
    compared = lookup(
        lookup(shares, means, ["cluster", "natureza"]), norms, ["cluster"]
    )
    return compared.groupBy("cod_ug", "n_empenhos", "cluster").agg(
        distance.alias("distance")
    )


def _run_kmeans(
    profiles: DataFrame, n_units: int, clusters: int, seed: int
) -> DataFrame:
    if min(n_units, clusters) < 2:
        return profiles.withColumn("cluster", F.lit(0))
    laid_out = profiles.repartition(
        n_units // UNITS_PER_PARTITION + 2, "cod_ug"
    ).sortWithinPartitions("cod_ug")
    # The block solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=clusters,
        seed=seed,
        solver="row",
        featuresCol="profile",
        predictionCol="cluster",
    ).fit(laid_out)
    return model.transform(profiles)


def _build_profile_vectors(counts: DataFrame) -> DataFrame:
    """Each unit's shares as a sparse vector, with an axis for every nature."""
    natures = with_row_number(
        counts.select("natureza").distinct(), [], ["natureza"], "axis"
    )
    entries = F.sort_array(F.collect_list(F.struct("axis", "count"))).alias("entries")
    units = (
        lookup(counts, natures, ["natureza"])
        .groupBy("cod_ug")
        .agg(F.sum("count").alias("n_empenhos"), entries)
    )
    shares = F.transform("entries.count", lambda count: count / F.col("n_empenhos"))
    profile = sparse_vector(natures.count() + 1, F.col("entries.axis"), shares)
    return units.select("cod_ug", "n_empenhos", profile.alias("profile"))
