from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F

from spendlake.llm.clustering import components, link_neighbourhoods, union_pairs
from spendlake.llm.frames import rebatch_by_key
from tests.llm.brute_force import connected_components
from tests.support import assert_rows, make_df


def test_connected_components_merge_across_tasks(spark):
    rng = Random(4)
    edges = [
        *pairwise(rng.sample(range(-20, 20), 40)),
        *[tuple(rng.sample(range(50, 150), 2)) for _ in range(50)],
    ]
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert_rows(
        components(make_df(spark, "a long, b long", edges), edges_per_task=30),
        expected.items(),
    )


def test_multi_tile_cluster_merges_with_linear_work(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def link_all(members, labels):
        rows_processed.add(len(members))
        union_pairs(labels, np.arange(len(labels)), np.zeros_like(labels))

    members_df = spark.range(2000).select(
        F.col("id").alias("node"),
        F.lit(7).alias("neighbourhood"),
        F.lit(10).alias("size"),
    )
    components_df = link_neighbourhoods(
        members_df, link_all, tile_size=500, min_size_percent=80
    )
    assert_rows(components_df.groupBy("component").count(), [(0, 2000)])
    assert rows_processed.value == 2 * 2000


def test_groups_are_never_split_between_batches():
    key_batches = [[1, 1], [1, 2], [2], [3], [3, 3], [4, 5]]
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(
            (pa.record_batch({"key": keys}) for keys in key_batches), "key"
        )
    ]
    assert rebatched == [[1, 1, 1], [2, 2], [3, 3, 3, 4], [5]]


def test_non_matching_candidate_pairs_are_each_compared_once_or_twice(spark):
    pair_counts = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )

    def link_none(members, labels):
        nodes = sorted(zip(members["node"].to_pylist(), members["party"].to_pylist()))
        pair_counts.add(
            Counter(
                (a, b)
                for (a, a_group), (b, b_group) in combinations(nodes, 2)
                if a_group != b_group or not a_group
            )
        )

    members_df = spark.range(120).selectExpr(
        "id AS node", "7 AS neighbourhood", "10 AS size"
    )
    assert_rows(
        link_neighbourhoods(members_df, link_none, tile_size=150, min_size_percent=80),
        [],
    )
    assert (
        set(pair_counts.value) == set(combinations(range(120), 2))
        and max(pair_counts.value.values()) == 2
    )
