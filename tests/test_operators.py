"""Test the generic operators against brute-force results on skewed data."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from spendlake.errors import OversizedDocumentError
from spendlake.operators import ranking
from spendlake.operators.joins import (
    MAX_LISTED_VALUES,
    filter_by_values,
    lookup,
    tiled_join,
)
from spendlake.operators.nesting import embed_parent, nest_children
from spendlake.operators.ordering import with_previous, with_running_sum
from spendlake.operators.ranges import count_in_ranges
from spendlake.operators.sets import differences
from tests.support import assert_rows, get_final_plan, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

GROUP_SIZES = {"a": 3, "hot": 60, None: 20, "z": 1}
ORDERED_ROWS = [
    (group, position, position * 7 % 11 - 3)
    for group, size in GROUP_SIZES.items()
    for position in range(size)
]


def group_ordered_rows():
    return [list(rows) for _, rows in groupby(ORDERED_ROWS, key=lambda row: row[0])]


@pytest.fixture(
    params=[5, 40], ids=["long blocks", "blocks shorter than the look-back"]
)
def shuffled(request, spark, configure):
    configure({"spark.sql.shuffle.partitions": str(request.param)})
    return make_df(
        spark,
        "group string, place int, value int",
        random.Random(1).sample(ORDERED_ROWS, len(ORDERED_ROWS)),
    )


def test_running_sum_spans_partitions(shuffled):
    expected = [
        (*row, total)
        for rows in group_ordered_rows()
        for row, total in zip(rows, accumulate(r[2] for r in rows))
    ]
    assert_rows(
        with_running_sum(shuffled, ["group"], ["place"], F.col("value"), "running"),
        expected,
    )


def test_lookback_window_spans_partitions(shuffled):
    expected = [
        (*row, [r[2] for r in rows[: row[1]][-6:]])
        for rows in group_ordered_rows()
        for row in rows
    ]
    assert_rows(
        with_previous(shuffled, ["group"], ["place"], F.col("value"), "previous", 6),
        expected,
    )


def test_lookup_uses_aqe_skew_join_against_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 7, nullif(id, 1)) AS key", "md5(string(id)) AS load"
    )
    joined = (
        lookup(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("load"), F.max("count"))
    )
    assert "skew=true" in get_final_plan(joined)


@pytest.mark.parametrize("n_values", [0, 2, MAX_LISTED_VALUES + 1])
def test_filter_by_values_is_consistent_for_small_and_large_value_sets(spark, n_values):
    df = make_df(spark, "id long", [(1,), (1,), (-1,), (None,)])
    values_df = spark.range(n_values).union(df.filter("id IS NULL"))
    matches = [(1,), (1,)] if n_values else []
    assert_rows(filter_by_values(df, values_df, "id"), matches)
    assert_rows(
        filter_by_values(df, values_df, "id", present=False),
        [row for row in collect_rows(df) if row not in matches],
    )


def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(spark):
    left = [("hot", n) for n in range(45)] + [("cold", 1), ("left only", 1)]
    right = [("hot", n) for n in range(32)] + [("cold", 1), ("cold", 2)]
    joined = tiled_join(
        make_df(spark, "k string, a int", left),
        make_df(spark, "k string, b int", right),
        ["k"],
        5,
    )
    assert_rows(
        joined,
        [
            (left_key, a, b)
            for left_key, a in left
            for right_key, b in right
            if left_key == right_key
        ],
    )
    partition_sizes = [
        count
        for _, count in collect_rows(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_count_in_ranges_uses_inclusive_bounds(spark):
    rng = random.Random(2)
    points = [(rng.choice("aaab"), rng.randrange(30)) for _ in range(60)]
    starts = [(rng.choice("aabc"), rng.randrange(-5, 35)) for _ in range(80)]
    ranges = [
        (range_id, key, low, low + rng.randrange(4))
        for range_id, (key, low) in enumerate(starts)
    ]
    points_by_range = {
        row: [
            point
            for key, point in points
            if key == row[1] and row[2] <= point <= row[3]
        ]
        for row in ranges
    }
    actual = count_in_ranges(
        make_df(spark, "id int, k string, low int, high int", ranges),
        make_df(spark, "k string, at int", points),
        ["k"],
    )
    assert_rows(
        actual,
        [
            (*row[:2], len(matches), min(matches, default=None))
            for row, matches in points_by_range.items()
        ],
    )


def test_differences_counts_duplicates_and_is_null_safe(spark):
    source = make_df(spark, "x string", [("a",), ("a",), ("a",), (None,)])
    target = make_df(spark, "x string", [(None,), ("a",), ("b",)])
    assert_rows(differences(source, target), [("a", "lost", 2), ("b", "gained", 1)])


def test_missing_parent_is_a_null_struct(spark):
    children = make_df(spark, "k string", [("a",), ("b",), (None,)])
    parents = make_df(spark, "k string, name string", [("a", None), (None, "nobody")])
    assert_rows(
        embed_parent(children, parents, ["k"], "parent", ["name"]),
        [("a", (None,)), ("b", None), (None, None)],
    )


def test_nest_children_sorts_and_defaults_to_empty_array(spark):
    parents = make_df(spark, "k string", [("a",), ("b",)])
    children = make_df(
        spark, "k string, n int", [("a", 2), ("a", 1)] + [("no parent", 0)] * 5
    )
    assert_rows(
        nest_children(parents, children, ["k"], "items", ["n"], limit=2),
        [("a", [(1,), (2,)]), ("b", [])],
    )
    with pytest.raises(OversizedDocumentError, match="k=a has 2 items"):
        nest_children(parents, children, ["k"], "items", ["n"], limit=1)


@pytest.mark.parametrize("max_keys", [2, 1])
def test_unique_keys_skip_shuffle_when_duplicate_keys_fit_broadcast_limit(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr(ranking, "MAX_BROADCAST_KEYS", max_keys)
    rows = [(1, 1), (1, 2), (1, 2), (None, 3), (None, None), (2, None), (3, 7)]
    deduplicated = ranking.deduplicate_sparse_by_max(
        make_df(spark, "key int, version int", rows), ["key"], ["version"]
    )
    assert_rows(deduplicated, [(1, 2), (None, 3), (2, None), (3, 7)])
    assert ("LeftAnti" in get_final_plan(deduplicated)) == (max_keys == 2)
