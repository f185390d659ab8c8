"""Tests for multiset comparison of rows using a hash tree."""

import pytest

from spendlake.operators.digest_tree import differences_by_digests, prune_matching_rows
from spendlake.operators.sets import differences
from tests.support import assert_rows, make_df, collect_rows

ROWS_SCHEMA = "a string, b string"


def test_pruning_drops_most_matching_rows_and_preserves_differences(spark):
    source = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "'same' AS value"
    )
    target = (
        source.filter("id != 7")
        .selectExpr("id", "if(id = 11, NULL, value) AS value")
        .union(source.filter("id = 5"))
    )
    pruned_dfs = prune_matching_rows(source, target, top_bits=2)
    assert all(df.count() < 1000 for df in pruned_dfs)
    expected = [
        (7, "same", "lost", 1),
        (11, "same", "lost", 1),
        (11, None, "gained", 1),
        (5, "same", "gained", 1),
    ]
    assert_rows(differences(*pruned_dfs), expected)


def test_detects_missing_duplicate_in_skewed_data_and_fully_prunes_equal_inputs(spark):
    source, target = (
        spark.range(start, 90_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
        for start in (0, 1)
    )
    assert_rows(differences_by_digests(source, target), [(0, "lost", 1)])
    assert [
        df.count() for df in prune_matching_rows(source, source.repartition(3))
    ] == [0, 0]


@pytest.mark.parametrize(
    ("source", "target", "options"),
    [
        (
            [("x", None), (None, None), ("ab", "c")],
            [(None, "x"), (None, None), (None, None), ("a", "bc")],
            {},
        ),
        ([("a", "1"), ("b", "2")] * 2, [("a", "2"), ("b", "1")] * 2, {"top_bits": 1}),
        (
            [(str(n), "old") for n in range(200)],
            [(str(n), "new") for n in range(200)],
            {"max_nodes": 10},
        ),
        ([], [("a", "b")], {}),
        ([], [], {}),
    ],
)
def test_digest_diff_matches_full_comparison(spark, source, target, options):
    dfs = make_df(spark, ROWS_SCHEMA, source), make_df(
        spark, ROWS_SCHEMA, target
    ).select("b", "a")
    assert_rows(
        differences_by_digests(*dfs, **options), collect_rows(differences(*dfs))
    )
