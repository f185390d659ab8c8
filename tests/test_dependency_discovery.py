"""Tests for the functional dependency lattice search against a brute-force reference. All records are synthetic."""

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import pytest

from spendlake.quality import dependency_discovery
from spendlake.quality.dependency_discovery import discover_dependencies
from tests.support import assert_rows, make_df, capture_write_plans

DETERMINANTS = ["hot", "b", "c", "row", "never"]
SCHEMA = "hot int, b int, c string, row int, never string, of_pair string, of_three int, noisy int, values double"


def generate_records(count: int) -> list[dict]:
    rng, records = Random(5), []
    for _ in range(count):
        hot = rng.choice([0, 0, 1, rng.randrange(40)])
        b = rng.randrange(4)
        c = rng.choice(["", "c", "C "])
        derived_fields = {
            "of_pair": f"{'long ' * 9}{hot * b % 7}",
            "of_three": (hot + b + len(c)) % 5,
        }
        noisy_fields = {
            "noisy": b if rng.random() < 0.95 else 9,
            "values": rng.choice([0.5, 1.5]),
        }
        full_record = {
            "hot": hot,
            "b": b,
            "c": c,
            "row": rng.randrange(count),
            "never": None,
            **derived_fields,
            **noisy_fields,
        }
        records.append(
            {
                name: value if rng.random() < 0.9 else None
                for name, value in full_record.items()
            }
        )
    return records


def brute_force_dependencies(
    records: list[dict], max_lhs_size: int, max_violation_percent: float
) -> list[tuple]:
    dependencies = {}
    for lhs in [
        lhs
        for size in range(1, max_lhs_size + 1)
        for lhs in combinations(DETERMINANTS, size)
    ]:
        for rhs in set(records[0]) - set(lhs):
            groups = defaultdict(Counter)
            for record in records:
                if all(record[name] is not None for name in (*lhs, rhs)):
                    groups[tuple(record[name] for name in lhs)][record[rhs]] += 1
            n_records = sum(group.total() for group in groups.values())
            n_violations = n_records - sum(
                max(group.values()) for group in groups.values()
            )
            if n_records and 100 * n_violations <= max_violation_percent * n_records:
                dependencies[lhs, rhs] = n_records, len(groups), n_violations
    return [
        (f"{'+'.join(lhs)}>{rhs}", *stats)
        for (lhs, rhs), stats in dependencies.items()
        if not any(
            rhs == other_rhs and set(other_lhs) < set(lhs)
            for other_lhs, other_rhs in dependencies
        )
    ]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("max_left", "percent", "block_rows"), [(3, 5, 10_000), (3, 5, 20), (2, 0, 100)]
)
def test_minimal_dependencies_match_brute_force_regardless_of_block_size(
    spark, max_left, percent, block_rows
):
    records = generate_records(900)
    expected = brute_force_dependencies(records, max_left, percent)
    assert "hot+b>of_pair" in [row[0] for row in expected]
    dependencies_df = discover_dependencies(
        make_df(spark, SCHEMA, records), DETERMINANTS, max_left, percent, block_rows
    )
    assert_rows(dependencies_df, expected)


def test_handles_empty_input_and_levels_without_candidates(spark):
    assert_rows(
        discover_dependencies(make_df(spark, SCHEMA, []), DETERMINANTS, max_left=1), []
    )
    assert_rows(
        discover_dependencies(make_df(spark, "a int, b int", [(1, 2)] * 2), ["a"], 2),
        [("a>b", 2, 1, 0)],
    )


def test_three_levels_share_one_shuffle_of_dictionary_encoded_and_literal_values(
    spark, monkeypatch
):
    monkeypatch.setattr(dependency_discovery, "NUMBERED_VALUES", 4)
    records = generate_records(900)
    plans = capture_write_plans(monkeypatch)
    dependencies_df = discover_dependencies(
        make_df(spark, SCHEMA, records), DETERMINANTS, block_rows=200
    )
    assert_rows(dependencies_df, brute_force_dependencies(records, 3, 5))
    assert sum(plan.count("FlatMapGroupsInArrow") for _, plan in plans) == 1


def test_counts_values_once_and_validates_all_levels_in_one_pass(
    spark, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    records = [
        (a, b, c, a, a ^ b, a ^ b ^ c) for a, b, c in product([0, 1], repeat=3)
    ] * 3
    schema = "a int, b int, c int, of_one int, of_two int, of_three int"
    plans = capture_write_plans(monkeypatch)
    dependencies_df = discover_dependencies(
        make_df(spark, schema, records).coalesce(1), ["a", "b", "c"]
    )
    assert_rows(
        dependencies_df,
        [
            ("a>of_one", 24, 2, 0),
            ("a+b>of_two", 24, 4, 0),
            ("a+b+c>of_three", 24, 8, 0),
        ],
    )
    assert [
        sum(plan.count(f"/{table}-") for _, plan in plans)
        for table in ("compact", "packed")
    ] == [2, 2]


@pytest.mark.parametrize("numbered_values", [0, 100])
def test_finds_composite_determinant_when_subset_fails_only_exact_validation(
    spark, monkeypatch, numbered_values
):
    monkeypatch.setattr(dependency_discovery, "NUMBERED_VALUES", numbered_values)
    # Column `b` is constant within each partition, so `a` alone appears to determine the other columns.
    records_df = spark.range(0, 24, 1, 2).selectExpr(
        "array('', repeat('long', 9), NULL)[id % 3] AS a",
        "id div 12 AS b",
        "id % 3 + id div 12 AS c",
        "NULL + 1 AS d",
    )
    assert_rows(discover_dependencies(records_df, ["a", "b"]), [("a+b>c", 16, 4, 0)])
