"""Tests for value-based column matching and the underlying assignment solver."""

from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlake.errors import IntegrityError
from spendlake.layouts import EXPENSES
from spendlake.normalize import queries
from spendlake.normalize.column_matching import (
    fit_feature_weights,
    match_columns,
    resolve_column_mapping,
    table_cells,
)
from spendlake.operators.assignment import solve_assignment
from spendlake.runtime import materialize
from spendlake.sources.dataset import Dataset
from spendlake.sources.queries import csv_scan_encodings
from tests.support import assert_rows, collect_rows


@pytest.mark.parametrize("shape", [(1, 1), (1, 3), (3, 1), (3, 3), (4, 2), (3, 4)])
def test_assignments_and_margins_match_brute_force(shape):
    for scores in np.random.default_rng(0).integers(-4, 9, (60, *shape)).astype(float):
        candidates = set(permutations([*range(shape[1]), *[None] * shape[0]], shape[0]))
        totals = {
            candidate: sum(
                row[col] for row, col in zip(scores, candidate) if col is not None
            )
            for candidate in candidates
        }
        assignment, margins = solve_assignment(scores)
        assert totals[tuple(assignment)] == (best := max(totals.values()))
        assert margins == [
            best
            - max(totals[candidate] for candidate in candidates if candidate[i] != col)
            for i, col in enumerate(assignment)
        ]


def test_maps_renamed_and_reordered_columns_and_flags_duplicates_as_ambiguous(
    spark, sample_dir
):
    dataset = Dataset(spark, sample_dir)
    extra_columns = {
        "unknown": F.sha2(F.col("id_registro").cast("string"), 256),
        "copy": F.col("natureza"),
    }
    records_df = (
        dataset.table("despesas_texto").withColumns(extra_columns).drop("id_registro")
    )
    names = Random(1).sample(records_df.columns, len(records_df.columns))
    name_by_header = {f"col. {position}": name for position, name in enumerate(names)}
    cells_df = table_cells(
        records_df.select(*names).toDF(*name_by_header).repartition(3), "delivery"
    )
    matches_df = materialize(
        match_columns(
            cells_df, fit_feature_weights(dataset.table("despesas"), EXPENSES), EXPENSES
        ),
        "matched",
    )

    assert {
        name_by_header[row.heading] for row in matches_df.filter("ambiguous").collect()
    } == {"natureza", "copy"}
    with pytest.raises(IntegrityError, match="natureza"):
        resolve_column_mapping(matches_df, "delivery")
    mapping = resolve_column_mapping(
        matches_df, "delivery", {f"col. {names.index('natureza')}": "natureza"}
    )
    assert mapping == {
        header: name
        for header, name in name_by_header.items()
        if name not in extra_columns
    }


def test_small_file_matching_is_accurate_and_independent_of_partitioning(
    spark, sample_dir, request
):
    rows = collect_rows(queries.match_columns(spark, sample_dir))
    outcomes = [
        (field == name, is_ambiguous)
        for _, _, name, n, field, is_ambiguous in rows
        if n >= 10 and name in EXPENSES.names
    ]
    assert np.mean([is_correct for is_correct, _ in outcomes]) >= 0.97
    assert (
        np.mean(
            [is_correct and not is_ambiguous for is_correct, is_ambiguous in outcomes]
        )
        >= 0.7
    )
    assert all(is_correct or is_ambiguous for is_correct, is_ambiguous in outcomes)
    assigned_fields = [(row[0], row[4]) for row in rows if row[4]]
    assert len(assigned_fields) == len(set(assigned_fields))
    request.getfixturevalue("like_a_cluster")
    assert_rows(queries.match_columns(spark, sample_dir), rows)


def test_sources_match_files_with_parsed_records(spark, hostile_dir, empty_dir):
    sources_df = queries.match_columns(spark, hostile_dir).filter(
        "source != 'despesas_texto'"
    )
    expected = collect_rows(
        csv_scan_encodings(spark, hostile_dir).groupBy("arquivo").count()
    )
    assert_rows(sources_df.select("source", "n_records").distinct(), expected)
    assert_rows(queries.match_columns(spark, empty_dir), [])
