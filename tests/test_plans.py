"""Test the physical plan properties that determine query scalability."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from spendlake.cli import discover_queries
from spendlake.documents.shapes import build_entity_documents
from spendlake.model import COMMITMENT, ENTITIES
from spendlake.normalize import entities
from spendlake.normalize.links import resolve_keys
from spendlake.operators.joins import lookup_optional
from spendlake.runtime import materialize
from spendlake.sources.dataset import Dataset
from tests.support import assert_rows, get_final_plan, collect_rows


@pytest.fixture
def plan_of(spark, sample_dir, configure, like_a_cluster):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    return lambda name: get_final_plan(discover_queries()[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name", ["conform_amounts", "conform_codes", "csv_header_check", "union_extracts"]
)
def test_narrow_transformations_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_period_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(data_empenho,2023-01-01)" in plan_of("period_filter")


def test_deduplication_applies_partial_window_limit_before_single_shuffle(plan_of):
    _, before_shuffle = plan_of("commitments").split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


@pytest.mark.parametrize(
    "name",
    ["spend_by_municipality_year", "join_related", "tender_execution", "top_suppliers"],
)
def test_reports_prune_text_columns_and_avoid_broadcasts_cross_joins_and_python_udfs(
    plan_of, name
):
    plan = plan_of(name)
    assert "GreaterThanOrEqual(ano,2023)" in plan
    assert not re.search(
        "historico|objeto|Broadcast|Cartesian|SinglePartition|Python", plan
    )


def get_shuffle_columns(df) -> list[str]:
    """Return the input columns of each shuffle in the DataFrame's physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", output.getvalue())


@pytest.mark.usefixtures("like_a_cluster")
def test_parent_joins_shuffle_description_column_once(spark, sample_dir):
    entity_tables = Dataset(spark, sample_dir).entities().with_shared_pass()
    tables = {
        **entity_tables,
        "empenho": materialize(entity_tables["empenho"], "commitments"),
    }
    for joined in (
        resolve_keys(COMMITMENT, tables["empenho"], tables),
        build_entity_documents(COMMITMENT, tables),
    ):
        assert (
            sum("historico" in columns for columns in get_shuffle_columns(joined)) == 1
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_lookup_optional_bypasses_join_for_null_keys(spark):
    df = spark.range(4).selectExpr("nullif(id % 2, 0) AS key")
    joined = lookup_optional(
        df, spark.range(2).selectExpr("id AS key", "'found' AS value"), ["key"]
    )
    join_branch, bypass_branch = get_final_plan(joined).rsplit("+- *", 3)[::2]
    assert (
        "Join" in join_branch
        and "Filter" in bypass_branch
        and "Exchange" not in bypass_branch
    )
    assert_rows(joined, [(None, None), (1, "found")] * 2)


def test_all_dimensions_are_built_from_one_scan_per_extract(
    spark, data_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        entities,
        "materialize",
        lambda df, label: plans.append(get_final_plan(df)) or materialize(df, label),
    )
    dataset = Dataset(spark, data_dir)
    shared_scan_tables = dataset.entities().with_shared_pass()
    assert [plan.count("FileScan") for plan in plans] == [2]
    for name in (name for name, entity in ENTITIES.items() if not entity.is_fact):
        assert all(
            "/members-" in path for path in shared_scan_tables[name].inputFiles()
        )
        assert_rows(shared_scan_tables[name], collect_rows(dataset.entities()[name]))
