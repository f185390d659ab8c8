"""Tests for catalog tables, co-located tables and rekeying. All records are synthetic."""

import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from spendlake.errors import TargetStateError
from spendlake.normalize import links
from spendlake.normalize.entities import DerivedEntities
from spendlake.sources.colocated import ColocatedPair
from spendlake.sources.dataset import SCHEMAS, Dataset
from spendlake.specs import spec_sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_final_plan,
    make_df,
    record,
    collect_rows,
)

BUDGET = {"cod_programa": "p", "cod_acao": "a", "valor_empenhado": Decimal(5)}
RECORDS = [
    record(
        1, cod_ug="u", cod_municipio="north", nome_programa="Health", ano=2023, **BUDGET
    ),
    record(2, cod_ug="v", cod_municipio="south", nome_programa="Roads", **BUDGET),
    record(3, cod_ug="v", cod_municipio="elsewhere", ano=2023, **BUDGET),
    record(4, cod_ug="w", **BUDGET),
]


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def expenses(spark):
    return make_df(spark, SCHEMAS["despesas"], RECORDS)


def test_colocated_join_avoids_shuffle_and_has_balanced_buckets(spark, tmp_path):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE id % 2000 END AS key"
    child_df = spark.range(30_000).selectExpr("id", key_expr)
    parent_df = spark.range(1500).selectExpr("id AS key", "-id AS v")
    ColocatedPair(spark, str(tmp_path)).store(
        child_df, parent_df, ["key"], ["id"], bucket_rows=2000
    )
    for table in spark.catalog.listTables("default", "colocated_*"):
        spark.sql(f"DROP TABLE default.{table.name}")
    joined_df = ColocatedPair(spark, str(tmp_path)).joined(["v"])
    assert "Exchange" not in get_final_plan(joined_df)
    assert_rows(
        joined_df,
        collect_rows(child_df.join(parent_df, "key", "left").select("id", "key", "v")),
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 15 and max(partition_sizes) < 2 * 2000


def test_colocated_join_raises_on_missing_tables_and_accepts_empty_tables(
    spark, tmp_path
):
    pair = ColocatedPair(spark, str(tmp_path))
    empty_df = spark.range(0).selectExpr("id", "id AS key")
    with pytest.raises(TargetStateError):
        pair.joined([])
    assert_rows(pair.store(empty_df, empty_df, ["key"], ["id"]).joined([]), [])


def test_denormalized_commitments_from_colocated_tables_match_sql_spec(
    spark, hostile_dir, tmp_path
):
    tables = Dataset(spark, hostile_dir).entities().with_shared_pass()
    denormalized_df = links.denormalize_commitments(
        tables, links.colocate_tenders(tables, str(tmp_path))
    )
    assert_matches_sql(denormalized_df, hostile_dir, spec_sql("join_related"))
