"""Tests for key consistency and referential integrity checks. All records are synthetic."""

import re
from decimal import Decimal

from spendlake.model import ACTION, PROGRAMME
from spendlake.normalize.links import resolve_keys, write_resolved
from spendlake.quality import queries
from spendlake.quality.reference_discovery import discover_references
from spendlake.specs import spec_sql
from tests.hostile_data import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_final_plan,
    make_df,
    record,
)


def test_tender_agreement_flags_null_mismatch_and_ignores_rows_outside_period(
    spark, tmp_path
):
    bids = [
        record(1, num_licitacao="null against a value", valor_licitacao=Decimal(5)),
        record(2, num_licitacao="null against a value"),
        record(3, num_licitacao="outside", modalidade="a"),
        record(4, num_licitacao="outside", modalidade="b", ano=2022),
        *[record(record_id, num_licitacao="all null") for record_id in (5, 6)],
    ]
    conflicts = queries.check_tender_agreement(
        spark, write_tables(tmp_path, {"licitacoes": bids})
    )
    assert_rows(
        conflicts,
        [("u", "null against a value", "valor_licitacao", "5.00", "5.00", True)],
    )


def test_orphan_rows_are_written_to_rejected_partition(spark, tmp_path):
    actions = make_df(
        spark, ACTION.schema, [("p", "linked"), ("q", "unknown"), (None, "incomplete")]
    )
    write_resolved(
        resolve_keys(
            ACTION, actions, {"programa": make_df(spark, PROGRAMME.schema, [("p",)])}
        ),
        f"{tmp_path}/out",
    )
    linked, rejected = (
        spark.read.parquet(f"{tmp_path}/out/outcome={outcome}")
        for outcome in ("linked", "rejected")
    )
    assert_rows(
        linked.selectExpr("cod_acao", "programa_id IS NOT NULL"), [("linked", True)]
    )
    assert_rows(
        rejected.select("cod_acao", "rejected_for"),
        [("unknown", "programa"), ("incomplete", "programa")],
    )


def test_discovers_global_reference_without_per_unit_match(spark):
    child = make_df(
        spark, "cod_ug string, code int", [("u", 1), ("u", 1), ("u", 2), ("u", None)]
    )
    parent = make_df(spark, "cod_ug string, code int", [("v", 1), ("v", 3), ("v", 4)])
    references = discover_references({"child": child, "parent": parent})
    assert_rows(references, [("global", "child.code", "parent.code", 2, 3, 1, 0.5, 1)])


def test_reference_discovery_shares_shuffles_across_scopes_without_label_keys(spark):
    df = make_df(spark, "cod_ug string, code int, copy int", [("u", 1, 1), ("v", 1, 2)])
    plan = get_final_plan(discover_references({"rows": df}))
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]
    assert [keys for keys in shuffle_keys if "value" in keys] == [
        ["value"],
        ["unit", "value", "child"],
    ]
    assert plan.count("Sort [value#") == 1


def test_reference_discovery_handles_null_units_duplicates_and_edge_case_strings(
    spark, tmp_path, like_a_cluster
):
    texts = [
        None,
        "",
        " ",
        "2024",
        "é" * 16,
        *("x" * length for length in (31, 32, 33, 63, 64, 65)),
    ]
    units = ["u", "v", None]
    expenses = [
        record(i, cod_ug=units[i % 3], historico=texts[i % 11], natureza=texts[i % 4])
        for i in range(40)
    ]
    bids = [
        record(i, cod_ug=units[i % 3], objeto=text) for i, text in enumerate(texts[:-1])
    ]
    folder = write_tables(
        tmp_path, {"despesas": expenses + expenses[:7], "licitacoes": bids * 2}
    )
    assert_matches_sql(
        queries.discover_references(spark, folder),
        folder,
        spec_sql("discover_references"),
    )


def test_empty_input_has_no_references(spark, empty_dir):
    assert_rows(queries.discover_references(spark, empty_dir), [])
