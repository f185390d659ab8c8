"""Tests for load integrity checks: reported violations and scan counts. All records are synthetic."""

from dataclasses import replace

import pytest

from spendlake.errors import IntegrityError
from spendlake.model import COMMITMENT
from spendlake.quality.integrity import require_integrity
from spendlake.runtime import materialize
from tests.support import make_df

FOREIGN_KEYS = {
    name: "1" for rel in COMMITMENT.relationships for name in rel.parent.key
}


def make_commitment(number: str | None, **overrides: str | None) -> dict:
    return {"ano": 2024, "num_empenho": number, **FOREIGN_KEYS, **overrides}


def parents(spark, rows: list[dict]) -> dict:
    return {
        rel.parent.name: make_df(spark, rel.parent.schema, rows)
        for rel in COMMITMENT.relationships
    }


def test_scans_commitments_once_for_primary_key_and_once_for_all_foreign_keys(
    spark, monkeypatch, capsys
):
    commitments_df = materialize(
        make_df(spark, COMMITMENT.schema, [make_commitment("1"), make_commitment("2")]),
        "commitments",
    )
    original_first = type(commitments_df).first
    monkeypatch.setattr(
        type(commitments_df), "first", lambda df: df.explain() or original_first(df)
    )
    require_integrity(COMMITMENT, commitments_df, parents(spark, [FOREIGN_KEYS]))
    assert capsys.readouterr().out.count("FileScan") == 2


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("rows", "members", "n_violations", "example"),
    [
        (
            [
                make_commitment("1", cod_acao=None),
                make_commitment("2", cod_acao=None),
                make_commitment("3", cod_obra="unknown"),
            ],
            [FOREIGN_KEYS, FOREIGN_KEYS, {**FOREIGN_KEYS, "cod_acao": None}, {}],
            1,
            'no acao for {"cod_programa":"1","cod_acao":null}',
        ),
        (
            [
                make_commitment("1", cod_fonte="2"),
                make_commitment("1"),
                make_commitment(None),
            ],
            [FOREIGN_KEYS, {"doc_fornecedor": "2"}],
            3,
            'no fonte_recurso for {"cod_fonte":"2"}',
        ),
        (
            [make_commitment("1")] * 2,
            [FOREIGN_KEYS],
            1,
            'repeated or incomplete key {"ano":2024,"cod_ug":"1","num_empenho":"1"}',
        ),
        (
            [make_commitment("1", cod_acao="")],
            [],
            5,
            'no acao for {"cod_programa":"1","cod_acao":""}',
        ),
    ],
)
def test_each_null_duplicate_or_unmatched_key_counts_as_one_violation(
    spark, rows, members, n_violations, example
):
    with pytest.raises(IntegrityError) as exc_info:
        require_integrity(
            COMMITMENT, make_df(spark, COMMITMENT.schema, rows), parents(spark, members)
        )
    assert (
        str(exc_info.value)
        == f"empenho has {n_violations} violations, such as: {example}"
    )


def test_empty_input_passes_integrity_checks(spark):
    require_integrity(
        COMMITMENT,
        make_df(spark, COMMITMENT.schema, []),
        parents(spark, [FOREIGN_KEYS, {}]),
    )
