"""Tests for loading, resuming a load and exporting to other stores. All records are synthetic."""

import gzip
import json
from dataclasses import dataclass, field, replace
from pathlib import Path

import pytest

from spendlake import cli
from spendlake.documents import shapes
from spendlake.errors import IntegrityError
from spendlake.layouts import EXPENSES, TENDERS
from spendlake.metrics.recorder import MetricsRecorder
from spendlake.model import ACTION, PROGRAMME
from spendlake.normalize.entities import current_bids, current_commitments
from spendlake.plans import queries
from spendlake.plans.relational_load import RelationalLoad
from spendlake.plans.republication import load_years
from spendlake.quality.integrity import require_integrity
from spendlake.reports.tenders import summarize_competition
from spendlake.specs import spec_sql
from tests.support import assert_matches_sql, make_csv_line, make_df, write_csv

BAD_LINE = make_csv_line(EXPENSES, valor_empenhado="1.5", cod_acao="")


def write_inputs(folder: Path) -> dict[str, str]:
    expenses = [
        make_csv_line(EXPENSES, valor_empenhado="99,00"),
        make_csv_line(
            EXPENSES, data_empenho="02/02/2024", historico="  latest \t version"
        ),
        make_csv_line(EXPENSES, num_empenho="2", cod_obra=""),
        make_csv_line(EXPENSES, ano="2025", num_licitacao="unknown", nome_ug="renamed"),
        make_csv_line(EXPENSES, ano="2022", cod_ug="9"),
        BAD_LINE,
    ]
    write_csv(folder / "expenses" / "e.csv", EXPENSES, expenses)
    write_csv(
        folder / "tenders" / "t.csv",
        TENDERS,
        [make_csv_line(TENDERS), make_csv_line(TENDERS, doc_fornecedor="2")],
    )
    return {
        EXPENSES.name: str(folder / "expenses"),
        TENDERS.name: str(folder / "tenders"),
    }


@dataclass
class ResumedLoad:
    load: RelationalLoad
    metrics: MetricsRecorder
    folders_after_stop: dict[str, list[str]]


@pytest.mark.parametrize(
    ("actions", "complaint"),
    [
        ([("p", "a"), ("p", "a")], "repeated or incomplete key"),
        ([("p", None)], "repeated or incomplete key"),
        ([("q", "a")], "no programa"),
    ],
)
def test_primary_and_foreign_key_violations_raise_integrity_error(
    spark, actions, complaint
):
    parents = {"programa": make_df(spark, PROGRAMME.schema, [("p",)])}
    with pytest.raises(IntegrityError, match=complaint):
        require_integrity(ACTION, make_df(spark, ACTION.schema, actions), parents)


def test_cli_writes_query_result_and_exits_on_missing_table(
    spark, sample_dir, tmp_path
):
    cli.main(
        ["query", "funding_sources", sample_dir, "--output", str(tmp_path / "result")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        sample_dir,
        spec_sql("funding_sources"),
    )
    with pytest.raises(SystemExit, match="there is no table"):
        cli.main(["migrate", str(tmp_path / "absent"), str(tmp_path / "documents")])
