"""Tests for loading files with custom layouts and repairing rejected records. All records are synthetic."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendlake import cli
from spendlake.layouts import EXPENSES, TENDERS, Layout
from spendlake.model import ENTITIES
from spendlake.plans import queries
from spendlake.sources import loose_files
from spendlake.sources.queries import csv_scan_encodings
from spendlake.sources.stored_table import StoredTable
from tests.support import assert_rows, make_csv_line, make_df, collect_rows, write_csv

OPTIONS = ["--encoding", "ISO-8859-1", "--separator", "|", "--heading", "cod_ug=Órgão"]


def make_csv_text(layout: Layout, lines: list[str], unit_header: str = "cod_ug") -> str:
    return "\n".join([";".join(layout.names).replace("cod_ug", unit_header), *lines])


def read_entity_tables(spark, folder: Path) -> dict[str, list[tuple]]:
    return {
        name: collect_rows(StoredTable.open(spark, str(folder / name)).read())
        for name in ENTITIES
    }


@pytest.fixture
def inputs(tmp_path) -> list[str]:
    """Create expense and tender folders, each holding a Latin-1 CSV with a custom delimiter and header."""
    for layout in (EXPENSES, TENDERS):
        text = make_csv_text(
            layout, [make_csv_line(layout, nome_ug="Saúde")], "Órgão"
        ).replace(";", "|")
        (tmp_path / layout.name).mkdir()
        (tmp_path / layout.name / "old.csv").write_bytes(text.encode("latin-1"))
    return [str(tmp_path / layout.name) for layout in (EXPENSES, TENDERS)]


def test_load_accepts_custom_layout_and_guards_against_empty_overwrite(
    spark, inputs, tmp_path
):
    write_csv(tmp_path / "loose" / "small.csv", EXPENSES, [])
    load_args = ["load", *inputs, str(tmp_path / "tables")]
    cli.main([*load_args, *OPTIONS, "--loose", "UTF-16", str(tmp_path / "loose")])
    loaded = read_entity_tables(spark, tmp_path / "tables")
    assert "Saúde" in loaded["unidade_gestora"][0] and all(loaded.values())
    assert_rows(
        StoredTable.open(spark, str(tmp_path / "tables" / "undecodable")).read(),
        [("small.csv", "UTF-16")],
    )
    with pytest.raises(
        SystemExit, match="no record would replace .* mainly for bad_header"
    ):
        cli.main(load_args)
    assert read_entity_tables(spark, tmp_path / "tables") == loaded
    cli.main([*load_args, "--allow-empty"])
    assert not any(read_entity_tables(spark, tmp_path / "tables").values())


def test_account_and_ingest_accept_custom_layout(spark, inputs, tmp_path):
    cli.main(["account", *inputs, *OPTIONS, "--output", str(tmp_path / "fates")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "fates"))
        .filter("n_records > 0")
        .select("fate"),
        [("loaded",)] * 2,
    )
    cli.main(["ingest", inputs[0], str(tmp_path / "stream"), *OPTIONS])
    assert_rows(
        StoredTable.open(spark, str(tmp_path / "stream" / "staging"))
        .read()
        .select("nome_ug"),
        [("Saúde",)],
    )


def test_run_all_accepts_custom_layout_and_is_idempotent(spark, inputs, tmp_path):
    results = []
    for _ in range(2):
        cli.main(["run-all", *inputs, str(tmp_path), *OPTIONS])
        report = collect_rows(StoredTable.open(spark, str(tmp_path / "report")).read())
        results.append(
            (
                report,
                read_entity_tables(spark, tmp_path / "tables"),
                read_entity_tables(spark, tmp_path / "documents"),
            )
        )
    assert results[0] == results[1] and report == [
        ("000001", 2024, 1, *[Decimal(10)] * 3)
    ]


def test_unpack_files_limits_top_level_folder_and_partition_counts(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    max_tasks = max(48, 2 * spark.sparkContext.defaultParallelism)
    rows = [
        (f"ç %+{i // 2}.csv", "ISO-8859-1", b"\xe7\r\n%d" % i)
        for i in range(3 * max_tasks)
    ]
    files_df = make_df(
        spark, "arquivo string, codificacao string, conteudo binary", rows
    )
    (source,) = loose_files.unpack_files(files_df, str(tmp_path / "loose"), EXPENSES)
    unpacked_df = source.read(spark)
    assert_rows(
        unpacked_df,
        [(name, encoding, content + b"\n") for name, encoding, content in rows],
    )
    assert (
        len(list(Path(source.path).iterdir())) <= max_tasks
        and unpacked_df.rdd.getNumPartitions() <= max_tasks
    )
