"""Tests for large CSV files with quoted newlines, checked against Python's csv module. All records are synthetic."""

import csv
import io
from random import Random

import pytest
from spendlake.layouts import Dialect, Field, Layout
from spendlake.sources import multiline
from spendlake.sources.csv_files import read_lines, scan_csv, scan_records
from tests.support import assert_rows, get_final_plan

LAYOUT = Layout("notes", (Field("a"), Field("b"), Field("c")), Dialect(multiline=True))
PARTS = [
    "plain",
    "é",
    '"',
    '""',
    ";",
    "\n",
    "\r\n",
    "\n\n",
    " ",
    '\nlooks;like;"a record"\n',
    "\na;b;c\n",
    "x\n" * 900,
]


def generate_csv_text(seed: int, line_ending: str) -> str:
    rng, buffer = Random(seed), io.StringIO()
    weights = [30, *[2] * (len(PARTS) - 2), 0.05]
    rows = [
        ["".join(rng.choices(PARTS, weights, k=rng.randint(0, 4))) for _ in "abc"]
        for _ in range(700)
    ]
    csv.writer(buffer, delimiter=";", lineterminator=line_ending).writerows(
        ["abc", *rows, "abc"]
    )
    return buffer.getvalue()


def parse_with_python(name: str, text: str) -> list[tuple]:
    reader = csv.reader(io.StringIO(text, newline="\n"), delimiter=";")
    rows = []
    line_number = 1
    for fields in reader:
        rows.append((name, line_number, *(field or None for field in fields)))
        line_number = reader.line_num + 1
    return rows[1:]


@pytest.mark.parametrize(
    ("split_bytes", "compiled"), [(1009, True), (4096, False), (10**8, True)]
)
def test_parsed_records_are_independent_of_split_size(
    spark, configure, monkeypatch, tmp_path, split_bytes, compiled
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.codegen.wholeStage": str(compiled),
        }
    )
    if not compiled:
        monkeypatch.setattr(multiline, "MAX_BROADCAST_SPLIT_BYTES", 0)
    texts = {
        "unix.csv": generate_csv_text(1, "\n"),
        "windows.csv": generate_csv_text(2, "\r\n").removesuffix("\r\n"),
        "empty.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(
            text.encode("utf-8-sig" if name == "windows.csv" else "utf-8")
        )
    expected = [
        row for name, text in texts.items() for row in parse_with_python(name, text)
    ]
    scan = scan_csv(spark, str(tmp_path), LAYOUT)
    assert_rows(scan.rows("line_number"), expected)
    assert scan.count_records() == len(expected)


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('c;b;a\n1;"é\n";3\n\n4;5;6\n'.encode("latin-1"))
    df = scan_csv(
        spark, str(tmp_path), LAYOUT.with_dialect(encoding="ISO-8859-1")
    ).rows("line_number")
    assert_rows(df, [("a.csv", 2, "3", "é\n", "1"), ("a.csv", 5, "6", "5", "4")])
    plan = get_final_plan(df)
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan


def test_stray_and_unclosed_quotes_do_not_drop_lines(spark, tmp_path):
    lines = [
        "a;b;c",
        '1;3/4" pipe;x',
        '2;"too',
        "long" * 100,
        '";x',
        '3;"fits',
        '";x',
        '4;"never closed',
        "",
        "5;y;z",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    assembled = multiline.assemble_records(
        read_lines(spark.read, str(tmp_path), LAYOUT), LAYOUT.dialect, 300
    )
    records = scan_records(assembled, LAYOUT).records
    rejected = [
        (line_number, lines[line_number - 1], "open_quote")
        for line_number in (3, 4, 5, 8, 9, 10)
    ]
    expected = [(2, lines[1], None), (6, '3;"fits\n";x', None), *rejected]
    assert_rows(records.select("line_number", "raw", "problem"), expected)
