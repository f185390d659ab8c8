"""Tests for reading CSV files. The malformed files are synthetic."""

import csv
import gzip
import io
import random
import re

import pytest
from pyspark.sql import functions as F

from spendlake.functions.delimited import split_fields
from spendlake.layouts import EXPENSES, Dialect, Field, Layout
from spendlake.sources import csv_files, loose_files, queries
from spendlake.sources.csv_files import scan_csv
from spendlake.sources.line_archive import unpack_lines
from tests.hostile_data import BOM
from tests.support import assert_rows, get_final_plan, make_df, sql_rows

TWO_FIELD_LAYOUT = Layout("pair", (Field("a"), Field("b")))


@pytest.mark.parametrize("dialect", [Dialect(), Dialect(separator="|", quote="'")])
def test_quoted_values_round_trip(spark, dialect):
    rng, cases = random.Random(3), []
    for _ in range(2000):
        values = [
            "".join(rng.choices("a\"';| \t\\#\r\n\0é", k=rng.randrange(5)))
            for _ in range(3)
        ]
        line = io.StringIO()
        csv.writer(line, delimiter=dialect.separator, quotechar=dialect.quote).writerow(
            values
        )
        cases.append((line.getvalue().removesuffix("\r\n"), values))
    cases.append((dialect.quote * 200_002, [dialect.quote * 100_000]))
    lines_df = make_df(spark, "line string", [case[:1] for case in cases])
    assert_rows(
        lines_df.withColumn("values", split_fields(F.col("line"), dialect)), cases
    )


def test_maps_columns_by_header_and_accounts_for_every_record(spark, tmp_path):
    (tmp_path / "one 100%+.csv").write_bytes(
        f'{BOM}a;b\r\n"x ""y""; z";""\r\n \r\n3;4;5\r\n6\r\na;b'.encode()
    )
    (tmp_path / "two.csv").write_bytes(b"b;a\n2; 1\n\xff;1\n")
    (tmp_path / "wrong.csv").write_text("a;c\n1;2\n")
    (tmp_path / "empty.csv").touch()
    scan = scan_csv(spark, str(tmp_path), TWO_FIELD_LAYOUT)
    assert_rows(
        scan.rows(),
        [
            ("one 100%+.csv", 'x "y"; z', None),
            ("one 100%+.csv", "a", "b"),
            ("two.csv", " 1", "2"),
        ],
    )
    problem_counts_df = scan.records.groupBy("problem").count()
    assert_rows(
        problem_counts_df,
        [(None, 3), ("field_count", 2), ("bad_encoding", 1), ("bad_header", 1)],
    )
    assert scan.count_records() == 7
    assert_rows(scan.refused_files(), [("wrong.csv", "a;c", ["b"], ["c"])])


def test_declared_latin_1_encoding_preserves_accents(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes("a;b\r\nAção;é\r\n".encode("latin-1"))
    scan = scan_csv(
        spark, str(tmp_path), TWO_FIELD_LAYOUT.with_dialect(encoding="ISO-8859-1")
    )
    assert_rows(scan.rows(), [("old.csv", "Ação", "é")])


def test_supports_header_aliases_and_compressed_files(spark, tmp_path):
    (tmp_path / "other.csv.gz").write_bytes(gzip.compress(b"b,Coluna A\n2,1\n"))
    scan = scan_csv(
        spark,
        str(tmp_path),
        TWO_FIELD_LAYOUT.with_headings(a="Coluna A").with_dialect(separator=","),
    )
    assert_rows(scan.rows().select("a", "b"), [("1", "2")])
    with pytest.raises(ValueError, match="no field c"):
        TWO_FIELD_LAYOUT.with_headings(c="Coluna C")


@pytest.mark.parametrize("broadcast_limit", [0, csv_files.MAX_BROADCAST_HEADER_BYTES])
def test_reads_header_only_from_first_file_split(
    spark, tmp_path, configure, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_HEADER_BYTES", broadcast_limit)
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    (tmp_path / "long.csv").write_text("b;a\n" + "b;a\n2;1\n" * 100)
    rows_df = scan_csv(spark, str(tmp_path), TWO_FIELD_LAYOUT).rows()
    assert_rows(rows_df.groupBy("a", "b").count(), [("1", "2", 100), ("a", "b", 100)])


def test_keeps_repeated_headers_as_records_in_single_scan(spark, tmp_path):
    (tmp_path / "fine.csv").write_text("a;b\n1;2\na;b\na;b\n")
    (tmp_path / "foreign.csv").write_text("x;y\n1;2\nx;y\n")
    records_df = scan_csv(spark, str(tmp_path), TWO_FIELD_LAYOUT).records.select(
        "raw", "problem"
    )
    assert_rows(
        records_df,
        [
            ("1;2", None),
            ("a;b", None),
            ("a;b", None),
            ("1;2", "bad_header"),
            ("x;y", "bad_header"),
        ],
    )
    assert get_final_plan(records_df).count("FileScan text") == 1


def test_loose_file_header_is_first_non_blank_line(spark):
    files_df = make_df(
        spark,
        "arquivo string, codificacao string, conteudo binary",
        [("f", None, b"\r\n \t\nb\n\n2\n")],
    )
    assert_rows(
        loose_files.parse_files(files_df, TWO_FIELD_LAYOUT).select("problem", "a", "b"),
        [(None, None, "2")],
    )


def test_large_archived_file_round_trips_through_part_files(spark, tmp_path):
    lines = [("big.csv", 1, "b;a")] + [
        ("big.csv", n, f"{n};x") for n in range(30, 1, -1)
    ]
    unpack_lines(
        make_df(spark, "arquivo string, num_linha long, linha string", lines),
        str(tmp_path),
        10,
    )
    assert [path.read_text().split()[0] for path in tmp_path.rglob("part-*.txt")] == [
        "b;a"
    ] * 4
    assert_rows(
        scan_csv(spark, str(tmp_path), TWO_FIELD_LAYOUT).rows(),
        [("big.csv", "x", str(n)) for n in range(2, 31)],
    )


def test_reads_loose_files_from_directory_and_reports_undecodable_files(
    spark, tmp_path
):
    (tmp_path / "fine.csv").write_bytes(b'b;c\n"two\r\nlines";x\nshort\n')
    (tmp_path / "latin.csv").write_bytes("a;b\né;1".encode("latin-1"))
    files_df = loose_files.read_small_files(spark, str(tmp_path))
    assert_rows(loose_files.undecodable_files(files_df), [("latin.csv", None)])
    records_df = loose_files.parse_files(files_df, TWO_FIELD_LAYOUT).select(
        "problem", "a", "b"
    )
    assert_rows(
        records_df, [(None, None, "two\r\nlines"), ("field_count", None, "short")]
    )


def read_decoded_files(data_dir: str) -> dict[str, str | None]:
    def decode(encoding: str | None, content: bytes) -> str | None:
        try:
            is_supported = encoding in (None, "UTF-8", "ISO-8859-1")
            return (
                content.decode(encoding or "UTF-8").removeprefix(BOM)
                if is_supported
                else None
            )
        except UnicodeDecodeError:
            return None

    return {
        name: decode(encoding, content)
        for name, encoding, content in sql_rows(data_dir, "FROM arquivos_avulsos")
    }


def test_loose_file_parsing_matches_stdlib_csv_reader(spark, data_dir):
    expected = []
    for name, text in read_decoded_files(data_dir).items():
        body = re.sub(r"\A(?:[ \t]*\r?\n)*", "", text or "")
        header, *records = list(
            csv.reader(io.StringIO(body, newline=""), delimiter=";")
        ) or [[]]
        expected += [
            (
                name,
                *[
                    (values[header.index(field)] or None) if field in header else None
                    for field in EXPENSES.names
                ],
            )
            for values in records
            if values and len(values) == len(header)
        ]
    assert expected
    assert_rows(queries.csv_scan_encodings(spark, data_dir), expected)


def test_header_check_matches_python_reference(spark, data_dir):
    def classify_header(text: str | None) -> tuple:
        if not text:
            return "undecodable" if text is None else "empty", None, None
        names = text.replace("\r\n", "\n").split("\n")[0].split(";")
        status = "ok" if names == EXPENSES.names else "reordered"
        if sorted(names) != sorted(EXPENSES.names):
            status = "different"
        return (
            status,
            sorted({*EXPENSES.names} - {*names}),
            sorted({*names} - {*EXPENSES.names}),
        )

    expected = [
        (name, *classify_header(text))
        for name, text in read_decoded_files(data_dir).items()
    ]
    assert_rows(queries.csv_header_check(spark, data_dir), expected)
