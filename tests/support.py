"""Test helpers for comparing Spark results with reference SQL and building small DataFrames."""

from __future__ import annotations

import math
import re
import unicodedata
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlake.layouts import FieldKind, Layout

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect(data_dir: str):
    """Open a DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Missing columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def record(number: int, **values: Any) -> dict:
    """Build a synthetic 2024 expense or tender record with all key columns populated."""
    received_at = datetime(2024, 6, 1, tzinfo=timezone.utc)
    defaults = {
        "arquivo": "a.csv",
        "recebido_em": received_at,
        "ano": 2024,
        "cod_ug": "u",
        "num_empenho": str(number),
    }
    return {"id_registro": number, **defaults, **values}


def make_csv_line(layout: Layout, **values: str) -> str:
    """Build a valid synthetic CSV record for 2024, with optional field overrides."""
    defaults = {
        FieldKind.TEXT: "t",
        FieldKind.CODE: "1",
        FieldKind.YEAR: "2024",
        FieldKind.DATE: "01/02/2024",
        FieldKind.AMOUNT: "10,00",
    }
    return ";".join(
        values.get(field.name, defaults[field.kind]) for field in layout.fields
    )


def write_csv(path: Path, layout: Layout, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([";".join(layout.names), *lines]), encoding="utf-8")


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def capture_write_plans(monkeypatch) -> list[tuple[str, str]]:
    """Return a list that collects the path and final plan of every subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_capture_plan(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        plans.append((path, get_final_plan(writer._df)))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    return plans


def reference_fold(text: str | None) -> str:
    """Normalise text in pure Python: strip accents, uppercase and collapse non-alphanumeric runs to a space."""
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", text or "")
        if not unicodedata.combining(char)
    )
    return re.sub("[^A-Z0-9]+", " ", unaccented.upper()).strip()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order. Timestamps are in UTC."""
    return _sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order. Only doubles use a tolerance."""
    actual = collect_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame matches the SQL query's column names, primitive types and rows."""
    sql_schema = [
        (name, sql_type) for name, sql_type, *_ in sql_rows(data_dir, f"DESCRIBE {sql}")
    ]
    assert df.columns == [name for name, _ in sql_schema]
    for (name, spark_type), (_, sql_type) in zip(df.dtypes, sql_schema):
        if not re.match("array|struct", spark_type):
            assert spark_type == _SPARK_TYPES.get(
                sql_type, sql_type.lower()
            ), f"{name} is {spark_type}, expected {sql_type}"
    assert_rows(df, sql_rows(data_dir, sql))


def _to_tuples(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_tuples, value)) if isinstance(value, (list, tuple)) else value


def _sort_rows(rows) -> list[tuple]:
    def sort_key(value: Any) -> tuple:
        if isinstance(value, tuple):
            return (1, tuple(map(sort_key, value)))
        return (
            (0, 0)
            if value is None
            else (1, float(f"{value:.6e}") if isinstance(value, float) else value)
        )

    return sorted(map(_to_tuples, rows), key=sort_key)


def _is_close(found: Any, wanted: Any) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return found == wanted
