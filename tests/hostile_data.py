"""Generate a small adversarial dataset that still satisfies the tables' data contracts.

All names, tax IDs and malformed lines are synthetic. Values are sampled from short lists so that
ties, duplicates and boundary values are common.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spendlake.layouts import EXPENSES, TENDERS, Field, FieldKind, Layout
from spendlake.sources.dataset import SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

NAMES = [
    "Ação Ltda",
    "ACAO LTDA.",
    "Ac\N{COMBINING CEDILLA}a\N{COMBINING TILDE}o  ltda",
    f" Zé{NBSP}& Cia\t",
    "zebra",
    "Zebra ",
    "",
    " ",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
]
TEXTS = [
    *NAMES,
    'tubo de 3/4"; "novo"',
    "a\r\nb\n",
    "back\\slash",
    "null",
    "x\N{LINE SEPARATOR}",
    "longo é " * 5000,
]
AMOUNTS = [
    *map(
        Decimal,
        [
            "0",
            "-0.01",
            "-300000",
            "0.01",
            "100",
            "100",
            "25000",
            "25000",
            "50000",
            "50000.01",
            "250000",
        ],
    ),
    Decimal("500000"),
    Decimal("9999999999999999.99"),
]
DATES = [
    *(
        date(2024, 1, 1) + timedelta(days)
        for days in (-30, -1, 0, 0, 7, 8, 28, 29, 30, 59, 200, 400)
    ),
    *(
        date(2022, 12, 31),
        date(2023, 1, 1),
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(1, 1, 1),
        date(9999, 12, 31),
    ),
]
TYPED_VALUES = {
    "ano": [2022, 2023, 2023, 2024, 2024, 2024, 2025, 2025, 2026, 2**31 - 1],
    "cod_municipio": ["001", "002", "1", ""],
    "cod_ug": ["000101"] * 5 + ["000102", "000102", "00010", "", "é"],
    "num_empenho": [f"{n:07d}" for n in range(1, 400, 2)]
    + ["1", "12\n", "x", "", "9" * 18, "9" * 19, "١"] * 3,
    "doc_fornecedor": ["11111111000101"] * 8
    + ["11111111000202", "00011111111101", "00011111111102", "", "22", "3"],
    "num_licitacao": [
        None,
        None,
        "000001/2024",
        "000001/2024",
        "000002/2024",
        "1/2023",
        "",
        "1000001/2024",
        "9/2025",
    ],
    "situacao_proposta": [
        "Vencedora",
        "Vencedora",
        "Perdedora",
        "Perdedora",
        "Desclassificada",
        "vencedora",
    ],
    "historico": TEXTS,
    "objeto": TEXTS,
}
WELL_FORMED = {
    FieldKind.YEAR: ["2022", "2023", " 2024", "2024", f"2025{NBSP}", "0000"],
    FieldKind.DATE: [
        "1/2/2023",
        "29/02/2024",
        "2024-02-29",
        "\t31/12/2099 ",
        "01/01/1900",
    ],
    FieldKind.AMOUNT: [
        "1.234,56",
        "-0,5",
        "1.234",
        "-0",
        " 7 ",
        "0" * 30 + "1",
        "9.999.999.999.999.999,99",
        "000.001",
    ],
    FieldKind.CODE: ["1", "001", "0.0-2", f" 0{NBSP}3/", "12"],
}
MALFORMED = {
    FieldKind.YEAR: ["24", "20 24", "+202", "２０２４", "2024\N{NEXT LINE}"],
    FieldKind.DATE: [
        "29/02/2023",
        "00/00/0000",
        "01/02/24",
        "2024-2-3",
        "001/2/2023",
        "31/12/1899",
        "1/1/2024 10:00",
    ],
    FieldKind.AMOUNT: [
        "1234.56",
        "1,005",
        ",50",
        "R$ 5,00",
        "1" + "0" * 16,
        "1.23",
        "1 000",
        "1e3",
        "--1",
        "1234.567",
    ],
    FieldKind.CODE: ["***", "1a", "-./", "0" * 15, "١", "1\N{LINE SEPARATOR}"],
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset as Parquet. Missing tables are written empty and missing columns are filled with nulls."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=200)
    return str(output_dir)


def generate_adversarial_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    republished = [
        row
        for row in _generate_typed_extract(rng, EXPENSES, 500)
        if row["ano"] not in (2023, 2026)
    ]
    return {
        "despesas": _generate_typed_extract(rng, EXPENSES, 1200),
        "despesas_republicadas": republished,
        "licitacoes": _generate_typed_extract(rng, TENDERS, 250),
        "despesas_texto": [
            {"id_registro": n, **_generate_text_record(rng, EXPENSES, 0.5)}
            for n in range(300)
        ],
        "despesas_csv": _generate_archived_lines(rng, EXPENSES),
        "licitacoes_csv": _generate_archived_lines(rng, TENDERS),
        "arquivos_avulsos": [
            _generate_small_file(rng, file_index) for file_index in range(60)
        ],
        "metricas_etl": _generate_load_log(rng),
        "licitacoes_republicadas": [
            row
            for row in _generate_typed_extract(rng, TENDERS, 120)
            if row["ano"] in (2022, 2024)
        ],
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_arrival_time(rng: random.Random) -> datetime:
    return datetime(2024, 2, 1, tzinfo=timezone.utc) + timedelta(
        days=rng.choice([-365, -30, 0, 0, 29, 30, 31, 335, 365, 366]),
        minutes=rng.choice([0, 0, 30, 60, 120]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _generate_typed_extract(
    rng: random.Random, layout: Layout, n_rows: int
) -> list[dict]:
    defaults = {
        FieldKind.TEXT: NAMES,
        FieldKind.CODE: ["01", "02", "1", ""],
        FieldKind.DATE: DATES,
        FieldKind.AMOUNT: AMOUNTS,
    }

    def sample_value(field: Field):
        return (
            None
            if rng.random() < 0.08
            else rng.choice(TYPED_VALUES.get(field.name) or defaults[field.kind])
        )

    rows = [
        {
            "id_registro": record_id,
            "arquivo": rng.choice(["a.csv", "A.csv", ""]),
            "recebido_em": _random_arrival_time(rng),
        }
        | {field.name: sample_value(field) for field in layout.fields}
        for record_id in rng.sample(range(-n_rows, n_rows), n_rows)
    ]
    return _with_duplicates(rng, rows)


def _generate_text_record(
    rng: random.Random, layout: Layout, error_rate: float
) -> dict[str, str | None]:
    def sample_text(field: Field) -> str | None:
        if field.kind is FieldKind.TEXT:
            return rng.choice([*TYPED_VALUES.get(field.name, NAMES), None])
        if rng.random() < error_rate:
            return rng.choice([*MALFORMED[field.kind], None, "", f" {NBSP}\r"])
        return rng.choice(WELL_FORMED[field.kind])

    return {field.name: sample_text(field) for field in layout.fields}


def _format_csv_line(rng: random.Random, values) -> str:
    def format_field(value: str) -> str:
        needs_quotes = any(char in value for char in ';"\r\n') or rng.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ";".join(format_field(value or "") for value in values)


def _generate_archived_lines(rng: random.Random, layout: Layout) -> list[dict]:
    shuffled_columns = rng.sample(layout.names, len(layout.names))
    files = {
        "plain.csv": (layout.names, ";".join(layout.names)),
        "_ação 100%+a=b*.csv": (shuffled_columns, BOM + ";".join(shuffled_columns)),
        ".quoted": (
            shuffled_columns,
            ";".join(f'"{name}"' for name in shuffled_columns),
        ),
        "": (layout.names, ";".join(layout.names)),
        "repeated name.csv": (layout.names, ";".join([*layout.names[:-1], "ano"])),
        "blank first line.csv": (layout.names, ""),
    }
    rows = [
        {"arquivo": "header only.csv", "num_linha": 1, "linha": ";".join(layout.names)}
    ]
    for name, (columns, header) in files.items():
        records = [_generate_text_record(rng, layout, 0.04) for _ in range(60)]
        lines = [
            _format_csv_line(rng, [record[column] for column in columns]).replace(
                "\n", " "
            )
            for record in records
        ]
        lines += [
            header,
            header,
            header.lstrip(BOM),
            "",
            " \t",
            NBSP,
            lines[0],
            lines[1] + ";",
            "1;2\r",
        ]
        rng.shuffle(lines)
        line_numbers = sorted(rng.sample(range(600_000), len(lines) + 1))
        rows += [
            {"arquivo": name, "num_linha": n, "linha": line}
            for n, line in zip(line_numbers, [header, *lines])
        ]
    rng.shuffle(rows)
    return rows


def _generate_small_file(rng: random.Random, file_index: int) -> dict:
    names = EXPENSES.names
    header = rng.choice(
        [
            names,
            names,
            names[::-1],
            names[3:],
            [*names, "extra", "ano", "extra"],
            ["Ano", " ano", ""],
        ]
    )
    records = [
        _generate_text_record(rng, EXPENSES, 0.1) for _ in range(rng.randrange(6))
    ]
    lines = [
        _format_csv_line(rng, [record.pop(name, "other") for name in header])
        for record in records
    ]
    lines += rng.sample(["", " \t", "1;2", *lines], 2)
    newline = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice([""] * 9 + [newline])
        + newline.join([";".join(header), *lines])
        + rng.choice(["", newline])
    )
    content = rng.choice(
        [
            text.encode(),
            text.encode(),
            (BOM + text).encode(),
            text.encode("latin-1", "replace"),
        ]
    )
    return {
        "arquivo": f"loose-{file_index}.csv",
        "codificacao": rng.choice(
            ["UTF-8", "UTF-8", "ISO-8859-1", "ISO-8859-1", None, "utf-8"]
        ),
        "conteudo": rng.choice(
            [content] * 12 + [b"", BOM.encode(), content + b"\xed\xa0\x80"]
        ),
    }


def _generate_load_log(rng: random.Random) -> list[dict]:
    attempts = {
        (
            rng.choice("aaabcdeÉ"),
            rng.choice(["empenho", "obra", ""]),
            _random_arrival_time(rng),
        )
        for _ in range(250)
    }
    monday = datetime(2024, 1, 1, tzinfo=timezone.utc)
    attempts |= {
        ("f", "obra", monday),
        ("g", "obra", monday - timedelta(microseconds=1)),
    }
    rows = [
        {
            "run_id": run_id,
            "stage": stage,
            "started_at": started_at,
            "seconds": rng.choice(
                [1.0, 1.0, 2.5, 2.5, 40.0, 1e-3, 0.0, -1.0, None, math.nan, math.inf]
            ),
            "rows_in": rng.choice([100, 100, 3000, 3000, 0, -5, None]),
            "rows_out": rng.choice([7, -1, None]),
            "status": rng.choice(["ok", "ok", "ok", "ok", "OK", "failed"]),
        }
        for run_id, stage, started_at in sorted(attempts)
    ]
    return _with_duplicates(rng, rows)
