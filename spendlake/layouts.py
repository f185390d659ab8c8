"""The fields of the two published extracts, and how their files are written."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

AMOUNT = DecimalType(18, 2)
ENCODINGS = ("UTF-8", "ISO-8859-1")


class Kind(Enum):
    """How the text of a field is to be read."""

    TEXT = "text"
    CODE = "code"
    YEAR = "year"
    DATE = "date"
    AMOUNT = "amount"


_TYPES = {
    Kind.TEXT: StringType(),
    Kind.CODE: StringType(),
    Kind.YEAR: IntegerType(),
    Kind.DATE: DateType(),
    Kind.AMOUNT: AMOUNT,
}


@dataclass(frozen=True)
class Field:
    """One column of an extract. Only codes have a ``width``; ``heading`` is another name for it in the files."""

    name: str
    kind: Kind = Kind.TEXT
    width: int | None = None
    mandatory: bool = False
    heading: str | None = None

    @property
    def data_type(self) -> DataType:
        return _TYPES[self.kind]


@dataclass(frozen=True)
class Dialect:
    """The punctuation and encoding of a CSV file. A quote inside a quoted field is doubled.

    Declare large files ``multiline`` if their quoted fields may hold line breaks.
    """

    separator: str = ";"
    quote: str = '"'
    encoding: str = "UTF-8"
    decimal_mark: str = ","
    group_mark: str = "."
    multiline: bool = False


@dataclass(frozen=True)
class Layout:
    """A category of extract: its fields in their standard order, and its dialect."""

    name: str
    fields: tuple[Field, ...]
    dialect: Dialect = Dialect()

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The schema of a record once its fields are converted."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def code_widths(self) -> dict[str, int]:
        return {
            field.name: field.width for field in self.fields if field.kind is Kind.CODE
        }

    def with_headings(self, **headings: str) -> Layout:
        """The same fields in files that may head some columns otherwise, for example ``cod_ug="unidade"``."""
        if unknown := headings.keys() - self.names:
            raise ValueError(f"{self.name} has no field {', '.join(sorted(unknown))}")
        fields = tuple(
            replace(field, heading=headings.get(field.name, field.heading))
            for field in self.fields
        )
        return replace(self, fields=fields)

    def with_dialect(self, **changes: str | bool) -> Layout:
        """The same fields in files of another dialect, for example ``encoding="ISO-8859-1"``."""
        return replace(self, dialect=replace(self.dialect, **changes))


_REPORTING_UNIT = (
    Field("ano", Kind.YEAR, mandatory=True),
    Field("cod_municipio", Kind.CODE, 3, mandatory=True),
    Field("nome_municipio"),
    Field("cod_ug", Kind.CODE, 6, mandatory=True),
    Field("nome_ug"),
)

EXPENSES = Layout(
    "despesas",
    (
        *_REPORTING_UNIT,
        Field("cod_uo", Kind.CODE, 5, mandatory=True),
        Field("nome_uo"),
        Field("num_empenho", Kind.CODE, 7, mandatory=True),
        Field("data_empenho", Kind.DATE, mandatory=True),
        Field("valor_empenhado", Kind.AMOUNT, mandatory=True),
        Field("doc_fornecedor", Kind.CODE, 14, mandatory=True),
        Field("nome_fornecedor"),
        Field("cod_fonte", Kind.CODE, 3, mandatory=True),
        Field("nome_fonte"),
        Field("cod_programa", Kind.CODE, 4, mandatory=True),
        Field("nome_programa"),
        Field("cod_acao", Kind.CODE, 4, mandatory=True),
        Field("nome_acao"),
        Field("cod_obra", Kind.CODE, 8),
        Field("num_licitacao"),
        Field("historico"),
        Field("subfuncao"),
        Field("natureza"),
    ),
)

TENDERS = Layout(
    "licitacoes",
    (
        *_REPORTING_UNIT,
        Field("num_licitacao", mandatory=True),
        Field("data_licitacao", Kind.DATE, mandatory=True),
        Field("valor_licitacao", Kind.AMOUNT, mandatory=True),
        Field("modalidade"),
        Field("objeto"),
        Field("doc_fornecedor", Kind.CODE, 14),
        Field("nome_fornecedor"),
        Field("valor_proposta", Kind.AMOUNT),
        Field("situacao_proposta"),
    ),
)

LAYOUTS = {layout.name: layout for layout in (EXPENSES, TENDERS)}

FIELD_TYPES = {
    field.name: field.data_type
    for layout in LAYOUTS.values()
    for field in layout.fields
}

# The outcomes of a bid, as written in situacao_proposta.
WON = "Vencedora"
LOST = "Perdedora"
DISQUALIFIED = "Desclassificada"
