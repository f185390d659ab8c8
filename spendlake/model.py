"""The relational model: ten entities, twelve relationships and the study period."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from spendlake.layouts import EXPENSES, FIELD_TYPES, TENDERS


@dataclass(frozen=True)
class Period:
    """An inclusive range of budget years."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the period {self.first}-{self.last} ends before it starts"
            )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a range such as ``2023-2025``, or a single year."""
        first, _, last = text.partition("-")
        return cls(int(first), int(last or first))

    @property
    def years(self) -> range:
        return range(self.first, self.last + 1)

    def split_last_year(self) -> tuple[Period, Period]:
        """Split the period into (all earlier years, final year)."""
        return Period(self.first, self.last - 1), Period(self.last, self.last)

    def has_year(self, column: str = "ano") -> Column:
        return F.col(column).between(self.first, self.last)

    def has_date(self, column: str) -> Column:
        """Check whether a date is in the period. Compares the column directly to allow predicate pushdown."""
        return F.col(column).between(date(self.first, 1, 1), date(self.last, 12, 31))

    def months(self) -> Column:
        """Return an array column with the first day of each month in the period."""
        first_month = F.lit(date(self.first, 1, 1))
        last_month = F.lit(date(self.last, 12, 1))
        return F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))


STUDY_PERIOD = Period(2023, 2025)


@dataclass(frozen=True)
class Entity:
    """A table in the model, derived from the source extracts listed in ``fed_by``.

    A fact table has an ``amount`` and is partitioned by year. Its ``precedence`` columns break ties between
    records that share a key and have no record number, as in the CSV files. Every other entity is a
    dimension, and tracks the last year each member was seen in ``ultimo_ano``.
    """

    name: str
    fed_by: tuple[str, ...]
    key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    amount: str | None = None
    precedence: tuple[str, ...] = ()

    @property
    def is_fact(self) -> bool:
        return self.amount is not None

    @property
    def columns(self) -> list[str]:
        """The entity's column names, before surrogate and foreign keys are added."""
        return [*self.key, *self.attributes, *(() if self.is_fact else ("ultimo_ano",))]

    @property
    def relationships(self) -> list[Relationship]:
        """The relationships in which this entity is the child."""
        return [
            relationship for relationship in RELATIONSHIPS if relationship.child == self
        ]

    @property
    def depth(self) -> int:
        """The length of the longest path from this entity to a root of the dependency graph."""
        return max(
            (relationship.parent.depth + 1 for relationship in self.relationships),
            default=0,
        )

    @property
    def schema(self) -> StructType:
        types = {**FIELD_TYPES, "ultimo_ano": IntegerType()}
        return StructType([StructField(name, types[name]) for name in self.columns])

    @property
    def table_schema(self) -> StructType:
        """The stored table's schema: the surrogate key, the entity's columns and one foreign key per parent."""
        foreign_keys = [
            StructField(relationship.id_column, StringType())
            for relationship in self.relationships
        ]
        return StructType(
            [StructField("id", StringType()), *self.schema, *foreign_keys]
        )


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship. The child holds the parent's natural key under the same column names."""

    child: Entity
    parent: Entity
    required: bool = True

    @property
    def id_column(self) -> str:
        return f"{self.parent.name}_id"


_EXPENSES = (EXPENSES.name,)
_TENDERS = (TENDERS.name,)
_ALL_SOURCES = _EXPENSES + _TENDERS

MUNICIPALITY = Entity(
    "municipio", _ALL_SOURCES, ("cod_municipio",), ("nome_municipio",)
)
MANAGING_UNIT = Entity(
    "unidade_gestora", _ALL_SOURCES, ("cod_ug",), ("nome_ug", "cod_municipio")
)
SUPPLIER = Entity("fornecedor", _ALL_SOURCES, ("doc_fornecedor",), ("nome_fornecedor",))
BUDGET_UNIT = Entity(
    "unidade_orcamentaria", _EXPENSES, ("cod_ug", "cod_uo"), ("nome_uo",)
)
PUBLIC_WORK = Entity("obra", _EXPENSES, ("cod_ug", "cod_obra"))
FUNDING_SOURCE = Entity("fonte_recurso", _EXPENSES, ("cod_fonte",), ("nome_fonte",))
PROGRAMME = Entity("programa", _EXPENSES, ("cod_programa",), ("nome_programa",))
ACTION = Entity("acao", _EXPENSES, ("cod_programa", "cod_acao"), ("nome_acao",))
TENDER = Entity(
    "licitacao",
    _TENDERS,
    key=("cod_ug", "num_licitacao"),
    attributes=("ano", "data_licitacao", "valor_licitacao", "modalidade", "objeto"),
    amount="valor_licitacao",
    precedence=("ano", "data_licitacao", "valor_licitacao"),
)
COMMITMENT = Entity(
    "empenho",
    _EXPENSES,
    key=("ano", "cod_ug", "num_empenho"),
    attributes=(
        "data_empenho",
        "valor_empenhado",
        "cod_uo",
        "doc_fornecedor",
        "cod_fonte",
        "cod_programa",
        "cod_acao",
        "cod_obra",
        "num_licitacao",
        "historico",
    ),
    amount="valor_empenhado",
    precedence=("data_empenho", "valor_empenhado", "num_licitacao"),
)

ENTITIES = {
    entity.name: entity
    for entity in (
        MUNICIPALITY,
        MANAGING_UNIT,
        SUPPLIER,
        BUDGET_UNIT,
        PUBLIC_WORK,
        FUNDING_SOURCE,
        PROGRAMME,
        ACTION,
        TENDER,
        COMMITMENT,
    )
}

# Maps each extract category to its fact table.
FACTS = {EXPENSES.name: COMMITMENT, TENDERS.name: TENDER}

RELATIONSHIPS = (
    Relationship(MANAGING_UNIT, MUNICIPALITY),
    Relationship(BUDGET_UNIT, MANAGING_UNIT),
    Relationship(PUBLIC_WORK, MANAGING_UNIT),
    Relationship(ACTION, PROGRAMME),
    Relationship(TENDER, MANAGING_UNIT),
    Relationship(COMMITMENT, MANAGING_UNIT),
    Relationship(COMMITMENT, BUDGET_UNIT),
    Relationship(COMMITMENT, SUPPLIER),
    Relationship(COMMITMENT, FUNDING_SOURCE),
    Relationship(COMMITMENT, ACTION),
    Relationship(COMMITMENT, TENDER, required=False),
    Relationship(COMMITMENT, PUBLIC_WORK, required=False),
)

# Columns compared to detect a material change between two versions of a commitment.
COMMITMENT_TERMS = (
    "data_empenho",
    "valor_empenhado",
    "doc_fornecedor",
    "num_licitacao",
)

# Bids have no table in the model, but the tender reports identify them by this key.
BID_KEY = (*TENDER.key, *SUPPLIER.key)


def topological_levels(entities: Iterable[Entity]) -> list[list[Entity]]:
    """Group entities by dependency depth, so that parents are always in an earlier level than their children."""
    entities = list(entities)
    depths = sorted({entity.depth for entity in entities})
    return [
        [entity for entity in entities if entity.depth == depth] for depth in depths
    ]
