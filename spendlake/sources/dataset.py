"""Read the source extracts from a directory of Parquet tables using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendlake.layouts import EXPENSES, LAYOUTS, TENDERS, Layout
from spendlake.metrics.recorder import METRICS_SCHEMA
from spendlake.model import STUDY_PERIOD, Period
from spendlake.normalize import entities
from spendlake.runtime import new_scratch_path
from spendlake.sources.line_archive import unpack_lines


def _build_schema(**column_types: str) -> StructType:
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(name, data_type)
    return schema


def received_schema(layout: Layout) -> StructType:
    """Return the schema of a typed extract: record ID, source file and arrival time, then the layout's fields."""
    return StructType(
        [
            *_build_schema(
                id_registro="long", arquivo="string", recebido_em="timestamp"
            ),
            *layout.schema,
        ]
    )


_LINES_SCHEMA = _build_schema(arquivo="string", num_linha="long", linha="string")

SCHEMAS = {
    "despesas": received_schema(EXPENSES),
    "despesas_republicadas": received_schema(EXPENSES),
    "licitacoes": received_schema(TENDERS),
    "licitacoes_republicadas": received_schema(TENDERS),
    "despesas_texto": _build_schema(
        id_registro="long", **dict.fromkeys(EXPENSES.names, "string")
    ),
    "despesas_csv": _LINES_SCHEMA,
    "licitacoes_csv": _LINES_SCHEMA,
    "arquivos_avulsos": _build_schema(
        arquivo="string", codificacao="string", conteudo="binary"
    ),
    "metricas_etl": METRICS_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables at ``<folder>/<name>.parquet`` and their current records within a period."""

    spark: SparkSession
    folder: str
    period: Period = STUDY_PERIOD

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def unpack_csv(self, category: str) -> str:
        """Restore a category's published CSV files to a new scratch directory and return its path."""
        output_dir = new_scratch_path(self.spark, f"{category}-csv")
        unpack_lines(self.table(f"{category}_csv"), output_dir)
        return output_dir

    def extracts(self) -> dict[str, DataFrame]:
        """Return the typed expense and tender extracts as stored, keyed by category."""
        return {category: self.table(category) for category in LAYOUTS}

    def entities(self) -> entities.DerivedEntities:
        """Return the ten derived entities, keyed by name."""
        return entities.DerivedEntities(self.extracts(), self.period)

    def commitments(self, table_name: str = EXPENSES.name) -> DataFrame:
        return entities.current_commitments(self.table(table_name), self.period)

    def tenders(self) -> DataFrame:
        return entities.get_latest_tenders(self.table(TENDERS.name), self.period)

    def bids(self) -> DataFrame:
        return entities.current_bids(self.table(TENDERS.name), self.period)
