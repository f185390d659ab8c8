"""Natural key migration that scopes the programmes and actions of a loaded model to each municipality.

The model treats their codes as state-wide, but a municipality may use a code under a different name. The migration
rebuilds both entities, records the lineage of each new row, and updates the stored commitments' foreign keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.errors import IntegrityError
from spendlake.functions.keys import all_not_null, stable_id
from spendlake.functions.numbers import total
from spendlake.layouts import EXPENSES
from spendlake.model import (
    ACTION,
    COMMITMENT,
    MANAGING_UNIT,
    PROGRAMME,
    STUDY_PERIOD,
    Entity,
    Period,
)
from spendlake.normalize.entities import derive_entity
from spendlake.operators.joins import lookup
from spendlake.operators.sets import union_with_label
from spendlake.plans.warehouse import Warehouse
from spendlake.runtime import materialize, temporary_scratch
from spendlake.sources.stored_table import StoredTable

SCOPE_COLUMN = "cod_municipio"
# Maps each affected entity to its rekeyed definition, parents first.
REKEYED_ENTITIES = {
    entity: replace(entity, key=(SCOPE_COLUMN, *entity.key))
    for entity in (PROGRAMME, ACTION)
}
_COMPLETION_MARKER = "local_budget_keys"


@dataclass(frozen=True)
class BudgetKeyMigration:
    """The key migration for one warehouse. A record's municipality comes from its stored managing unit.

    Each table stores a completion marker, so an interrupted migration resumes and a repeated one writes nothing.
    Later loads with state-wide keys are rejected with a schema mismatch, so the two key schemes are never mixed.
    """

    warehouse: Warehouse
    period: Period = STUDY_PERIOD

    @property
    def lineage(self) -> StoredTable:
        """The table that maps each new ``id`` of an ``entity`` to its previous id and name."""
        schema = StructType.fromDDL(
            "entity string, id string, previous_id string, previous_name string"
        )
        return StoredTable(
            self.warehouse.spark, f"{self.warehouse.path}/key_lineage", schema
        )

    def apply(self, expenses: DataFrame) -> None:
        """Run the migration using the typed expense records from which the warehouse was loaded.

        Nothing is modified if they are missing an action that a stored commitment references.
        """
        with temporary_scratch(self.warehouse.spark):
            rekeyed_dfs = (
                {}
                if self._stored(ACTION).notes.get(_COMPLETION_MARKER)
                else self._new_members(expenses)
            )
            with self.warehouse.loading(merge=True):
                self._replace_members(rekeyed_dfs)
                if not self._stored(COMMITMENT).notes.get(_COMPLETION_MARKER):
                    self._relink_commitments()

    def summary(self) -> DataFrame:
        """Return each new action with its programme's new and previous names, and its commitment count and total."""
        tables = self.warehouse.scan()
        measures = F.count("*").alias("n_empenhos"), total(COMMITMENT.amount).alias(
            "total_empenhado"
        )
        spending = (
            tables[COMMITMENT.name].groupBy(F.col("acao_id").alias("id")).agg(*measures)
        )
        programme_lineage = self.lineage.read().filter(
            F.col("entity") == PROGRAMME.name
        )
        programmes = lookup(
            tables[PROGRAMME.name], programme_lineage, ["id"]
        ).selectExpr(
            "id AS programa_id",
            "nome_programa",
            "previous_name AS previous_nome_programa",
        )
        actions = lookup(
            lookup(tables[ACTION.name], programmes, ["programa_id"]), spending, ["id"]
        )
        columns = [
            *REKEYED_ENTITIES[ACTION].key,
            "nome_acao",
            *programmes.columns[1:],
            *spending.columns[1:],
        ]
        return actions.select(*columns).fillna(0, spending.columns[1:])

    def _stored(self, entity: Entity) -> StoredTable:
        return StoredTable.open(self.warehouse.spark, self.warehouse.table(entity).path)

    def _with_scope(self, df: DataFrame) -> DataFrame:
        units = (
            self._stored(MANAGING_UNIT).read().select(*MANAGING_UNIT.key, SCOPE_COLUMN)
        )
        return lookup(df, units, MANAGING_UNIT.key)

    def _new_members(self, expenses: DataFrame) -> dict[Entity, DataFrame]:
        # Deduplicate to each unit's distinct codes and names to reduce the input to the managing unit join.
        columns = [
            "ano",
            *MANAGING_UNIT.key,
            *ACTION.key,
            *PROGRAMME.attributes,
            *ACTION.attributes,
        ]
        variants = materialize(
            self._with_scope(expenses.select(*columns).distinct()), "mentions"
        )
        rekeyed_dfs = {
            old: derive_entity(new, {EXPENSES.name: variants}, self.period).select(
                stable_id(new.key).alias("id"), "*"
            )
            for old, new in REKEYED_ENTITIES.items()
        }
        key = REKEYED_ENTITIES[ACTION].key
        required = self._with_scope(
            self._stored(COMMITMENT)
            .read()
            .select(*MANAGING_UNIT.key, *ACTION.key)
            .distinct()
        )
        if not lookup(
            required.filter(all_not_null(key)),
            rekeyed_dfs[ACTION].select(*key),
            key,
            "left_anti",
        ).isEmpty():
            raise IntegrityError(
                "some stored commitments have an action that the given expense records lack"
            )
        return rekeyed_dfs

    def _replace_members(self, rekeyed_dfs: Mapping[Entity, DataFrame]) -> None:
        # Write the lineage first, because replacing a table discards the old names.
        if not self.lineage.notes.get(_COMPLETION_MARKER):
            lineage_dfs = {
                old.name: self._origins(old, df) for old, df in rekeyed_dfs.items()
            }
            self.lineage.replace(
                union_with_label(lineage_dfs, "entity"), {_COMPLETION_MARKER: True}
            )
        for old, df in rekeyed_dfs.items():
            if not (table := self._stored(old)).notes.get(_COMPLETION_MARKER):
                parent_ids = {
                    rel.id_column: stable_id(REKEYED_ENTITIES[rel.parent].key)
                    for rel in old.relationships
                }
                table.redefine(
                    df.withColumns(parent_ids),
                    {**table.notes, _COMPLETION_MARKER: True},
                )

    def _origins(self, entity: Entity, rekeyed_df: DataFrame) -> DataFrame:
        (name,) = entity.attributes
        previous = (
            self._stored(entity)
            .read()
            .selectExpr(*entity.key, "id AS previous_id", f"{name} AS previous_name")
        )
        return lookup(rekeyed_df.select("id", *entity.key), previous, entity.key)

    def _relink_commitments(self) -> None:
        table = self._stored(COMMITMENT)
        key = REKEYED_ENTITIES[ACTION].key
        current = table.read()
        staged = table.draft(
            self._with_scope(current).withColumn(
                "acao_id", F.when(all_not_null(key), stable_id(key))
            )
        )
        control_totals = [
            df.agg(F.count("*"), total(COMMITMENT.amount)).first()
            for df in (current, staged.read())
        ]
        if control_totals[0] != control_totals[1]:
            raise IntegrityError(
                f"relinking would change the commitments from {control_totals[0]} to {control_totals[1]}"
            )
        staged.replace_table({**table.notes, _COMPLETION_MARKER: True})
